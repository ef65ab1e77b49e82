"""Exact z-score decisions and moment helpers.

A z-score compared with a cut is decided on exact integer moments, so a count
that sits exactly on the cut gets the same flag on every engine and at every
partitioning.  With ``n`` values, sum ``s``, sum of squares ``q`` and a value
``x``, ``d = n*x - s`` and ``v = n*q - s*s``:

* population z is ``d / sqrt(v)``, so ``z >= k`` iff ``d > 0 and d*d >= k*k*v``;
* sample z is ``d / sqrt(n*v/(n-1))``, so ``z > k`` iff ``d > 0 and d*d*(n-1) > k*k*n*v``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _dec(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(EXACT)


def squared(c) -> Column:
    """An exact square; counts in the billions would overflow 64 bits."""
    return _dec(c) * _dec(c)


def pop_deviation_num(n, s, q) -> Column:
    """``n*q - s*s`` exactly: n squared times the population variance."""
    return _dec(n) * _dec(q) - _dec(s) * _dec(s)


def pop_zscore(x, n, s, q) -> Column:
    """Population z-score from exact moments; NULL when the deviation is 0."""
    v = pop_deviation_num(n, s, q).cast("double")
    d = (_dec(n) * _dec(x) - _dec(s)).cast("double")
    return F.when(v > 0, d / F.sqrt(v))


def pop_mean(n, s) -> Column:
    return _dec(s).cast("double") / _dec(n).cast("double")


def pop_sd(n, s, q) -> Column:
    return F.sqrt(pop_deviation_num(n, s, q).cast("double")) / _dec(n).cast("double")


def pop_z_at_least(x, n, s, q, k: int, strict: bool = False) -> Column:
    """1 when the population z of ``x`` is ``>= k`` (``> k`` if strict), else 0."""
    d = _dec(n) * _dec(x) - _dec(s)
    v = pop_deviation_num(n, s, q)
    lhs = d * d
    rhs = F.lit(k * k).cast(EXACT) * v
    cmp = lhs > rhs if strict else lhs >= rhs
    return F.when((d > 0) & cmp, F.lit(1)).otherwise(F.lit(0))


def sample_zscore(x, n, s, q) -> Column:
    """Sample z-score from exact moments; NULL when fewer than two values or no spread."""
    v = pop_deviation_num(n, s, q).cast("double")
    nd = _dec(n).cast("double")
    d = (_dec(n) * _dec(x) - _dec(s)).cast("double")
    return F.when((nd > 1) & (v > 0), d / F.sqrt(nd * v / (nd - 1)))


def sample_z_above(x, n, s, q, k: int) -> Column:
    """1 when the sample z of ``x`` is strictly above ``k``, else 0."""
    d = _dec(n) * _dec(x) - _dec(s)
    v = pop_deviation_num(n, s, q)
    lhs = d * d * (_dec(n) - F.lit(1).cast(EXACT))
    rhs = F.lit(k * k).cast(EXACT) * _dec(n) * v
    return F.when((_dec(n) > 1) & (v > 0) & (d > 0) & (lhs > rhs), F.lit(1)).otherwise(F.lit(0))
