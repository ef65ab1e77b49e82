"""CSV line splitting as Spark Column expressions.

Export files arrive one text line per row, so each line is split where it
stands, inside the JVM, without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the
# line: a separator outside any quoted field.
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and undo doubled quotes inside; unquoted fields pass through."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def close_quotes(line) -> Column:
    """The line with a closing quote added when its quotes do not pair up.

    A truncated line can end inside a quoted field; CSV readers take such a
    field to run to the end of the line, which the added quote reproduces.
    """
    line = _col(line)
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)


def csv_fields(line) -> Column:
    """The fields of one CSV line, quotes removed; an empty line is one empty field."""
    return F.transform(F.split(close_quotes(line), CSV_SEPARATOR, -1), unquote)


def all_empty(fields) -> Column:
    """True when every field is the empty string."""
    return F.forall(_col(fields), lambda x: x == "")


def first_position(fields, predicate) -> Column:
    """1-based position of the first field meeting ``predicate``, NULL when none does."""
    pos = F.array_position(F.transform(_col(fields), predicate), True)
    return F.when(pos > 0, pos.cast("int"))


def field_at(fields, position) -> Column:
    """The field at a 1-based position, NULL when the position is NULL or past the end."""
    return F.try_element_at(_col(fields), _col(position))
