"""Normalisation and numeric codes for attendee status and attendance labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical attendee statuses and attendance labels.
STATUSES = ("Attending", "Cancelled", "Booker not attending")
LABELS = ("Yes", "No")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _canonical(c, values) -> Column:
    key = F.lower(F.trim(_col(c)))
    out = None
    for value in values:
        out = (F.when(key == value.lower(), F.lit(value)) if out is None
               else out.when(key == value.lower(), F.lit(value)))
    return out


def normalise_status(c) -> Column:
    """Trimmed, case-free match to a canonical status, else NULL."""
    return _canonical(c, STATUSES)


def normalise_label(c) -> Column:
    """Trimmed, case-free match to ``Yes`` or ``No``, else NULL."""
    return _canonical(c, LABELS)


def encode_status(c) -> Column:
    """Attending is 1; Cancelled and Booker not attending are 0; else NULL."""
    c = _col(c)
    return (F.when(c == "Attending", F.lit(1))
            .when(c.isin("Cancelled", "Booker not attending"), F.lit(0)))
