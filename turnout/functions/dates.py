"""Date parsing and day arithmetic as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates with one or two digit day and month and a four-digit year.
DAY_FIRST_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# ISO dates written yyyy-mm-dd.
ISO_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dayfirst(c) -> Column:
    """``d/m/yyyy`` to a date; anything else, impossible days included, is NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_REGEX), F.try_to_date(c, "d/M/yyyy"))


def parse_booking_date(c) -> Column:
    """Booking dates as exported: ``d/m/yyyy`` or ``yyyy-mm-dd``, else NULL."""
    c = _col(c)
    return (F.when(c.rlike(DAY_FIRST_REGEX), F.try_to_date(c, "d/M/yyyy"))
            .when(c.rlike(ISO_REGEX), F.try_to_date(c, "yyyy-MM-dd")))


def lead_days(event_date, created_date) -> Column:
    """Days from booking to event; negative for bookings after the event."""
    return F.datediff(_col(event_date), _col(created_date))


def t_minus(event_date, created_date) -> Column:
    """Lead days minus one, so the eve of the event is 0."""
    return lead_days(event_date, created_date) - F.lit(1)


def monday_of(c) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def weeks_left(date, event_date) -> Column:
    """Calendar weeks between a day's Monday and the event's Monday."""
    return (F.datediff(monday_of(event_date), monday_of(date)) / F.lit(7)).cast("int")
