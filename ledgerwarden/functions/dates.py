"""Date and time expressions.

Retention ages are counted in calendar months: ``years_before(d, 3)`` is
``d`` minus 36 months, and 29 February becomes 28 February when the target
year has none. Archive timestamps are midnight UTC of the run day, and run
days are read back as UTC dates, whatever the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value: str | _dt.date) -> _dt.date:
    """A Python date from a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def years_before(day: Column, years: int) -> Column:
    """``day`` minus whole years, as calendar months."""
    return F.add_months(day, -12 * years)


def utc_midnight(day: Column) -> Column:
    """The instant of midnight UTC starting ``day``."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def first_day_older_than(day: Column, months: int) -> Column:
    """The earliest run date ``d`` with ``day < d - months`` (calendar months).

    This is the day a client whose last invoice is ``day`` lapses (36
    months), or the day an invoice dated ``day`` expires (120 months). Month
    subtraction clamps to the end of shorter months, so the answer is the
    day after ``day + months``, or up to three days later when that day maps
    back onto ``day``.
    """
    base = F.add_months(day, months)
    candidates = [F.date_add(base, step) for step in (1, 2, 3)]
    return F.coalesce(
        *[F.when(F.add_months(c, -months) > day, c) for c in candidates],
        F.date_add(base, 4),
    )


def month_start(day: Column) -> Column:
    return F.trunc(day, "MM")


def year_text(day: Column) -> Column:
    return F.date_format(day, "yyyy")


def month_text(day: Column) -> Column:
    return F.date_format(day, "MM")
