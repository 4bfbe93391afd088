"""Report periods: parsing, validation and labels.

A report covers whole calendar months from a first to a last month. It is
asked for in one of three forms: no argument (the month before the run
date), one ``YYYYMM`` argument, or two ``YYYY-MM`` arguments. Anything else
is refused; a reversed range is valid and simply selects nothing.
"""

from __future__ import annotations

import calendar
import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwarden.functions.dates import as_date

_YYYYMM = re.compile(r"[0-9]{6}")
_YYYY_MM = re.compile(r"[0-9]{4}-[0-9]{2}")


@dataclass(frozen=True)
class Period:
    """Whole months from ``first`` (a first day) to ``last`` (a last day)."""

    first: _dt.date
    last: _dt.date

    def label(self) -> str:
        """``MM/YY au MM/YY``, as printed in the report header."""
        return f"{self.first:%m/%y} au {self.last:%m/%y}"

    def file_name(self) -> str:
        """``report-YY-MM-to-YY-MM.txt``, named after the period."""
        return f"report-{self.first:%y-%m}-to-{self.last:%y-%m}.txt"


def _last_day(month: _dt.date) -> _dt.date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])


def _month(year: int, month: int, text: str) -> _dt.date:
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {text!r}")
    return _dt.date(year, month, 1)


def parse_month(text: str) -> _dt.date:
    """First day of a ``YYYY-MM`` month; ValueError on any other shape."""
    if not isinstance(text, str) or not _YYYY_MM.fullmatch(text):
        raise ValueError(f"expected YYYY-MM, got {text!r}")
    return _month(int(text[:4]), int(text[5:7]), text)


def parse_yyyymm(text: str) -> _dt.date:
    """First day of a ``YYYYMM`` month; ValueError on any other shape."""
    if not isinstance(text, str) or not _YYYYMM.fullmatch(text):
        raise ValueError(f"expected YYYYMM, got {text!r}")
    return _month(int(text[:4]), int(text[4:6]), text)


def month_range(start: str, end: str) -> Period:
    """From the first day of ``start`` to the last day of ``end``."""
    return Period(parse_month(start), _last_day(parse_month(end)))


def single_month(period: str) -> Period:
    month = parse_yyyymm(period)
    return Period(month, _last_day(month))


def previous_month(as_of: str | _dt.date) -> Period:
    """The whole calendar month before the month of ``as_of``."""
    day = as_date(as_of)
    last = day.replace(day=1) - _dt.timedelta(days=1)
    return Period(last.replace(day=1), last)


def whole_year(year: int | str) -> Period:
    text = str(year)
    if not re.fullmatch(r"[0-9]{4}", text):
        raise ValueError(f"expected a four-digit year, got {year!r}")
    return month_range(f"{text}-01", f"{text}-12")


def from_args(args: list[str] | tuple[str, ...], as_of: str | _dt.date) -> Period:
    """The period of a report request, as the command line takes it."""
    if len(args) == 0:
        return previous_month(as_of)
    if len(args) == 1:
        return single_month(args[0])
    if len(args) == 2:
        return month_range(args[0], args[1])
    raise ValueError(f"expected at most two arguments, got {len(args)}")


# Column versions, for validating stored requests in bulk.

def _month_ok(month_digits: Column) -> Column:
    return month_digits.try_cast("int").between(1, 12)


def request_rejection(args: Column) -> Column:
    """Why a stored request is refused, or NULL when it is valid.

    ``argument_count`` for three or more arguments, else ``format`` for a
    wrong shape, else ``month`` for a month outside 01-12. Arguments are
    taken exactly as stored, without trimming.
    """
    n = F.size(args)
    one, two = F.try_element_at(args, F.lit(1)), F.try_element_at(args, F.lit(2))
    one_shape = one.rlike(r"^[0-9]{6}\z")
    range_shape = one.rlike(r"^[0-9]{4}-[0-9]{2}\z") & two.rlike(r"^[0-9]{4}-[0-9]{2}\z")
    return (
        F.when(n >= 3, F.lit("argument_count"))
        .when((n == 1) & ~F.coalesce(one_shape, F.lit(False)), F.lit("format"))
        .when((n == 2) & ~F.coalesce(range_shape, F.lit(False)), F.lit("format"))
        .when((n == 1) & ~_month_ok(F.substring(one, 5, 2)), F.lit("month"))
        .when(
            (n == 2) & ~(_month_ok(F.substring(one, 6, 2)) & _month_ok(F.substring(two, 6, 2))),
            F.lit("month"),
        )
    )


def request_first_day(args: Column, run_date: Column) -> Column:
    """First day of a valid request's period."""
    n = F.size(args)
    one = F.try_element_at(args, F.lit(1))
    return (
        F.when(n == 0, F.add_months(F.trunc(run_date, "MM"), -1))
        .when(n == 1, F.to_date(F.concat(F.substring(one, 1, 4), F.lit("-"), F.substring(one, 5, 2), F.lit("-01"))))
        .otherwise(F.to_date(F.concat(one, F.lit("-01"))))
    )


def request_last_day(args: Column, run_date: Column) -> Column:
    """Last day of a valid request's period."""
    n = F.size(args)
    two = F.try_element_at(args, F.lit(2))
    return (
        F.when(n == 0, F.date_sub(F.trunc(run_date, "MM"), 1))
        .when(n == 1, F.last_day(request_first_day(args, run_date)))
        .otherwise(F.last_day(F.to_date(F.concat(two, F.lit("-01")))))
    )
