"""Date and time expressions.

Dates in the records are timestamps without a zone.  Functions here follow
the calendar semantics the reports are written against rather than Spark's
defaults where the two differ (week numbers starting on Sunday, day-boundary
differences, whole years of age, date text in mixed shapes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrar.functions.text import col

# The fixed reference time the records are judged against.
AS_OF = dt.datetime(2026, 9, 1, 0, 0, 0)

# Shapes of date text found on order forms, as Spark datetime patterns, in the
# order they are tried.  The 24-hour shape with a redundant AM/PM marker is
# tried after the marker is removed.
ORDER_DATE_PATTERNS = [
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "MMM d yyyy",
    "MMM d yyyy h:mma",
    "yyyyMMdd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
]

_MARKER_AFTER_24H = r"^([0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}) [AaPp][Mm]$"


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def years_before(value: dt.datetime, years: int) -> dt.datetime:
    """Calendar subtraction of whole years; 29 February falls back to the 28th."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


def collapse_blanks(c: str | Column) -> Column:
    """Runs of blanks become one blank and the ends are trimmed."""
    return F.trim(F.regexp_replace(col(c), " +", " "))


def parse_mixed_datetime(c: str | Column, patterns: list[str] = ORDER_DATE_PATTERNS) -> Column:
    """Parse date text of mixed shapes into a timestamp without zone.

    Null when the text is null or fits no shape.  Month names are English and
    matched without regard to case.  Dates without a time are midnight.  The
    text is read as UTC and counted from the epoch, so the result is the same
    in sessions whose zone skips or repeats an hour.
    """
    text = collapse_blanks(c)
    text = F.regexp_replace(text, _MARKER_AFTER_24H, "$1")
    parsed = [F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{p}X")) for p in patterns]
    seconds = F.unix_seconds(F.coalesce(*parsed)).cast("decimal(18,6)")
    return ts_literal(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def is_date(c: str | Column) -> Column:
    """1 when the text holds a date in one of the known shapes, else 0."""
    return parse_mixed_datetime(c).isNotNull().cast("int")


def sunday_week(c: str | Column) -> Column:
    """Week of the year in which 1 January is week 1 and each Sunday starts a new week."""
    d = col(c)
    jan1_weekday = F.dayofweek(F.trunc(F.to_date(d), "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def whole_years_between(start: str | Column, end: str | Column) -> Column:
    """Largest n such that ``start`` plus n calendar years is not after ``end``.

    Negative when ``start`` is after ``end``.
    """
    s, e = col(start), col(end)
    n = (F.year(e) - F.year(s)).cast("int")
    shifted = F.timestamp_add("YEAR", n, s.cast("timestamp_ntz"))
    return F.when(shifted > e.cast("timestamp_ntz"), n - 1).otherwise(n).cast("int")


def day_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end``; times of day are ignored."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("int")


def full_month_name(c: str | Column) -> Column:
    """Full English month name, such as ``October``."""
    return F.date_format(col(c), "MMMM")
