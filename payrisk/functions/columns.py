"""Scalar column expressions: event-time parsing, calendar parts, cleaning and rounding.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.  None of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event time: date, 'T' or space, hh:mm:ss, optional fraction, optional 'Z' or ±hh:mm.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_event_time(col: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; text without an offset is UTC; anything else is null.

    Impossible dates and times (month 13, 30 February, hour 24) are null too.
    """
    c = F.col(col) if isinstance(col, str) else col
    with_zone = F.when(c.rlike(ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_EVENT_TIME), with_zone.try_cast("timestamp"))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that counts, sums and means skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, weekday (Monday 0), day of month, month and year of an instant, in UTC."""
    day = utc_date(ts)
    hour = F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    return {
        "transaction_hour": hour,
        "transaction_day_of_week": F.weekday(day),
        "transaction_day_of_month": F.dayofmonth(day),
        "transaction_month": F.month(day),
        "transaction_year": F.year(day),
    }


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as NumPy and pandas do (``rint(x * 10^d) / 10^d``)."""
    scale = float(10 ** digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("long")


def holdout_flag(key: Column | str, seed: int = 42, threshold: str = "33333333") -> Column:
    """True for test rows: md5 of '<seed>:<key>' in lowercase hex sorts below ``threshold``."""
    c = col_or(key)
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string"))) < F.lit(threshold)


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
