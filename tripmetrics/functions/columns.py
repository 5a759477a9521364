"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.  Times are interpreted in the session time zone, which
the jobs pin to UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layout of trip times in CSV files and messages.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Money and distance type of the staging relations.
MONEY = T.DecimalType(38, 9)

# Payment type codes and their descriptions; anything else is EMPTY.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Marker that stands for a missing part of a surrogate key.
NULL_KEY_PART = "_tm_null_"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c: str | Column, fmt: str = TRIP_TIME_FORMAT) -> Column:
    """Text to timestamp; empty or unparseable text gives NULL."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt))


def cast_safe_int(c: str | Column) -> Column:
    """Any value to integer, NULL when it does not convert.

    Doubles are rounded first so 1.5 becomes 2 as in SQL engines that round
    on cast (Spark itself truncates).
    """
    return F.round(col_of(c).try_cast("double")).try_cast("int")


def decode_payment_type(c: str | Column) -> Column:
    """Payment code to its description; other codes and NULL give EMPTY."""
    c = col_of(c)
    out = None
    for code, label in PAYMENT_TYPES.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out.otherwise(F.lit("EMPTY"))


def key_part(c: str | Column) -> Column:
    """A value as key text, with a marker for NULL.

    Pass timestamps through ``time_key_text`` first, so a key does not
    depend on how the session prints fractions of a second.
    """
    return F.coalesce(col_of(c).cast("string"), F.lit(NULL_KEY_PART))


def surrogate_key(*parts: Column) -> Column:
    """Deterministic 32-hex-digit key: MD5 of the parts joined by ``-``."""
    return F.md5(F.concat_ws("-", *[key_part(p) for p in parts]))


def time_key_text(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in the session time zone
    (UTC), with six fraction digits only when it has a fraction: the same text
    a trip file carries, so keys built from text and from timestamps agree,
    and two different instants never share a text."""
    ts = col_of(c)
    whole = F.unix_micros(ts) % F.lit(1_000_000) == 0
    return F.when(whole, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")) \
        .otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def micros(c: str | Column) -> Column:
    return F.unix_micros(col_of(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    diff = micros(end) - micros(start)
    return (F.signum(diff) * F.floor(F.abs(diff) / F.lit(1_000_000))).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from start to end, microseconds included."""
    return (micros(end) - micros(start)) / F.lit(3_600_000_000.0)


def month_start(c: str | Column) -> Column:
    return F.date_trunc("month", col_of(c))


def quarter_start(c: str | Column) -> Column:
    return F.date_trunc("quarter", col_of(c))


def file_year(filename: str | Column) -> Column:
    """Year of a monthly file, from ``<service>_tripdata_YYYY-MM.<ext>``."""
    return F.regexp_extract(col_of(filename), r"_(\d{4})-(\d{2})\.", 1).try_cast("int")


def file_month(filename: str | Column) -> Column:
    """Month of a monthly file, from ``<service>_tripdata_YYYY-MM.<ext>``."""
    return F.regexp_extract(col_of(filename), r"_(\d{4})-(\d{2})\.", 2).try_cast("int")


# Decimal type of the amounts that growth compares: narrow enough that their scaled
# difference stays exact.
GROWTH_OPERAND = T.DecimalType(24, 4)


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """Percent change rounded half away from zero to two places.

    NULL when there is no previous value or it is zero.
    """
    cur = col_of(current).cast(GROWTH_OPERAND)
    prev = col_of(previous).cast(GROWTH_OPERAND)
    # Whole hundredths of a percent and the remainder, so nothing is rounded twice.
    base = F.nullif(F.abs(prev), F.lit(0).cast(GROWTH_OPERAND))
    scaled = F.abs(cur - prev) * F.lit(10000)
    rest = scaled % base
    steps = ((scaled - rest) / base).cast(T.DecimalType(30, 0)) + F.when(rest * 2 >= base, 1).otherwise(0)
    return (steps * F.signum((cur - prev) * F.signum(prev)).cast("int") / 100).cast(T.DecimalType(32, 2))


def shortest_decimal(c: str | Column) -> Column:
    """A two-place decimal in its shortest form: 12.50 -> 12.5, -3.00 -> -3."""
    text = col_of(c).cast(T.DecimalType(38, 2)).cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def day_range(ts: str | Column, day: str) -> Column:
    """``ts`` falls on the UTC date ``day``; written as a range so it reaches
    the Parquet scan as a pushed filter."""
    ts = col_of(ts)
    start = F.to_timestamp(F.lit(day))
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


def period_range(ts: str | Column, start: str, end: str) -> Column:
    """Half-open timestamp range [start, end)."""
    ts = col_of(ts)
    return (ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end)))


def text_range(text: str | Column, start: str | None = None, end: str | None = None) -> Column:
    """Texts of trip times in [start, end), bounds being dates or times.

    Such texts sort as their times do, so this keeps all that a filter on the parsed time
    keeps, and unlike that one it reaches the Parquet scan.  Other text may pass: use
    both.
    """
    text = col_of(text)
    bounds = [text >= start] * (start is not None) + [text < end] * (end is not None)
    return reduce(Column.__and__, bounds)
