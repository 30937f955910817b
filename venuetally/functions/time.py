"""Conversions between epoch nanoseconds, timestamps, days and path stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_MS = 1_000_000
NS_PER_US = 1_000
NS_PER_DAY = 86_400_000_000_000


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d).cast("long"))


def readable_timestamp(ns: Column) -> Column:
    """Epoch ns -> timestamp at the nearest millisecond, halves up."""
    return F.timestamp_millis(floor_div(ns + F.lit(NS_PER_MS // 2), NS_PER_MS))


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch ns -> timestamp, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, NS_PER_US))


def timestamp_to_ns(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(NS_PER_US)


def ns_to_date(ns: Column) -> Column:
    """UTC calendar day of an epoch-ns time."""
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(ns, NS_PER_DAY).cast("int"))


def date_to_ns(d: Column, hours: int = 0) -> Column:
    """Epoch ns of a UTC day at the given hour."""
    return (F.unix_date(d).cast("long") * F.lit(NS_PER_DAY)
            + F.lit(hours * 3_600_000_000_000))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return ns_to_date(timestamp_to_ns(ts))


def day_index(ns: Column) -> Column:
    """Whole days since the epoch of an epoch-ns time."""
    return floor_div(ns, NS_PER_DAY)


