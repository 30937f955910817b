"""Landing-area file names: which files are snapshots and their time keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name markers of the two snapshot layouts: legacy
# "cafe_restaurant_data_YYYYMMDD_HHMMSS.json" and dated
# "maps_data/YYYY-MM-DD/maps_data.json".
LEGACY_MARKER = "cafe_restaurant_data_"
DATED_MARKER = "maps_data.json"
SNAPSHOT_SUFFIX = ".json"
ZERO_KEY = "00000000_000000"
DATED_DIR = r"/(\d{4})-(\d{2})-(\d{2})/"
KEY_FORMAT = "yyyyMMdd_HHmmss"


def is_candidate(path: Column) -> Column:
    """A snapshot file ends in .json and carries one of the layout markers."""
    return path.endswith(SNAPSHOT_SUFFIX) & (
        path.contains(LEGACY_MARKER) | path.contains(DATED_MARKER)
    )


def under_prefix(path: Column, prefix: str) -> Column:
    """Plain-text prefix test (never a glob); the empty prefix keeps all."""
    return F.lit(True) if not prefix else path.startswith(prefix)


def snapshot_key(path: Column) -> Column:
    """Sortable time key of a snapshot path, unvalidated.

    Legacy names: the last two "_"-separated pieces without ".json".
    Dated names: the first "/YYYY-MM-DD/" as "YYYYMMDD_000000".
    Anything else: the zero key.
    """
    pieces = F.split(path, "_")
    legacy = F.replace(
        F.concat_ws("_", F.element_at(pieces, -2), F.element_at(pieces, -1)),
        F.lit(SNAPSHOT_SUFFIX), F.lit(""),
    )
    dated_hit = path.rlike(DATED_DIR)
    dated = F.concat(
        F.regexp_extract(path, DATED_DIR, 1), F.regexp_extract(path, DATED_DIR, 2),
        F.regexp_extract(path, DATED_DIR, 3), F.lit("_000000"),
    )
    return (F.when(path.contains(LEGACY_MARKER), legacy)
            .when(dated_hit, dated)
            .otherwise(F.lit(ZERO_KEY)))


def key_timestamp(key: Column) -> Column:
    """The key as a UTC time, NULL unless it is a real date and time of day."""
    return F.when(
        key.rlike(r"^[0-9]{8}_[0-9]{6}$"),
        F.try_to_timestamp(key, F.lit(KEY_FORMAT)),
    )


def key_is_valid(key: Column) -> Column:
    return key_timestamp(key).isNotNull()


def key_to_ns(key: Column) -> Column:
    return F.unix_micros(key_timestamp(key)) * F.lit(1000)


def pattern_prefix(pattern: str) -> str:
    """Listing prefix of a path pattern: up to the first "*", or the pattern
    without ".json" when it has no "*". The prefix is plain text, never a glob."""
    if "*" in pattern:
        return pattern.split("*", 1)[0]
    return pattern.replace(".json", "")


def pattern_prefix_col(pattern: Column) -> Column:
    """``pattern_prefix`` for a column of patterns."""
    return F.when(pattern.contains("*"), F.substring_index(pattern, "*", 1)) \
        .otherwise(F.replace(pattern, F.lit(".json"), F.lit("")))


def legacy_path(ts: Column) -> Column:
    return F.concat(F.lit(LEGACY_MARKER), F.date_format(ts, KEY_FORMAT), F.lit(SNAPSHOT_SUFFIX))


def dated_path(day: Column) -> Column:
    return F.concat(F.lit("maps_data/"), F.date_format(day, "yyyy-MM-dd"), F.lit("/" + DATED_MARKER))
