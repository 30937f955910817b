"""Declared schemas for every table; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

CATEGORIES = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("rating_filter", T.DoubleType()),
])

VENUES = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

# One row per file of the landing area: relative path, upload time, whole content.
SNAPSHOTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

# Batch time is epoch nanoseconds; a NULL rating_filter means all venues.
HISTORY = T.StructType([
    T.StructField("ingestion_timestamp", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("rating_filter", T.DoubleType()),
    T.StructField("count", T.LongType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Rows of a history store also record the file they came from, so that it can be
# replaced on its own, and the write that stored them.
HISTORY_STORE = T.StructType(HISTORY.fields + [
    T.StructField("source_path", T.StringType()),
    T.StructField("run", T.StringType()),
])

# Periods in which a venue stayed the same, with the rest of each date's delivered row.
PERIODS = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    *(VENUES[c] for c in ("place_id", "name", "place_type", "types", "rating")),
    T.StructField("deliveries", T.ArrayType(T.StructType([VENUES[c] for c in (
        "snapshot_date", "updated_at", "rating_count", "place_type")]))),
])

METRICS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("ingestion_timestamp", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("excellent_count", T.LongType()),
    T.StructField("excellence_percentage", T.DoubleType()),
    T.StructField("readable_timestamp", T.TimestampType()),
    T.StructField("place_type_display", T.StringType()),
    T.StructField("excellence_rank", T.LongType()),
])
METRICS_COLUMNS = [f.name for f in METRICS.fields]

# Column order of the serving copy read by the dashboard.
EXPORT_COLUMNS = [
    "city", "place_type", "place_type_display", "total_count", "excellent_count",
    "excellence_percentage", "excellence_rank", "readable_timestamp", "ingestion_timestamp",
]
EXPORT = T.StructType([METRICS[c] for c in EXPORT_COLUMNS])

REJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "places": PLACES,
    "catalog_additions": PLACES,
    "categories": CATEGORIES,
    "venues": VENUES,
    "responses": RESPONSES,
    "snapshots": SNAPSHOTS,
    "ledger": LEDGER,
    "count_history": HISTORY,
}

# The four counts fetched per city by default, in call order:
# (position, label, place type, minimum rating or None for all venues).
DEFAULT_CATEGORIES = [
    (1, "cafes", "cafe", None),
    (2, "excellent_cafes", "cafe", 4.5),
    (3, "restaurants", "restaurant", None),
    (4, "excellent_restaurants", "restaurant", 4.5),
]

# The rating filter that marks a top-rated count in the history.
TOP_RATED_FILTER = 4.5
