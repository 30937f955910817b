"""Producing snapshot documents: counts from venue listings, or from the call log.

A document is one JSON object: city -> category -> response body, or
city -> {"error": text}. Each document is built by aggregation (one row per
city and category first, then one row per document), so only the finished
document, never the listings, meets in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetally.functions import paths as P
from venuetally.operators import venues as V
from venuetally.operators.catalog import select_cities
from venuetally.sources import landing


def documents(counts: DataFrame, doc_cols: list[str]) -> DataFrame:
    """Nest (doc keys, city, category, count) rows into one JSON text per doc."""
    per_city = (counts.groupBy(*doc_cols, "city", "category")
                .agg(F.sum("count").cast("long").alias("count"))
                .groupBy(*doc_cols, "city")
                .agg(F.map_from_entries(F.collect_list(F.struct(
                    "category", F.struct(F.col("count").cast("string").alias("count"))))).alias("body")))
    return (per_city.groupBy(*doc_cols)
            .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("city", "body")))).alias("value")))


def fetch_snapshot(places: DataFrame, categories: DataFrame, venues: DataFrame, day: dt.date,
                   run_time: dt.datetime, names: list[str] | None = None,
                   landing_root: str | None = None) -> DataFrame:
    """The daily fetch: every category counted for the selected cities seen
    on ``day``, as one legacy-layout document named after ``run_time``.

    Unknown city names fail the job. The listing date is a plain filter, so
    it reaches the Parquet scan.
    """
    cities = select_cities(places, names)
    listed = venues.where(F.col("snapshot_date") == F.lit(day))
    counts = V.venue_counts(listed, cities, categories)
    doc = documents(counts, []).select(
        P.legacy_path(F.lit(run_time).cast("timestamp")).alias("path"), "value")
    return _land(doc, landing_root)


def backfill_snapshots(places: DataFrame, categories: DataFrame, venues: DataFrame,
                       landing_root: str | None = None) -> DataFrame:
    """One dated-layout document per listing date, all cities."""
    counts = V.venue_counts(venues, places, categories)
    docs = documents(counts, ["snapshot_date"]).select(
        P.dated_path(F.col("snapshot_date")).alias("path"), "value")
    return _land(docs, landing_root)


def write_snapshots(assembled: DataFrame, landing_root: str | None = None) -> DataFrame:
    """One dated-layout document per run day from assembled city values.

    Writing a day again replaces that day's file and leaves others alone.
    """
    docs = (assembled.groupBy("run_day")
            .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(
                "city", F.try_parse_json(F.col("value")))))).alias("value"))
            .select(P.dated_path(F.col("run_day")).alias("path"), "value"))
    return _land(docs, landing_root)


def _land(docs: DataFrame, landing_root: str | None) -> DataFrame:
    """Without a landing root, the documents; with one, write them there and
    return what was landed, read back from the files."""
    if not landing_root:
        return docs
    return landing.read_documents(landing.land_documents(docs, landing_root), landing_root)
