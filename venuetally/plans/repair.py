"""Repairs of landed data: failed cities, counts that listings have changed since, and leaked keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetally.functions import paths as P
from venuetally.functions import text as X
from venuetally.operators import snapshots as S
from venuetally.operators import venues as V
from venuetally.plans import fetch
from venuetally.session import materialize
from venuetally.sources import landing

CUTOFF_DAYS = 2


def refetch_failed(files: DataFrame, places: DataFrame, categories: DataFrame, venues: DataFrame,
                   run_time: dt.datetime, landing_root: str, report: str) -> DataFrame:
    """Count the cities whose newest landed answer is an error again, and land the counts.

    Each place is counted on the last date that has listings of it. The counts are landed as
    one document named after ``run_time``; the daily ingest takes it if it's the newest.
    Cities that can't be counted are written to ``report`` as (city, reason): "no_place" if the
    catalog lacks them, "no_listings" if none of their places was ever listed. Returns the
    counts; nothing is landed if there are none.
    """
    failed = materialize(S.newest_entries(files).filter("failed").select("city"), "failed-cities")
    wanted = places.where(F.col("place_id").isNotNull()).join(failed, "city", "left_semi")
    last = venues.join(wanted, "place_id", "left_semi").groupBy("place_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    listed = venues.join(last, ["place_id", "snapshot_date"], "left_semi")
    counts = materialize(V.venue_counts(listed, wanted, categories).select(
        "place_id", "city", "snapshot_date", "category", "place_type", "rating_filter", "count"), "refetched")
    reason = F.when(F.col("known"), "no_listings").otherwise("no_place")
    (failed.join(counts.select("city"), "city", "left_anti")
     .join(wanted.select("city", F.lit(True).alias("known")).distinct(), "city", "left")
     .select("city", reason.alias("reason")).write.mode("overwrite").parquet(report))
    if not counts.isEmpty():
        document = fetch.documents(counts, []).select(P.legacy_path(F.lit(run_time).cast("timestamp")).alias("path"), "value")
        landing.land_documents(document, landing_root)
    return counts


def restated_counts(places: DataFrame, categories: DataFrame, venues: DataFrame, cutoff_days: int = CUTOFF_DAYS) -> DataFrame:
    """Counts that differ from those ``cutoff_days`` after their listing date.

    A venue counts from the first delivery of a row that qualifies it, so one pass over the
    listings gives both counts. Places without a change and zero counts have no row.
    """
    cats = categories.select("category", "place_type", "rating_filter")
    catalog = places.where(F.col("place_id").isNotNull()).select("place_id", "city")
    least = F.col("rating_filter")
    first = (venues.join(catalog, "place_id", "left_semi")
             .select("venue_id", "snapshot_date", "place_id", "rating", "updated_at",
                     F.explode_outer(F.array_distinct("types")).alias("place_type"))
             .where(F.col("place_type").isNotNull()).join(cats, "place_type")
             .where(least.isNull() | (least == 0) | (F.col("rating") >= least))
             .groupBy("snapshot_date", "place_id", "category", "venue_id").agg(F.min("updated_at").alias("first")))
    landed = F.col("snapshot_date").cast("timestamp") + F.make_dt_interval(F.lit(cutoff_days))
    return (first.groupBy("snapshot_date", "place_id", "category")
            .agg(F.count_if(F.col("first") < landed).alias("count_then"), F.count("*").alias("count_now"))
            .where("count_then <> count_now").join(catalog, "place_id")
            .select("snapshot_date", "place_id", "city", "category", "count_then", "count_now"))


def restate_snapshots(places: DataFrame, categories: DataFrame, venues: DataFrame, landing_root: str,
                      cutoff_days: int = CUTOFF_DAYS) -> DataFrame:
    """Land the documents of all dates with restated counts again; returns these counts.

    Files of other dates aren't touched.
    """
    restated = materialize(restated_counts(places, categories, venues, cutoff_days), "restated")
    dates = restated.select("snapshot_date").distinct()
    fetch.backfill_snapshots(places, categories, venues.join(dates, "snapshot_date", "left_semi"), landing_root)
    return restated


def leaked_keys(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Every service key in stored text, as its SHA-256, with the files and calls that hold it.

    Keys are counted per file or call first, so that a key found everywhere isn't counted in
    one task. The keys themselves never leave the tasks.
    """
    def found(rows: DataFrame, kind: str, holder: str, time: str, keys: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(holder).cast("string").alias("holder"), F.col(time).alias("time"),
                           F.explode(F.array_distinct(keys)).alias("key"))

    both = F.concat(X.leaked_keys(F.col("error")), X.leaked_keys(F.col("response")))
    keys = found(files, "file", "path", "modified_at", X.leaked_keys(F.col("value"))).unionByName(
        found(responses, "call", "call_id", "called_at", both))
    return (keys.groupBy(F.sha2("key", 256).alias("key_sha256"), "kind", "holder").agg(F.min("time").alias("first"), F.max("time").alias("last"))
            .groupBy("key_sha256").agg(F.count_if(F.col("kind") == "file").alias("files"), F.count_if(F.col("kind") == "call").alias("calls"),
                                       F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


def purge_leaked_keys(files: DataFrame, responses: DataFrame, landing_root: str, call_log: str) -> DataFrame:
    """Mask the service keys in landed files and the call log; returns ``leaked_keys``.

    Files that hold a key are landed again under their path, others aren't touched. The whole
    call log is written to ``call_log``.
    """
    keys = materialize(leaked_keys(files, responses), "leaked-keys")
    leaking = files.where(F.size(X.leaked_keys(F.col("value"))) > 0)
    landing.land_documents(leaking.select("path", X.without_leaked_keys(F.col("value")).alias("value")), landing_root)
    masked = {c: X.without_leaked_keys(F.col(c)) for c in ("error", "response")}
    responses.withColumns(masked).write.mode("overwrite").parquet(call_log)
    return keys
