"""Each city's newest batch sums, kept so that metrics needn't read the history.

The table holds one row for each city, place type and source file of the city's newest
batch. An ingest merges its own rows into it; only cities whose newest batch came from a file
that was written again are counted anew from the history. Every update writes a new numbered
folder; readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.operators import metrics as M
from venuetally.sources import files

SUMS = "city string, place_type string, ingestion_timestamp long, source_path string, total_count long, excellent_count long"


def _newest(sums: DataFrame) -> DataFrame:
    last = sums.groupBy("city").agg(F.max(M.TS).alias(M.TS))
    return sums.join(last, ["city", M.TS], "left_semi")


def count_newest(history: DataFrame) -> DataFrame:
    """The sums of each city's newest batch in ``history`` (rows with a ``source_path``, which may be null)."""
    usable = M.usable_history(history)
    newest = usable.join(M.city_latest(usable), ["city", M.TS], "left_semi")
    return M.batch_totals(newest, "source_path").select("city", "place_type", M.TS, "source_path", "total_count", "excellent_count")


def _folders(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(n) for n in files.list_dirs(spark, store) if files.exists(spark, f"{store}/{n}/_SUCCESS"))


def read(spark: SparkSession, store: str) -> DataFrame | None:
    """The kept sums, or None if there are none yet."""
    folders = _folders(spark, store)
    return spark.read.schema(SUMS).parquet(f"{store}/{folders[-1]}") if folders else None


def update(spark: SparkSession, store: str, written: DataFrame, history: DataFrame) -> DataFrame:
    """Merge the rows that an ingest has written (with their ``source_path``) and return the sums.

    ``history`` is the whole history after the ingest. It is read when there are no sums yet,
    and for cities whose newest batch was replaced. Updating twice with the same rows changes
    nothing.
    """
    kept = read(spark, store)
    if kept is None:
        sums = count_newest(history)
    else:
        sources = written.select("source_path").distinct()
        replaced = kept.join(sources, "source_path", "left_semi").select("city").distinct()
        merged = kept.join(sources, "source_path", "left_anti").unionByName(count_newest(written))
        if not replaced.isEmpty():
            merged = merged.join(replaced, "city", "left_anti").unionByName(
                count_newest(history.join(replaced, "city", "left_semi")))
        sums = _newest(merged)
    number = (_folders(spark, store) or [0])[-1] + 1
    sums.write.mode("overwrite").parquet(f"{store}/{number}")  # replaces what a stopped update left
    return read(spark, store)


def dashboard_metrics(sums: DataFrame) -> DataFrame:
    """The metrics table from the kept sums, as ``operators.metrics.dashboard_metrics`` gives it."""
    totals = sums.groupBy("city", "place_type", M.TS).agg(
        F.sum("total_count").alias("total_count"), F.sum("excellent_count").alias("excellent_count"))
    return M.finish_metrics(M.positive_totals(totals)).select(*schemas.METRICS_COLUMNS)
