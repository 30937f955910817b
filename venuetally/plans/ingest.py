"""Ingesting snapshot files into the count history.

Three ways to choose files:

* ``ingest_latest`` -- the daily job: only the newest file, once, stamped
  with the run time. Older unprocessed files are never taken.
* ``ingest_backfill`` -- every unprocessed file with a valid time key, each
  stamped with its own key time.
* ``replay_daily_runs`` -- what a year of daily runs would have appended,
  computed in one set-based pass instead of one job per day.

Writes go to a history store (where a source file written again replaces its
own rows) and then to the ledger; a crash between the two leaves a batch that
the retry replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.functions import paths as P
from venuetally.functions import time as T
from venuetally.operators import snapshots as S
from venuetally.session import intermediate
from venuetally.sources import history_store as history
from venuetally.sources import stores

RUN_HOUR = 6  # the daily job runs at 06:00 UTC

# Which pattern chose each ingested file.
PICKS = "pattern string, source_path string"


def ns_to_datetime(ns: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ns / 1e9, tz=dt.timezone.utc)


def append_history(rows: DataFrame, history_store: str) -> DataFrame:
    """Write one or more batches (rows with ``source_path``) into the store.

    Creates the store if missing; a batch written again replaces its earlier
    rows; other batches are never touched. Returns the rows written.
    """
    return history.append(rows, history_store)


def mark_processed(ledger: DataFrame, paths: DataFrame, run_time: dt.datetime) -> DataFrame:
    """New ledger rows for ingested paths not yet in the ledger."""
    return (paths.select("path").distinct().join(ledger.select("path").distinct(), "path", "left_anti")
            .select("path", F.lit(run_time).cast("timestamp").alias("processed_at")))


def ingest_latest(spark: SparkSession, files: DataFrame, categories: DataFrame, ledger: DataFrame,
                  history_store: str, ledger_store: str, rejects_store: str | None,
                  run_ns: int, pattern: str = "") -> DataFrame:
    """Flatten the newest snapshot file once into the history.

    ``pattern`` narrows the choice to paths that begin like it, up to its first
    "*"; the empty pattern takes all files.

    Nothing is written or marked when the newest file is already in
    ``ledger`` or the ledger store, or yields no rows. Returns the rows
    written (five columns).
    """
    ledger = stores.read_ledger(spark, ledger_store, ledger)
    empty = spark.createDataFrame([], schemas.HISTORY)
    newest = S.latest_snapshot_file(files, P.pattern_prefix(pattern)).collect()
    if not newest:
        return empty
    path = newest[0]["path"]
    if ledger.where(F.col("path") == path).limit(1).count() > 0:
        return empty
    chosen = files.where(F.col("path") == path)
    batch = S.normalize_snapshots(chosen, categories, run_ns)
    if batch.isEmpty():
        return empty
    written = append_history(batch, history_store)
    if rejects_store:
        report = S.failed_city_report(chosen).withColumn("run_ns", F.lit(run_ns))
        stores.append_rows(report, rejects_store, "run_ns")
    stores.append_ledger(mark_processed(ledger, chosen, ns_to_datetime(run_ns)), ledger_store)
    return written.select(*schemas.HISTORY_COLUMNS)


def ingest_backfill(spark: SparkSession, files: DataFrame, categories: DataFrame, ledger: DataFrame,
                    history_store: str, ledger_store: str, rejects_store: str | None,
                    run_time: dt.datetime) -> DataFrame:
    """Ingest every unprocessed snapshot file, each with its own key time.

    All files are flattened in one distributed pass and written together. Files are marked only after the write; a run that
    stops before marking is rewritten in place by the next run. Returns the
    rows of this run (with ``source_path``).
    """
    ledger = stores.read_ledger(spark, ledger_store, ledger)
    todo = files.join(S.unprocessed_files(files, ledger).select("path"), "path", "left_semi")
    with intermediate(spark) as keep:
        # One parse serves both the history rows and the rejects.
        parsed = keep(S.response_rows(todo, categories), "responses")
        written = append_history(S.rows_by_key_time(parsed), history_store)
        if rejects_store:
            stamp = int(run_time.timestamp() * 1e9)
            stores.append_rows(S.rejects_of(parsed).withColumn("run_ns", F.lit(stamp)),
                               rejects_store, "run_ns")
    stores.append_ledger(mark_processed(ledger, written.select(F.col("source_path").alias("path")),
                                        run_time), ledger_store)
    return written.select("source_path", *schemas.HISTORY_COLUMNS)


def folder_patterns(files: DataFrame) -> DataFrame:
    """A pattern for each top-level folder of the landing area."""
    return (files.where(F.col("path").contains("/")).select(F.concat(F.substring_index("path", "/", 1), F.lit("/*")).alias("pattern"))
            .distinct())


def ingest_by_pattern(spark: SparkSession, files: DataFrame, categories: DataFrame, ledger: DataFrame,
                      history_store: str, ledger_store: str, picks_store: str, rejects_store: str,
                      run_time: dt.datetime, patterns: DataFrame | None = None) -> DataFrame:
    """Ingest the newest file of each path pattern, stamped with its upload time.

    ``patterns`` holds them in column ``pattern``; the default is one for each top-level
    folder. A pattern whose newest file is in the ledger, or yields no rows, gives nothing;
    no older file takes its place. A file that several patterns choose counts for the first of
    them by name. ``picks_store`` keeps which pattern chose each file. Returns all rows that this
    job has added to the history so far, with their pattern.
    """
    ledger = stores.read_ledger(spark, ledger_store, ledger)
    patterns = (folder_patterns(files) if patterns is None else patterns.select("pattern").distinct()).withColumn(
        "prefix", P.pattern_prefix_col(F.col("pattern")))
    newest = S.newest_by_prefix(files, patterns).join(patterns, "prefix").groupBy("path").agg(F.min("pattern").alias("pattern"))
    with intermediate(spark) as keep:
        chosen = keep(files.join(newest, "path").join(ledger.select("path").distinct(), "path", "left_anti")
                      .withColumn("uploaded_ns", T.timestamp_to_ns(F.col("modified_at"))), "chosen")
        rows = keep(S.flattened_counts(chosen, categories, ["pattern", "uploaded_ns"]).where(F.col("count").isNotNull())
                    .select("pattern", F.col("path").alias("source_path"), F.col("uploaded_ns").alias("ingestion_timestamp"),
                            "city", "place_type", "rating_filter", "count"), "rows")
        if not rows.isEmpty():
            picked = rows.select("pattern", "source_path").distinct()
            picked.write.mode("append").parquet(picks_store)
            append_history(rows.drop("pattern"), history_store)
            stamp = int(run_time.timestamp()) * 10 ** 9
            stores.append_rows(S.failed_city_report(chosen).withColumn("run_ns", F.lit(stamp)), rejects_store, "run_ns")
            stores.append_ledger(mark_processed(ledger, picked.select(F.col("source_path").alias("path")), run_time), ledger_store)
    # A run that stopped before its history write may have left a pick without rows, and a second one.
    picks = stores.read_store(spark, picks_store, PICKS).distinct()
    return (history.read(spark, history_store).join(picks, "source_path")
            .select("pattern", "source_path", *schemas.HISTORY_COLUMNS))


def replay_daily_runs(files: DataFrame, categories: DataFrame, prefix: str = "") -> DataFrame:
    """History that daily newest-file runs would append over the landing area.

    The run of day D (at 06:00 UTC) sees the files uploaded by then and takes
    the newest by key. Since the visible set only grows, the newest file only
    changes on days when a better file becomes visible; a file is ingested
    on the first day it is the newest, if it yields rows, and never again.
    So: best new file per first-visible day (a partial aggregation), a
    running best over the days (one row per day), and one flattening pass.
    """
    run_offset = F.make_dt_interval(F.lit(0), F.lit(RUN_HOUR))
    cand = (S.candidates(files, prefix).select("path", "modified_at")
            .withColumn("snapshot_key", P.snapshot_key(F.col("path"))))
    # First run day that sees the file: its upload time shifted back 6 hours,
    # rounded up to a whole day.
    shifted = F.col("modified_at") - run_offset
    first_day = F.when(F.date_trunc("day", shifted) == shifted, T.utc_date(shifted)) \
        .otherwise(F.date_add(T.utc_date(shifted), 1))
    span = cand.agg(T.utc_date(F.min("modified_at")).alias("d0"),
                    T.utc_date(F.max("modified_at")).alias("d1")).first()
    if span["d0"] is None:
        return files.sparkSession.createDataFrame([], _REPLAY_SCHEMA)
    visible = cand.withColumn("run_day", F.greatest(first_day, F.lit(span["d0"]))) \
        .where(F.col("run_day") <= F.lit(span["d1"]))
    # Best new file per day: the greatest key, then the smallest path.
    day_key = visible.groupBy("run_day").agg(F.max("snapshot_key").alias("snapshot_key"))
    top = (visible.join(day_key, ["run_day", "snapshot_key"], "left_semi")
           .groupBy("run_day", "snapshot_key").agg(F.min("path").alias("path")))
    # The table has one row per day with a new file, so ordering it whole is
    # cheap. A file leads when it beats every earlier day's best: a greater
    # key, or the same key and a smaller path (a higher rank in descending
    # path order).
    top = top.withColumn("_path_rank", F.dense_rank().over(Window.orderBy(F.col("path").desc())))
    order = F.struct(F.col("snapshot_key"), F.col("_path_rank"))
    before = F.max(order).over(Window.orderBy("run_day")
                               .rowsBetween(Window.unboundedPreceding, -1))
    leaders = top.withColumn("_before", before).where(
        F.col("_before").isNull() | (order > F.col("_before")))
    chosen = files.join(leaders.select("path", "run_day"), "path")
    return (S.flattened_counts(chosen, categories, ["run_day"])
            .where(F.col("count").isNotNull())
            .select("run_day", F.col("path").alias("source_path"),
                    T.date_to_ns(F.col("run_day"), RUN_HOUR).alias("ingestion_timestamp"),
                    "city", "place_type", "rating_filter", "count"))


_REPLAY_SCHEMA = "run_day date, source_path string, ingestion_timestamp bigint, city string, " \
                 "place_type string, rating_filter double, count bigint"
