"""The whole daily job in one Spark session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.operators import metrics as M
from venuetally.plans import fetch, ingest, newest_sums, serve
from venuetally.sources import history_store as history_rows
from venuetally.sources import landing


def refresh(spark: SparkSession, places: DataFrame, categories: DataFrame, venues: DataFrame,
            files: DataFrame, ledger: DataFrame, history: DataFrame, day: dt.date,
            run_time: dt.datetime, work: str, names: list[str] | None = None) -> DataFrame:
    """Fetch counts for ``day``, land the document, ingest the newest file,
    update the metrics table and replace the serving copy.

    ``files``, ``ledger`` and ``history`` are what already exists; new
    files, ledger rows and batches go to stores under ``work``. If the
    ingest finds nothing new, the metrics come from the existing history. A later
    run with the same ``work`` folder reads only what it has added itself.
    Returns the exported rows; run summaries are written beside them.
    """
    landing_root = f"{work}/landing"
    history_store, ledger_store = f"{work}/history", f"{work}/ledger"
    run_ns = int(run_time.timestamp()) * 1_000_000_000 + run_time.microsecond * 1000
    fetch.fetch_snapshot(places, categories, venues, day, run_time, names, landing_root)
    all_files = files.select("path", "modified_at", "value").unionByName(
        landing.read_landing(spark, landing_root))
    ingested = ingest.ingest_latest(spark, all_files, categories, ledger, history_store,
                                    ledger_store, f"{work}/rejects", run_ns)
    (ingested.agg(F.count(F.lit(1)).alias("rows"), F.lit(run_ns).alias("run_ns"))
     .write.mode("overwrite").parquet(f"{work}/ingest_summary"))
    stored = history_rows.read(spark, history_store)
    base = history.withColumn("source_path", F.lit(None).cast("string"))
    everything = base.select(*schemas.HISTORY_COLUMNS, "source_path").unionByName(stored.drop("run"))
    sums = newest_sums.update(spark, f"{work}/newest_sums", stored.where(F.col(M.TS) == run_ns), everything)
    table = serve.write_metrics(newest_sums.dashboard_metrics(sums), f"{work}/dashboard_metrics")
    return serve.export_metrics(table, f"{work}/serving", f"{work}/export_summary")
