"""Ingesting snapshot files as they land, and per-file ingestion counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from venuetally import schemas
from venuetally.operators import snapshots as S
from venuetally.plans.ingest import append_history, mark_processed
from venuetally.session import intermediate
from venuetally.sources import stores

# Keeps state on disk, so that the number of paths isn't bounded by memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


class FirstArrival(StatefulProcessor):
    """Lets each path through once. The state store keeps one small entry for each."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", "taken boolean")

    def handleInitialState(self, key, marker, timers) -> None:
        self.taken.update((True,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows)
        if not self.taken.exists():
            self.taken.update((True,))
            # A path that comes twice at once counts as it was first uploaded.
            yield arrived.sort_values(["modified_at", "value"]).head(1)


def first_arrivals(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """The stream ``files`` without paths marked in ``ledger`` at its first start, and without
    paths that came before, whatever source they come from. Memory of them is part of the
    stream's checkpoint."""
    files.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    marked = ledger.where(F.col("path").isNotNull()).select("path").distinct()
    return files.groupBy("path").transformWithStateInPandas(
        FirstArrival(), schemas.SNAPSHOTS, "Append", "None", initialState=marked.groupBy("path"))


def start_ingest_stream(files: DataFrame, categories: DataFrame, base_ledger: DataFrame | None,
                        history_store: str, ledger_store: str, rejects_store: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest each new snapshot file once, stamped with its key time.

    ``files`` is a stream of (path, modified_at, value), e.g.
    ``venuetally.sources.landing.stream_landing``. Ledger rows present in
    ``base_ledger`` or the ledger store when the stream first starts mark files
    already done; from then on its own state tells which files are new. Per
    micro-batch: flatten the new files, write their rows to the history, write
    rejects for the epoch, then mark the files.
    """
    spark = files.sparkSession
    # The first micro-batch after a start may be one that stopped after its marks were written.
    may_repeat = True

    def each_batch(batch: DataFrame, epoch: int) -> None:
        nonlocal may_repeat
        with intermediate(spark) as keep:
            parsed = keep(S.response_rows(batch, categories), "responses")
            written = append_history(S.rows_by_key_time(parsed), history_store)
            rejects = S.rejects_of(parsed).withColumn("epoch", F.lit(epoch).cast("long"))
            stores.append_rows(rejects, rejects_store, "epoch")
        earlier = stores.read_ledger(spark, ledger_store) if may_repeat else spark.createDataFrame([], schemas.LEDGER)
        done = written.select(F.col("source_path").alias("path"))
        stores.append_ledger(mark_processed(earlier, done, dt.datetime.now(dt.timezone.utc)), ledger_store)
        may_repeat = False

    fresh = first_arrivals(files, stores.read_ledger(spark, ledger_store, base_ledger))
    return _start(fresh, each_batch, checkpoint, available_now, "ingest_stream")


def start_ingestion_summary_stream(files: DataFrame, categories: DataFrame, summary_store: str,
                                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-file ingestion counts of every file as it lands, kept in a store
    partitioned by micro-batch (a replayed micro-batch replaces its own)."""

    def each_batch(batch: DataFrame, epoch: int) -> None:
        summary = S.ingestion_summary(batch, categories).withColumn("epoch", F.lit(epoch).cast("long"))
        stores.append_rows(summary, summary_store, "epoch")

    return _start(files, each_batch, checkpoint, available_now, "ingestion_summary_stream")
