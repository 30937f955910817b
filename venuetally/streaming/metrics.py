"""Dashboard metrics kept current while history rows stream in.

The state is small: per city only the sums of its newest batch (one row per
city and type). Each micro-batch sums its own rows per (city, type, batch),
adds them to the previous state, keeps each city's newest batch, and writes
the result as a new state version; then the metrics table is rebuilt from
the state. A batch older than a city's newest changes nothing, and a city
that stops reporting keeps its numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuetally import schemas
from venuetally.operators import metrics as M
from venuetally.plans.serve import write_metrics
from venuetally.sources import files

STATE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("ingestion_timestamp", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("excellent_count", T.LongType()),
])


def _state_before(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    versions = [int(n.split("=", 1)[1]) for n in files.list_dirs(spark, root)
                if n.startswith("epoch=")]
    older = [v for v in versions if v < epoch]
    if not older:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).parquet(f"{root}/epoch={max(older)}")


def merge_newest(state: DataFrame, history_rows: DataFrame) -> DataFrame:
    """State plus new rows, reduced to each city's newest batch sums."""
    added = M.batch_totals(history_rows)
    both = (state.unionByName(added)
            .groupBy("city", "place_type", M.TS)
            .agg(F.sum("total_count").alias("total_count"),
                 F.sum("excellent_count").alias("excellent_count")))
    newest = both.groupBy("city").agg(F.max(M.TS).alias(M.TS))
    return both.join(newest, ["city", M.TS], "left_semi").select(*STATE.fieldNames())


def start_latest_metrics_stream(history: DataFrame, state_root: str, metrics_path: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the metrics table at ``metrics_path`` current as ``history`` (a
    stream of history rows) grows."""
    spark = history.sparkSession

    def each_batch(batch: DataFrame, epoch: int) -> None:
        state = merge_newest(_state_before(spark, state_root, epoch), batch)
        state.write.mode("overwrite").parquet(f"{state_root}/epoch={epoch}")
        current = spark.read.schema(STATE).parquet(f"{state_root}/epoch={epoch}")
        write_metrics(M.finish_metrics(M.positive_totals(current)).select(*schemas.METRICS_COLUMNS),
                      metrics_path)

    writer = (history.writeStream.queryName("latest_metrics_stream").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
