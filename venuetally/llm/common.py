"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of one Arrow batch. Texts may be long, so batches are kept short to
# bound the memory of a Python worker.
ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def number_within(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add column ``name``: a gapless number from 0 within each ``keys`` group.

    A group may hold any share of the rows. Each is cut into slices by a hash
    of the ``order`` columns; rows are numbered inside their slice, and the
    slice's start is a running sum over the (few) slice sizes of the group.
    ``keys`` must not be null. ``rows`` is read twice: pass a written table or
    a cheap plan.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    earlier = (Window.partitionBy(*keys).orderBy("__slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (cut.groupBy(*keys, "__slice").count()
              .select(*keys, "__slice",
                      F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start")))
    inside = F.row_number().over(Window.partitionBy(*keys, "__slice").orderBy(*order)) - 1
    return (cut.withColumn("__inside", inside)
            .join(starts, [*keys, "__slice"])
            .withColumn(name, F.col("__start") + F.col("__inside"))
            .drop("__slice", "__start", "__inside"))
