"""The processed-file ledger and other stores that grow by appending.

The ledger is appended after the history write that it records (see
``history_store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.sources import files, history_store


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """A store with its declared schema; empty when it does not exist yet."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, store: str, base: DataFrame | None = None) -> DataFrame:
    """History as the five columns: an optional read-only base table plus
    every batch in the store."""
    stored = history_store.read(spark, store).select(*schemas.HISTORY_COLUMNS)
    return stored if base is None else base.select(*schemas.HISTORY_COLUMNS).unionByName(stored)


def append_ledger(marks: DataFrame, store: str) -> None:
    marks.select("path", F.col("processed_at").cast("timestamp")).write.mode("append").parquet(store)


def read_ledger(spark: SparkSession, store: str, base: DataFrame | None = None) -> DataFrame:
    stored = read_store(spark, store, schemas.LEDGER)
    return stored if base is None else base.select("path", "processed_at").unionByName(stored)


def append_rows(rows: DataFrame, store: str, partition: str) -> None:
    """Append-or-replace rows of one run, keyed by a partition column."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(store))
