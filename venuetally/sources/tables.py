"""Typed reads of the Parquet tables (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetally import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def default_categories(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(schemas.DEFAULT_CATEGORIES, schemas.CATEGORIES)
