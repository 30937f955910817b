"""City names that differ from the catalog only in their spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuetally.operators.snapshots import city_entries


def fold(name: str) -> str:
    """The name in lower case, with composed accents and single spaces."""
    return " ".join(unicodedata.normalize("NFC", name.lower()).split())


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(fold, na_action="ignore")


def resolve_city_names(places: DataFrame, files: DataFrame, history: DataFrame) -> DataFrame:
    """Names in landed documents and history that the catalog lacks, with the city they mean.

    ``catalog_city`` is the only catalog city with the same folded name; it is null if there
    is none or more than one. Names are counted before they are folded, so each distinct name
    is folded once.
    """
    landed = city_entries(files).groupBy("city").agg(F.count("*").alias("files"), F.lit(0).cast("long").alias("history_rows"))
    stored = history.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.lit(0).cast("long").alias("files"), F.count("*").alias("history_rows"))
    names = landed.unionByName(stored).groupBy("city").agg(F.sum("files").alias("files"), F.sum("history_rows").alias("history_rows"))
    cities = places.where(F.col("city").isNotNull()).select("city").distinct()
    meant = (cities.withColumn("key", folded("city")).groupBy("key")
             .agg(F.min("city").alias("catalog_city"), F.count("*").alias("cities")).where("cities = 1"))
    return (names.join(cities, "city", "left_anti").withColumn("key", folded("city")).join(meant, "key", "left")
            .select(F.col("city").alias("city_text"), "files", "history_rows", "catalog_city"))
