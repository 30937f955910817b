"""Venue periods as a stored table that new, late and corrected listings are merged into.

Periods are kept in one folder for each last date. A merge can only change periods that
end on or after the listing date before its first one, so a day's new listings rewrite
the periods that were still open and leave the closed ones alone. Each merge
writes a new folder and then publishes a version that says where the periods of every last
date are; a merge that stops midway leaves the table as it was.

    store/runs/<id>/ends=<date>    periods whose last date is <date>
    store/versions/<n>.json        the folder of each last date in version n
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.operators.periods import COMPARED, delivered_rows, listing_periods
from venuetally.sources import files, history_store

ENDS = "ends="


def _stored(spark: SparkSession, store: str, parts: list[dict]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schemas.PERIODS)
    return spark.read.schema(schemas.PERIODS).parquet(*(f"{store}/runs/{p['id']}/{ENDS}{p['ends']}" for p in parts))


def merge(venues: DataFrame, store: str) -> None:
    """Merge delivered listings, in any order and repeated or not, into the stored periods.

    The table is then the same as one built from all listings ever merged. If another
    merge publishes its version first, this one starts again from that version.
    """
    spark = venues.sparkSession
    first = venues.agg(F.min("snapshot_date").cast("string")).first()[0]
    if first is None:
        return
    while True:
        before = history_store.current(spark, store)
        # The last date before the new listings on which any period ends. Dates in this form sort as text.
        since = max((p["ends"] for p in before.runs if p["ends"] < first), default=first)
        touched = [p for p in before.runs if p["ends"] >= since]
        rows = venues.select(*schemas.VENUES.fieldNames())
        if touched:
            rows = rows.unionByName(delivered_rows(_stored(spark, store, touched)))
        run = uuid.uuid4().hex[:12]
        (listing_periods(rows).select(*schemas.PERIODS.fieldNames(), F.col("valid_to").alias(ENDS[:-1]))
         .hint("rebalance", ENDS[:-1]).write.partitionBy(ENDS[:-1]).parquet(f"{store}/runs/{run}"))
        written = [{"id": run, "ends": name.removeprefix(ENDS)}
                   for name in files.list_dirs(spark, f"{store}/runs/{run}") if name.startswith(ENDS)]
        parts = sorted([p for p in before.runs if p["ends"] < since] + written, key=lambda p: p["ends"])
        if files.write_new(spark, f"{store}/versions/{before.number + 1}.json", json.dumps(parts)):
            return


def read(spark: SparkSession, store: str) -> DataFrame:
    """One row for each venue and period; ``is_current`` marks those that last to the newest listing date."""
    parts = history_store.current(spark, store).runs
    newest = max((p["ends"] for p in parts), default=None)
    return _stored(spark, store, parts).select(
        "venue_id", "valid_from", "valid_to", F.size("deliveries").cast("long").alias("listings"), *COMPARED,
        (F.col("valid_to") == F.lit(newest).cast("date")).alias("is_current"))
