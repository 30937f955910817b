"""Dashboard metrics from the count history.

Every city is judged by its own newest batch: the rows at the greatest
``ingestion_timestamp`` of that city (all of them, repeats included). Per
city and place type the rows with no rating filter sum to the total and the
rows with the top-rated filter sum to the top-rated count. Groups with a
positive total get a 2-decimal percentage and a rank within their type.

The newest time of each city is found first, by a partial aggregation, so that
a city with many rows never sits in one task; only rows at these times are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.functions import numeric as N
from venuetally.functions import text as X
from venuetally.functions import time as T
from venuetally.operators.ranking import rank_desc

TS = "ingestion_timestamp"


def usable_history(history: DataFrame) -> DataFrame:
    """History rows with a city and a batch time."""
    return history.where(F.col("city").isNotNull() & F.col(TS).isNotNull())


def batch_totals(history: DataFrame, *more_keys: str) -> DataFrame:
    """Per (city, place_type, batch) and any further key: total and top-rated count.

    NULL counts and other rating filters add 0; duplicates add up.
    """
    rf, cnt = F.col("rating_filter"), F.col("count")
    zero = F.lit(0).cast("long")
    return (usable_history(history)
            .groupBy("city", "place_type", TS, *more_keys)
            .agg(F.coalesce(F.sum(F.when(rf.isNull(), cnt).otherwise(zero)), zero).alias("total_count"),
                 F.coalesce(F.sum(F.when(rf == F.lit(schemas.TOP_RATED_FILTER), cnt)
                                  .otherwise(zero)), zero).alias("excellent_count")))


def city_latest(history: DataFrame) -> DataFrame:
    """Newest batch time of each city (exact city text)."""
    return usable_history(history).groupBy("city").agg(F.max(TS).alias(TS))


def latest_per_city(history: DataFrame) -> DataFrame:
    """All history rows at their city's newest batch time, unchanged.

    A semi join on (city, time): the per-city maxima are one row per city,
    and keying on both columns spreads a busy city's older rows.
    """
    h = usable_history(history)
    return h.join(city_latest(h), ["city", TS], "left_semi").select(*schemas.HISTORY_COLUMNS)


def pivot_counts(history: DataFrame) -> DataFrame:
    """Per (city, place_type) of each city's newest batch: total and top-rated.

    Only the rows of the newest batches are summed.
    """
    return batch_totals(latest_per_city(history)).select("city", "place_type", TS, "total_count", "excellent_count")


def positive_totals(pivot: DataFrame) -> DataFrame:
    return pivot.where(F.col("total_count") > 0)


def with_percentage(df: DataFrame) -> DataFrame:
    """Top-rated share in percent, 2 decimals, halves away from zero."""
    ratio = N.safe_ratio(F.col("excellent_count"), F.col("total_count"))
    return df.withColumn(
        "excellence_percentage",
        F.when(F.col("total_count") > 0, N.round_half_away(ratio * F.lit(100.0), 2))
        .otherwise(F.lit(0.0)))


def with_rank(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Rank within place type by the unrounded ratio, descending; ties share a rank
    and leave a gap.

    Other ``group_cols``, such as day and place type, must make groups that fit a task.
    """
    scored = df.withColumn("_ratio", N.safe_ratio(F.col("excellent_count"), F.col("total_count")))
    if group_cols:
        within = Window.partitionBy(*group_cols).orderBy(F.desc("_ratio"))
        return scored.withColumn("excellence_rank", F.rank().over(within).cast("long")).drop("_ratio")
    return rank_desc(scored, ["place_type"], "_ratio", "excellence_rank").drop("_ratio")


def excellence_percentage(history: DataFrame) -> DataFrame:
    return (with_percentage(positive_totals(pivot_counts(history)))
            .select("city", "place_type", "total_count", "excellent_count", "excellence_percentage"))


def excellence_rank(history: DataFrame) -> DataFrame:
    return with_rank(positive_totals(pivot_counts(history))).select("city", "place_type", "excellence_rank")


def finish_metrics(positive: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Percentage, readable time, display label and rank of positive groups."""
    out = (with_percentage(positive)
           .withColumn("readable_timestamp", T.readable_timestamp(F.col(TS)))
           .withColumn("place_type_display", X.place_type_display(F.col("place_type"))))
    return with_rank(out, group_cols)


def dashboard_metrics(history: DataFrame) -> DataFrame:
    """Each city's newest totals, top-rated share and rank per place type."""
    return finish_metrics(positive_totals(pivot_counts(history))).select(*schemas.METRICS_COLUMNS)


def ordered_metrics(metrics: DataFrame) -> DataFrame:
    """Dashboard order: type, then percentage descending, then city."""
    return metrics.orderBy(F.col("place_type").asc(), F.col("excellence_percentage").desc(),
                           F.col("city").asc())


def metrics_as_of(history: DataFrame, as_of_ns: int) -> DataFrame:
    """Metrics as they stood at ``as_of_ns``: only batches up to then count.

    The time bound is a plain filter, so Parquet statistics skip newer row
    groups at the scan.
    """
    return dashboard_metrics(history.where(F.col(TS) <= F.lit(as_of_ns)))


def _best_of_day(rows: DataFrame) -> DataFrame:
    """The rows with the highest top-rated share of their day and place type, ties included."""
    share = N.safe_ratio(F.col("excellent_count"), F.col("total_count"))
    # One row for each day and type.
    best = (rows.groupBy(F.col("day").alias("_day"), F.col("place_type").alias("_type"))
            .agg(F.max(share).alias("_share")))
    is_best = ((F.col("day") == F.col("_day")) & F.col("place_type").eqNullSafe(F.col("_type"))
               & (share == F.col("_share")))
    return rows.join(F.broadcast(best), is_best, "left_semi")


def daily_metrics_series(history: DataFrame, leaders_only: bool = False) -> DataFrame:
    """Metrics at the end of every UTC day from the first to the last batch.

    A batch counts for every day from its own day until the city's next
    batch day, so each city carries its numbers forward. Per city and day
    only the last batch of that day matters; its span of days is found with
    a lead over the city's batch days (one row per city and day), and the
    days are generated from that span.

    ``leaders_only`` gives just the rows of rank 1. The others are dropped before the
    ranking, so that they are neither sorted nor moved.
    """
    sums = batch_totals(history).withColumn("day", T.ns_to_date(F.col(TS)))
    last_of_day = sums.groupBy("city", "day").agg(F.max(TS).alias(TS))
    # The last day of the whole history: one scalar, read once.
    max_ts = history.agg(F.max(TS)).first()[0]
    if max_ts is None:
        last_day = F.lit(None).cast("date")
    else:
        last_day = T.ns_to_date(F.lit(max_ts).cast("long"))
    nxt = Window.partitionBy("city").orderBy("day")
    spans = (last_of_day
             .withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(nxt), 1), last_day))
             .select("city", TS, F.sequence("day", "_until").alias("_days")))
    # Days are generated after the join, which moves one row for each batch and type.
    positive = (sums.drop("day").where(F.col("total_count") > 0).join(spans, ["city", TS])
                .withColumn("day", F.explode("_days")).drop("_days"))
    if leaders_only:
        positive = _best_of_day(positive)
    out = finish_metrics(positive, ["day", "place_type"])
    return out.select("day", "city", "place_type", TS, "total_count", "excellent_count",
                      "excellence_percentage", "excellence_rank")
