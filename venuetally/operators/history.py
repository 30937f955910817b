"""Checks and per-batch views of the count history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.functions import paths as P
from venuetally.functions import text as X
from venuetally.functions import time as T
from venuetally.operators.metrics import TS, batch_totals, usable_history, with_percentage
from venuetally.operators.ranking import previous_points
from venuetally.operators.venues import venue_counts
from venuetally.session import materialize


def union_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union matched by column name; a column missing in the batch is NULL."""
    cols = schemas.HISTORY_COLUMNS
    missing = [c for c in cols if c not in batch.columns]
    filled = batch.select(*[c for c in cols if c in batch.columns],
                          *[F.lit(None).cast(schemas.HISTORY[c].dataType).alias(c) for c in missing])
    return history.select(*cols).unionByName(filled.select(
        *[F.col(c).cast(schemas.HISTORY[c].dataType) for c in cols]))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Full rows that occur more than once, with their number of copies.

    Grouping compares NULLs as equal, as required for whole-row identity.
    """
    cols = schemas.HISTORY_COLUMNS
    return (history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def history_validation(history: DataFrame) -> DataFrame:
    """One row per (row occurrence, broken rule), with the rule as reason."""
    cols = schemas.HISTORY_COLUMNS
    rf, cnt = F.col("rating_filter"), F.col("count")
    top = F.lit(schemas.TOP_RATED_FILTER)
    # Sum of unfiltered counts per (time, city, type), for the top-rated check.
    totals = (history.where(rf.isNull())
              .groupBy(TS, "city", "place_type")
              .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_total")))
    # Copies beyond the first of identical rows: counted per distinct row.
    copies = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    checked = history.join(totals, [TS, "city", "place_type"], "left")
    checked = checked.withColumn("_total", F.coalesce(F.col("_total"), F.lit(0)))
    rules = [
        ("null_city", F.col("city").isNull()),
        ("null_time", F.col(TS).isNull()),
        ("null_count", cnt.isNull()),
        ("negative_count", cnt < 0),
        ("unknown_filter", rf.isNotNull() & (rf != top)),
        ("excellent_above_total", (rf == top) & (cnt > F.col("_total"))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    broken = (checked.select(*cols, F.explode(reasons).alias("reason")))
    repeated = (copies.select(*cols, F.explode(F.array_repeat(F.lit("repeated_row"),
                                                              (F.col("_copies") - 1).cast("int")))
                              .alias("reason")))
    return broken.unionByName(repeated)


def stale_cities(history: DataFrame) -> DataFrame:
    """Cities whose newest batch is older than the newest batch overall."""
    per_city = usable_history(history).groupBy("city").agg(F.max(TS).alias("last_ns"))
    newest = usable_history(history).agg(F.max(TS)).first()[0]
    if newest is None:
        return per_city.select("city", "last_ns", F.lit(None).cast("long").alias("lag_days")).limit(0)
    g = F.lit(newest).cast("long")
    return (per_city.where(F.col("last_ns") < g)
            .select("city", "last_ns", T.floor_div(g - F.col("last_ns"), T.NS_PER_DAY).alias("lag_days")))


def readable_timestamps(history: DataFrame) -> DataFrame:
    return (history.where(F.col(TS).isNotNull()).select(TS).distinct()
            .select(TS, T.readable_timestamp(F.col(TS)).alias("readable_timestamp")))


def snapshot_paths(history: DataFrame) -> DataFrame:
    """Legacy and dated landing paths of each batch time."""
    ts = T.ns_to_timestamp(F.col(TS))
    return (history.where(F.col(TS).isNotNull()).select(TS).distinct()
            .select(TS, P.legacy_path(ts).alias("legacy_path"),
                    P.dated_path(T.ns_to_date(F.col(TS))).alias("dated_path")))


def place_type_displays(history: DataFrame) -> DataFrame:
    return (history.where(F.col("place_type").isNotNull()).select("place_type").distinct()
            .select("place_type", X.place_type_display(F.col("place_type")).alias("place_type_display")))


def batch_series(history: DataFrame) -> DataFrame:
    """Per (city, type, batch) with a positive total: totals and percentage."""
    sums = batch_totals(history).where(F.col("total_count") > 0)
    return with_percentage(sums)


def city_excellence_trend(history: DataFrame) -> DataFrame:
    """Every batch's share per city and type, with the change from the
    previous batch of the same series."""
    series = batch_series(history)
    prev = previous_points(series, ["city", "place_type"], TS,
                           ["excellence_percentage"], 1)
    prev_pct = F.element_at(F.col("_prev"), -1).getField("excellence_percentage")
    return (prev.withColumn("prev_percentage", F.when(F.size("_prev") > 0, prev_pct))
            .select("city", "place_type", TS, "total_count", "excellent_count",
                    "excellence_percentage", "prev_percentage",
                    (F.col("excellence_percentage") - F.col("prev_percentage")).alias("change")))


def catalog_coverage(places: DataFrame, additions: DataFrame, history: DataFrame, days: int = 7) -> DataFrame:
    """Catalog entries without any history batch, or with none in the last ``days``.

    The catalog is ``places`` and ``additions`` together; an entry in both has
    the city of the additions. A city's newest batch may be of any type; it is
    "stale" if more than ``days`` before the newest batch of all, and "never"
    if there is none. Both sides of the join hold one row for each city or
    entry, however long a city's history is.
    """
    entries = places.select("place_id", F.struct(F.lit(0).alias("order"), "city").alias("entry")).unionByName(
        additions.select("place_id", F.struct(F.lit(1).alias("order"), "city").alias("entry")))
    catalog = entries.groupBy("place_id").agg(F.max("entry")["city"].alias("city"))
    last = history.groupBy("city").agg(F.max("ingestion_timestamp").alias("last_ns"))
    newest = history.agg(F.max("ingestion_timestamp").alias("newest_ns"))
    lag = F.col("newest_ns") - F.col("last_ns")
    return (catalog.join(last, "city", "left").crossJoin(newest)
            .where(F.col("last_ns").isNull() | (lag > days * T.NS_PER_DAY))
            .select("place_id", "city", F.when(F.col("last_ns").isNull(), "never").otherwise("stale").alias("status"),
                    "last_ns", T.floor_div(lag, T.NS_PER_DAY).alias("lag_days")))


def audit_ingested_counts(history: DataFrame, venues: DataFrame, places: DataFrame, categories: DataFrame) -> DataFrame:
    """Compare every batch's counts with the venue listings of its time, per city, type and filter.

    A batch is compared with the city's newest listing date that began before it. Batch counts
    without such a date, or of a type and filter that aren't counted, are left out. Each city
    has a short list of its listing dates, in which a batch finds its own.
    """
    kinds = categories.groupBy("place_type", "rating_filter").agg(F.min("category").alias("category"), F.min("position").alias("position"))
    listed = (venue_counts(venues, places, kinds).groupBy("city", "snapshot_date", "category").agg(F.sum("count").alias("listed")))
    listed = materialize(listed, "listed-counts")
    dates = listed.groupBy("city").agg(F.collect_set("snapshot_date").alias("dates"))
    counted = (usable_history(history).where(F.col("count").isNotNull()).groupBy(TS, "city", "place_type", "rating_filter")
               .agg(F.sum("count").alias("ingested")))
    kind = kinds.select(F.col("place_type").alias("_type"), F.col("rating_filter").alias("_filter"), "category")
    batches = (counted.join(kind, (F.col("place_type") == F.col("_type")) & F.col("rating_filter").eqNullSafe(F.col("_filter")))
               .join(dates, "city")
               .withColumn("snapshot_date", F.array_max(F.filter("dates", lambda d: T.date_to_ns(d) <= F.col(TS)))).drop("dates"))
    gap = F.col("ingested") - F.col("listed")
    return (batches.join(listed, ["city", "snapshot_date", "category"]).withColumn("gap", gap)
            .groupBy("city", "place_type", "rating_filter")
            .agg(F.count("*").alias("batches"), F.count_if(F.col("gap") == 0).alias("matching"), F.avg("gap").alias("mean_gap"),
                 F.max(F.abs("gap")).alias("largest_gap"), F.max_by("gap", TS).alias("last_gap")))


def leader_spells(series: DataFrame) -> DataFrame:
    """How long each city led its place type, from ``metrics.daily_metrics_series``.

    Only leaders are kept, so a window holds at most one row for each day of a city or one for
    each city tied on a day. Days that follow each other have the same distance to their number.
    """
    leaders = series.where(F.col("excellence_rank") == 1).select("place_type", "city", "day", "excellence_percentage")
    tied = F.count("*").over(Window.partitionBy("place_type", "day")) > 1
    number = F.row_number().over(Window.partitionBy("place_type", "city").orderBy("day"))
    return (leaders.withColumn("tied", tied).withColumn("start", F.date_sub("day", number))
            .groupBy("place_type", "city", "start")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
                 F.max("excellence_percentage").alias("peak_percentage"), F.max("tied").alias("shared"))
            .drop("start"))
