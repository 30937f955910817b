"""Venue listings: cleaning, counting and approximate profiles.

``venues`` is the largest table. Every step here either aggregates with a
map-side partial aggregation or shuffles on keys that include the venue id,
so a region holding a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetally.functions import time as T
from venuetally.schemas import TOP_RATED_FILTER

# Accuracy settings of the sketches: relative standard deviation of the
# distinct-count estimate, and the quantile sketch size (error ~ 1/accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


# White space that feeds leave around a type.
WHITE_SPACE = " \t\n\x0b\f\r"


def clean_type(c):
    return F.lower(F.trim(c, F.lit(WHITE_SPACE)))


def newest_deliveries(venues: DataFrame) -> DataFrame:
    """The delivered row that counts for each (venue, listing date), as it was delivered.

    The latest delivery wins; among rows delivered at the same time the
    higher rating (NULL lowest), then the smaller name (then more rating
    counts, region, type and types, so the choice is deterministic and a
    chosen row can meet later deliveries again).

    Written as an aggregation (the least ordering key, which holds the whole row) rather than a
    window, so repeated copies of a row collapse map-side before the shuffle
    on (venue_id, snapshot_date) and no group of copies lands in one task.
    """
    # Smallest key = preferred row: newest delivery, best rating (NULL last),
    # smallest name, most rating counts (NULL last), then region, type and types.
    key = F.struct(
        (-F.unix_micros("updated_at")).alias("k1"),
        F.coalesce(-F.col("rating"), F.lit(float("inf"))).alias("k2"),
        F.col("name").alias("k3"),
        F.coalesce(-F.col("rating_count").cast("long"), F.lit(2 ** 62)).alias("k4"),
        F.col("place_id").alias("k5"),
        F.col("place_type").alias("k6"),
        F.col("types").alias("k7"),
        F.col("rating").alias("k8"),
        F.col("rating_count").alias("k9"),
    )
    return venues.groupBy("venue_id", "snapshot_date").agg(F.min(key).alias("r")).select(
        "venue_id", "snapshot_date", F.col("r.k5").alias("place_id"), F.col("r.k3").alias("name"),
        F.col("r.k6").alias("place_type"), F.col("r.k7").alias("types"), F.col("r.k8").alias("rating"),
        F.col("r.k9").alias("rating_count"), F.timestamp_micros(-F.col("r.k1")).alias("updated_at"))


def latest_listings(venues: DataFrame) -> DataFrame:
    """One current row per (venue, listing date), its type trimmed and in lower case."""
    return newest_deliveries(venues).withColumn("place_type", clean_type(F.col("place_type")))


def venue_counts(venues: DataFrame, places: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct venues per (listing date, region, category), zeros kept.

    1. Each listing row is split by its types and reduced to one row per
       (date, region, type, venue) with the venue's best rating that day:
       one shuffle of about one row per listing, with map-side combining of
       repeated and corrected rows. A venue counts for a category if any of
       its rows qualifies, i.e. if its best rating does.
    2. The small category list joins by type; qualifying venues are counted
       per (date, region, category) with a partial aggregation.
    3. Every observed (date, region) pair meets every category so that zero
       counts are kept; the counts join on.
    4. The catalog adds the city. Regions outside it drop before any shuffle.
    """
    cats = categories.select("category", "place_type", "rating_filter")
    catalog = places.where(F.col("place_id").isNotNull()).select("place_id", "city")
    venues = venues.join(catalog, "place_id", "left_semi")
    per_type = (venues.select("venue_id", "snapshot_date", "place_id",
                              F.explode_outer(F.array_distinct("types")).alias("place_type"), "rating")
                .groupBy("snapshot_date", "place_id", "place_type", "venue_id")
                .agg(F.max("rating").alias("rating")))
    rf = F.col("rating_filter")
    hits = (per_type.where(F.col("place_type").isNotNull()).join(cats, "place_type")
            .where(rf.isNull() | (rf == 0) | (F.col("rating") >= rf))
            .groupBy("snapshot_date", "place_id", "category")
            .agg(F.count(F.lit(1)).alias("hits")))
    observed = venues.select("snapshot_date", "place_id").distinct()
    grid = observed.crossJoin(cats)
    return (grid.join(hits, ["snapshot_date", "place_id", "category"], "left")
            .join(catalog, "place_id")
            .select("snapshot_date", "place_id", "city", "category", "place_type", "rating_filter",
                    F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("count")))


def venue_churn(venues: DataFrame, places: DataFrame, categories: DataFrame) -> DataFrame:
    """Venues opened, closed, newly top-rated and no longer so, per listing date, region and type.

    Each listing counts for its own date and, as the state before, for the next one. So a
    venue's two states meet in one aggregation over (date, region, type, venue) instead of a
    join, and copies of a listing collapse before the shuffle. The first date has no rows.
    """
    catalog = places.where(F.col("place_id").isNotNull()).select("place_id", "city")
    types = categories.select("place_type").distinct()
    # One row for each listing date.
    dates = venues.select("snapshot_date").distinct()
    dates = dates.select("snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next"),
                         (F.row_number().over(Window.orderBy("snapshot_date")) == 1).alias("is_first"))
    top = F.coalesce(F.col("rating") >= TOP_RATED_FILTER, F.lit(False))
    states = F.array(F.struct(F.when(~F.col("is_first"), F.col("snapshot_date")).alias("snapshot_date"), F.lit(True).alias("now")),
                     F.struct(F.col("next").alias("snapshot_date"), F.lit(False).alias("now")))
    shifted = (venues.join(catalog, "place_id", "left_semi").join(dates, "snapshot_date")
               .select("venue_id", "place_id", top.alias("top"), "is_first", "snapshot_date", "next",
                       F.explode_outer(F.array_distinct("types")).alias("place_type"))
               .join(types, "place_type", "left_semi")
               .select("venue_id", "place_id", "place_type", "top", F.explode(states).alias("state"))
               .select("venue_id", "place_id", "place_type", "top", "state.*").where(F.col("snapshot_date").isNotNull()))
    now = F.col("now")
    per_venue = (shifted.groupBy("snapshot_date", "place_id", "place_type", "venue_id")
                 .agg(F.max(now).alias("now"), F.max(~now).alias("before"),
                      F.max(now & F.col("top")).alias("top_now"), F.max(~now & F.col("top")).alias("top_before")))
    return (per_venue.groupBy("snapshot_date", "place_id", "place_type")
            .agg(F.count_if("now").alias("total"), F.count_if(F.col("now") & ~F.col("before")).alias("opened"),
                 F.count_if(F.col("before") & ~F.col("now")).alias("closed"),
                 F.count_if(F.col("top_now") & ~F.col("top_before")).alias("gained_top"),
                 F.count_if(F.col("top_before") & ~F.col("top_now")).alias("lost_top"))
            .join(catalog, "place_id")
            .select("snapshot_date", "place_id", "city", "place_type", "total", "opened", "closed", "gained_top", "lost_top"))


def counts_as_history(counts: DataFrame) -> DataFrame:
    """Venue counts as history rows stamped with the listing day's midnight
    UTC; regions that share a city name add up."""
    return (counts.groupBy("snapshot_date", "city", "place_type", "rating_filter")
            .agg(F.sum("count").cast("long").alias("count"))
            .select(T.date_to_ns(F.col("snapshot_date")).alias("ingestion_timestamp"),
                    "city", "place_type", "rating_filter", "count"))


def approx_distinct_venues(venues: DataFrame) -> DataFrame:
    """Estimated distinct venues per region and cleaned primary type."""
    return (venues.groupBy("place_id", clean_type(F.col("place_type")).alias("place_type"))
            .agg(F.approx_count_distinct("venue_id", DISTINCT_RSD).cast("long").alias("approx_venues")))


def approx_rating_quantiles(listings: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of rated current listings."""
    rated = listings.where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rated.groupBy("place_id", "place_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("place_id", "place_type", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_cities(venues: DataFrame, places: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` regions with the most listing rows.

    Rows are counted per region with a partial aggregation (exact, so well
    within any tolerance); the top ``k`` are taken per task and merged, and
    only those ``k`` rows meet the catalog.
    """
    top = (venues.groupBy("place_id").agg(F.count(F.lit(1)).alias("approx_rows"))
           .orderBy(F.col("approx_rows").desc(), F.col("place_id").asc()).limit(k))
    names = places.select("place_id", "city").dropDuplicates(["place_id"])
    return (top.join(names, "place_id", "left")
            .select("place_id", "city", F.col("approx_rows").cast("long").alias("approx_rows")))
