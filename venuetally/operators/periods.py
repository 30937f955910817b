"""Venue listings as periods in which a venue stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetally.operators.venues import clean_type, newest_deliveries

# What must stay the same within a period.
COMPARED = ["place_id", "name", "place_type", "types", "rating"]


def listing_periods(venues: DataFrame) -> DataFrame:
    """The longest runs of neighbouring listing dates on which a venue didn't change.

    Neighbouring dates follow each other among all listing dates of ``venues``, so a
    date without the venue ends its period. ``deliveries`` keeps, for each date, what the
    period leaves out of the delivered row; ``delivered_rows`` restores the rows from it.
    """
    # Dealt out by venue once, the rows stay where they are in all steps below.
    listings = (newest_deliveries(venues.repartition("venue_id"))
                .withColumn("delivery", F.struct("snapshot_date", "updated_at", "rating_count", "place_type"))
                .withColumn("place_type", clean_type(F.col("place_type"))))
    # One row for each listing date.
    dates = venues.select("snapshot_date").distinct()
    dates = dates.select("snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("date_before"))
    # A venue has one row a date here, so no window outgrows the number of dates.
    by_date = Window.partitionBy("venue_id").orderBy("snapshot_date")
    state = F.struct(*COMPARED)
    goes_on = (F.lag("snapshot_date").over(by_date) == F.col("date_before")) & F.lag(state).over(by_date).eqNullSafe(state)
    return (listings.join(F.broadcast(dates), "snapshot_date")
            .withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("period", F.sum("starts").over(by_date))
            .groupBy("venue_id", "period")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
                 F.any_value(state).alias("state"), F.array_sort(F.collect_list("delivery")).alias("deliveries"))
            .select("venue_id", "valid_from", "valid_to", "state.*", "deliveries"))


def delivered_rows(periods: DataFrame) -> DataFrame:
    """The delivered row of each venue and date that the periods were made from."""
    return (periods.drop("place_type").select("*", F.explode("deliveries").alias("d"))
            .select("venue_id", "d.snapshot_date", "place_id", "name", "d.place_type", "types", "rating",
                    "d.rating_count", "d.updated_at"))


def listings_on(periods: DataFrame, date) -> DataFrame:
    """What the venues listed on ``date`` looked like."""
    return periods.where(F.lit(date).between(F.col("valid_from"), F.col("valid_to"))).select("venue_id", *COMPARED)
