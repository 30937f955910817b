"""Venue counts kept current as listing rows stream in, late rows included.

Listing rows are stored by listing date and micro-batch. After each
micro-batch the regions it touched are counted anew, for the touched dates
only, and stored under the micro-batch, one row for each region and date;
readers take the newest row. A retried micro-batch replaces what it stored before. There is
no watermark: a row 90 days late still lands in its date, and a row delivered
twice still counts once, because counting is over distinct venues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuetally.sources import stores

LISTING_COLUMNS = ["venue_id", "snapshot_date", "place_id", "types", "rating"]

# Stored listing rows (partitioned by listing date and micro-batch) and the
# counts (partitioned by micro-batch).
LISTINGS_STORE = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("rating", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("epoch", T.LongType()),
])
COUNTS_STORE = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("counts", T.ArrayType(T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("rating_filter", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]))),
    T.StructField("epoch", T.LongType()),
])


def region_counts(listings: DataFrame, kinds: list[Row], epoch: int) -> DataFrame:
    """Distinct venues of each category, one row per region and date that micro-batch ``epoch`` touched.

    ``kinds`` are the rows of the category list. Listing rows are shuffled once, by date and region,
    and carry only whether they count for each category; everything after that happens in place.
    """
    def counts_for(kind: Row) -> Column:
        listed = F.array_contains("types", F.lit(kind.place_type).cast("string"))
        return F.coalesce(listed & (F.col("rating") >= kind.rating_filter) if kind.rating_filter else listed, F.lit(False))

    flags = [f"kind_{i}" for i in range(len(kinds))]
    rows = (listings.select("snapshot_date", "place_id", "venue_id", (F.col("epoch") == epoch).alias("touched"),
                            *(counts_for(kind).alias(flag) for kind, flag in zip(kinds, flags)))
            .repartition("snapshot_date", "place_id"))
    venues = rows.groupBy("snapshot_date", "place_id", "venue_id").agg(*(F.max(c).alias(c) for c in ["touched", *flags]))
    regions = (venues.groupBy("snapshot_date", "place_id")
               .agg(F.max("touched").alias("touched"), *(F.count_if(flag).alias(flag) for flag in flags)).where("touched"))
    # A category listed with several types counts the venues of each.
    by_category = {kind.category: kind for kind in kinds}
    counts = [F.struct(F.lit(category), F.lit(kind.place_type), F.lit(kind.rating_filter),
                       sum((F.col(flag) for k, flag in zip(kinds, flags) if k.category == category), F.lit(0)))
              for category, kind in by_category.items()]
    return regions.select("snapshot_date", "place_id", F.array(*counts).cast(COUNTS_STORE["counts"].dataType).alias("counts"))


def start_venue_counts_stream(venues: DataFrame, places: DataFrame, categories: DataFrame,
                              listings_store: str, counts_store: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    spark = venues.sparkSession

    def each_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*LISTING_COLUMNS).withColumn("epoch", F.lit(epoch).cast("long"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", "epoch").parquet(listings_store))
        stored = spark.read.schema(LISTINGS_STORE).parquet(listings_store)
        # At most one date for each day, so that only their folders are read.
        dates = [r[0] for r in stored.where(F.col("epoch") == epoch).select("snapshot_date").distinct().collect()
                 if r[0] is not None]
        if not dates:
            return
        kinds = categories.select("category", "place_type", "rating_filter").collect()  # a short list
        counts = (region_counts(stored.where(F.col("snapshot_date").isin(dates)), kinds, epoch)
                  .join(places.select("place_id", "city"), "place_id").withColumn("epoch", F.lit(epoch).cast("long")))
        stores.append_rows(counts, counts_store, "epoch")

    writer = (venues.writeStream.queryName("venue_counts_stream").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_counts(spark, counts_store: str) -> DataFrame:
    newest = F.max_by(F.struct("city", "counts"), "epoch").alias("newest")
    return (spark.read.schema(COUNTS_STORE).parquet(counts_store)
            .groupBy("snapshot_date", "place_id").agg(newest)
            .select("snapshot_date", "place_id", "newest.city", F.inline("newest.counts"))
            .select("snapshot_date", "place_id", "city", "category", "place_type", "rating_filter", "count"))
