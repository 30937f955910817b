"""The place catalog and the count requests made for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place_catalog(places: DataFrame) -> DataFrame:
    """Cities and region ids as given; rows missing either are left out."""
    return places.where(F.col("city").isNotNull() & F.col("place_id").isNotNull()) \
        .select("city", "place_id")


class UnknownCities(ValueError):
    """Raised when a requested city name is not in the catalog."""

    def __init__(self, names: list[str]):
        super().__init__(f"unknown cities: {', '.join(names)}")
        self.names = names


def select_cities(places: DataFrame, names: list[str] | None = None) -> DataFrame:
    """All catalog rows, or those whose city equals one of ``names`` exactly.

    Unknown names are found with an anti join of the (short) name list
    against the catalog, and fail the job with the list of them.
    """
    catalog = place_catalog(places)
    if names is None:
        return catalog
    spark = places.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "city string")
    unknown = [r.city for r in wanted.join(catalog.select("city"), "city", "left_anti").collect()]
    if unknown:
        raise UnknownCities(sorted(unknown))
    return catalog.join(F.broadcast(wanted), "city", "left_semi")


def request_plan(places: DataFrame, categories: DataFrame) -> DataFrame:
    """Every catalog row paired with every category, in call order.

    The result is the product by definition. Spark broadcasts the category
    list when it is small, as it usually is.
    """
    cats = categories.select("position", "category", "place_type", "rating_filter")
    return (places.select("place_id", "city").crossJoin(cats)
            .select("place_id", "city", "position", "category", "place_type", "rating_filter"))


def request_spec(place_id, place_type, rating_filter):
    """The nested filter document of one count request, as JSON text.

    The rating part is left out when the minimum is NULL or 0.
    """
    rating = F.when(rating_filter.isNotNull() & (rating_filter != 0),
                    F.struct(rating_filter.alias("minRating")))
    doc = F.struct(
        F.array(F.lit("INSIGHT_COUNT")).alias("insights"),
        F.struct(
            F.struct(F.struct(F.concat(F.lit("places/"), place_id).alias("place")).alias("region"))
            .alias("locationFilter"),
            F.struct(F.array(place_type).alias("includedTypes")).alias("typeFilter"),
            rating.alias("ratingFilter"),
        ).alias("filter"),
    )
    return F.to_json(doc)


def request_specs(places: DataFrame, categories: DataFrame) -> DataFrame:
    plan = request_plan(places, categories)
    return plan.select("place_id", "category",
                       request_spec(F.col("place_id"), F.col("place_type"), F.col("rating_filter"))
                       .alias("request"))
