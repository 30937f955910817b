"""The log of single calls to the count service.

A call delivered twice repeats its ``call_id`` with identical values, so the
log is first reduced to one row per call (a shuffle on ``call_id``, which
spreads evenly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetally.functions import json as J
from venuetally.functions import text as X
from venuetally.functions import time as T

RUN_HOUR = 6  # the daily job runs at 06:00 UTC


def distinct_calls(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["call_id"])


def with_body(df: DataFrame) -> DataFrame:
    """Add ``body``: the response text parsed once as a VARIANT."""
    return J.with_document(df, "response", "body")


def extract_counts(responses: DataFrame) -> DataFrame:
    """The count of each call from either response shape; NULL when none."""
    calls = with_body(distinct_calls(responses).select("call_id", "city", "category", "response"))
    return J.with_count(calls, "body", "count").select("call_id", "city", "category", "count")


def lenient_count(responses: DataFrame) -> DataFrame:
    """Raw "count" member of each call and its clean 64-bit integer."""
    body = with_body(distinct_calls(responses).select("call_id", "response"))
    member = J.direct_count(F.col("body"))
    return (body.where(member.isNotNull())
            .select("call_id", J.variant_text(member).alias("raw"),
                    J.clean_integer(member).alias("count")))


def _run_day() -> Column:
    return T.utc_date(F.col("called_at"))


def _call_order() -> Column:
    return F.struct(F.col("called_at"), F.col("call_id"))


def city_days(responses: DataFrame) -> DataFrame:
    """Per (run day, city): the first error, if any, and per category the
    latest call's body.

    Two partial aggregations: per (day, city, category), then per (day,
    city). A city's calls in one day are a handful, so no group is large.
    """
    calls = distinct_calls(responses).withColumn("run_day", _run_day())
    failed = F.col("error").isNotNull()
    per_category = (calls.groupBy("run_day", "city", "category")
                    .agg(F.max_by("response", _call_order()).alias("response"),
                         F.min_by(F.when(failed, F.col("error")),
                                  F.when(failed, _call_order())).alias("first_error"),
                         F.min(F.when(failed, _call_order())).alias("error_order")))
    return (with_body(per_category).groupBy("run_day", "city")
            .agg(F.min_by("first_error", "error_order").alias("error"),
                 F.map_from_entries(F.collect_list(F.struct("category", "body"))).alias("bodies")))


def assemble_snapshots(responses: DataFrame) -> DataFrame:
    """One JSON value per (run day, city): the category object, or
    {"error": text} when any call of the city failed that day."""
    days = city_days(responses)
    value = F.when(F.col("error").isNotNull(), F.to_json(F.struct(F.col("error").alias("error")))) \
        .otherwise(F.to_json(F.col("bodies")))
    return days.select("run_day", "city", value.alias("value"))


def responses_to_history(responses: DataFrame, categories: DataFrame) -> DataFrame:
    """History rows per run day straight from the log, stamped 06:00 UTC.

    Cities with a failed call that day give no rows; otherwise each known
    label's latest call gives a row when it carries a count.
    """
    calls = distinct_calls(responses).withColumn("run_day", _run_day())
    failed_days = calls.where(F.col("error").isNotNull()).select("run_day", "city").distinct()
    latest = (calls.groupBy("run_day", "city", "category")
              .agg(F.max_by("response", _call_order()).alias("response")))
    cats = categories.select("category", "place_type", "rating_filter")
    usable = with_body(latest.join(failed_days, ["run_day", "city"], "left_anti")
                       .join(cats, "category"))
    return (J.with_count(usable, "body", "count")
            .select(T.date_to_ns(F.col("run_day"), RUN_HOUR).alias("ingestion_timestamp"), "city",
                    "place_type", "rating_filter", "count")
            .where(F.col("count").isNotNull()))


def error_kind(error: Column) -> Column:
    """Leading 3-digit HTTP status, else "timeout" or "other"."""
    status = F.regexp_extract(error, r"^([0-9]{3})", 1)
    return (F.when(status != "", status)
            .when(F.lower(error).contains("timed out"), "timeout")
            .otherwise("other"))


def failed_calls_by_day(responses: DataFrame) -> DataFrame:
    """Failed calls and distinct failing cities per UTC day and error kind."""
    failed = distinct_calls(responses).where(F.col("error").isNotNull())
    return (failed.groupBy(_run_day().alias("day"), error_kind(F.col("error")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("failed_calls"),
                 F.count_distinct("city").alias("failed_cities")))


def masked_errors(responses: DataFrame) -> DataFrame:
    """Error text of failed calls with service keys masked."""
    return distinct_calls(responses).where(F.col("error").isNotNull()) \
        .select("call_id", "called_at", "city", "category", X.mask_keys(F.col("error")).alias("error"))
