"""Trend, anomaly and forecast views of each city's batch totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetally.functions import time as T
from venuetally.operators.history import batch_series
from venuetally.operators.metrics import TS
from venuetally.operators.ranking import previous_points

# Time origin of the trend lines: 2025-01-01 00:00 UTC, in epoch ns.
TREND_ORIGIN_NS = 1_735_689_600_000_000_000
NS_PER_DAY_F = 86_400_000_000_000.0

# Anomaly rule: compare with up to this many previous batches, require at
# least this many, and flag scores above the threshold.
ANOMALY_WINDOW = 7
ANOMALY_MIN_HISTORY = 5
ANOMALY_THRESHOLD = 5.0


def _days(ns: Column) -> Column:
    return (ns - F.lit(TREND_ORIGIN_NS)).cast("double") / F.lit(NS_PER_DAY_F)


def count_trend_fit(history: DataFrame) -> DataFrame:
    """Least-squares line of total count over days, per city and type.

    The regression aggregates merge partial sums, so a long series is
    reduced on every task before the shuffle.
    """
    pts = batch_series(history).select("city", "place_type", _days(F.col(TS)).alias("x"),
                                       F.col("total_count").cast("double").alias("y"))
    fit = pts.groupBy("city", "place_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    return (fit.where((F.col("n") >= 3) & (F.col("_x0") < F.col("_x1")))
            .select("city", "place_type", F.col("n").cast("long").alias("n"), "slope_per_day",
                    "intercept",
                    F.when(F.col("_y0") == F.col("_y1"), F.lit(1.0)).otherwise(F.col("r2")).alias("r2")))


def _median(values: Column) -> Column:
    def middle(s: Column) -> Column:
        mid = (F.size(s) / 2).cast("int")
        return F.when(F.size(s) % 2 == 1, F.element_at(s, mid + 1)).otherwise(
            (F.element_at(s, F.greatest(mid, F.lit(1))) + F.element_at(s, mid + 1)) / F.lit(2.0))

    # As an element of an array, the sorted values are computed once.
    return F.transform(F.array(F.array_sort(values)), middle)[0]


def count_anomalies(history: DataFrame) -> DataFrame:
    """Batches whose total jumps far from the series' recent level.

    Baseline: median of the up to 7 previous totals; spread: median absolute
    deviation from it (at least 1). A point needs 5 earlier points.
    """
    series = batch_series(history).withColumn("_y", F.col("total_count").cast("double"))
    prev = previous_points(series, ["city", "place_type"], TS, ["_y"], ANOMALY_WINDOW)
    vals = F.transform(F.col("_prev"), lambda p: p.getField("_y"))
    scored = (prev.where(F.col("_n_before") >= ANOMALY_MIN_HISTORY)
              .withColumn("baseline", _median(vals))
              .withColumn("_mad", _median(F.transform(vals, lambda v: F.abs(v - F.col("baseline")))))
              .withColumn("score", F.abs(F.col("_y") - F.col("baseline"))
                          / F.greatest(F.col("_mad"), F.lit(1.0))))
    return (scored.where(F.col("score") > ANOMALY_THRESHOLD)
            .select("city", "place_type", TS, "total_count", "baseline", "score"))


def forecast_totals(history: DataFrame, horizon_days: float = 1.0) -> DataFrame:
    """Next total per city and type from its straight-line trend.

    The forecast time is the series' last batch plus ``horizon_days``; series
    too short for a line repeat their last total. Forecasts are not negative.
    """
    pts = batch_series(history).select("city", "place_type", TS, "total_count")
    last = (pts.groupBy("city", "place_type")
            .agg(F.max_by("total_count", TS).alias("last_total"), F.max(TS).alias("last_ns"),
                 F.count(F.lit(1)).alias("points")))
    fit = count_trend_fit(history).select("city", "place_type", "slope_per_day", "intercept", "r2")
    step = int(horizon_days * NS_PER_DAY_F)
    out = last.join(fit, ["city", "place_type"], "left").withColumn(
        "forecast_ns", F.col("last_ns") + F.lit(step))
    line = F.col("intercept") + F.col("slope_per_day") * _days(F.col("forecast_ns"))
    return out.select(
        "city", "place_type", F.col("points").cast("long").alias("points"), "last_ns",
        F.col("last_total").cast("long").alias("last_total"), "forecast_ns",
        F.greatest(F.coalesce(line, F.col("last_total").cast("double")), F.lit(0.0))
        .alias("forecast_total"),
        F.when(F.col("slope_per_day").isNotNull(), "linear_trend").otherwise("last_value")
        .alias("method"))
