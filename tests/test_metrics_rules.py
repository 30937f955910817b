"""History edge rows, the distributed rank and lookback helpers, and the
per-batch and per-day views checked against direct computations."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.functions import time as T
from venuetally.operators import history as H
from venuetally.operators import metrics as M
from venuetally.operators import ranking
from venuetally.operators import trends as TR
from venuetally.operators.ranking import previous_points, rank_desc
from venuetally.plans import serve

DAY = 86_400_000_000_000


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_percentage_not_capped_and_rounding(spark):
    rows = [(1, "A", "cafe", None, 10), (1, "A", "cafe", 4.5, 15),
            (1, "B", "cafe", None, 160), (1, "B", "cafe", 4.5, 23),
            (1, "C", "cafe", None, 4000), (1, "C", "cafe", 4.5, 23)]
    got = {r.city: r.excellence_percentage
           for r in M.excellence_percentage(_history(spark, rows)).collect()}
    assert got == {"A": 150.0, "B": 14.37, "C": 0.57}


def test_readable_timestamp_rounds_half_up(spark):
    h = _history(spark, [(1754179199999600000, "A", "cafe", None, 1), (1754179199999400000, "B", "cafe", None, 1)])
    got = {r.ingestion_timestamp: r.readable_timestamp for r in H.readable_timestamps(h).collect()}
    assert got[1754179199999600000] == dt.datetime(2025, 8, 3, 0, 0)
    assert got[1754179199999400000] == dt.datetime(2025, 8, 2, 23, 59, 59, 999000)


def test_place_type_display(spark):
    types = ["cafe", "restaurant", "bar", "ice_cream_shop", "Cafe", "meal-takeaway", "3d_cafe", "élan vital"]
    h = _history(spark, [(1, "A", t, None, 1) for t in types])
    got = {r.place_type: r.place_type_display for r in H.place_type_displays(h).collect()}
    assert got == {"cafe": "Cafes", "restaurant": "Restaurants", "bar": "Bar",
                   "ice_cream_shop": "Ice_Cream_Shop", "Cafe": "Cafe", "meal-takeaway": "Meal-Takeaway",
                   "3d_cafe": "3d_Cafe", "élan vital": "Élan Vital"}


def test_rank_matches_window_rank(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randrange(3)}", i, float(rng.randrange(12))) for i in range(3000)]
    rows += [("hot", i, float(rng.randrange(400))) for i in range(3000, 9000)]
    df = spark.createDataFrame(rows, "g string, id int, score double")
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "score", "rk").collect()}
    want = {r.id: r.rk for r in df.withColumn(
        "rk", F.rank().over(Window.partitionBy("g").orderBy(F.col("score").desc()))).collect()}
    assert got == want


@pytest.mark.parametrize("piece", [2, 50, ranking.PIECE])
def test_previous_points_match_lag(spark, monkeypatch, piece):
    monkeypatch.setattr(ranking, "PIECE", piece)
    rng = random.Random(3)
    rows = [(f"s{rng.randrange(4)}", rng.randrange(10 ** 6) * 1_000_000_000_000, float(rng.randrange(100)))
            for _ in range(800)]
    df = spark.createDataFrame(rows, "s string, t long, v double").dropDuplicates(["s", "t"])
    got = previous_points(df, ["s"], "t", ["v"], 3)
    got = {(r.s, r.t): ([p.v for p in r._prev], r._n_before) for r in got.collect()}
    pdf = df.toPandas().sort_values(["s", "t"])
    for s, grp in pdf.groupby("s"):
        vals = list(grp["v"])
        for i, t in enumerate(grp["t"]):
            assert got[(s, t)] == (vals[max(0, i - 3):i], i)


def _series(spark):
    rng = random.Random(11)
    rows = []
    for city in ["A", "B", "Hot"]:
        n = 60 if city == "Hot" else 12
        for k in range(n):
            ts = 1_736_000_000_000_000_000 + k * DAY // 3 + rng.randrange(1000)
            total = rng.randrange(50, 60) if k % 17 else 5000
            rows += [(ts, city, "cafe", None, total), (ts, city, "cafe", 4.5, rng.randrange(0, 50))]
    return _history(spark, rows)


def test_trend_and_anomalies_match_direct_computation(spark):
    h = _series(spark)
    trend = H.city_excellence_trend(h).toPandas().sort_values(["city", "ingestion_timestamp"])
    for _, grp in trend.groupby("city"):
        pct = list(grp["excellence_percentage"])
        assert list(grp["prev_percentage"])[1:] == pct[:-1]
        assert pd.isna(list(grp["prev_percentage"])[0])
    flagged = {(r.city, r.ingestion_timestamp) for r in TR.count_anomalies(h).collect()}
    expected = set()
    for city, grp in trend.groupby("city"):
        totals, stamps = list(grp["total_count"]), list(grp["ingestion_timestamp"])
        for i in range(5, len(totals)):
            prev = totals[max(0, i - 7):i]
            m = float(pd.Series(prev).median())
            mad = float(pd.Series([abs(v - m) for v in prev]).median())
            if abs(totals[i] - m) / max(mad, 1.0) > 5:
                expected.add((city, stamps[i]))
    assert flagged == expected and expected


def test_daily_series_matches_metrics_as_of(spark):
    h = _series(spark).cache()
    series = M.daily_metrics_series(h).toPandas()
    days = sorted(series["day"].unique())
    for day in days[:: max(1, len(days) // 4)]:
        end = int(pd.Timestamp(day).value) + DAY - 1
        want = M.metrics_as_of(h, end).select(
            "city", "place_type", "ingestion_timestamp", "total_count", "excellence_rank").toPandas()
        got = series[series["day"] == day][["city", "place_type", "ingestion_timestamp", "total_count",
                                           "excellence_rank"]]
        assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, want.values.tolist()))


def test_trend_fit_on_a_line(spark):
    rows = [(1_735_689_600_000_000_000 + d * DAY, "A", "cafe", None, 100 + 2 * d) for d in range(5)]
    rows += [(1_735_689_600_000_000_000 + d * DAY, "B", "cafe", None, 7) for d in range(4)]
    fit = {r.city: r for r in TR.count_trend_fit(_history(spark, rows)).collect()}
    assert abs(fit["A"].slope_per_day - 2.0) < 1e-9 and abs(fit["A"].intercept - 100.0) < 1e-9
    assert abs(fit["A"].r2 - 1.0) < 1e-12 and fit["B"].r2 == 1.0 and fit["B"].n == 4


def test_stale_cities_and_validation(spark):
    rows = [(10 * DAY, "A", "cafe", None, 5), (7 * DAY + 5, "B", "cafe", None, 5),
            (7 * DAY + 5, "B", "cafe", 4.5, 9), (7 * DAY + 5, "B", "cafe", 4.5, 9),
            (1, "C ", "cafe", 4.0, -1), (1, None, "cafe", None, None)]
    stale = {r.city: (r.last_ns, r.lag_days) for r in H.stale_cities(_history(spark, rows)).collect()}
    assert stale == {"B": (7 * DAY + 5, 2), "C ": (1, 9)}
    reasons = sorted((str(r.city), r.reason) for r in H.history_validation(_history(spark, rows)).collect())
    assert reasons == sorted([("B", "excellent_above_total"), ("B", "excellent_above_total"),
                              ("B", "repeated_row"), ("C ", "negative_count"), ("C ", "unknown_filter"),
                              ("None", "null_city"), ("None", "null_count")])


def test_rank_keeps_null_groups_and_scores(spark):
    rows = [(None, 1, 3.0), (None, 2, 1.0), (None, 3, None), ("a", 4, None), ("a", 5, 2.0), ("a", 6, 2.0)]
    df = spark.createDataFrame(rows, "g string, id int, score double")
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "score", "rk").collect()}
    want = {r.id: r.rk for r in df.withColumn(
        "rk", F.rank().over(Window.partitionBy("g").orderBy(F.col("score").desc()))).collect()}
    assert got == want


def test_forecast_follows_the_line(spark):
    start = 1_735_689_600_000_000_000
    rows = [(start + d * DAY, "A", "cafe", None, 100 + 3 * d) for d in range(6)]
    rows += [(start + d * DAY, "B", "cafe", None, 40 + d) for d in range(2)]
    rows += [(start + d * DAY, "C", "cafe", None, 10 - 4 * d) for d in range(3)]
    got = {r.city: r for r in TR.forecast_totals(_history(spark, rows)).collect()}
    assert got["A"].method == "linear_trend" and abs(got["A"].forecast_total - 118.0) < 1e-6
    assert got["A"].forecast_ns == start + 6 * DAY and got["A"].last_total == 115
    assert got["B"].method == "last_value" and got["B"].forecast_total == 41.0
    assert got["C"].forecast_total == 0.0


def test_a_failed_export_keeps_the_copy_before(spark, tmp_dir):
    path = f"{tmp_dir}/serving"
    good = spark.createDataFrame([("A", "cafe", 1, 10, 5, 50.0, None, "Cafe", 1)], schemas.METRICS)
    serve.export_metrics(good, path)
    bad = good.withColumn("city", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        serve.export_metrics(bad, path)
    assert [r.city for r in spark.read.parquet(path).collect()] == ["A"]
    serve.export_metrics(good.withColumn("city", F.lit("B")), path)
    assert [r.city for r in spark.read.parquet(path).collect()] == ["B"]


def test_daily_leaders_are_the_rows_of_rank_one(spark):
    day = 86_400 * 10 ** 9
    rows = [(d * day, city, kind, least, count) for d, city, kind, total, top in [
        (1, "A", "cafe", 10, 5), (1, "B", "cafe", 4, 2), (1, "C", "cafe", 9, 1), (3, "C", "cafe", 9, 8),
        (2, "A", None, 3, 0), (4, "B", None, 3, 1)] for least, count in ((None, total), (4.5, top))]
    h = spark.createDataFrame(rows, schemas.HISTORY)
    every = [tuple(r) for r in M.daily_metrics_series(h).collect() if r.excellence_rank == 1]
    leaders = [tuple(r) for r in M.daily_metrics_series(h, leaders_only=True).collect()]
    assert len(every) > 5 and sorted(leaders, key=repr) == sorted(every, key=repr)
