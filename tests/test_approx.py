"""Approximate venue profiles stay within their stated error of exact answers."""

import math

import duckdb
import pytest

from venuetally.plans import jobs


def _exact(folder, sql):
    con = duckdb.connect()
    for t in ["venues", "places"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_venues_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {(p, t): n for p, t, n in _exact(folder, """
        SELECT place_id, lower(trim(place_type)), count(DISTINCT venue_id) FROM venues GROUP BY ALL""")}
    got = {(r.place_id, r.place_type): r.approx_venues for r in jobs.approx_distinct_venues(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 3), (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rating_quantiles_within_one_percent_of_rank(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = jobs.approx_rating_quantiles(spark, folder).collect()
    listings = jobs.latest_listings(spark, folder).where("rating IS NOT NULL").toPandas()
    groups = {k: sorted(g["rating"]) for k, g in listings.groupby(["place_id", "place_type"])}
    assert {(r.place_id, r.place_type) for r in rows} == set(groups)
    for r in rows:
        vals = groups[(r.place_id, r.place_type)]
        n = len(vals)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= slack, (r, q)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_cities(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = sorted((n for _, n in _exact(folder, "SELECT place_id, count(*) FROM venues GROUP BY ALL")),
                   reverse=True)
    got = jobs.approx_top_cities(spark, folder).collect()
    assert len(got) == min(20, len(exact))
    floor = exact[min(20, len(exact)) - 1]
    assert all(r.approx_rows >= 0.98 * floor for r in got)
