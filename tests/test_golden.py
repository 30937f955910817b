"""Two small snapshot files with metrics worked out by hand."""

import datetime as dt
import json

import pytest

from venuetally import schemas
from venuetally.operators import metrics as M
from venuetally.operators import snapshots as S
from venuetally.sources.tables import default_categories

FIRST = {
    "Aston": {"cafes": {"count": "100"}, "excellent_cafes": {"count": "10"},
              "restaurants": {"count": "200"}, "excellent_restaurants": {"count": "20"}},
    "Brill": {"cafes": {"count": "80"}, "excellent_cafes": {"count": "20"},
              "restaurants": {"count": "300"}, "excellent_restaurants": {"count": "100"}},
    "Corby": {"cafes": {"count": "50"}, "excellent_cafes": {"count": "5"},
              "restaurants": {"count": "400"}, "excellent_restaurants": {"count": "100"}},
}
SECOND = {
    "Aston": {"cafes": {"count": "200"}, "excellent_cafes": {"count": 50},
              "restaurants": {"insights": [{"count": "10000"}, {"count": "1"}]},
              "excellent_restaurants": {"count": "3333"}},
    "Brill": {"error": "HTTP 429"},
    "Corby": {"cafes": {"count": "40"}, "excellent_cafes": {},
              "restaurants": {"count": "n/a"}, "excellent_restaurants": {"count": "7"},
              "bars": {"count": "9"}},
    "Derry": {"cafes": {"count": "160"}, "excellent_cafes": {"count": "23"},
              "restaurants": {"count": None, "insights": [{"count": "5"}]},
              "excellent_restaurants": {"insights": []}},
}
T1, T2 = 1754058900000000000, 1754114400000000000


@pytest.fixture(scope="module")
def history(spark):
    files = spark.createDataFrame([
        ("cafe_restaurant_data_20250801_143022.json", dt.datetime(2025, 8, 1), json.dumps(FIRST)),
        ("maps_data/2025-08-02/maps_data.json", dt.datetime(2025, 8, 2), json.dumps(SECOND)),
    ], schemas.SNAPSHOTS)
    cats = default_categories(spark)
    first = S.normalize_snapshots(files.where("path like 'cafe%'"), cats, T1)
    second = S.normalize_snapshots(files.where("path like 'maps%'"), cats, T2)
    return first.unionByName(second).select(*schemas.HISTORY_COLUMNS).cache()


def test_flattened_rows(history):
    assert history.where(f"ingestion_timestamp = {T1}").count() == 12
    assert history.where(f"ingestion_timestamp = {T2}").count() == 8


def test_latest_per_city_keeps_twelve_rows(history):
    assert M.latest_per_city(history).count() == 12


def test_dashboard_metrics(history):
    rows = {(r.city, r.place_type): r for r in M.dashboard_metrics(history).collect()}
    expected = {
        ("Aston", "cafe"): (T2, 200, 50, 25.0, 1),
        ("Brill", "cafe"): (T1, 80, 20, 25.0, 1),
        ("Derry", "cafe"): (T2, 160, 23, 14.37, 3),
        ("Corby", "cafe"): (T2, 40, 0, 0.0, 4),
        ("Aston", "restaurant"): (T2, 10000, 3333, 33.33, 2),
        ("Brill", "restaurant"): (T1, 300, 100, 33.33, 1),
    }
    assert set(rows) == set(expected)
    for key, (ts, total, top, pct, rank) in expected.items():
        r = rows[key]
        assert (r.ingestion_timestamp, r.total_count, r.excellent_count,
                r.excellence_percentage, r.excellence_rank) == (ts, total, top, pct, rank), key
    assert rows[("Aston", "cafe")].place_type_display == "Cafes"
    assert rows[("Aston", "restaurant")].place_type_display == "Restaurants"
    assert rows[("Aston", "cafe")].readable_timestamp == dt.datetime(2025, 8, 2, 6, 0)
