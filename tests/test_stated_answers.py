"""Small tables with answers written out by hand."""

import datetime as dt

from venuetally import schemas
from venuetally.operators import catalog, history, metrics, snapshots
from venuetally.plans import ingest

OLD, NEW = "maps_data/2025-01-01/maps_data.json", "maps_data/2025-01-02/maps_data.json"
LEGACY = "cafe_restaurant_data_20250103_101500.json"
DAY = dt.datetime(2025, 1, 5)


def files(spark, *paths, value="{}"):
    return spark.createDataFrame([(p, DAY, value) for p in paths], schemas.SNAPSHOTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_union_matches_columns_by_name_and_keeps_repeats(spark):
    stored = spark.createDataFrame([(1, "A", "cafe", None, 5)], schemas.HISTORY)
    batch = spark.createDataFrame([(5, "A", 1, "cafe")], "count long, city string, ingestion_timestamp long, place_type string")
    assert rows(history.union_history(stored, batch)) == [(1, "A", "cafe", None, 5)] * 2


def test_duplicates_compare_nulls_as_equal(spark):
    stored = spark.createDataFrame([(1, None, "cafe", None, 5)] * 3 + [(1, "A", "cafe", 4.5, 5), (1, "A", "cafe", None, 5)],
                                   schemas.HISTORY)
    assert rows(history.history_duplicates(stored)) == [(1, None, "cafe", None, 5, 3)]


def test_unprocessed_files_need_the_exact_path(spark):
    ledger = spark.createDataFrame([(OLD, DAY), (OLD, DAY), (NEW + "x", DAY)], schemas.LEDGER)
    found = snapshots.unprocessed_files(files(spark, OLD, NEW, LEGACY, "notes.txt"), ledger)
    assert [r[0] for r in rows(found)] == [LEGACY, NEW]


def test_pending_files_names_each_issue(spark):
    ledger = spark.createDataFrame([(OLD, DAY), (OLD, DAY - dt.timedelta(1)), ("gone.json", DAY)], schemas.LEDGER)
    found = snapshots.pending_files(files(spark, OLD, NEW), ledger).select("path", "issue")
    assert rows(found) == [("gone.json", "orphan_marker"), (OLD, "repeated_marker"), (NEW, "unprocessed")]


def test_request_plan_pairs_places_with_categories(spark):
    places = spark.createDataFrame([("pl_1", "A", None), ("pl_2", "B", None)], schemas.PLACES)
    categories = spark.createDataFrame([(1, "cafes", "cafe", None), (2, "top cafes", "cafe", 4.5)], schemas.CATEGORIES)
    assert catalog.request_plan(places, categories).count() == 4


def test_dashboard_order(spark):
    table = spark.createDataFrame([("B", "cafe", 10.0), ("C", "bar", 5.0), ("A", "cafe", 10.0), ("D", "cafe", 20.0)],
                                  "city string, place_type string, excellence_percentage double")
    assert [r.city for r in metrics.ordered_metrics(table).collect()] == ["C", "D", "A", "B"]


def test_newest_file_of_a_pattern_is_ingested(spark, tmp_dir):
    categories = spark.createDataFrame([(1, "Cafes", "cafe", None)], schemas.CATEGORIES)
    landed = files(spark, OLD, NEW, LEGACY, value='{"A": {"Cafes": {"count": "7"}}}')
    stores = f"{tmp_dir}/history", f"{tmp_dir}/ledger"
    ingest.ingest_latest(spark, landed, categories, spark.createDataFrame([], schemas.LEDGER), *stores, None, 1,
                         pattern="maps_data/*/maps_data.json")
    assert [r.path for r in spark.read.parquet(stores[1]).collect()] == [NEW]
