"""File names, response shapes and document edge cases of snapshot files."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.functions import json as J
from venuetally.functions import paths as P
from venuetally.operators import snapshots as S
from venuetally.sources.tables import default_categories

T0 = dt.datetime(2025, 8, 1)

KEYS = [
    ("cafe_restaurant_data_20250802_143022.json", True, "20250802_143022", True),
    ("maps_data/2025-08-02/maps_data.json", True, "20250802_000000", True),
    ("2025-08-02/maps_data.json", True, "00000000_000000", False),
    ("maps_data/latest/maps_data.json", True, "00000000_000000", False),
    ("cafe_restaurant_data_backup.json", True, "data_backup", False),
    ("shard-0000001/maps_data/2025-13-45/maps_data.json", True, "20251345_000000", False),
    ("cafe_restaurant_data_20250230_250000.json", True, "20250230_250000", False),
    ("maps_data/2025-08-02/other.json", False, None, None),
    ("processed_files/maps_data/2025-08-02/maps_data.json.processed", False, None, None),
    ("notes/readme.txt", False, None, None),
    ("maps_data/2025-08-02/maps_data.JSON", False, None, None),
]


def _files(spark, rows):
    return spark.createDataFrame([(p, T0, v) for p, v in rows], schemas.SNAPSHOTS)


def test_candidates_and_keys(spark):
    files = _files(spark, [(p, "{}") for p, *_ in KEYS])
    got = {r.path: (r.snapshot_key, r.valid) for r in S.snapshot_keys(files).collect()}
    expected = {p: (k, v) for p, cand, k, v in KEYS if cand}
    assert got == expected


def test_latest_file_and_prefix(spark):
    files = _files(spark, [(p, "{}") for p, *_ in KEYS])
    assert [tuple(r) for r in S.latest_snapshot_file(files).collect()] == [
        ("cafe_restaurant_data_backup.json", "data_backup")]
    assert [r.path for r in S.latest_snapshot_file(files, "maps_data/").collect()] == [
        "maps_data/2025-08-02/maps_data.json"]
    assert S.latest_snapshot_file(files, "nothing/").count() == 0
    assert P.pattern_prefix("maps_data/*/maps_data.json") == "maps_data/"
    assert P.pattern_prefix("a/b.json") == "a/b"
    assert P.pattern_prefix("") == ""
    pats = spark.createDataFrame([("maps_data/*/maps_data.json",), ("a/b.json",), ("",)], "p string")
    assert [r[0] for r in pats.select(P.pattern_prefix_col(F.col("p"))).collect()] == ["maps_data/", "a/b", ""]


def test_tie_on_key_goes_to_smallest_path(spark):
    files = _files(spark, [("b/maps_data/2025-08-02/maps_data.json", "{}"),
                           ("a/maps_data/2025-08-02/maps_data.json", "{}")])
    assert S.latest_snapshot_file(files).first().path == "a/maps_data/2025-08-02/maps_data.json"


RESPONSES = [
    ({"count": "12"}, 12), ({"count": 12}, 12), ({"count": " 12 "}, 12), ({"count": "0"}, 0),
    ({"count": "-3"}, -3), ({"count": "+4"}, 4),
    ({"insights": [{"count": "3"}, {"count": "9"}]}, 3),
    ({"count": "12.5"}, None), ({"count": ""}, None), ({}, None), ({"insights": []}, None), (7, None),
    ({"count": None, "insights": [{"count": "3"}]}, None),
    ({"count": 12.7}, None), ({"count": True}, None), ({"count": "1_000"}, None),
    ({"insights": [5]}, None), ({"count": "n/a"}, None), ({"count": "99999999999999999999"}, None),
]


def test_response_counts(spark):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(RESPONSES)],
                               "i int, text string")
    parsed = J.with_document(df, "text", "body")
    got = {r.i: r["count"] for r in J.with_count(parsed, "body", "count").collect()}
    assert got == {i: c for i, (_, c) in enumerate(RESPONSES)}


DOCS = [
    ("whole", '{"a": 1}', True),
    ("spaces", '  {"a": 1}\n\n', True),
    ("array", "[1, 2]", True),
    ("trailing text", '{"a": 1} x', False),
    ("second value", '{"a": 1} {"b": 2}', False),
    ("extra bracket", '{"a": 1}]', False),
    ("truncated", '{"a": {"b": 1}', False),
    ("cut string", '{"a": "abc', False),
    ("empty", "", False),
    ("blank", "   ", False),
]


def test_whole_document_parse(spark):
    df = spark.createDataFrame([(n, t) for n, t, _ in DOCS], "name string, text string")
    got = {r.name: r.ok for r in J.with_document(df, "text", "doc")
           .select("name", F.col("doc").isNotNull().alias("ok")).collect()}
    assert got == {n: ok for n, _, ok in DOCS}


def test_repeated_key_keeps_last(spark):
    files = _files(spark, [("maps_data/2025-08-02/maps_data.json", '{"A": {"cafes": {"count": "1"}}, '
                                                                   '"A": {"cafes": {"count": "2"}}}')])
    rows = S.normalize_snapshots(files, default_categories(spark), 1).collect()
    assert [(r.city, r["count"]) for r in rows] == [("A", 2)]


# A made-up snapshot with every city shape the flattening must handle; the
# service key in the error text is invented for the test.
ODD_DOC = {
    "Good": {"cafes": {"count": "5"}, "bars": {"count": "1"}, "Error": {"count": "2"},
             "restaurants": {"count": "x"}, "excellent_cafes": {}},
    "Good ": {"cafes": {"count": "6"}},
    "Failed": {"error": "HTTP 500 https://svc/v1?key=SECRET123&x=1 retry"},
    "NullError": {"error": None, "cafes": {"count": "3"}},
    "Bare": "just text",
}


@pytest.fixture(scope="module")
def odd_files(spark):
    return _files(spark, [
        ("maps_data/2025-08-02/maps_data.json", json.dumps(ODD_DOC)),
        ("maps_data/2025-08-03/maps_data.json", "[1, 2]"),
        ("maps_data/2025-08-04/maps_data.json", '{"A": '),
        ("maps_data/latest/maps_data.json", json.dumps({"X": {"cafes": {"count": "1"}}})),
    ])


def test_explode_and_split(spark, odd_files):
    exploded = {(r.city, r.category): json.loads(r.response)
                for r in S.explode_snapshots(odd_files).collect()}
    assert exploded[("Good", "Error")] == {"count": "2"}
    assert exploded[("NullError", "error")] is None
    assert ("Bare", None) not in exploded and not any(c == "Bare" for c, _ in exploded)
    split = {(r.path[10:20], r.city): (r.failed, r.error) for r in S.split_failed_cities(odd_files).collect()}
    assert split[("2025-08-02", "Good")] == (False, None)
    assert split[("2025-08-02", "Good ")] == (False, None)
    assert split[("2025-08-02", "NullError")] == (True, None)
    assert split[("2025-08-02", "Bare")] == (True, None)
    assert split[("2025-08-02", "Failed")][0] is True


def test_normalize_uses_known_labels_of_usable_cities(spark, odd_files):
    rows = {(r.source_path[10:20], r.city, r.place_type, r.rating_filter): r["count"]
            for r in S.normalize_snapshots(odd_files, default_categories(spark), 42).collect()}
    assert rows == {("2025-08-02", "Good", "cafe", None): 5, ("2025-08-02", "Good ", "cafe", None): 6,
                    ("latest/map", "X", "cafe", None): 1}


def test_failed_city_report_masks_keys(spark, odd_files):
    report = {r.city: r.error for r in S.failed_city_report(odd_files).collect()}
    assert report["Failed"] == "HTTP 500 https://svc/v1?key=***&x=1 retry"
    assert report["NullError"] is None
    assert report["Bare"] == '"just text"'
    assert "SECRET123" not in json.dumps(report)


def test_rejects(spark, odd_files):
    rej = {(r.path[10:20], r.city, r.category): r.reason
           for r in S.snapshot_rejects(odd_files, default_categories(spark)).collect()}
    assert rej[("2025-08-03", None, None)] == "not_object"
    assert rej[("2025-08-04", None, None)] == "bad_json"
    assert rej[("latest/map", None, None)] == "bad_key"
    assert rej[("2025-08-02", "Failed", None)] == "city_error"
    assert rej[("2025-08-02", "Bare", None)] == "city_not_object"
    assert rej[("2025-08-02", "Good", "restaurants")] == "bad_count"
    assert rej[("2025-08-02", "Good", "excellent_cafes")] == "no_count"
    assert ("2025-08-02", "Good", "excellent_restaurants") not in rej
    assert ("2025-08-02", "Good", "Error") not in rej


def test_ingestion_summary(spark, odd_files):
    got = {r.path[10:20]: (r.parsed, r.ok_cities, r.failed_cities, r.rows)
           for r in S.ingestion_summary(odd_files, default_categories(spark)).collect()}
    assert got["2025-08-02"] == (True, 2, 3, 2)
    assert got["2025-08-03"] == (False, 0, 0, 0)
    assert got["2025-08-04"] == (False, 0, 0, 0)
    assert got["latest/map"] == (True, 1, 0, 1)


def test_read_snapshots_round_trip(spark, odd_files):
    docs = {r.path[10:20]: json.loads(r.doc) for r in S.read_snapshots(odd_files).collect()}
    assert docs["2025-08-02"] == ODD_DOC
    assert docs["2025-08-03"] == [1, 2]
    assert "2025-08-04" not in docs


def test_decode_categories(spark, odd_files):
    cats = default_categories(spark)
    got = {(r.path[10:20], r.city, r.category): (r.place_type, r.rating_filter)
           for r in S.decode_categories(odd_files, cats).collect()}
    assert got[("2025-08-02", "Good", "cafes")] == ("cafe", None)
    assert got[("2025-08-02", "Good", "excellent_cafes")] == ("cafe", 4.5)
    assert got[("2025-08-02", "NullError", "cafes")] == ("cafe", None)
    assert not any(c in ("bars", "Error", "error") for _, _, c in got)
    with_bars = cats.unionByName(spark.createDataFrame([(5, "bars", "bar", None)], schemas.CATEGORIES))
    decoded = {(r.city, r.category) for r in S.decode_categories(odd_files, with_bars).collect()}
    assert ("Good", "bars") in decoded


def test_documents_too_large_to_parse_have_their_own_reason(spark, monkeypatch):
    monkeypatch.setattr(J, "LARGEST_DOCUMENT", 20)
    day = dt.datetime(2025, 1, 1)
    texts = ["{cut", "{cut" + "x" * 20, '{"A": {"cafes": {"count": "1"}}}']
    files = spark.createDataFrame([(f"{i}/maps_data/2025-01-01/maps_data.json", day, t) for i, t in enumerate(texts)], schemas.SNAPSHOTS)
    assert sorted((r.path[0], r.reason) for r in S.snapshot_rejects(files, default_categories(spark)).collect()) == [
        ("0", "bad_json"), ("1", "too_large")]
