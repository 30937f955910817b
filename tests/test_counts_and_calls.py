"""Venue counting, the catalog and the call log, checked against direct
computations on small made-up rows that include the awkward cases."""

import datetime as dt
import json

import pytest

from venuetally import schemas
from venuetally.operators import catalog as C
from venuetally.operators import responses as Q
from venuetally.operators import venues as V
from venuetally.plans import fetch
from venuetally.sources.tables import default_categories
from venuetally.streaming import counts as stream_counts

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 15)
U = dt.datetime(2025, 3, 2, 10, 0)


def _venues(spark, rows):
    return spark.createDataFrame([
        (vid, d, pid, name, pt, types, rating, None if rating is None else 10, upd)
        for vid, d, pid, name, pt, types, rating, upd in rows], schemas.VENUES)


def _places(spark):
    return spark.createDataFrame([("p1", "Alpha", U), ("p2", "Beta", U), ("p3", "Alpha", U)],
                                 schemas.PLACES)


VENUE_ROWS = [
    (1, D1, "p1", "Cafe One", "cafe", ["cafe"], 4.6, U),
    (1, D1, "p1", "Cafe One", "cafe", ["cafe"], 4.6, U),                              # delivered twice
    (1, D1, "p1", "Cafe One", "cafe", ["cafe"], 4.2, U + dt.timedelta(days=1)),        # correction
    (2, D1, "p1", "Both", " Cafe", ["restaurant", "cafe"], None, U),                   # unrated, two types
    (3, D1, "p1", "Bar", "bar", ["bar"], 4.9, U),
    (4, D1, "p2", "R", "restaurant", ["restaurant"], 4.5, U),
    (5, D1, "p9", "Unknown place", "cafe", ["cafe"], 5.0, U),
    (6, D2, "p3", "Late", "cafe", ["cafe"], 4.0, U + dt.timedelta(days=60)),
]


def _expected_counts(rows, places, cats):
    seen = {(d, p) for _, d, p, *_ in rows if p in places}
    out = {}
    for d, p in seen:
        for _, label, ptype, rf in cats:
            ids = {vid for vid, dd, pp, _, _, types, rating, _ in rows
                   if (dd, pp) == (d, p) and ptype in types
                   and (rf in (None, 0) or (rating is not None and rating >= rf))}
            out[(d, p, label)] = len(ids)
    return out


def test_venue_counts_match_direct_count(spark):
    got = {(r.snapshot_date, r.place_id, r.category): r["count"]
           for r in V.venue_counts(_venues(spark, VENUE_ROWS), _places(spark),
                                   default_categories(spark)).collect()}
    want = _expected_counts(VENUE_ROWS, {"p1", "p2", "p3"}, [c for c in _cats()])
    assert got == want
    assert got[(D1, "p1", "excellent_cafes")] == 1 and got[(D1, "p2", "cafes")] == 0


def _cats():
    return [(pos, label, ptype, rf) for pos, label, ptype, rf in schemas.DEFAULT_CATEGORIES]


def test_counts_stream_stores_a_region_and_date_once(spark, tmp_dir):
    # A second type for a category, and one without a type that is listed.
    kinds = default_categories(spark).union(spark.createDataFrame(
        [(8, "cafes", "bar", None), (9, "parks", "park", 4.0)], schemas.CATEGORIES))
    for rows in (VENUE_ROWS[:2], VENUE_ROWS[2:5], VENUE_ROWS[5:]):
        _venues(spark, rows).write.mode("append").parquet(f"{tmp_dir}/incoming")
        stream_counts.start_venue_counts_stream(
            spark.readStream.schema(schemas.VENUES).parquet(f"{tmp_dir}/incoming"), _places(spark), kinds,
            f"{tmp_dir}/listings", f"{tmp_dir}/counts", f"{tmp_dir}/checkpoint").awaitTermination()
    keys = ["snapshot_date", "place_id", "category"]
    want = {tuple(r[k] for k in keys): r["count"] for r in V.venue_counts(_venues(spark, VENUE_ROWS), _places(spark), kinds).collect()}
    got = stream_counts.read_counts(spark, f"{tmp_dir}/counts").collect()
    assert {tuple(r[k] for k in keys): r["count"] for r in got} == want and len(got) == len(want)
    assert want[(D1, "p1", "cafes")] == 3
    # (D1, p1) came in two micro-batches, (D1, p2) and (D2, p3) in one.
    assert spark.read.parquet(f"{tmp_dir}/counts").count() == 4


def test_latest_listings(spark):
    rows = {(r.venue_id, r.snapshot_date): r for r in V.latest_listings(_venues(spark, VENUE_ROWS)).collect()}
    assert len(rows) == 6
    assert rows[(1, D1)].rating == 4.2
    assert rows[(2, D1)].place_type == "cafe"


def test_fetch_snapshot_document(spark):
    doc = fetch.fetch_snapshot(_places(spark), default_categories(spark), _venues(spark, VENUE_ROWS), D1,
                               dt.datetime(2025, 3, 2, 6, 0, 5, tzinfo=dt.timezone.utc)).first()
    assert doc.path == "cafe_restaurant_data_20250302_060005.json"
    value = json.loads(doc.value)
    assert set(value) == {"Alpha", "Beta"}
    assert value["Alpha"] == {"cafes": {"count": "2"}, "excellent_cafes": {"count": "1"},
                              "restaurants": {"count": "1"}, "excellent_restaurants": {"count": "0"}}
    with pytest.raises(C.UnknownCities) as err:
        fetch.fetch_snapshot(_places(spark), default_categories(spark), _venues(spark, VENUE_ROWS), D1,
                             dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc), ["Alpha", "Nowhere"])
    assert err.value.names == ["Nowhere"]


def test_select_cities_and_requests(spark):
    assert sorted(r.place_id for r in C.select_cities(_places(spark), ["Alpha"]).collect()) == ["p1", "p3"]
    specs = {(r.place_id, r.category): json.loads(r.request)
             for r in C.request_specs(_places(spark), default_categories(spark)).collect()}
    assert len(specs) == 12
    assert specs[("p1", "excellent_cafes")] == {
        "insights": ["INSIGHT_COUNT"],
        "filter": {"locationFilter": {"region": {"place": "places/p1"}},
                   "typeFilter": {"includedTypes": ["cafe"]},
                   "ratingFilter": {"minRating": 4.5}}}
    assert "ratingFilter" not in specs[("p1", "cafes")]["filter"]


def _calls(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


# Made-up call log rows; the key in the error text is invented for the test.
CALLS = [
    (1, dt.datetime(2025, 5, 1, 6, 0, 1), "A", "cafes", '{"count": "5"}', None),
    (1, dt.datetime(2025, 5, 1, 6, 0, 1), "A", "cafes", '{"count": "5"}', None),
    (2, dt.datetime(2025, 5, 1, 6, 0, 9), "A", "cafes", '{"insights": [{"count": "6"}]}', None),
    (3, dt.datetime(2025, 5, 1, 6, 0, 2), "A", "excellent_cafes", '{"count": 2}', None),
    (4, dt.datetime(2025, 5, 1, 6, 0, 1), "B", "cafes", '{"count": "1"}', None),
    (5, dt.datetime(2025, 5, 1, 6, 0, 3), "B", "excellent_cafes", None,
     "403 Forbidden https://svc?key=abc123&q=1"),
    (6, dt.datetime(2025, 5, 1, 6, 0, 2), "B", "restaurants", None, "Read timed out"),
    (7, dt.datetime(2025, 5, 2, 6, 0, 1), "B", "cafes", '{"count": "n/a"}', None),
]


def test_assemble_and_history_from_calls(spark):
    assembled = {(r.run_day, r.city): json.loads(r.value)
                 for r in Q.assemble_snapshots(_calls(spark, CALLS)).collect()}
    assert assembled[(dt.date(2025, 5, 1), "A")] == {"cafes": {"insights": [{"count": "6"}]},
                                                     "excellent_cafes": {"count": 2}}
    assert assembled[(dt.date(2025, 5, 1), "B")] == {"error": "Read timed out"}
    rows = {(r.city, r.rating_filter): (r.ingestion_timestamp, r["count"])
            for r in Q.responses_to_history(_calls(spark, CALLS), default_categories(spark)).collect()}
    six = int(dt.datetime(2025, 5, 1, 6, tzinfo=dt.timezone.utc).timestamp()) * 10 ** 9
    assert rows == {("A", None): (six, 6), ("A", 4.5): (six, 2)}


def test_counts_and_failures_from_calls(spark):
    counts = {r.call_id: r["count"] for r in Q.extract_counts(_calls(spark, CALLS)).collect()}
    assert counts == {1: 5, 2: 6, 3: 2, 4: 1, 5: None, 6: None, 7: None}
    raw = {r.call_id: (r.raw, r["count"]) for r in Q.lenient_count(_calls(spark, CALLS)).collect()}
    assert raw == {1: ("5", 5), 3: ("2", 2), 4: ("1", 1), 7: ("n/a", None)}
    failed = {(r.day, r.kind): (r.failed_calls, r.failed_cities)
              for r in Q.failed_calls_by_day(_calls(spark, CALLS)).collect()}
    assert failed == {(dt.date(2025, 5, 1), "403"): (1, 1), (dt.date(2025, 5, 1), "timeout"): (1, 1)}
    masked = [r.error for r in Q.masked_errors(_calls(spark, CALLS)).collect()]
    assert not any("abc123" in e for e in masked)


def test_place_catalog_from_json_file(spark, tmp_dir):
    from venuetally.sources import landing
    path = f"{tmp_dir}/place_ids.json"
    # Made-up catalog entries.
    with open(path, "w") as fh:
        json.dump({"Alpha": "pl_a", "Émerique-la-Vaste": "pl_e"}, fh, indent=2)
    rows = {r.city: r.place_id for r in landing.read_place_catalog(spark, path).collect()}
    assert rows == {"Alpha": "pl_a", "Émerique-la-Vaste": "pl_e"}


def test_backfill_documents_equal_daily_fetches(spark):
    places, cats, venues = _places(spark), default_categories(spark), _venues(spark, VENUE_ROWS)
    docs = {r.path: json.loads(r.value) for r in fetch.backfill_snapshots(places, cats, venues).collect()}
    assert set(docs) == {"maps_data/2025-03-01/maps_data.json", "maps_data/2025-03-15/maps_data.json"}
    for day in (D1, D2):
        fetched = fetch.fetch_snapshot(places, cats, venues, day,
                                       dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc)).first()
        assert docs[f"maps_data/{day.isoformat()}/maps_data.json"] == json.loads(fetched.value)
