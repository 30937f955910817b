"""Repairs, churn and city names against plain Python over whole tables, and small stated cases."""

import datetime as dt
import json
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from venuetally import schemas, session
from venuetally.operators import names, snapshots
from venuetally.plans import ingest, jobs, repair
from venuetally.sources import history_store, landing, stores
from venuetally.sources.tables import default_categories, read_table

FOLDERS = ["odd", "sf0.001"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def tables(spark, folder, *wanted):
    return [read_table(spark, folder, name).collect() for name in wanted]


def listed(venues, catalog, categories):
    """(date, place, category) -> venue -> first delivery of a row that qualifies it."""
    found = defaultdict(dict)
    for v in venues:
        if v.place_id not in catalog:
            continue
        for c in categories:
            least = c.rating_filter
            if c.place_type in (v.types or []) and (not least or (v.rating is not None and v.rating >= least)):
                seen = found[v.snapshot_date, v.place_id, c.category]
                seen[v.venue_id] = min(v.updated_at, seen.get(v.venue_id, v.updated_at))
    return found


@pytest.mark.parametrize("name", FOLDERS)
def test_restated_counts_equal_counting_twice(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    places, categories, venues = tables(spark, folder, "places", "categories", "venues")
    catalog = {p.place_id: p.city for p in places}
    want = []
    for (day, place, category), first in listed(venues, catalog, categories).items():
        cutoff = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=2)
        then = sum(t < cutoff for t in first.values())
        if then != len(first):
            want.append((day, place, catalog[place], category, then, len(first)))
    assert want and rows(jobs.restate_snapshots(spark, folder)) == sorted(want, key=repr)


def test_restated_documents_are_those_of_a_backfill(spark, data_dir, tmp_dir):
    from venuetally.plans import fetch
    places, categories, venues = (read_table(spark, f"{data_dir}/odd", n) for n in ("places", "categories", "venues"))
    day = venues.agg(F.min("snapshot_date")).first()[0]
    # Only the first date has listings that came after its cutoff.
    late = F.when(F.col("snapshot_date") == day, F.col("updated_at") + F.expr("interval 90 days")).otherwise(
        F.col("snapshot_date").cast("timestamp"))
    venues = venues.withColumn("updated_at", late)
    root = f"{tmp_dir}/landing"
    landing.land_documents(fetch.backfill_snapshots(places, categories, venues.limit(0).unionByName(venues)).select(
        "path", F.lit("old").alias("value")), root)
    repair.restate_snapshots(places, categories, venues, root)
    after = {r.path: r.value for r in landing.read_landing(spark, root).collect()}
    whole = {r.path: json.loads(r.value) for r in fetch.backfill_snapshots(places, categories, venues).collect()}
    changed = f"maps_data/{day}/maps_data.json"
    assert len(after) > 1 and json.loads(after.pop(changed)) == whole[changed] and set(after.values()) == {"old"}


@pytest.mark.parametrize("name", FOLDERS)
def test_churn_equals_comparing_sets(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    places, categories, venues = tables(spark, folder, "places", "categories", "venues")
    catalog = {p.place_id: p.city for p in places}
    types = {c.place_type for c in categories}
    seen, top = defaultdict(set), defaultdict(set)
    for v in venues:
        for t in set(v.types or []) & types:
            if v.place_id in catalog:
                seen[v.snapshot_date, v.place_id, t].add(v.venue_id)
                if v.rating is not None and v.rating >= 4.5:
                    top[v.snapshot_date, v.place_id, t].add(v.venue_id)
    dates = sorted({v.snapshot_date for v in venues})
    want = []
    for before, day in zip(dates, dates[1:]):
        for place, t in {k[1:] for k in seen if k[0] in (before, day)}:
            a, b = seen[before, place, t], seen[day, place, t]
            x, y = top[before, place, t], top[day, place, t]
            if a or b:
                want.append((day, place, catalog[place], t, len(b), len(b - a), len(a - b), len(y - x), len(x - y)))
    assert want and rows(jobs.venue_churn(spark, folder)) == sorted(want, key=repr)


def landed_objects(spark, folder):
    """(key, path, document) of candidates that hold one JSON object."""
    keys = {r.path: r for r in snapshots.snapshot_keys(read_table(spark, folder, "snapshots")).collect()}
    for r in read_table(spark, folder, "snapshots").collect():
        if r.path in keys:
            try:
                document = json.loads(r.value)
            except ValueError:
                continue
            if isinstance(document, dict):
                yield keys[r.path], r.path, document


@pytest.mark.parametrize("name", FOLDERS)
def test_failed_cities_are_counted_again(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    newest = {}
    for key, path, document in landed_objects(spark, folder):
        if key.valid:
            for city, value in document.items():
                best = newest.get(city)
                if not best or key.snapshot_key > best[0] or key.snapshot_key == best[0] and path < best[1]:
                    newest[city] = (key.snapshot_key, path, not isinstance(value, dict) or "error" in value)
    places, categories, venues = tables(spark, folder, "places", "categories", "venues")
    wanted = {p.place_id: p.city for p in places if newest.get(p.city, (0, 0, False))[2]}
    last = defaultdict(lambda: dt.date.min)
    for v in venues:
        last[v.place_id] = max(last[v.place_id], v.snapshot_date)
    counts = listed(venues, wanted, categories)
    want = [(p, city, last[p], c.category, c.place_type, c.rating_filter, len(counts.get((last[p], p, c.category), ())))
            for p, city in wanted.items() if p in last for c in categories]
    assert rows(jobs.refetch_failed(spark, folder)) == sorted(want, key=repr)


def test_refetched_counts_are_landed_and_the_rest_reported(spark, tmp_dir):
    old, day = dt.datetime(2025, 1, 5), dt.date(2025, 1, 1)
    value = json.dumps({"A": {"error": "x"}, "B": {"error": None}, "C": "down", "D": {"cafes": {"count": "1"}}})
    files = spark.createDataFrame([("maps_data/2025-01-02/maps_data.json", old, value),
                                   ("maps_data/2025-01-01/maps_data.json", old, '{"D": {"error": "old"}}')], schemas.SNAPSHOTS)
    places = spark.createDataFrame([("p1", "A", old), ("p2", "A", old), ("p3", "B", old), ("p4", "D", old)], schemas.PLACES)
    venues = spark.createDataFrame([(i, day, p, "n", "cafe", ["cafe"], r, 1, old) for i, p, r in
                                    [(1, "p1", 4.8), (2, "p1", 3.0), (3, "p2", None), (4, "p4", 5.0)]], schemas.VENUES)
    run = dt.datetime(2025, 1, 6, 7, tzinfo=dt.timezone.utc)
    found = repair.refetch_failed(files, places, default_categories(spark), venues, run, f"{tmp_dir}/landing", f"{tmp_dir}/report")
    assert {(r.place_id, r.category): r["count"] for r in found.collect() if r["count"]} == {
        ("p1", "cafes"): 2, ("p1", "excellent_cafes"): 1, ("p2", "cafes"): 1}
    landed = landing.read_landing(spark, f"{tmp_dir}/landing").collect()
    assert [r.path for r in landed] == ["cafe_restaurant_data_20250106_070000.json"]
    assert json.loads(landed[0].value)["A"]["cafes"] == {"count": "3"} and list(json.loads(landed[0].value)) == ["A"]
    assert rows(spark.read.parquet(f"{tmp_dir}/report")) == [("B", "no_listings"), ("C", "no_place")]


@pytest.mark.parametrize("name", FOLDERS)
def test_city_names_equal_a_plain_search(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    places, history = tables(spark, folder, "places", "count_history")
    fold = lambda s: " ".join(unicodedata.normalize("NFC", s.lower()).split())
    files, stored = defaultdict(int), defaultdict(int)
    for _, _, document in landed_objects(spark, folder):
        for city in document:
            files[city] += 1
    for r in history:
        if r.city is not None:
            stored[r.city] += 1
    cities = {p.city for p in places}
    meant = defaultdict(set)
    for city in cities:
        meant[fold(city)].add(city)
    want = [(n, files[n], stored[n], next(iter(meant[fold(n)])) if len(meant[fold(n)]) == 1 else None)
            for n in {*files, *stored} - cities]
    assert want and rows(jobs.resolve_city_names(spark, folder)) == sorted(want, key=repr)


def test_names_that_two_cities_share_have_no_answer():
    assert names.fold(" Émerique  la\tVaste ") == names.fold("Émerique la vaste") != names.fold("Emerique la vaste")


def test_newest_file_under_each_prefix(spark):
    old = dt.datetime(2025, 1, 5)
    paths = ["a/maps_data/2025-01-01/maps_data.json", "a/maps_data/2025-01-03/maps_data.json", "a/notes.txt",
             "ab/cafe_restaurant_data_20250102_000000.json", "ab/x/cafe_restaurant_data_20250102_000000.json"]
    files = spark.createDataFrame([(p, old, "{}") for p in paths], schemas.SNAPSHOTS)
    prefixes = ["", "a", "a/", "ab", "ab/x", "c", "a/maps_data/2025-01-01"]
    found = rows(snapshots.newest_by_prefix(files, spark.createDataFrame([(p,) for p in prefixes], "prefix string")))
    want = [(p, snapshots.latest_snapshot_file(files, p).first().path) for p in prefixes if p != "c"]
    assert found == sorted(want, key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_each_folder_is_ingested_once(spark, data_dir, name, tmp_dir):
    folder = f"{data_dir}/{name}"
    files, categories, ledger = (read_table(spark, folder, n) for n in ("snapshots", "categories", "ledger"))
    paths = [f"{tmp_dir}/{n}" for n in ("history", "ledger", "picks", "rejects")]
    run = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first = rows(ingest.ingest_by_pattern(spark, files, categories, ledger, *paths, run))
    marked = {r.path for r in ledger.collect()}
    uploads = {r.path: r.modified_at for r in files.collect()}
    want, taken = [], set()
    for top in sorted({p.split("/")[0] for p in uploads if "/" in p}):
        newest = snapshots.latest_snapshot_file(files, f"{top}/").first()
        if newest and newest.path not in marked:
            stamp = int((uploads[newest.path] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) * 1000
            batch = snapshots.normalize_snapshots(files.where(F.col("path") == newest.path), categories, stamp).collect()
            want += [(f"{top}/*", *r) for r in batch]
            taken |= {newest.path} if batch else set()
    assert first == sorted(want, key=repr)
    again = rows(ingest.ingest_by_pattern(spark, files, categories, ledger, *paths, run))
    assert again == first and history_store.read(spark, paths[0]).count() == len(first)
    assert sorted(r.path for r in stores.read_ledger(spark, paths[1]).collect()) == sorted(taken)


def test_maintained_history_equals_distinct_rows(spark, data_dir):
    from venuetally.sources import files
    session.configure(spark)
    history = read_table(spark, f"{data_dir}/odd", "count_history")
    store = session.work_dir(spark, "history")
    history_store.append(history.withColumn("source_path", F.col("ingestion_timestamp").cast("string")), store)
    history_store.append(history.limit(100).withColumn("source_path", F.lit("again")), store)
    dropped = history_store.maintain(spark, store).agg(F.sum("dropped")).first()[0]
    kept = history_store.read(spark, store).select(*schemas.HISTORY_COLUMNS)
    assert rows(kept) == rows(history.distinct()) and dropped == history.count() + 100 - kept.count()
    assert len(files.list_dirs(spark, f"{store}/runs")) == 3
