"""Ingestion sequences: runs repeated, nothing to ingest, retries after a
crash, and the set-based replay against one ingest per day."""

import datetime as dt
import json

from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.operators import snapshots as S
from venuetally.plans import ingest, serve
from venuetally.sources import stores
from venuetally.sources.tables import default_categories

UTC = dt.timezone.utc


def _doc(n):
    return json.dumps({"A": {"cafes": {"count": str(n)}, "excellent_cafes": {"count": "1"}},
                       "B": {"error": "HTTP 500"}})


def _files(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


FILES = [
    ("maps_data/2025-08-01/maps_data.json", dt.datetime(2025, 8, 1, 5), _doc(10)),
    ("cafe_restaurant_data_20250802_070000.json", dt.datetime(2025, 8, 2, 7, 1), _doc(20)),
    ("maps_data/2025-08-03/maps_data.json", dt.datetime(2025, 8, 3, 5), "{broken"),
    ("maps_data/2025-07-20/maps_data.json", dt.datetime(2025, 8, 4, 1), _doc(5)),  # late upload
    ("maps_data/2025-08-05/maps_data.json", dt.datetime(2025, 8, 5, 4), json.dumps({"B": {"error": "x"}})),
    ("cafe_restaurant_data_20250806_050000.json", dt.datetime(2025, 8, 6, 5, 30), _doc(60)),
]


def _empty_ledger(spark):
    return spark.createDataFrame([], schemas.LEDGER)


def test_ingest_latest_once(spark, tmp_dir):
    files, cats = _files(spark, FILES), default_categories(spark)
    h, l = f"{tmp_dir}/history", f"{tmp_dir}/ledger"
    first = ingest.ingest_latest(spark, files, cats, _empty_ledger(spark), h, l, f"{tmp_dir}/rej", 7)
    assert sorted((r.rating_filter is None, r["count"]) for r in first.collect()) == [(False, 1), (True, 60)]
    assert [r.path for r in stores.read_ledger(spark, l).collect()] == [
        "cafe_restaurant_data_20250806_050000.json"]
    again = ingest.ingest_latest(spark, files, cats, stores.read_ledger(spark, l), h, l, None, 8)
    assert again.count() == 0
    # The ledger store is consulted even if the caller's ledger is old.
    same = ingest.ingest_latest(spark, files, cats, _empty_ledger(spark), h, l, None, 9)
    assert same.count() == 0
    assert stores.read_ledger(spark, l).count() == 1
    assert stores.read_history(spark, h).count() == 2
    assert stores.read_ledger(spark, l).count() == 1


def test_nothing_valid_writes_nothing(spark, tmp_dir):
    files = _files(spark, [FILES[2]])
    h, l = f"{tmp_dir}/history", f"{tmp_dir}/ledger"
    out = ingest.ingest_latest(spark, files, default_categories(spark), _empty_ledger(spark), h, l, None, 1)
    assert out.count() == 0
    assert stores.read_history(spark, h).count() == 0
    assert stores.read_ledger(spark, l).count() == 0


def test_backfill_is_idempotent_and_survives_a_crash(spark, tmp_dir):
    files, cats = _files(spark, FILES), default_categories(spark)
    h, l = f"{tmp_dir}/history", f"{tmp_dir}/ledger"
    run = dt.datetime(2025, 8, 7, tzinfo=UTC)
    # A run that stopped after the history write and before the ledger write.
    ingest.append_history(S.normalize_by_key_time(files, cats), h)
    first = ingest.ingest_backfill(spark, files, cats, _empty_ledger(spark), h, l, f"{tmp_dir}/rej", run)
    assert first.count() == 8
    assert stores.read_history(spark, h).count() == 8
    again = ingest.ingest_backfill(spark, files, cats, stores.read_ledger(spark, l), h, l, None, run)
    assert again.count() == 0
    assert stores.read_history(spark, h).count() == 8
    stamps = {r.source_path: r.ingestion_timestamp for r in first.collect()}
    assert stamps["maps_data/2025-07-20/maps_data.json"] == int(
        dt.datetime(2025, 7, 20, tzinfo=UTC).timestamp()) * 10 ** 9
    rejects = {r.reason for r in spark.read.parquet(f"{tmp_dir}/rej").collect()}
    assert {"bad_json", "city_error"} <= rejects


def _brute_force_replay(spark, files, tmp_dir):
    """One ingest per day, seeing only files uploaded by 06:00 that day."""
    cats = default_categories(spark)
    h, l = f"{tmp_dir}/bf_history", f"{tmp_dir}/bf_ledger"
    rows = []
    day, last = dt.date(2025, 8, 1), dt.date(2025, 8, 6)
    while day <= last:
        run = dt.datetime.combine(day, dt.time(6), UTC)
        visible = files.where(F.col("modified_at") <= F.lit(run.replace(tzinfo=None)))
        run_ns = int(run.timestamp()) * 10 ** 9
        newest = S.latest_snapshot_file(visible).collect()
        got = ingest.ingest_latest(spark, visible, cats, stores.read_ledger(spark, l), h, l, None, run_ns)
        for r in got.collect():
            rows.append((day, newest[0].path, r.ingestion_timestamp, r.city, r.place_type,
                         r.rating_filter, r["count"]))
        day += dt.timedelta(days=1)
    return sorted(rows, key=repr)


def test_replay_matches_daily_ingests(spark, tmp_dir):
    files = _files(spark, FILES)
    got = sorted((tuple(r) for r in ingest.replay_daily_runs(files, default_categories(spark)).collect()),
                 key=repr)
    assert got == _brute_force_replay(spark, files, tmp_dir)
    # The 08-02 legacy file is first seen on 08-03, when the broken 08-03
    # file is already newer, so the daily job never takes it.
    assert {r[1] for r in got} == {"maps_data/2025-08-01/maps_data.json",
                                   "cafe_restaurant_data_20250806_050000.json"}


def test_mark_processed_adds_only_new_paths(spark):
    ledger = spark.createDataFrame([("a.json", dt.datetime(2025, 1, 1)), ("a.json", dt.datetime(2025, 1, 2))],
                                   schemas.LEDGER)
    paths = spark.createDataFrame([("a.json",), ("b.json",), ("b.json",)], "path string")
    marks = ingest.mark_processed(ledger, paths, dt.datetime(2025, 2, 1, tzinfo=UTC)).collect()
    assert [(r.path, r.processed_at) for r in marks] == [("b.json", dt.datetime(2025, 2, 1))]


def test_append_replaces_its_own_batch_only(spark, tmp_dir):
    cats = default_categories(spark)
    files = _files(spark, FILES)
    h = f"{tmp_dir}/history"
    one = S.normalize_snapshots(files.where(F.col("path") == FILES[0][0]), cats, 1)
    two = S.normalize_snapshots(files.where(F.col("path") == FILES[1][0]), cats, 2)
    ingest.append_history(one, h)
    ingest.append_history(two, h)
    ingest.append_history(two, h)
    assert sorted(r.ingestion_timestamp for r in stores.read_history(spark, h).collect()) == [1, 1, 2, 2]


def test_load_table_replaces(spark, tmp_dir):
    hist = spark.createDataFrame([(1, "A", "cafe", None, 3)], schemas.HISTORY)
    hist.write.parquet(f"{tmp_dir}/h1")
    hist.unionByName(hist).write.parquet(f"{tmp_dir}/h2")
    assert serve.load_table(spark, f"{tmp_dir}/h1", "vt_test.history", f"{tmp_dir}/db").count() == 1
    assert serve.load_table(spark, f"{tmp_dir}/h2", "vt_test.history", f"{tmp_dir}/db").count() == 2


def test_export_keeps_schema_when_empty(spark, tmp_dir):
    empty = spark.createDataFrame([], schemas.METRICS)
    out = serve.export_metrics(empty, f"{tmp_dir}/serving", f"{tmp_dir}/summary")
    assert out.columns == schemas.EXPORT_COLUMNS and out.count() == 0
    assert spark.read.parquet(f"{tmp_dir}/serving").schema.fieldNames() == schemas.EXPORT_COLUMNS
    assert tuple(spark.read.parquet(f"{tmp_dir}/summary").first()) == (0, 0, 0)


def test_landing_round_trip(spark, tmp_dir):
    from venuetally.sources import landing
    # Made-up documents at awkward paths.
    docs = spark.createDataFrame([
        ("shard-1/maps_data/2025-08-01/maps_data.json", '{"A": {"cafes": {"count": "1"}}}'),
        ("shard 2/cafe_restaurant_data_20250801_060000.json", '{"Ø=x": {}}'),
        ("weird#name%20?.json", "[]"),
    ], "path string, value string")
    written = landing.land_documents(docs, f"{tmp_dir}/landing")
    assert sorted(r.path for r in written.collect()) == sorted(r.path for r in docs.collect())
    assert sorted(landing.read_documents(written, f"{tmp_dir}/landing").collect()) == sorted(docs.collect())
    back = {r.path: r.value for r in landing.read_landing(spark, f"{tmp_dir}/landing").collect()}
    assert back == {r.path: r.value for r in docs.collect()}
    empty = landing.land_documents(spark.createDataFrame([("empty.json", "")], "path string, value string"), f"{tmp_dir}/empty")
    assert empty.count() == 1 == landing.read_landing(spark, f"{tmp_dir}/empty").count()
    landing.land_documents(docs.limit(1).selectExpr("path", "'{}' AS value"), f"{tmp_dir}/landing")
    back = {r.path: r.value for r in landing.read_landing(spark, f"{tmp_dir}/landing").collect()}
    assert back["shard-1/maps_data/2025-08-01/maps_data.json"] == "{}" and len(back) == 3


def test_refresh_end_to_end(spark, tmp_dir):
    from venuetally.operators import metrics as M
    from venuetally.plans.refresh import refresh
    U = dt.datetime(2025, 3, 2, 10)
    places = spark.createDataFrame([("p1", "Alpha", U), ("p2", "Beta", U)], schemas.PLACES)
    venues = spark.createDataFrame([
        (1, dt.date(2025, 3, 1), "p1", "n", "cafe", ["cafe"], 4.8, 3, U),
        (2, dt.date(2025, 3, 1), "p1", "n", "cafe", ["cafe"], 3.1, 3, U),
        (3, dt.date(2025, 3, 1), "p2", "n", "restaurant", ["restaurant"], 4.6, 3, U),
    ], schemas.VENUES)
    files = _files(spark, FILES[:2])
    history = spark.createDataFrame([(5, "Gamma", "cafe", None, 10), (5, "Gamma", "cafe", 4.5, 5)],
                                    schemas.HISTORY)
    run = dt.datetime(2025, 3, 2, 6, tzinfo=UTC)
    out = {(r.city, r.place_type): r for r in refresh(
        spark, places, default_categories(spark), venues, files, _empty_ledger(spark), history,
        dt.date(2025, 3, 1), run, f"{tmp_dir}/work").collect()}
    run_ns = int(run.timestamp()) * 10 ** 9
    # The landed legacy file 20250302_060000 is older than the 08-02 files
    # already in the landing area, so the newest file (08-02 legacy) is taken.
    assert (out[("A", "cafe")].total_count, out[("A", "cafe")].ingestion_timestamp) == (20, run_ns)
    assert out[("Gamma", "cafe")].excellence_percentage == 50.0
    assert spark.read.parquet(f"{tmp_dir}/work/ledger").count() == 1
    assert tuple(spark.read.parquet(f"{tmp_dir}/work/export_summary").first()) == (2, 2, 1)
    direct = M.dashboard_metrics(history.unionByName(
        stores.read_history(spark, f"{tmp_dir}/work/history")))
    assert sorted(r.city for r in direct.collect()) == sorted(c for c, _ in out)


def test_stream_takes_each_path_once(spark, tmp_dir):
    from venuetally.sources import landing
    from venuetally.streaming.ingest import start_ingest_stream
    path = lambda day: f"maps_data/2025-08-0{day}/maps_data.json"
    base = spark.createDataFrame([(path(1), dt.datetime(2025, 8, 1))], schemas.LEDGER)
    stores_ = [f"{tmp_dir}/{n}" for n in ("history", "ledger", "rejects", "checkpoint")]

    def land(*docs):
        landing.land_documents(spark.createDataFrame(list(docs), "path string, value string"), f"{tmp_dir}/landing")
        stream = landing.stream_landing(spark, f"{tmp_dir}/landing")
        start_ingest_stream(stream, default_categories(spark), base, *stores_).awaitTermination()
        return sorted((r.ingestion_timestamp // 86_400_000_000_000 - 20300, r["count"])
                      for r in stores.read_history(spark, stores_[0]).where("rating_filter is null").collect())

    assert land((path(1), _doc(1)), (path(2), _doc(2))) == [(2, 2)]  # day 1 was ingested before
    assert land((path(2), _doc(9)), (path(3), _doc(3))) == [(2, 2), (3, 3)]  # day 2 is written again
    assert land((path(1), _doc(8)), (path(4), _doc(4))) == [(2, 2), (3, 3), (4, 4)]
    assert sorted(r.path for r in stores.read_ledger(spark, stores_[1]).collect()) == [path(2), path(3), path(4)]
