import pytest
from pyspark.sql import functions as F

from venuetally import schemas, session
from venuetally.sources import files, history_store

T1, T2 = 1_700_000_000_000_000_000, 1_700_000_000_000_000_001
SOURCE_ROWS = schemas.HISTORY.simpleString()[len("struct<"):-1].replace(":", " ").replace(",", ", ") + ", source_path string"


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), SOURCE_ROWS)


def stored(spark, store):
    return sorted((tuple(r)[:6] for r in history_store.read(spark, store).collect()), key=repr)


def test_many_sources_take_one_folder_and_replace_their_own_rows(spark, tmp_dir):
    store = f"{tmp_dir}/history"
    many = spark.range(1000).select(F.lit(T1).alias("ingestion_timestamp"), F.concat(F.lit("c"), "id").alias("city"),
                                    F.lit("cafe").alias("place_type"), F.lit(None).cast("double").alias("rating_filter"),
                                    F.col("id").alias("count"), F.concat(F.lit("file "), "id").alias("source_path"))
    history_store.append(many, store)
    assert len(files.list_dirs(spark, f"{store}/runs")) == 1
    for count in (-1, -2):
        history_store.append(batch(spark, (T2, "new", "bar", 4.5, count, "file 7"), (T2, "new", "bar", None, 1, "other")), store)
    rows = stored(spark, store)
    assert len(rows) == 1001 and (T2, "new", "bar", 4.5, -2, "file 7") in rows
    assert not any(r[1] == "c7" or r[4] == -1 for r in rows)


def test_maintenance_drops_copies_only(spark, tmp_dir):
    store = f"{tmp_dir}/history"
    a, b = (T1, "A", "cafe", None, 5), (T1, "A", "cafe", 4.5, None)
    c, d, e = (T1, None, "cafe", None, 0), (T2, "A", "cafe", None, 5), (T1, "A", "cafe", None, 6)
    history_store.append(batch(spark, *((*r, "first") for r in (a, b, c, e))), store)
    history_store.append(batch(spark, *((*r, "second") for r in (a, b, c))), store)
    history_store.append(batch(spark, (*d, "third"), (*d, "third"), (*a, "third")), store)
    report = {r.ingestion_timestamp: r.dropped for r in history_store.maintain(spark, store).collect()}
    want = sorted([(*a, "first"), (*b, "first"), (*c, "first"), (*d, "third"), (*e, "first")], key=repr)
    assert report == {T1: 4, T2: 1} and stored(spark, store) == want
    version = history_store.current(spark, store)
    assert len(version.runs) == 1 and len(history_store.unused_runs(spark, store)) == 3
    assert history_store.maintain(spark, store).count() == 0
    assert history_store.current(spark, store).number == version.number
    # A source file written again still replaces its rows.
    history_store.append(batch(spark, (*e, "first")), store)
    assert stored(spark, store) == sorted([(*d, "third"), (*e, "first")], key=repr)


def test_a_run_that_stops_midway_changes_nothing(spark, tmp_dir, monkeypatch):
    store = f"{tmp_dir}/history"
    row = (T1, "A", "cafe", None, 5)
    history_store.append(batch(spark, (*row, "first")), store)
    history_store.append(batch(spark, (*row, "second")), store)
    before = stored(spark, store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(history_store, "_publish", stop)
        for step in (lambda: history_store.maintain(spark, store),
                     lambda: history_store.append(batch(spark, (*row, "third")), store)):
            with pytest.raises(KeyboardInterrupt):
                step()
            assert stored(spark, store) == before
    history_store.maintain(spark, store)
    assert stored(spark, store) == [(*row, "first")]


def test_a_version_is_published_once(spark, tmp_dir):
    assert files.write_new(spark, f"{tmp_dir}/v/1.json", "é")
    assert not files.write_new(spark, f"{tmp_dir}/v/1.json", "other")
    assert files.read_text(spark, f"{tmp_dir}/v/1.json") == "é" and len(files.list_files(spark, f"{tmp_dir}/v")) == 1


def test_a_write_follows_one_that_came_first(spark, tmp_dir, monkeypatch):
    store, publish = f"{tmp_dir}/history", history_store._publish
    first, second = batch(spark, (T1, "A", "bar", None, 1, "x")), batch(spark, (T1, "A", "bar", None, 2, "x"))

    def late(*args):
        monkeypatch.setattr(history_store, "_publish", publish)
        history_store.append(first, store)
        return publish(*args)

    monkeypatch.setattr(history_store, "_publish", late)
    history_store.append(second, store)
    assert stored(spark, store) == [(T1, "A", "bar", None, 2, "x")]


def test_empty_history(spark, tmp_dir):
    store = f"{tmp_dir}/history"
    history_store.append(batch(spark, (T1, "A", "bar", None, 1, "x")).limit(0), store)
    assert stored(spark, store) == [] and history_store.maintain(spark, store).count() == 0


def test_intermediate_tables_are_removed(spark):
    with session.intermediate(spark) as keep:
        table = keep(spark.range(3), "three")
        folder = table.inputFiles()[0].rsplit("/", 2)[0]
        assert table.count() == 3 and files.exists(spark, folder)
    assert not files.exists(spark, folder)
