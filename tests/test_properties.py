"""Whole-table properties: round trips between the call log and snapshot
documents, metrics stable under older batches, and plans without Python."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.functions import time as T
from venuetally.operators import metrics as M
from venuetally.operators import responses as Q
from venuetally.operators import snapshots as S
from venuetally.plans import fetch, jobs
from venuetally.sources.tables import read_table

SIX_HOURS = 6 * 3_600_000_000_000


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_call_log_round_trips_through_documents(spark, data_dir, scale):
    """Assembling the call log into daily documents and flattening them gives
    the same history as reading the log directly (the documents are stamped
    at midnight, the direct rows at 06:00)."""
    folder = f"{data_dir}/{scale}"
    responses, cats = read_table(spark, folder, "responses"), read_table(spark, folder, "categories")
    docs = fetch.write_snapshots(Q.assemble_snapshots(responses))
    files = docs.select("path", F.lit(None).cast("timestamp").alias("modified_at"), "value")
    flattened = (S.normalize_by_key_time(files, cats)
                 .select((F.col("ingestion_timestamp") + F.lit(SIX_HOURS)).alias("ingestion_timestamp"),
                         "city", "place_type", "rating_filter", "count"))
    direct = Q.responses_to_history(responses, cats)
    got, want = _rows(flattened), _rows(direct)
    assert got == want and want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_older_batches_never_change_metrics(spark, data_dir, scale):
    history = read_table(spark, f"{data_dir}/{scale}", "count_history")
    first = history.agg(F.min("ingestion_timestamp")).first()[0]
    older = (history.where(F.col("city").isNotNull())
             .select(F.lit(first - 1).alias("ingestion_timestamp"), "city", "place_type", "rating_filter",
                     (F.col("count") * 3).alias("count")))
    before = M.dashboard_metrics(history)
    after = M.dashboard_metrics(history.unionByName(older))
    assert _rows(before) == _rows(after)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flattening_is_idempotent_per_file(spark, data_dir, scale):
    files = read_table(spark, f"{data_dir}/{scale}", "snapshots")
    cats = read_table(spark, f"{data_dir}/{scale}", "categories")
    once = S.normalize_by_key_time(files, cats).distinct()
    twice = S.normalize_by_key_time(files.unionByName(files), cats).distinct()
    assert _rows(once) == _rows(twice)


PURE = ["dashboard_metrics", "kpi_metrics", "venue_counts", "normalize_snapshots", "extract_counts",
        "snapshot_rejects", "latest_listings", "city_excellence_trend", "replay_daily_runs"]


@pytest.mark.parametrize("name", PURE)
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_history_columns_are_declared(spark, data_dir):
    h = read_table(spark, f"{data_dir}/sf0.001", "count_history")
    assert h.schema == schemas.HISTORY
    assert T.NS_PER_DAY == 86_400 * 10 ** 9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_parse_gives_the_same_rows_and_rejects(spark, data_dir, scale):
    files = read_table(spark, f"{data_dir}/{scale}", "snapshots")
    cats = read_table(spark, f"{data_dir}/{scale}", "categories")
    parsed = S.response_rows(files, cats)
    assert _rows(S.rows_by_key_time(parsed)) == _rows(S.normalize_by_key_time(files, cats))
    assert _rows(S.rejects_of(parsed)) == _rows(S.snapshot_rejects(files, cats))
