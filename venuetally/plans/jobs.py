"""Every job as a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per name (``places``,
``categories``, ``venues``, ``responses``, ``snapshots``, ``ledger``,
``count_history``). Jobs that take parameters derive them from the tables
(the newest listing date, the newest upload, ...), and jobs that write put
their output under a fresh folder of the session's checkpoint root; the
tables themselves are only read.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally import schemas, session
from venuetally.functions import paths as P
from venuetally.functions import time as T
from venuetally.operators import catalog as C
from venuetally.operators import history as H
from venuetally.operators import metrics as M
from venuetally.operators import names as N
from venuetally.operators import reports as R
from venuetally.operators import responses as Q
from venuetally.operators import snapshots as S
from venuetally.operators import trends as TR
from venuetally.operators import venues as V
from venuetally.plans import fetch, ingest, repair, serve
from venuetally.plans.refresh import refresh as run_refresh
from venuetally.sources import stores
from venuetally.sources.tables import read_table

UTC = dt.timezone.utc

# Catalog database of the tables that jobs replace.
DATABASE = "venuetally_db"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, name)


def _scalar(df: DataFrame):
    return df.first()[0]


def _newest_listing_day(venues: DataFrame) -> dt.date:
    return _scalar(venues.agg(F.max("snapshot_date")))


def _newest_upload_ns(files: DataFrame) -> int:
    """Upload time of the newest snapshot candidate, in epoch ns."""
    return (_scalar(S.candidates(files).agg(F.max(F.unix_micros("modified_at")))) or 0) * 1000


def _newest_batch_ns(history: DataFrame) -> int | None:
    return _scalar(history.agg(F.max(M.TS)))


# --- catalog and counts ----------------------------------------------------

def place_catalog(spark, root):
    return C.place_catalog(_t(spark, root, "places"))


def select_cities(spark, root):
    return C.select_cities(_t(spark, root, "places"), None)


def request_plan(spark, root):
    return C.request_plan(_t(spark, root, "places"), _t(spark, root, "categories"))


def request_specs(spark, root):
    return C.request_specs(_t(spark, root, "places"), _t(spark, root, "categories"))


def venue_counts(spark, root):
    return V.venue_counts(_t(spark, root, "venues"), _t(spark, root, "places"),
                          _t(spark, root, "categories"))


def latest_listings(spark, root):
    return V.latest_listings(_t(spark, root, "venues"))


def venue_churn(spark, root):
    return V.venue_churn(_t(spark, root, "venues"), _t(spark, root, "places"), _t(spark, root, "categories"))


def resolve_city_names(spark, root):
    return N.resolve_city_names(_t(spark, root, "places"), _t(spark, root, "snapshots"), _t(spark, root, "count_history"))


def approx_distinct_venues(spark, root):
    return V.approx_distinct_venues(_t(spark, root, "venues"))


def approx_rating_quantiles(spark, root):
    return V.approx_rating_quantiles(V.latest_listings(_t(spark, root, "venues")))


def approx_top_cities(spark, root):
    return V.approx_top_cities(_t(spark, root, "venues"), _t(spark, root, "places"))


def top_rated_share(spark, root):
    """Which city has the highest share of top-rated cafes and restaurants,
    straight from the venue listings: counts per listing date become history
    batches, and the usual metrics rules pick each city's newest date."""
    counts = V.venue_counts(_t(spark, root, "venues"), _t(spark, root, "places"),
                            _t(spark, root, "categories"))
    # The derived history (one row per date, city and category) is read
    # twice by the metrics; writing it once computes the counts once.
    history = session.materialize(V.counts_as_history(counts), "counts_history")
    return M.dashboard_metrics(history).select(
        "city", "place_type", M.TS, "total_count", "excellent_count", "excellence_percentage",
        "excellence_rank")


# --- producing snapshots ---------------------------------------------------

def assemble_snapshots(spark, root):
    return Q.assemble_snapshots(_t(spark, root, "responses"))


def write_snapshots(spark, root):
    return fetch.write_snapshots(Q.assemble_snapshots(_t(spark, root, "responses")),
                                 session.work_dir(spark, "landing"))


def fetch_snapshot(spark, root):
    venues = _t(spark, root, "venues")
    day = _newest_listing_day(venues)
    run_time = dt.datetime.combine(day, dt.time(6, 0), UTC)
    return fetch.fetch_snapshot(_t(spark, root, "places"), _t(spark, root, "categories"), venues,
                                day, run_time, None, session.work_dir(spark, "landing"))


def backfill_snapshots(spark, root):
    return fetch.backfill_snapshots(_t(spark, root, "places"), _t(spark, root, "categories"),
                                    _t(spark, root, "venues"), session.work_dir(spark, "landing"))


def refetch_failed(spark, root):
    """Recount failed cities just after the newest landed document."""
    files = _t(spark, root, "snapshots")
    keys = S.candidates(files).agg(F.max(P.key_to_ns(P.snapshot_key(F.col("path")))))
    newest = max(_newest_upload_ns(files), _scalar(keys) or 0)
    work = session.work_dir(spark, "refetch")
    return repair.refetch_failed(files, _t(spark, root, "places"), _t(spark, root, "categories"), _t(spark, root, "venues"),
                                 dt.datetime.fromtimestamp(newest // 10 ** 9 + 1, UTC), f"{work}/landing", f"{work}/unresolved")


def restate_snapshots(spark, root):
    return repair.restate_snapshots(_t(spark, root, "places"), _t(spark, root, "categories"), _t(spark, root, "venues"),
                                    session.work_dir(spark, "landing"))


def purge_leaked_keys(spark, root):
    work = session.work_dir(spark, "purge")
    return repair.purge_leaked_keys(_t(spark, root, "snapshots"), _t(spark, root, "responses"), f"{work}/landing", f"{work}/responses")


def snapshot_path(spark, root):
    return H.snapshot_paths(_t(spark, root, "count_history"))


# --- the call log ------------------------------------------------------------

def extract_counts(spark, root):
    return Q.extract_counts(_t(spark, root, "responses"))


def lenient_count(spark, root):
    return Q.lenient_count(_t(spark, root, "responses"))


def responses_to_history(spark, root):
    return Q.responses_to_history(_t(spark, root, "responses"), _t(spark, root, "categories"))


def masked_call_errors(spark, root):
    """Every failed call with its service keys masked."""
    return Q.masked_errors(_t(spark, root, "responses"))


def failed_calls_by_day(spark, root):
    return Q.failed_calls_by_day(_t(spark, root, "responses"))


# --- snapshot files ----------------------------------------------------------

def snapshot_files(spark, root):
    return S.snapshot_files(_t(spark, root, "snapshots"))


def snapshot_key(spark, root):
    return S.snapshot_keys(_t(spark, root, "snapshots"))


def latest_snapshot_file(spark, root):
    return S.latest_snapshot_file(_t(spark, root, "snapshots"))


def unprocessed_files(spark, root):
    return S.unprocessed_files(_t(spark, root, "snapshots"), _t(spark, root, "ledger"))


def pending_files(spark, root):
    return S.pending_files(_t(spark, root, "snapshots"), _t(spark, root, "ledger"))


def read_snapshots(spark, root):
    return S.read_snapshots(_t(spark, root, "snapshots"))


def explode_snapshots(spark, root):
    return S.explode_snapshots(_t(spark, root, "snapshots"))


def split_failed_cities(spark, root):
    return S.split_failed_cities(_t(spark, root, "snapshots"))


def decode_categories(spark, root):
    return S.decode_categories(_t(spark, root, "snapshots"), _t(spark, root, "categories"))


def failed_city_report(spark, root):
    return S.failed_city_report(_t(spark, root, "snapshots"))


def snapshot_rejects(spark, root):
    """What flattening can't use, kept as a table of its own."""
    return session.materialize(S.snapshot_rejects(_t(spark, root, "snapshots"), _t(spark, root, "categories")),
                               "snapshot_rejects")


def ingestion_summary(spark, root):
    return S.ingestion_summary(_t(spark, root, "snapshots"), _t(spark, root, "categories"))


def normalize_snapshots(spark, root):
    """All snapshot candidates flattened as one batch, stamped with the
    newest upload time."""
    files = _t(spark, root, "snapshots")
    return S.normalize_snapshots(files, _t(spark, root, "categories"), _newest_upload_ns(files))


# --- history writes ----------------------------------------------------------

def append_history(spark, root):
    """Append the newest snapshot file's batch and return the whole history afterwards."""
    files = _t(spark, root, "snapshots")
    history = _t(spark, root, "count_history")
    store = session.work_dir(spark, "history")
    newest = S.latest_snapshot_file(files).collect()
    if newest:
        chosen = files.where(F.col("path") == newest[0]["path"])
        batch = S.normalize_snapshots(chosen, _t(spark, root, "categories"), _newest_upload_ns(files))
        ingest.append_history(batch, store)
    return stores.read_history(spark, store, history)


def union_history(spark, root):
    """The history plus the call log's batches, given with columns reordered."""
    batch = Q.responses_to_history(_t(spark, root, "responses"), _t(spark, root, "categories"))
    return H.union_history(_t(spark, root, "count_history"),
                           batch.select("count", "city", "rating_filter", "place_type", M.TS))


def load_table(spark, root):
    work = session.work_dir(spark, "catalog")
    return serve.load_table(spark, f"{root.rstrip('/')}/count_history.parquet",
                            f"{DATABASE}.count_history", f"{work}/venuetally_db")


def mark_processed(spark, root):
    """The ledger after all unprocessed files were ingested: only files whose
    rows are in the history are marked."""
    ingest_backfill(spark, root, work := session.work_dir(spark, "marks"))
    return stores.read_ledger(spark, f"{work}/ledger", _t(spark, root, "ledger"))


def ingest_latest(spark, root):
    files = _t(spark, root, "snapshots")
    work = session.work_dir(spark, "ingest")
    return ingest.ingest_latest(spark, files, _t(spark, root, "categories"), _t(spark, root, "ledger"),
                                f"{work}/history", f"{work}/ledger", f"{work}/rejects",
                                _newest_upload_ns(files))


def ingest_backfill(spark, root, work=None):
    files = _t(spark, root, "snapshots")
    work = work or session.work_dir(spark, "backfill")
    run_time = dt.datetime.fromtimestamp(_newest_upload_ns(files) / 1e9, UTC)
    return ingest.ingest_backfill(spark, files, _t(spark, root, "categories"),
                                  _t(spark, root, "ledger"), f"{work}/history", f"{work}/ledger",
                                  f"{work}/rejects", run_time)


def ingest_by_pattern(spark, root):
    """The newest file of each landing folder. The job's stores are kept for each tables folder,
    so that a second run finds what the first one did."""
    files = _t(spark, root, "snapshots")
    work = f"{session.checkpoint_root(spark)}/ingest_by_pattern/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    run_time = dt.datetime.fromtimestamp(_newest_upload_ns(files) / 1e9, UTC)
    return ingest.ingest_by_pattern(spark, files, _t(spark, root, "categories"), _t(spark, root, "ledger"), f"{work}/history",
                                    f"{work}/ledger", f"{work}/picks", f"{work}/rejects", run_time)


def replay_daily_runs(spark, root):
    return ingest.replay_daily_runs(_t(spark, root, "snapshots"), _t(spark, root, "categories"))


# --- metrics -----------------------------------------------------------------

def latest_per_city(spark, root):
    return M.latest_per_city(_t(spark, root, "count_history"))


def pivot_counts(spark, root):
    return M.pivot_counts(_t(spark, root, "count_history"))


def positive_totals(spark, root):
    return M.positive_totals(M.pivot_counts(_t(spark, root, "count_history")))


def excellence_percentage(spark, root):
    return M.excellence_percentage(_t(spark, root, "count_history"))


def excellence_rank(spark, root):
    return M.excellence_rank(_t(spark, root, "count_history"))


def readable_timestamp(spark, root):
    return H.readable_timestamps(_t(spark, root, "count_history"))


def place_type_display(spark, root):
    return H.place_type_displays(_t(spark, root, "count_history"))


def dashboard_metrics(spark, root):
    """The metrics table in the catalog, replaced on each run."""
    metrics = M.dashboard_metrics(_t(spark, root, "count_history")).select(*schemas.METRICS_COLUMNS)
    return serve.replace_table(metrics, f"{DATABASE}.dashboard_metrics", session.work_dir(spark, "catalog"))


def ordered_metrics(spark, root):
    return M.ordered_metrics(M.dashboard_metrics(_t(spark, root, "count_history"))).select(
        "city", "place_type", "excellence_percentage", "excellence_rank")


def metrics_as_of(spark, root):
    """Metrics at the end of the day before the newest batch's day."""
    history = _t(spark, root, "count_history")
    newest = _newest_batch_ns(history)
    as_of = (newest // T.NS_PER_DAY) * T.NS_PER_DAY - 1 if newest is not None else 0
    return M.metrics_as_of(history, as_of)


def daily_metrics_series(spark, root):
    return M.daily_metrics_series(_t(spark, root, "count_history"))


def city_excellence_trend(spark, root):
    return H.city_excellence_trend(_t(spark, root, "count_history"))


def catalog_coverage(spark, root):
    return H.catalog_coverage(_t(spark, root, "places"), _t(spark, root, "catalog_additions"),
                              _t(spark, root, "count_history"))


def stale_cities(spark, root):
    return H.stale_cities(_t(spark, root, "count_history"))


def history_duplicates(spark, root):
    return H.history_duplicates(_t(spark, root, "count_history"))


def history_validation(spark, root):
    """Rows breaking the history rules, also written as a quarantine table."""
    return session.materialize(H.history_validation(_t(spark, root, "count_history")), "quarantine")


def leader_spells(spark, root):
    return H.leader_spells(M.daily_metrics_series(_t(spark, root, "count_history"), leaders_only=True))


def audit_ingested_counts(spark, root):
    return H.audit_ingested_counts(_t(spark, root, "count_history"), _t(spark, root, "venues"), _t(spark, root, "places"),
                                   _t(spark, root, "categories"))


def count_trend_fit(spark, root):
    return TR.count_trend_fit(_t(spark, root, "count_history"))


def count_anomalies(spark, root):
    return TR.count_anomalies(_t(spark, root, "count_history"))


def forecast_totals(spark, root):
    return TR.forecast_totals(_t(spark, root, "count_history"))


# --- dashboard ---------------------------------------------------------------

def _metrics(spark, root) -> DataFrame:
    return M.dashboard_metrics(_t(spark, root, "count_history"))


def kpi_metrics(spark, root):
    return R.kpi_metrics(_metrics(spark, root))


def quality_share_analysis(spark, root):
    return R.quality_share_analysis(_metrics(spark, root))


def venue_scale_comparison(spark, root):
    return R.venue_scale_comparison(_metrics(spark, root))


def last_updated_formatted(spark, root):
    return R.last_updated_formatted(_metrics(spark, root))


def quality_size_correlation(spark, root):
    return R.quality_size_correlation(_metrics(spark, root))


def export_summary(spark, root):
    return R.export_summary(_metrics(spark, root))


def export_metrics(spark, root):
    """The serving copy, in the same folder on each run, so that it is replaced."""
    serving = f"{session.checkpoint_root(spark)}/serving"
    return serve.export_metrics(_metrics(spark, root), f"{serving}/dashboard_metrics", f"{serving}/summary")


def dashboard_data(spark, root):
    work = session.work_dir(spark, "export")
    serve.export_metrics(_metrics(spark, root), f"{work}/serving", f"{work}/summary")
    return serve.dashboard_data(spark, f"{work}/serving")


def refresh(spark, root):
    """The daily job for the newest listing date, run the next morning."""
    venues = _t(spark, root, "venues")
    day = _newest_listing_day(venues)
    run_time = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0), UTC)
    return run_refresh(spark, _t(spark, root, "places"), _t(spark, root, "categories"), venues,
                       _t(spark, root, "snapshots"), _t(spark, root, "ledger"),
                       _t(spark, root, "count_history"), day, run_time,
                       session.work_dir(spark, "refresh"))
