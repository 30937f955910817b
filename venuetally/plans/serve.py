"""Serving the metrics: the metrics table, the exported copy and the
dashboard datasets, plus loading the history into the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from venuetally import schemas
from venuetally.operators import reports
from venuetally.operators.metrics import ordered_metrics
from venuetally.sources import files


def write_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Replace the metrics table at ``path`` and read it back."""
    metrics.select(*schemas.METRICS_COLUMNS).write.mode("overwrite").parquet(path)
    return metrics.sparkSession.read.schema(schemas.METRICS).parquet(path)


def _replace_copy(rows: DataFrame, path: str) -> None:
    """Write ``rows`` beside ``path`` and switch once they are complete.

    A run that stops midway leaves the earlier copy: at ``path``, or beside it if it stops
    within the switch. Earlier copies stay beside it as ``<path>.before-<id>`` and may be deleted.
    """
    draft = f"{path.rstrip('/')}.draft-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(draft)
    files.switch_folder(rows.sparkSession, draft, path.rstrip("/"))


def export_metrics(metrics: DataFrame, out_path: str, summary_path: str | None = None) -> DataFrame:
    """Replace the serving copy with the nine export columns in dashboard order.

    The copy is unpartitioned, so even an empty export keeps its typed
    schema. Returns the rows read back, in dashboard order.
    """
    ordered = ordered_metrics(metrics).select(*schemas.EXPORT_COLUMNS)
    _replace_copy(ordered, out_path)
    spark = metrics.sparkSession
    exported = spark.read.schema(schemas.EXPORT).parquet(out_path)
    if summary_path:
        _replace_copy(reports.export_summary(exported), summary_path)
    return ordered_metrics(exported).select(*schemas.EXPORT_COLUMNS)


def dashboard_data(spark: SparkSession, export_path: str) -> DataFrame:
    """Full scan of the serving copy; the dashboard datasets become views
    ``dashboard_data``, ``kpi_metrics``, ``quality_share_analysis`` and
    ``venue_scale_comparison``."""
    data = spark.read.schema(schemas.EXPORT).parquet(export_path)
    data.createOrReplaceTempView("dashboard_data")
    reports.kpi_metrics(data).createOrReplaceTempView("kpi_metrics")
    reports.quality_share_analysis(data).createOrReplaceTempView("quality_share_analysis")
    reports.venue_scale_comparison(data).createOrReplaceTempView("venue_scale_comparison")
    return data


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(rows: DataFrame, table: str, database_location: str | None = None) -> DataFrame:
    """Replace catalog table ``table`` (``db.name``) with ``rows`` and read it back.

    The database is created if missing, at ``database_location`` if given.
    """
    spark = rows.sparkSession
    if "." in table:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`{where}")
    rows.write.mode("overwrite").saveAsTable(_quote(table))
    return spark.table(_quote(table)).select(*rows.columns)


def load_table(spark: SparkSession, history_path: str, table: str,
               database_location: str | None = None) -> DataFrame:
    """Replace catalog table ``table`` (``db.name``) with the history files.

    The files are read with the declared schema, never inferred; the table is
    overwritten, not appended.
    """
    rows = spark.read.schema(schemas.HISTORY).parquet(history_path).select(*schemas.HISTORY_COLUMNS)
    return replace_table(rows, table, database_location)
