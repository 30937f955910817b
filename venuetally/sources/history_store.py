"""The count history as a versioned store.

A write puts its rows into one new folder, however many source files they come from,
and then publishes a new version: a small file that lists the folders the history
consists of. Readers follow the newest version, so a write that stops midway leaves the
history as it was. Writing a source file again replaces its rows: the new folder names
the earlier ones whose rows of that file no longer count, and rows are left out on read.

    store/runs/<id>/rows       history rows with the source file of each
    store/runs/<id>/sources    the source files in the folder
    store/runs/<id>/replaced   (folder, source file) pairs that it replaces
    store/versions/<n>.json    the folders of version n

``maintain`` merges all folders into one and drops repeated rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally import schemas
from venuetally.session import intermediate
from venuetally.sources import files

ROWS = schemas.HISTORY_STORE
REPLACED = "run string, source_path string"

# Size of the files that maintenance aims at.
FILE_BYTES = 128 << 20


class Version:
    """The folders of one version of the store, oldest first."""

    def __init__(self, number: int, runs: list[dict]):
        self.number, self.runs = number, runs

    def paths(self, store: str, part: str, only: str | None = None) -> list[str]:
        return [f"{store}/runs/{r['id']}/{part}" for r in self.runs if only is None or r[only]]


def current(spark: SparkSession, store: str) -> Version:
    """The newest version; number 0 without folders if nothing was written yet."""
    names = [n.rsplit("/", 1)[-1] for n in files.list_files(spark, f"{store}/versions")]
    numbers = [int(n[:-len(".json")]) for n in names if n.endswith(".json") and n[:-len(".json")].isdigit()]
    if not numbers:
        return Version(0, [])
    newest = max(numbers)
    return Version(newest, json.loads(files.read_text(spark, f"{store}/versions/{newest}.json")))


def read(spark: SparkSession, store: str, version: Version | None = None) -> DataFrame:
    """The history rows with their ``source_path`` and the folder (``run``) they are in."""
    version = version or current(spark, store)
    if not version.runs:
        return spark.createDataFrame([], ROWS)
    rows = spark.read.schema(ROWS).parquet(*version.paths(store, "rows"))
    replacing = version.paths(store, "replaced", only="replaces")
    if replacing:
        rows = rows.join(spark.read.schema(REPLACED).parquet(*replacing), ["run", "source_path"], "left_anti")
    return rows.select(*ROWS.fieldNames())


def append(rows: DataFrame, store: str) -> DataFrame:
    """Write history rows with a ``source_path``; rows that a source file had before are replaced.

    Returns the rows written, read from the store. If another writer publishes a version at the same time, this one follows it.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    folder = f"{store}/runs/{run}"
    (rows.withColumn("run", F.lit(run)).select(*ROWS.fieldNames()).hint("rebalance")
     .write.parquet(f"{folder}/rows"))
    written = spark.read.schema(ROWS).parquet(f"{folder}/rows")
    written.select("source_path").distinct().write.parquet(f"{folder}/sources")
    sources = spark.read.schema("source_path string").parquet(f"{folder}/sources")
    if sources.isEmpty():
        return written
    while True:
        before = current(spark, store)
        replaced = False
        if before.runs:
            # One row for each source file and folder; the history itself isn't read.
            earlier = (spark.read.schema("source_path string").parquet(*before.paths(store, "sources"))
                       .select(F.element_at(F.split("_metadata.file_path", "/"), -3).alias("run"), "source_path"))
            (earlier.join(sources, "source_path", "left_semi").select("run", "source_path")
             .write.mode("overwrite").parquet(f"{folder}/replaced"))
            replaced = not spark.read.schema(REPLACED).parquet(f"{folder}/replaced").isEmpty()
        if _publish(spark, store, before, [*before.runs, {"id": run, "replaces": replaced}]):
            return written


def _publish(spark: SparkSession, store: str, before: Version, runs: list[dict]) -> bool:
    """Make ``runs`` the version after ``before``; False if there is one already."""
    return files.write_new(spark, f"{store}/versions/{before.number + 1}.json", json.dumps(runs))


def maintain(spark: SparkSession, store: str) -> DataFrame:
    """Keep one of each set of equal history rows and merge all folders into one.

    Rows are equal if all five history columns are, nulls included. A row that several
    source files hold stays with the first of them by name, and is replaced when that file
    is written again. The result lists the dropped copies by batch time; it is also kept
    beside the rows. Files are sorted by batch time, so that readers of a period skip the
    others. A store that was maintained and not written to since stays as it is.

    The folders merged are no longer read, but not deleted: see ``unused_runs``.
    """
    before = current(spark, store)
    report = "ingestion_timestamp long, dropped long"
    if not before.runs:
        return spark.createDataFrame([], report)
    if len(before.runs) == 1 and before.runs[0].get("maintained"):
        return spark.read.schema(report).parquet(f"{store}/runs/{before.runs[0]['id']}/dropped").limit(0)
    run = uuid.uuid4().hex[:12]
    folder = f"{store}/runs/{run}"
    with intermediate(spark) as keep:
        once = keep(read(spark, store, before).groupBy(*schemas.HISTORY_COLUMNS)
                    .agg(F.min("source_path").alias("source_path"), F.count("*").alias("copies")), "distinct-history")
        size = sum(files.size(spark, p) for p in before.paths(store, "rows"))
        (once.withColumn("run", F.lit(run)).select(*ROWS.fieldNames())
         .repartitionByRange(max(1, -(-size // FILE_BYTES)), "ingestion_timestamp", "city", "place_type")
         .write.parquet(f"{folder}/rows"))
        once.select("source_path").distinct().write.parquet(f"{folder}/sources")
        (once.filter("copies > 1").groupBy("ingestion_timestamp").agg(F.sum(F.col("copies") - 1).alias("dropped"))
         .write.parquet(f"{folder}/dropped"))
    if not _publish(spark, store, before, [{"id": run, "replaces": False, "maintained": True}]):
        raise RuntimeError("the history was written to during its maintenance; run it again")
    return spark.read.schema(report).parquet(f"{folder}/dropped")


def unused_runs(spark: SparkSession, store: str) -> list[str]:
    """Folders that the newest version doesn't read: merged ones and those of stopped writes.

    They can be deleted once no reader uses an earlier version and no write is under way.
    """
    used = {r["id"] for r in current(spark, store).runs}
    return sorted(f"{store}/runs/{name}" for name in files.list_dirs(spark, f"{store}/runs") if name not in used)
