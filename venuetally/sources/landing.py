"""The landing area: a folder of snapshot documents.

Reading gives the same shape as the ``snapshots`` table (path relative to
the landing root, upload time, content), so every snapshot operator works on
either. Writing lands one document per row at its own relative path.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuetally.session import materialize
from venuetally.sources import files

# How long after its modification time a landed file is still taken by a stream.
# Spark's default of a week would drop files that arrive with old dates.
MAX_FILE_AGE = "36500d"

# Bytes of landed files that a stream takes at once. Documents are small and each
# micro-batch has fixed costs, so the number of files is not what bounds one.
BATCH_BYTES = 1 << 30

# Schema of Spark's binary file source, declared for streaming reads.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def as_snapshots(raw: DataFrame, root_uri: str) -> DataFrame:
    """Binary-file rows -> (path relative to the root, modified_at, value)."""
    prefix = root_uri.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix),
                 F.substring(F.col("path"), len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    return raw.select(rel.alias("path"), F.col("modificationTime").alias("modified_at"),
                      F.col("content").cast("string").alias("value"))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (hidden and ``_``-prefixed names skipped)."""
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    return as_snapshots(raw, files.qualified(spark, root))


def stream_landing(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The landing area as a stream: each new file arrives once.

    A micro-batch takes up to ``BATCH_BYTES`` of new files, or ``max_files`` if given.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE))
    reader = (reader.option("maxFilesPerTrigger", max_files) if max_files
              else reader.option("maxBytesPerTrigger", BATCH_BYTES))
    return as_snapshots(reader.load(root), files.qualified(spark, root))


def land_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each (path, value) row as the file ``root/path`` and return the paths written.

    Tasks write the files themselves, each under a hidden name first and then in one step
    under its own, so that readers never see half a file and a task that is run again
    writes the same file. A file already at a path is replaced. Paths must be unique. An
    empty document is written as a line end, as Spark's readers leave out empty files.
    """
    uri = files.qualified(docs.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(uri)
        for batch in batches:
            for path, value in zip(batch["path"].to_pylist(), batch["value"].to_pylist()):
                parent, name = f"{folder}/{path}".rsplit("/", 1)
                store.create_dir(parent, recursive=True)
                draft = f"{parent}/_{name}.{uuid.uuid4().hex[:12]}"
                with store.open_output_stream(draft) as out:
                    out.write((value or "\n").encode())
                store.move(draft, f"{parent}/{name}")
            yield batch.select(["path"])

    return materialize(docs.select("path", "value").mapInArrow(write, "path string"), "landed")


def read_documents(paths: DataFrame, root: str) -> DataFrame:
    """The files ``root/path`` of a table of paths, as (path, value). No folder is listed."""
    uri = files.qualified(paths.sparkSession, root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(f"{folder}/{path}") as file:
                    yield pa.RecordBatch.from_pydict({"path": [path], "value": [file.read().decode("utf-8", "replace")]})

    return paths.select("path").mapInArrow(read, "path string, value string")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there, for use in tasks."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if re.match("file:/(?!/)", uri) else uri)


def read_place_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A place catalog kept as one JSON object of city name -> place id.

    Each file is read whole and exploded into (city, place_id) rows.
    """
    text = spark.read.text(path, wholetext=True)
    pairs = F.from_json(F.col("value"), "map<string,string>")
    return (text.select(F.explode(pairs).alias("city", "place_id"))
            .where(F.col("city").isNotNull() & F.col("place_id").isNotNull()))
