"""Writes token ids as binary record files with an index, and reads them back.

A record is the length of its data (8 bytes), a masked checksum of the length
(4 bytes), the data, and a masked checksum of the data (4 bytes). The data are
the ids of one document in the fewest bytes that hold the vocabulary's largest
id. All numbers are little-endian; a checksum is the CRC-32 rotated right by 15
bits plus a constant, so that a checksum of data that holds checksums stays
useful. The index is a Parquet table with the place of each record, so that
documents can be read in any order, by many tasks at once.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.llm.tokens import encoder, tokenizer_file
from venuetally.session import work_dir

# Added to rotated checksums.
MASK_DELTA = 0xA282EAD8

# Bytes around the data of a record.
FRAME = 16

# Bytes written or handed on at once.
CHUNK = 1 << 23

INDEX = "doc_id long, part int, file string, first long, n_tokens long, offset long, size long, width int"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; a ValueError if it is damaged."""
    length, check = record[:8], record[8:12]
    data = record[12:-4]
    if (struct.pack("<I", masked_checksum(length)) != check or struct.unpack("<Q", length)[0] != len(data)
            or struct.pack("<I", masked_checksum(data)) != record[-4:]):
        raise ValueError("damaged record")
    return data


def write_records(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Write all documents (doc_id, text) in ascending order of doc_id.

    ``folder`` must be new and reachable from all executors: record files go
    to ``folder/records``, the index to ``folder/index``. A file belongs to one
    attempt of one task, and only files of attempts that succeeded are in the
    index, so a lost executor leaves an unused file at most. Null texts count
    as empty and hold the end id alone; repeated rows are written each.
    """
    records = f"{folder}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(records)
        store.create_dir(root, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        encode = encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        out, offset, first = None, 0, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                out = out or store.open_output_stream(f"{root}/{name}", buffer_size=CHUNK)
                ids = encode.document(text)
                record = frame(ids.astype(f"<u{width}").tobytes())
                out.write(record)
                rows.append((doc_id, part, name, first, len(ids), offset, len(record), width))
                offset, first = offset + len(record), first + len(ids)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
        if out:
            out.close()

    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in INDEX.split(", "))])
    names = schema.names
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``, the ids of all documents before each."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before")))
    return index.join(parts, "part").withColumn("start", F.col("__before") + F.col("first")).drop("__before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start and ids (little-endian unsigned 32-bit) of the indexed records.

    ``index`` is ``read_index`` or any choice of its rows. Records that lie
    close together are read by the same task; damaged ones are an error.
    """
    records = f"{folder}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(records)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for r in batch.to_pylist():
                if r["file"] != name:
                    name, file = r["file"], store.open_input_file(f"{root}/{r['file']}")
                data = unframe(file.read_at(r["size"], r["offset"]))
                ids = np.frombuffer(data, dtype=f"<u{r['width']}").astype("<u4").tobytes()
                rows.append({"doc_id": r["doc_id"], "start": r["start"], "ids": ids})
                held += len(ids)
                if held > CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    near = F.expr(f"offset div {4 * CHUNK}")
    return (index.repartition("file", near).sortWithinPartitions("file", "offset")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def recorded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents and returns what the files hold of each."""
    folder = work_dir(spark, "token-records")
    write_records(common.read_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    found = read_records(read_index(spark, folder), folder)
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
