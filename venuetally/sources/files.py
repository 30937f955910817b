"""Small file-system helpers over the Hadoop FileSystem of the session.

Only paths travel through the driver; file contents never do.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark's file sources report it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def move(spark: SparkSession, src: str, dest: str) -> None:
    """Move one file onto ``dest`` with an atomic rename that replaces any
    file already there."""
    sc = spark.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    s, d = _path(spark, src), _path(spark, dest)
    fs = d.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(s, d, options)


def switch_folder(spark: SparkSession, draft: str, path: str) -> str | None:
    """Put folder ``draft`` in the place of ``path``. Returns where the folder that was there is now, if any."""
    fs, p = _fs(spark, path)
    earlier = None
    if fs.exists(p):
        earlier = f"{path}.before-{uuid.uuid4().hex[:12]}"
        _rename(fs, p, _path(spark, earlier))
    _rename(fs, _path(spark, draft), p)
    return earlier


def _rename(fs, src, dest) -> None:
    if not fs.rename(src, dest):
        raise OSError(f"could not move {src.toString()} to {dest.toString()}")


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file in one step, unless there is one at ``path``; whether it was written."""
    sc = spark.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    target = _path(spark, path)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target.getParent())
    draft = _path(spark, f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    options = sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(draft, target, options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception.getClass().getName()):
            return False
        raise
    return True


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this package created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]
