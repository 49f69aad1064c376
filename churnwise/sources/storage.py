"""Small file-system helpers on the cluster's Hadoop file system.

Used for completion markers, version pointers and listing version folders,
so that the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


#: A complete new text that has not yet taken the old one's place.
_SIDE = ".new"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (Spark's ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it.

    The text becomes a complete side file before the old one goes. If the write stops in between,
    the side file counts (see ``read_text``), so there is always an old or a new text.
    """
    fs, jpath = _fs_and_path(spark, path)
    side, part = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + end) for end in (_SIDE, ".part"))
    if fs.exists(side) and not fs.exists(jpath):
        fs.rename(side, jpath)
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.delete(side, False)
    fs.rename(part, side)
    fs.delete(jpath, False)
    fs.rename(side, jpath)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        _, jpath = _fs_and_path(spark, path + _SIDE)  # a write stopped before its last step
        if not fs.exists(jpath):
            return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller has made itself."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def signature(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of input files (names, sizes, modification times).

    Stage outputs derived from the inputs are stored under it, so changed
    inputs never meet outputs of older ones.
    """
    parts = []
    for p in paths:
        fs, jpath = _fs_and_path(spark, p)
        if not fs.exists(jpath):
            parts.append(f"{p}:missing")
            continue
        # One call lists all files; a partition folder's own time changes with its files.
        listed = spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf(fs.listStatus(jpath))
        parts.append(re.sub(r"access_time=\d+", "", listed))
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:12]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())
