"""Small file-system helpers over Hadoop's FileSystem API.

They go through the session's Hadoop configuration, so the same calls work on
a local disk, HDFS or an object store. Written tables use two commit rules:

* a folder counts as written once Spark has put its ``_SUCCESS`` marker in it
  (Spark writes the marker last, at job commit);
* a table kept in versions lives in ``<root>/v=<n>`` folders, and readers take
  the greatest committed version, so a reader never sees a half-written one
  and a stopped writer leaves only an uncommitted folder that is ignored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when Spark finished writing ``folder`` (its ``_SUCCESS`` exists)."""
    return exists(spark, f"{folder}/{SUCCESS}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if absent)."""
    fs, hpath = _path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def file_listing(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every data file under ``folder``.

    Hidden files (``_`` or ``.`` prefixes) are skipped, as Spark's readers do.
    """
    fs, hpath = _path(spark, folder)
    if not fs.exists(hpath):
        return []
    found: list[tuple[str, int, int]] = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        found.append((status.getPath().toString(), int(status.getLen()),
                      int(status.getModificationTime())))
    return sorted(found)


def stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Length and modification time of a file or folder itself, in one call; None if absent."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    return int(status.getLen()), int(status.getModificationTime())


def content_stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes when files are added to, replaced or removed under ``path``.

    The file system sums the files up itself, so no listing reaches Python.
    """
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return "absent"
    summary, status = fs.getContentSummary(hpath), fs.getFileStatus(hpath)
    return f"{summary.getFileCount()}-{summary.getLength()}-{status.getModificationTime()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one call (used for stage markers)."""
    fs, hpath = _path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# -- versioned tables ---------------------------------------------------------
#
# A version folder is named ``v=<number>-<token>``; the token is new for every
# attempt, so a retried write never reuses a folder left by a stopped one.

def _version_number(name: str) -> int | None:
    if not name.startswith("v="):
        return None
    head = name[2:].split("-", 1)[0]
    return int(head) if head.isdigit() else None


def version_folders(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, folder, committed) of every version under ``root``, by number."""
    found = []
    for name in child_names(spark, root):
        number = _version_number(name)
        if number is not None:
            folder = f"{root}/{name}"
            found.append((number, folder, is_committed(spark, folder)))
    return sorted(found)


def latest_version_path(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Folder of the greatest committed version (optionally below a number), or None."""
    done = [(n, f) for n, f, ok in version_folders(spark, root)
            if ok and (below is None or n < below)]
    return done[-1][1] if done else None


def committed_version(spark: SparkSession, root: str, number: int) -> str | None:
    """Folder of committed version ``number``, if one exists."""
    for n, folder, ok in version_folders(spark, root):
        if n == number and ok:
            return folder
    return None


def new_version_path(spark: SparkSession, root: str, number: int | None = None) -> str:
    """Folder for a new attempt at version ``number`` (default: above every existing one)."""
    if number is None:
        present = version_folders(spark, root)
        number = present[-1][0] + 1 if present else 1
    return f"{root}/v={number}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    """A time-ordered unique id for a run or load."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
