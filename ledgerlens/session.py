"""Spark session settings and the shared working folder of the jobs.

Jobs that write (merged orders, clean lines, the fact, the star snapshot,
streaming checkpoints) keep their files under the folder the cluster names
in ``spark.checkpoint.dir``, so every executor sees the same storage. That
setting is read from the session; only a local session without it gets a
fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans joins
# from the measured size of each shuffle stage, coalesces small partitions and
# splits skewed ones (a hot product or reseller can carry a large share of lines).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds while this is open."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without that setting
    gets a new folder, which is then set as its checkpoint folder; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def workspace(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A stable folder for the tables derived from the extracts in ``source_dir``.

    Each source location gets its own folder, so re-running a job over the
    same extracts finds its earlier output (and stays idempotent), while jobs
    over different extracts never mix.
    """
    location = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([shared_dir(spark), "ledgerlens", digest, *parts])
