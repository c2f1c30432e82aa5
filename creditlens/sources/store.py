"""Tables written by the jobs, under the cluster's shared checkpoint folder.

Jobs write their outputs (clean tables, quarantines, features, scores) below
``spark.checkpoint.dir``, the folder every executor can reach.  A table is a
folder of *snapshots*: each run writes a complete new snapshot and marks it
with Spark's ``_SUCCESS`` file; readers take the latest finished snapshot.
Nothing is deleted, so a rerun over the same input yields an identical
latest snapshot and adds no row twice, and a crash mid-write leaves the
previous snapshot in force.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "creditlens"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def source_key(data_dir: str) -> str:
    """Short stable name of an input folder, so tables kept per source do not mix."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def table_root(spark: SparkSession, *parts: str) -> str:
    """Folder of a job's table below the shared root."""
    return "/".join([shared_root(spark), APP_FOLDER, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def input_key(spark: SparkSession, *paths: str) -> str:
    """Short name of the present content of some inputs: their files' names, sizes and times."""
    found = []
    for path in paths:
        p, fs = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:16]


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its path."""
    name = f"snapshot={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest finished snapshot of the table at ``root``, if any."""
    for name in reversed(list_children(spark, root)):
        if name.startswith("snapshot=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_snapshot(spark, root)
    return spark.read.parquet(path) if path else None
