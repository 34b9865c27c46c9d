"""Where jobs put the folders they write: new snapshots, quarantines and stream state.

Jobs write to the run folder that their caller names, or to a new one under the shared folder that
the cluster names as its checkpoint directory (``spark.checkpoint.dir``), so a lost executor never
takes written output with it. Only a local-mode session without that setting gets a fresh temporary
folder instead.

A write is finished once its folder holds ``_SUCCESS``. What a stopped run left half written is
never read and never deleted: the next run writes beside it, to ``<folder>~1`` and so on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set to a new temporary folder in local mode only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="swapyard-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no other run uses."""
    return f"{shared_root(spark)}/swapyard/{label}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Compute ``df`` once into a new folder under the shared root and read it back.

    Used for narrow intermediate results (ranks, chosen ads, checked commands) that several
    branches of a plan read: each branch scans the same stored rows instead of recomputing
    them, the lineage is cut, and a lost executor does not force the upstream sorts and
    shuffles to run again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class UnfinishedWrite(ValueError):
    """A folder holds no finished write."""


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern with ``*``, in order, in any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def is_folder(spark: SparkSession, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    storage = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(path) and storage.getFileStatus(path).isDirectory()


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder of the first finished write to ``path``, or None."""
    whole = [*paths_like(spark, f"{path}/_SUCCESS"), *paths_like(spark, f"{path}~*/_SUCCESS")]
    return whole[0].removesuffix("/_SUCCESS") if whole else None


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` unless an earlier run has finished that, and return the folder."""
    spark = df.sparkSession
    folder = finished(spark, path)
    if folder is None:
        begun = len(paths_like(spark, path)) + len(paths_like(spark, f"{path}~*"))
        folder = f"{path}~{begun}" if begun else path
        df.write.parquet(folder)
    return folder


def read_finished(spark: SparkSession, path: str) -> DataFrame:
    """A table that a job wrote to ``path``; fails if the write was never finished."""
    folder = finished(spark, path)
    if folder is None:
        raise UnfinishedWrite(f"no finished write in {path}")
    return spark.read.parquet(folder)
