"""Writing the intermediate results of jobs that shuffle about as much data as they read."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from swapyard.sources import storage

#: Folders of the tables that this process wrote and may delete again.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder, read it back and let go of the shuffles behind it.

    Spark deletes a shuffle's files once the driver's garbage collector finds it unused, which
    may take half an hour on a large heap. Until then, the disks of the executors hold the
    shuffles of all steps at once, so a collection is asked for after each step.
    """
    spark = df.sparkSession
    folder = storage.new_run_dir(spark, label)
    df.write.parquet(folder)
    stored = spark.read.parquet(folder)
    _FOLDERS[stored] = folder
    spark.sparkContext._jvm.java.lang.System.gc()
    return stored


def release(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` returned.

    Everything computed from them must have been written before, since a lost executor would make
    Spark read them again.
    """
    for table in tables:
        sc = table.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
