"""Stream sources and the per-batch folders streams write to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from swapyard.schemas import TABLES
from swapyard.sources.storage import is_folder, paths_like, write_once
from swapyard.sources.tables import table_path


def read_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under ``base`` as a file stream with its declared schema.

    A table stored as a folder streams every file added to it; a table stored as one
    Parquet file streams that file alone.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLES[name])
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base)


def write_batch(df: DataFrame, root: str, part: str, batch_id: int) -> str:
    """Write one micro-batch's rows of ``part``, unless the batch is a replay of a finished one."""
    return write_once(df, f"{root}/{part}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    """The rows of ``part`` in all finished batches, empty when there are none.

    A column ``batch`` of ``schema`` gets the number of each row's batch.
    """
    folders = [p.removesuffix("/_SUCCESS") for p in paths_like(spark, f"{root}/{part}/batch=*/_SUCCESS")]
    if not folders:
        return spark.createDataFrame([], schema)
    batch = F.regexp_extract("_metadata.file_path", r"/batch=(\d+)[^/]*/[^/]*$", 1).cast("int").alias("batch")
    return spark.read.parquet(*folders).select(*[batch if f.name == "batch" else f.name for f in schema.fields])


def run_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
