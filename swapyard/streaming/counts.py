"""Running counts kept in streaming state as a table grows.

The aggregation state lives in the checkpoint; each micro-batch writes the counts it
changed (update mode), and the current count of a key is the one from its latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapyard.streaming.io import write_batch


def running_counts(rows: DataFrame, keys: Sequence[str], name: str, output: str,
                   checkpoint: str) -> StreamingQuery:
    """Count rows per non-null ``keys`` continuously; no row is dropped for its time."""
    keyed = rows
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, "counts", batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_counts(written: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Each key's count from the latest batch that changed it."""
    return written.groupBy(*keys).agg(F.max_by(name, "batch").cast("bigint").alias(name))
