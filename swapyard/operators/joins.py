"""Join helpers for keys that are often null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on one key, spreading the rows whose key is null over all partitions.

    A shuffle sends every null key to the same partition; when half of the rows have no key
    (cash offers have no source ad), that one task would receive half of the table. A second
    join key spreads them by the left side's ``id``; it is 0 for rows that can match. On the
    right it is computed from the key, as Spark leaves a constant out of the shuffle. The
    right side's column names must differ from the left's.
    """
    spread = F.when(F.col(left_key).isNotNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("id"))
    keyed = left.withColumn("_spread", spread)
    other = right.withColumn("_zero", F.when(F.col(right_key).isNotNull(), F.lit(0).cast("long")))
    matches = (F.col(left_key) == F.col(right_key)) & (F.col("_spread") == F.col("_zero"))
    return keyed.join(other, matches, "left").drop("_spread", "_zero")
