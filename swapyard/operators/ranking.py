"""Exact 1-based positions within groups, safe for groups of any size.

A window ``row_number()`` over ``partitionBy(group)`` sorts each group in one task, so a
collection holding a quarter of all ads would be sorted by a single task. Here the rows are
range-partitioned on (group, order) instead, so a large group spreads over many partitions.
Each partition numbers its rows in sorted order; a small per-(partition, group) table then
says how many rows of the same group lie in earlier partitions, and that offset is added.

The numbering uses ``monotonically_increasing_id``, whose upper bits are the partition index
and lower bits the row index inside the partition. The numbered rows are written once to the
shared folder and read back, so the counts and the positions come from the very same
numbering; the range shuffle has a fixed number of partitions, so adaptive execution never
coalesces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.sources.storage import materialize

_LOCAL_BITS = 33


def newest_first(date_col: str = "created_date", id_col: str = "id") -> list[Column]:
    """Creation time descending with null times first; equal times by id descending."""
    return [F.col(date_col).desc_nulls_first(), F.col(id_col).desc()]


def oldest_first(date_col: str = "created_date", id_col: str = "id") -> list[Column]:
    """The exact reverse of :func:`newest_first`."""
    return [F.col(date_col).asc_nulls_last(), F.col(id_col).asc()]


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str = "row_num",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based position within its ``by`` group under ``order``.

    ``order`` must be a total order within each group (end it with a unique key). With no
    ``by`` columns the position is global. Null group values form a group of their own.
    Pass narrow rows: they are written once to the shared folder on the way.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_rid")
    )
    group = by or ["_all"]
    if not by:
        tagged = tagged.withColumn("_all", F.lit(0))
    tagged = materialize(tagged, "ranking")
    stats = tagged.groupBy("_part", *group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shift = stats.select(
        F.col("_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{c}") for c in group],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    cond = [F.col("_part") == F.col("_s_part")] + [
        F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in group
    ]
    out = tagged.join(shift, cond, "inner").withColumn(
        name, (F.col("_local") + F.col("_shift") + 1).cast("bigint")
    )
    drop = ["_part", "_local", "_s_part", "_shift"] + [f"_s_{c}" for c in group]
    if not by:
        drop.append("_all")
    return out.drop(*drop)


def group_sizes(df: DataFrame, by: str, name: str = "collection_size") -> DataFrame:
    """Rows per non-null ``by`` value, aggregated map-side first."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias(name))
