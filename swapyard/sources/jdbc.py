"""Relational databases over JDBC: reading the tables and appending inserted rows.

Reads are split into ``num_partitions`` ranges of a numeric column (``id`` by default), so
each executor reads its own slice and filters and column choices are pushed into the
database's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapyard.schemas import TABLES


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest ``column`` value, asked of the database in one query."""
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    table: str | None = None,
    column: str = "id",
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    **properties: str,
) -> DataFrame:
    """Read marketplace table ``name`` (stored as ``table``) in parallel ranges of ``column``.

    Only the declared columns are selected, in declared order; their types come from the
    database and are cast to the declared ones.
    """
    table = table or name
    lo, hi = bounds or key_bounds(spark, url, table, column, properties)
    df = spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=num_partitions, properties=properties,
    )
    schema = TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", **properties: str) -> None:
    """Append rows (new ads, offers or activities) to a database table."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
