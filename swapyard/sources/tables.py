"""Reading the marketplace tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapyard.schemas import MARKET_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one ``<name>.parquet`` per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless every declared column is stored, under the same name and type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema; extra stored columns are not read.

    The stored schema is taken from the Parquet footers (no data is scanned) and checked
    first, because a declared schema alone would turn a missing column into nulls.
    """
    declared = TABLES[name]
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name), name)


@dataclass(frozen=True)
class Market:
    """One consistent snapshot of the five marketplace tables."""

    collections: DataFrame
    users: DataFrame
    ads: DataFrame
    offers: DataFrame
    user_activities: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Market":
        current = {n: self.table(n) for n in MARKET_TABLES}
        current.update(tables)
        return Market(**current)


def load_market(spark: SparkSession, base: str) -> Market:
    """Load the five marketplace tables stored under ``base``."""
    return Market(**{n: read_named(spark, base, n) for n in MARKET_TABLES})


def snapshot_counts(market: Market) -> DataFrame:
    """One row per table: its name and the number of rows read, nulls and repeats included."""
    parts = [
        market.table(n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in MARKET_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
