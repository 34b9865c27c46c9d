"""Reference checks: the tables declare relationships that nothing enforces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.sources.tables import Market

# (table, column, referenced table): every link between the five tables, including the
# ad given in exchange for a swap offer.
LINKS = [
    ("ads", "collection_id", "collections"),
    ("ads", "seller_id", "users"),
    ("offers", "target_ads_id", "ads"),
    ("offers", "source_ads_id", "ads"),
    ("offers", "owner_id", "users"),
    ("user_activities", "ads_id", "ads"),
    ("user_activities", "user_id", "users"),
]


def references(market: Market, table: str) -> DataFrame:
    """Every non-null reference of a table's rows: ``id``, ``column_name``, ``parent``, ``value``."""
    links = [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("parent"), F.col(c).alias("value"))
        for t, c, p in LINKS if t == table
    ]
    rows = market.table(table).select("id", F.inline(F.array(*links)))
    return rows.where(F.col("value").isNotNull()).select(F.lit(table).alias("table_name"), "*")


def dangling_references(market: Market) -> DataFrame:
    """One row per (row, link) whose value points nowhere: table, row id, column, value.

    Referenced values and existing ids are grouped together first; a value without an id points
    nowhere. That aggregate combines map-side, so an ad referenced by a tenth of all rows becomes
    a few values before any shuffle. A second pass over the tables picks out the rows with a
    dangling value, by an inner join, which reads each table once.
    """
    children = list(dict.fromkeys(t for t, _, _ in LINKS))
    parents = list(dict.fromkeys(p for _, _, p in LINKS))
    rows = reduce(DataFrame.unionByName, [references(market, t) for t in children])
    ids = reduce(DataFrame.unionByName, [
        market.table(p).select(F.lit(p).alias("parent"), F.col("id").alias("value"), F.lit(True).alias("exists"))
        for p in parents
    ])
    values = rows.select("parent", "value", F.lit(False).alias("exists")).unionByName(ids)
    known = values.groupBy("parent", "value").agg(F.max("exists").alias("exists"))
    found = rows.join(known.where(~F.col("exists")).drop("exists"), ["parent", "value"])
    return found.select("table_name", "id", "column_name", "value")
