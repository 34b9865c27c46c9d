"""Finding every row that names certain users, in the tables and in the two logs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.functions.json_body import OTHER, inspect_bodies, integer_text

#: Columns that hold a user's id, by table.
USER_COLUMNS = {
    "users": ["id"], "ads": ["seller_id"], "offers": ["owner_id"], "user_activities": ["user_id"],
    "view_requests": ["seller_id", "viewer_id"],
}
#: Fields of a write command's body that hold a user's id.
USER_FIELDS = ["seller_id", "owner_id", "user_id"]


def row_key(table: str) -> str:
    return {"view_requests": "request_id", "write_commands": "seq"}.get(table, "id")


def any_of(values: Sequence[Column], user_ids: Sequence[int]) -> Column:
    """Whether one of ``values`` is among ``user_ids``; null names nobody."""
    return reduce(Column.__or__, [F.coalesce(v.isin(list(user_ids)), F.lit(False)) for v in values])


def names_user(table: str, user_ids: Sequence[int]) -> Column:
    """Whether a row of ``table`` (any but the write log) names one of the users."""
    return any_of([F.col(c) for c in USER_COLUMNS[table]], user_ids)


def marked_commands(commands: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Commands that name one of the users or can't be read: ``seq``, ``kind``, ``readable``, ``copies``.

    A field counts if it is an integral number or a string holding an integer, in commands of
    every kind, whether they would be accepted or not. A body that is no JSON object can't be
    attributed to anybody. The result holds nothing that the users sent.
    """
    body = inspect_bodies(F.col("body"), USER_FIELDS)
    read = commands.select("seq", "kind", body.alias("body"))
    ids = [
        integer_text(F.when(F.substring("body.kinds", i + 1, 1) != OTHER, F.col("body.texts")[i]))
        for i in range(len(USER_FIELDS))
    ]
    marked = read.select("seq", "kind", F.col("body.keys").isNotNull().alias("readable"), any_of(ids, user_ids).alias("named"))
    return marked.where("named or not readable").groupBy("seq", "kind", "readable").agg(F.count("*").alias("copies"))
