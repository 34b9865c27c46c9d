"""Erasing users from a market, as they may demand by law."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.operators import erasure
from swapyard.sources.storage import new_run_dir, write_once
from swapyard.sources.tables import read_named


def erase_users(spark: SparkSession, base: str, user_ids: Sequence[int] = (3, 5), run: str | None = None) -> DataFrame:
    """Leave out chosen users and all rows that name them, and return a receipt.

    The remaining rows of the five tables with users' ids and of the write log go to new folders in
    ``run``, one for each table; the input stays as it is until its owner replaces it. Rows that only
    point to an erased ad or offer stay. The receipt (``run``/receipt) has a row for each table and
    erased id, with the number of ``copies`` erased. Commands whose body is no JSON object stay too:
    ``run``/unattributed lists them for a check by hand.

    A job that was cut off goes on when called again with the same ``run`` and the same users.
    """
    run = run or new_run_dir(spark, "erase_users")
    asked = sorted(set(user_ids))

    def write(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_once(df, f"{run}/{name}"))

    begun = write(spark.createDataFrame([(asked,)], "user_ids array<long>"), "request").first().user_ids
    if begun != asked:
        raise ValueError(f"{run} erases other users: {begun}")
    receipts = []
    for name in erasure.USER_COLUMNS:
        table = read_named(spark, base, name)
        named = erasure.names_user(name, asked)
        write(table.where(~named), name)
        erased = table.where(named).groupBy(F.col(erasure.row_key(name)).alias("row_id")).agg(F.count("*").alias("copies"))
        receipts.append(erased.select(F.lit(name).alias("table_name"), "row_id", "copies"))
    commands = read_named(spark, base, "write_commands")
    marked = write(erasure.marked_commands(commands, asked), "marked_commands")
    named = marked.where("readable")
    write(commands.join(named.select("seq"), "seq", "left_anti").select(*commands.columns), "write_commands")
    write(marked.where("not readable").select("seq", "kind", "copies").orderBy("seq"), "unattributed")
    receipts.append(named.select(F.lit("write_commands").alias("table_name"), F.col("seq").alias("row_id"), "copies"))
    return write(reduce(DataFrame.unionByName, receipts), "receipt")
