"""The raw write log and the request log as delivered: repeated deliveries collapse here.

Rows sharing a ``seq`` (commands) or a ``request_id`` (requests) are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions.json_body import inspect_bodies
from swapyard.operators.validation import ALL_FIELDS
from swapyard.schemas import WRITE_COMMANDS


def distinct_commands(commands: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per seq with ``copies``, the number of times it was delivered.

    Rows sharing a seq are exact copies, so grouping on all columns collapses them; the
    hash aggregation combines map-side, so a command delivered a million times is reduced
    inside each task before the shuffle. The distinct commands are then hash-partitioned on
    ``seq`` into a fixed number of partitions (the session's shuffle partitions by default):
    the body check that follows is CPU work per command, and a fixed count keeps it spread
    over that many tasks instead of letting adaptive execution merge a small log into one.
    """
    spark = commands.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = commands.groupBy("seq", "kind", "path_id", "received_at", "body").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return distinct.repartition(n, "seq").select(
        "seq", "kind", "path_id", "received_at", "body", "copies"
    )


def parse_bodies(commands: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body is one JSON object), its sorted distinct ``keys``, ``kinds`` and ``texts``.

    The last two hold the type and the text of every field that some kind of command has.
    """
    inspected = commands.withColumn("_inspected", inspect_bodies(F.col("body"), ALL_FIELDS))
    return inspected.withColumn("parsed", F.col("_inspected.keys").isNotNull()).select("*", "_inspected.*").drop("_inspected")


def parsed_command_log(commands: DataFrame) -> DataFrame:
    """The write log with copies collapsed and bodies parsed."""
    return parse_bodies(distinct_commands(commands)).select(
        "seq", "kind", "path_id", "received_at", "body", "copies", "parsed", "keys"
    )


def read_command_lines(spark: SparkSession, path: str) -> DataFrame:
    """Commands stored as JSON Lines, one object per line holding the write-log columns.

    A line that is not exactly one JSON object carrying ``seq``, ``kind``, ``body`` and
    ``received_at`` cannot be placed in the log; it comes back with every column null but
    ``body``, which holds the raw line, so callers can quarantine it.
    """
    lines = spark.read.text(path)
    parsed = lines.select(
        F.col("value").alias("_line"),
        F.from_json(
            "value", WRITE_COMMANDS, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
        ).alias("_c"),
        inspect_bodies(F.col("value"))["keys"].isNotNull().alias("_whole"),
    )
    placed = (
        F.col("_whole") & F.col("_c.seq").isNotNull() & F.col("_c.kind").isNotNull()
        & F.col("_c.body").isNotNull() & F.col("_c.received_at").isNotNull()
    )
    return parsed.select(
        F.when(placed, F.col("_c.seq")).alias("seq"),
        F.when(placed, F.col("_c.kind")).alias("kind"),
        F.when(placed, F.col("_c.path_id")).alias("path_id"),
        F.when(placed, F.col("_c.body")).otherwise(F.col("_line")).alias("body"),
        F.when(placed, F.col("_c.received_at")).alias("received_at"),
    )


def unplaceable_lines(lines: DataFrame) -> DataFrame:
    """Lines of :func:`read_command_lines` that hold no command, refused as ``malformed_json``.

    Each keeps its raw text, so the sender can be told exactly what was not accepted.
    """
    return lines.where(F.col("seq").isNull()).select(
        F.col("body").alias("raw"), F.lit("malformed_json").alias("reason")
    )


def placed_lines(lines: DataFrame) -> DataFrame:
    """Lines of :func:`read_command_lines` that hold a command, as write-log rows."""
    return lines.where(F.col("seq").isNotNull())
