"""The monthly load: one set of market tables, kept current by applying each month's writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapyard.functions.clock import resolve_now, timestamp_literal
from swapyard.operators import validation, writes
from swapyard.sources.commands import distinct_commands, parse_bodies
from swapyard.sources.storage import new_run_dir, paths_like, write_once
from swapyard.sources.tables import read_named
from swapyard.streaming.io import read_batches, write_batch

TABLES = ["ads", "offers", "user_activities"]
_OUTCOMES = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("table_name", T.StringType()),
])


def _month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def _checked(log: DataFrame, now: Column) -> DataFrame:
    """One checked command per seq, with the time ``now`` that inserted rows get."""
    return validation.assess(parse_bodies(distinct_commands(log))).withColumn("now", now)


def monthly_market_load(spark: SparkSession, base: str, run: str | None = None,
                        now: dt.datetime | str | None = None) -> DataFrame:
    """Apply the months of the write log that the market in ``run`` has not seen yet; report all months.

    The first call starts the market with the stored tables of ``base``. Later calls read only the
    log from there. Afterwards ``<run>/tables/<n>`` holds ``ads``, ``offers`` and ``user_activities``
    as they are after the ``n``-th load, and ``<run>/rejected`` every refused command with its reason.

    All months that are due are checked together and each command keeps its month, so catching up
    takes no longer than one month of that size. A month counts as done once its outcomes are
    written, which happens last: whatever a stopped call leaves is taken up by the next one.
    Updates match rows of the starting tables only, and of a row's updates the largest seq wins,
    whichever month brought it. So the tables always follow from the start and all commands so far.
    """
    run = run or new_run_dir(spark, "monthly-load")
    start = [spark.read.parquet(write_once(read_named(spark, base, t), f"{run}/start/{t}")) for t in TABLES]
    log, stamp = read_named(spark, base, "write_commands"), timestamp_literal(resolve_now(now))
    while True:
        done = read_batches(spark, run, "outcomes", _OUTCOMES)
        months = [r.month for r in done.select("month").distinct().collect()]
        due = log.where(~_month("received_at").isin(months)) if months else log
        if due.isEmpty():
            break
        batch = len(paths_like(spark, f"{run}/outcomes/batch=*/_SUCCESS"))
        commands = spark.read.parquet(write_batch(_checked(due, stamp), run, "commands", batch))
        write_batch(validation.rejections(commands), run, "rejected", batch)
        outcomes = writes.apply_log(*start, commands, F.col("now")).outcomes
        dated = outcomes.join(commands.select("seq", _month("received_at").alias("month")), "seq")
        write_batch(dated.select(*_OUTCOMES.names), run, "outcomes", batch)
    if months:
        commands = read_batches(spark, run, "commands", _checked(log, stamp).schema)
        market = writes.apply_log(*start, commands, F.col("now"))
        loads = len(paths_like(spark, f"{run}/outcomes/batch=*/_SUCCESS"))
        for table in TABLES:
            write_once(getattr(market, table), f"{run}/tables/{loads}/{table}")
    return month_report(done, dict(zip(TABLES, start)))


def month_report(outcomes: DataFrame, start: dict[str, DataFrame]) -> DataFrame:
    """Per month: commands by outcome, and the size of each table after it."""
    counted = [F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "updated", "no_match", "rejected")]
    new = [F.count_if((F.col("outcome") == "inserted") & (F.col("table_name") == t)).alias(t) for t in start]
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sizes = [(F.sum(t).over(so_far) + table.count()).alias(t) for t, table in start.items()]
    return outcomes.groupBy("month").agg(*counted, *new).select("month", "inserted", "updated", "no_match", "rejected", *sizes)
