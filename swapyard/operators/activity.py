"""Who did what when: daily figures of the marketplace and how long its users stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.sources.tables import Market

#: Column of each table that names the user who acted by creating the row.
ACTORS = {"users": None, "ads": "seller_id", "offers": "owner_id", "user_activities": "user_id"}


def dated_rows(market: Market, tables: list[str]) -> DataFrame:
    """Rows with a creation date: ``table_name``, ``day`` and the ``user_id`` who acted, if any."""
    parts = []
    for table in tables:
        actor = F.col(ACTORS[table]) if ACTORS[table] else F.lit(None).cast("long")
        rows = market.table(table).where("created_date is not null")
        parts.append(rows.select(F.lit(table).alias("table_name"), F.to_date("created_date").alias("day"), actor.alias("user_id")))
    return reduce(DataFrame.unionByName, parts)


def daily_report(market: Market) -> DataFrame:
    """New rows of each table and different active users per day on which anything was created.

    Rows are counted per day and user first, which combines inside each task, so neither a busy day
    nor a busy user gathers in one place.
    """
    names = {"users": "new_users", "ads": "new_ads", "offers": "new_offers", "user_activities": "interactions"}
    counts = [F.count_if(F.col("table_name") == t).alias(n) for t, n in names.items()]
    per_user = dated_rows(market, list(ACTORS)).groupBy("day", "user_id").agg(*counts)
    return per_user.groupBy("day").agg(*[F.sum(n).alias(n) for n in names.values()], F.count("user_id").alias("active_users"))


def retention(market: Market) -> DataFrame:
    """Per sign-up month and later month: the users of that cohort, and those who were active."""
    joined = market.users.where("created_date is not null").select(
        F.col("id").alias("user_id"), F.trunc(F.to_date("created_date"), "month").alias("cohort")
    )
    members = joined.groupBy("cohort").agg(F.count("*").alias("members"))
    active = (
        dated_rows(market, ["ads", "offers", "user_activities"]).where("user_id is not null")
        .select("user_id", F.trunc("day", "month").alias("month")).distinct()
    )
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    per_month = (
        active.join(joined, "user_id").select("cohort", since.cast("long").alias("months_since")).where("months_since >= 0")
        .groupBy("cohort", "months_since").agg(F.count("*").alias("active_users"))
    )
    return per_month.join(members, "cohort").select("cohort", "months_since", "members", "active_users")
