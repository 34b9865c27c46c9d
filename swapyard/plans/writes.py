"""Write jobs: check a batch of raw write commands and apply it to new table snapshots.

Each job writes into a run folder and never over its input: the checked commands first (so the Python
JSON check runs once per command), then the outcomes, the refused commands (the quarantine) and the
new table. What it returns is read back from those folders. Callers may name the folder as ``run``;
otherwise it is a new one under the session's shared checkpoint folder. A job that was cut off goes on
after its last finished step when it is called again with the same ``run``, and a finished one
returns its result. :func:`swapyard.sources.storage.read_finished` reads the new tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions.clock import resolve_now, timestamp_literal
from swapyard.operators import history, past_pages, validation, writes
from swapyard.operators.browse import distinct_requests
from swapyard.sources.commands import distinct_commands, parse_bodies, parsed_command_log
from swapyard.sources.storage import materialize, new_run_dir, write_once
from swapyard.sources.tables import load_market, read_named

OFFER_OUTCOME_COLUMNS = [
    "seq", "outcome", "reason", "id", "type", "source_ads_id", "target_ads_id", "owner_id",
    "price", "status", "created_date",
]
AD_OUTCOME_COLUMNS = [
    "seq", "outcome", "reason", "id", "name", "type", "short_description", "description",
    "image_url", "seller_id", "location_distance", "status", "collection_id", "created_date",
]
ACTIVITY_OUTCOME_COLUMNS = [
    "seq", "outcome", "reason", "id", "ads_id", "user_id", "action_type", "created_date",
]


def _raw_commands(spark: SparkSession, base: str, kinds: Sequence[str] | None) -> DataFrame:
    raw = read_named(spark, base, "write_commands")
    return raw if kinds is None else raw.where(F.col("kind").isin(list(kinds)))


def _assessed(spark: SparkSession, base: str, kinds: Sequence[str] | None) -> DataFrame:
    return validation.assess(parse_bodies(distinct_commands(_raw_commands(spark, base, kinds))))


def checked_commands(spark: SparkSession, base: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Commands of ``kinds`` (all when None), one per seq, parsed and checked.

    The result is materialized in the shared checkpoint folder: the body check runs once
    per command, and filters on the outcome read stored columns instead of being rewritten
    into copies of the whole check expression.
    """
    return materialize(_assessed(spark, base, kinds))


def _write(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_once(df, path))


def stage_commands(spark: SparkSession, base: str, run: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Check commands once and keep the result in ``run``/commands for all later steps."""
    return _write(_assessed(spark, base, kinds), f"{run}/commands")


def _stamp(spark: SparkSession, run: str, now: dt.datetime | str | None) -> Column:
    """The time that inserted rows get: that of the first call for this run."""
    kept = _write(spark.range(1).select(timestamp_literal(resolve_now(now)).alias("now")), f"{run}/now")
    return timestamp_literal(kept.first().now)


def quarantine(commands: DataFrame, run: str) -> DataFrame:
    """Write refused commands, with seq, kind, reason and fields, to ``run``/rejected."""
    return _write(validation.rejections(commands), f"{run}/rejected")


def parse_command_log(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The write log, copies collapsed, each body parsed; non-object bodies quarantined."""
    run = run or new_run_dir(spark, "parse_command_log")
    log = _write(parsed_command_log(_raw_commands(spark, base, None)), f"{run}/log")
    _write(
        log.where(~F.col("parsed")).select(
            "seq", "kind", "body", F.lit("malformed_json").alias("reason")
        ),
        f"{run}/rejected",
    )
    return log


def validate_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """Required-field check of every command whose body is a JSON object."""
    return validation.required_field_report(checked_commands(spark, base))


def coerce_command_fields(spark: SparkSession, base: str) -> DataFrame:
    """Field conversion of every command that has its required fields."""
    return validation.conversion_report(checked_commands(spark, base))


def command_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Every command that would be refused, with the first reason."""
    return validation.rejections(checked_commands(spark, base))


def _insert_job(spark: SparkSession, base: str, kinds: list[str], table_name: str,
                columns: list[str], now: dt.datetime | str | None, run: str | None) -> DataFrame:
    named, run = run is not None, run or new_run_dir(spark, "insert-" + "-".join(kinds))
    stamp = _stamp(spark, run, now) if named else timestamp_literal(resolve_now(now))
    commands = stage_commands(spark, base, run, kinds)
    table = read_named(spark, base, table_name)
    outcomes = _write(writes.insert_outcomes(commands, kinds, table, stamp), f"{run}/outcomes")
    _write(writes.appended(table, outcomes), f"{run}/{table_name}")
    quarantine(commands, run)
    return outcomes.select(*columns)


def create_ads(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
               run: str | None = None) -> DataFrame:
    """Check ad-creation commands and insert the valid ones into a new ads snapshot."""
    return _insert_job(spark, base, ["ads.create"], "ads", AD_OUTCOME_COLUMNS, now, run)


def create_goods_offers(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
                        run: str | None = None) -> DataFrame:
    """Check swap-offer commands and insert them as Goods offers without a price."""
    return _insert_job(spark, base, ["offer.goods"], "offers", OFFER_OUTCOME_COLUMNS, now, run)


def create_cash_offers(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
                       run: str | None = None) -> DataFrame:
    """Check money-offer commands and insert them as Cash offers without a source ad."""
    return _insert_job(spark, base, ["offer.cash"], "offers", OFFER_OUTCOME_COLUMNS, now, run)


def import_offers(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
                  run: str | None = None) -> DataFrame:
    """Check offer imports and insert them untyped, keeping their own creation time."""
    return _insert_job(spark, base, ["offer.import"], "offers", OFFER_OUTCOME_COLUMNS, now, run)


def record_interactions(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
                        run: str | None = None) -> DataFrame:
    """Check interaction commands and append them to user_activities, repeats included."""
    return _insert_job(spark, base, ["ads.interaction"], "user_activities", ACTIVITY_OUTCOME_COLUMNS, now, run)


def record_likes(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
                 run: str | None = None) -> DataFrame:
    """Check like commands (a user and an ad) and append each as a like."""
    return _insert_job(spark, base, ["ads.heart"], "user_activities", ACTIVITY_OUTCOME_COLUMNS, now, run)


def update_ads(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Apply ad updates, last valid per ad winning; returns the new ads table."""
    run = run or new_run_dir(spark, "update_ads")
    commands = stage_commands(spark, base, run, ["ads.update"])
    quarantine(commands, run)
    return _write(writes.update_ads(read_named(spark, base, "ads"), commands), f"{run}/ads")


def update_offer_status(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Apply offer status commands, last valid per offer winning; returns the new offers."""
    run = run or new_run_dir(spark, "update_offer_status")
    commands = stage_commands(spark, base, run, ["offer.status"])
    quarantine(commands, run)
    return _write(
        writes.update_offer_status(read_named(spark, base, "offers"), commands), f"{run}/offers"
    )


def apply_command_log(spark: SparkSession, base: str, now: dt.datetime | str | None = None,
                      run: str | None = None) -> DataFrame:
    """Apply the whole write log; writes new ads, offers and user_activities and outcomes."""
    named, run = run is not None, run or new_run_dir(spark, "apply_command_log")
    stamp = _stamp(spark, run, now) if named else timestamp_literal(resolve_now(now))
    commands = stage_commands(spark, base, run)
    result = writes.apply_log(
        read_named(spark, base, "ads"), read_named(spark, base, "offers"),
        read_named(spark, base, "user_activities"), commands, stamp,
    )
    outcomes = _write(result.outcomes, f"{run}/outcomes")
    _write(result.ads, f"{run}/ads")
    _write(result.offers, f"{run}/offers")
    _write(result.user_activities, f"{run}/user_activities")
    quarantine(commands, run)
    return outcomes


def ad_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state that each stored ad has been in, from its creation to its last update."""
    return history.ad_versions(read_named(spark, base, "ads"), checked_commands(spark, base, ["ads.update"]))


def ad_pages_as_seen(spark: SparkSession, base: str) -> DataFrame:
    """The page each detail request showed, before later commands changed the ad or its offers."""
    requests = distinct_requests(read_named(spark, base, "view_requests"), ["detail"])
    return past_pages.pages_as_seen(requests, load_market(spark, base), checked_commands(spark, base))
