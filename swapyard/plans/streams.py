"""Stream jobs run to completion: each processes everything available and stops.

Each job streams the log under ``base`` into a run folder (output and checkpoint), then returns the
final result read back from the written batches. Without ``run`` it takes a new folder under the
session's shared checkpoint folder. Called again with the same ``run``, it goes on where it stopped:
only what has arrived since is processed, and the result covers everything since the first call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from swapyard.plans.writes import (
    ACTIVITY_OUTCOME_COLUMNS, AD_OUTCOME_COLUMNS, OFFER_OUTCOME_COLUMNS,
)
from swapyard.schemas import OFFER_ITEM, TABLES
from swapyard.sources.storage import materialize, new_run_dir
from swapyard.sources.tables import load_market, read_named
from swapyard.streaming import commands as sc
from swapyard.streaming import counts, requests
from swapyard.streaming.io import read_batches, read_stream

_TYPES = {
    "seq": T.LongType(), "outcome": T.StringType(), "reason": T.StringType(),
    "kind": T.StringType(), "table_name": T.StringType(), "row_id": T.LongType(),
}


def _outcome_schema(columns: list[str], table: str) -> T.StructType:
    table_types = {f.name: f.dataType for f in TABLES[table].fields}
    return T.StructType([T.StructField(c, _TYPES.get(c) or table_types[c]) for c in columns])


def _ingest(spark: SparkSession, base: str, kinds: list[str], table: str, columns: list[str], run: str | None) -> DataFrame:
    run = run or new_run_dir(spark, "stream-" + "-".join(kinds))
    sc.ingest(read_stream(spark, base, "write_commands"), kinds, read_named(spark, base, table),
              f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", "outcomes", _outcome_schema(columns, table))


def stream_create_ads(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Ad-creation commands checked and appended to ads as they arrive."""
    return _ingest(spark, base, ["ads.create"], "ads", AD_OUTCOME_COLUMNS, run)


def stream_create_offers(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Goods and cash offer commands, sharing one id range, appended to offers."""
    return _ingest(spark, base, ["offer.goods", "offer.cash"], "offers", OFFER_OUTCOME_COLUMNS, run)


def stream_record_interactions(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Interaction commands appended to user_activities, repeats included."""
    return _ingest(spark, base, ["ads.interaction"], "user_activities", ACTIVITY_OUTCOME_COLUMNS, run)


def _updates(spark: SparkSession, base: str, kind: str, table: str, run: str | None) -> DataFrame:
    run = run or new_run_dir(spark, "stream-" + kind)
    sc.stream_updates(read_stream(spark, base, "write_commands"), kind, f"{run}/out", f"{run}/checkpoint")
    key = sc.UPDATE_KEYS[kind]
    fields = sc.UPDATE_FIELDS[kind]
    types = {f.name: f.dataType for f in TABLES["ads"].fields}
    schema = T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
         T.StructField("reason", T.StringType()), T.StructField(key, T.LongType())]
        + [T.StructField(f, types[f]) for f in fields]
    )
    changes = read_batches(spark, f"{run}/out", "changes", schema)
    current = sc.current_table(read_named(spark, base, table), changes, kind)
    return materialize(current, f"current-{table}")


def stream_update_ads(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Ad updates applied continuously; the current ads table, last valid seq winning."""
    return _updates(spark, base, "ads.update", "ads", run)


def stream_update_offer_status(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Offer status commands applied continuously; the current offers table."""
    return _updates(spark, base, "offer.status", "offers", run)


def stream_command_log(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The whole write log applied continuously; one outcome per command."""
    run = run or new_run_dir(spark, "stream-command-log")
    m = load_market(spark, base)
    sc.stream_log(read_stream(spark, base, "write_commands"), m.ads, m.offers, m.user_activities,
                  f"{run}/out", f"{run}/checkpoint")
    schema = T.StructType([T.StructField(c, _TYPES[c]) for c in
                           ["seq", "kind", "outcome", "reason", "table_name", "row_id"]])
    return read_batches(spark, f"{run}/out", "outcomes", schema)


def _card_schema(with_route: bool) -> T.StructType:
    fields = [T.StructField("request_id", T.LongType())]
    if with_route:
        fields.append(T.StructField("route", T.StringType()))
    fields += [
        T.StructField("row_num", T.LongType()), T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("short_description", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image_url", T.ArrayType(T.StringType())),
        T.StructField("seller_name", T.StringType()),
        T.StructField("location_distance", T.DoubleType()),
        T.StructField("is_like", T.BooleanType()), T.StructField("total_offer", T.LongType()),
        T.StructField("offers", T.ArrayType(OFFER_ITEM)),
    ]
    return T.StructType(fields)


def stream_ad_detail(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Detail requests answered as they arrive."""
    run = run or new_run_dir(spark, "stream-ad-detail")
    requests.answer_details(read_stream(spark, base, "view_requests"), load_market(spark, base),
                            f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", "answers", _card_schema(False))


def stream_browse_cards(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """First, next and previous requests answered as they arrive."""
    run = run or new_run_dir(spark, "stream-browse")
    requests.answer_browsing(read_stream(spark, base, "view_requests"), load_market(spark, base),
                             f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", "answers", _card_schema(True))


def _counts(spark: SparkSession, base: str, table: str, keys: list[str], name: str, run: str | None) -> DataFrame:
    run = run or new_run_dir(spark, f"stream-{name}")
    counts.running_counts(read_stream(spark, base, table), keys, name, f"{run}/out", f"{run}/checkpoint")
    schema = T.StructType([T.StructField(k, T.LongType()) for k in keys]
                          + [T.StructField(name, T.LongType()), T.StructField("batch", T.IntegerType())])
    return counts.latest_counts(read_batches(spark, f"{run}/out", "counts", schema), keys, name)


def stream_offer_counts(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Running count of offers per target ad as offers arrive."""
    return _counts(spark, base, "offers", ["target_ads_id"], "offer_count", run)


def stream_like_pairs(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Running count of interactions per (user, ad) pair as activities arrive."""
    return _counts(spark, base, "user_activities", ["user_id", "ads_id"], "activities", run)


