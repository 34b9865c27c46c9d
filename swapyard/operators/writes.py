"""Applying checked write commands to table snapshots.

Inserts get ids ``base + seq``, ``base`` being the table's largest id when the batch starts:
new ids are distinct, above every existing id and rise with ``seq``, with no sort and no
single-task numbering; a refused command leaves a gap. Updates keep, per row, the valid
command with the largest ``seq`` (``max_by`` combines map-side, so a row updated a million
times costs no more than one shuffle of partial results) and then replace the row's fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.operators.validation import AD_FIELDS
from swapyard.schemas import ADS, OFFERS, USER_ACTIVITIES

# The action label stored for a like recorded from a user and an ad alone.
LIKE_ACTION = "Like"

TABLE_OF_KIND = {
    "ads.create": "ads",
    "ads.update": "ads",
    "offer.goods": "offers",
    "offer.cash": "offers",
    "offer.import": "offers",
    "offer.status": "offers",
    "ads.interaction": "user_activities",
    "ads.heart": "user_activities",
}
INSERT_KINDS = ["ads.create", "offer.goods", "offer.cash", "offer.import", "ads.interaction", "ads.heart"]
SCHEMA_OF_TABLE = {"ads": ADS, "offers": OFFERS, "user_activities": USER_ACTIVITIES}


def next_id_base(table: DataFrame) -> Column:
    """The table's largest id (0 when empty), as a scalar subquery evaluated once."""
    return F.coalesce(table.agg(F.max("id")).scalar(), F.lit(0).cast("bigint"))


def _inserted_values(kind: str, now: Column) -> dict[str, Column]:
    """Stored values of a row inserted by a command of ``kind``, by table column."""
    none = {
        "type": F.lit(None).cast("string"),
        "source_ads_id": F.lit(None).cast("bigint"),
        "price": F.lit(None).cast("decimal(18,2)"),
    }
    if kind == "ads.create":
        return {**{f: F.col(f) for f in AD_FIELDS}, "created_date": now}
    if kind == "offer.goods":
        return {
            "type": F.lit("Goods"), "source_ads_id": F.col("source_ads_id"),
            "target_ads_id": F.col("target_ads_id"), "owner_id": F.col("owner_id"),
            "price": none["price"], "status": F.col("status"), "created_date": now,
        }
    if kind == "offer.cash":
        return {
            "type": F.lit("Cash"), "source_ads_id": none["source_ads_id"],
            "target_ads_id": F.col("target_ads_id"), "owner_id": F.col("owner_id"),
            "price": F.col("price"), "status": F.col("status"), "created_date": now,
        }
    if kind == "offer.import":
        return {
            "type": none["type"], "source_ads_id": none["source_ads_id"],
            "target_ads_id": F.col("target_ads_id"), "owner_id": F.col("owner_id"),
            "price": none["price"], "status": F.col("status"),
            "created_date": F.col("created_date"),
        }
    if kind == "ads.interaction":
        return {"ads_id": F.col("ads_id"), "user_id": F.col("user_id"),
                "action_type": F.col("action_type"), "created_date": now}
    if kind == "ads.heart":
        return {"ads_id": F.col("ads_id"), "user_id": F.col("user_id"),
                "action_type": F.lit(LIKE_ACTION), "created_date": now}
    raise ValueError(f"not an insert kind: {kind}")


def insert_columns(kind: str, base: Column, now: Column) -> list[Column]:
    """The table's columns, in table order, for an accepted insert command."""
    schema = SCHEMA_OF_TABLE[TABLE_OF_KIND[kind]]
    values = {"id": base + F.col("seq"), **_inserted_values(kind, now)}
    return [values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]


def insert_outcomes(commands: DataFrame, kinds: list[str], table: DataFrame | None, now: Column,
                    base: Column | None = None) -> DataFrame:
    """One row per command of ``kinds``: seq, kind, outcome, reason and the stored values.

    Stored values are null for a refused command. Several kinds may share one table (goods
    and cash offers); they share one id range because ids follow ``seq``. ``base`` defaults
    to the largest id of ``table``; a stream passes the value fixed when it started.
    """
    base = next_id_base(table) if base is None else base
    schema = SCHEMA_OF_TABLE[TABLE_OF_KIND[kinds[0]]]
    accepted = F.col("reason").isNull()
    per_kind = []
    for kind in kinds:
        rows = commands.where(F.col("kind") == kind)
        per_kind.append(
            rows.select(
                "seq", "kind",
                F.when(accepted, F.lit("inserted")).otherwise(F.lit("rejected")).alias("outcome"),
                "reason",
                *[F.when(accepted, c).alias(f.name)
                  for c, f in zip(insert_columns(kind, base, now), schema.fields)],
            )
        )
    out = per_kind[0]
    for p in per_kind[1:]:
        out = out.unionByName(p)
    return out


def appended(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The table with the inserted rows of ``outcomes`` appended."""
    new = outcomes.where(F.col("outcome") == "inserted").select(*table.columns)
    return table.unionByName(new)


def latest_valid(commands: DataFrame, kind: str, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``: the fields of the valid ``kind`` command with the largest seq."""
    valid = commands.where((F.col("kind") == kind) & F.col("reason").isNull())
    return (
        valid.groupBy(key)
        .agg(F.max_by(F.struct(*fields), "seq").alias("_latest"))
        .select(F.col(key).alias("_key"), *[F.col(f"_latest.{f}").alias(f"_new_{f}") for f in fields])
    )


def overwrite_fields(table: DataFrame, latest: DataFrame, fields: list[str]) -> DataFrame:
    """Replace ``fields`` of the rows named in ``latest``; other rows and columns unchanged."""
    joined = table.join(latest, table["id"] == latest["_key"], "left")
    matched = F.col("_key").isNotNull()
    return joined.select(
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in fields
          else F.col(c) for c in table.columns]
    )


def update_ads(ads: DataFrame, commands: DataFrame) -> DataFrame:
    """Ads with the nine editable fields of each ad's last valid update; id and date kept."""
    latest = latest_valid(commands, "ads.update", "path_ad_id", AD_FIELDS)
    return overwrite_fields(ads, latest, AD_FIELDS)


def update_offer_status(offers: DataFrame, commands: DataFrame) -> DataFrame:
    """Offers with the status of each offer's last valid status command, exactly as sent."""
    latest = latest_valid(commands, "offer.status", "offer_id", ["status"])
    return overwrite_fields(offers, latest, ["status"])


def update_outcomes(commands: DataFrame, kind: str, key: str, table: DataFrame) -> DataFrame:
    """Per command of an update ``kind``: updated, no_match (no such row) or rejected."""
    rows = commands.where(F.col("kind") == kind)
    table_name = F.lit(TABLE_OF_KIND[kind]).alias("table_name")
    ids = table.select(F.col("id").alias("_exists"))
    valid = rows.where(F.col("reason").isNull()).select("seq", "kind", "reason", F.col(key).alias("row_id"))
    found = valid.join(ids, F.col("row_id") == F.col("_exists"), "left").select(
        "seq", "kind", F.when(F.col("_exists").isNotNull(), F.lit("updated")).otherwise(F.lit("no_match")).alias("outcome"),
        "reason", table_name, "row_id",
    )
    # Refused commands have no row to look for, and would all meet in one task.
    refused = rows.where(F.col("reason").isNotNull()).select(
        "seq", "kind", F.lit("rejected").alias("outcome"), "reason", table_name, F.lit(None).cast("long").alias("row_id")
    )
    return found.unionByName(refused)


@dataclass(frozen=True)
class LogResult:
    """The whole write log applied: new tables and one outcome per command."""

    ads: DataFrame
    offers: DataFrame
    user_activities: DataFrame
    outcomes: DataFrame


def apply_log(ads: DataFrame, offers: DataFrame, activities: DataFrame,
              commands: DataFrame, now: Column) -> LogResult:
    """Apply every checked command: inserts, ad updates and offer status changes.

    Updates see the input tables only; a valid update naming no row there is ``no_match``.
    """
    tables = {"ads": ads, "offers": offers, "user_activities": activities}
    inserted = {
        name: insert_outcomes(commands, [k for k in INSERT_KINDS if TABLE_OF_KIND[k] == name],
                              tables[name], now)
        for name in tables
    }
    outcome_parts = [
        ins.select(
            "seq", "kind", "outcome", "reason", F.lit(name).alias("table_name"),
            F.col("id").alias("row_id"),
        )
        for name, ins in inserted.items()
    ]
    outcome_parts.append(update_outcomes(commands, "ads.update", "path_ad_id", ads))
    outcome_parts.append(update_outcomes(commands, "offer.status", "offer_id", offers))
    outcomes = outcome_parts[0]
    for p in outcome_parts[1:]:
        outcomes = outcomes.unionByName(p)
    return LogResult(
        ads=appended(update_ads(ads, commands), inserted["ads"]),
        offers=appended(update_offer_status(offers, commands), inserted["offers"]),
        user_activities=appended(activities, inserted["user_activities"]),
        outcomes=outcomes,
    )
