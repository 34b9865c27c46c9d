"""Ads promised to several users at once: accepting an offer leaves its rivals untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promises(offers: DataFrame, ads: DataFrame) -> DataFrame:
    """What accepted offers promise: ``ads_id``, ``offer_id``, ``role`` and ``taker_id``.

    An offer promises its target ad to the bidder, and the ad given in exchange to the seller of
    the target ad. An offer that names one ad on both sides promises it once, as the target.
    """
    accepted = offers.where("status = 'Accepted'")
    wanted = accepted.where("target_ads_id is not null").select(
        F.col("target_ads_id").alias("ads_id"), F.col("id").alias("offer_id"), F.lit("target").alias("role"),
        F.col("owner_id").alias("taker_id"),
    )
    given = accepted.where("source_ads_id is not null and not (source_ads_id <=> target_ads_id)")
    # Offers without a target have no taker to look up; they need not meet in one task.
    sellers = ads.where("seller_id is not null").select(F.col("id").alias("target_ads_id"), F.col("seller_id").alias("taker_id"))
    columns = [F.col("source_ads_id").alias("ads_id"), F.col("id").alias("offer_id"), F.lit("source").alias("role")]
    taken = given.where("target_ads_id is not null").join(sellers, "target_ads_id", "left").select(*columns, "taker_id")
    untaken = given.where("target_ads_id is null").select(*columns, F.lit(None).cast("long").alias("taker_id"))
    return wanted.unionByName(taken).unionByName(untaken)


def double_promised(offers: DataFrame, ads: DataFrame) -> DataFrame:
    """Each promise of an ad that at least two accepted offers promise, with their number."""
    made = promises(offers, ads)
    counts = made.groupBy("ads_id").agg(F.count("*").alias("promises")).where("promises > 1")
    counts = counts.join(ads.select(F.col("id").alias("ads_id")), "ads_id", "left_semi")
    return made.join(counts, "ads_id").select("ads_id", "offer_id", "role", "taker_id", "promises")
