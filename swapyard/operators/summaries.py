"""Marketplace summaries: demand per seller and per collection.

All counts are aggregates that combine map-side, so a seller or collection holding a large
share of the rows is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.sources.tables import Market


def _offers_per_ad(market: Market) -> DataFrame:
    return (
        market.offers.where(F.col("target_ads_id").isNotNull())
        .groupBy("target_ads_id")
        .agg(
            F.count(F.lit(1)).alias("_offers"),
            F.count(F.when(F.col("status") == "Accepted", 1)).alias("_accepted"),
        )
    )


def seller_offer_summary(market: Market) -> DataFrame:
    """Per seller with ads: ads, Active ads, offers received and accepted offers received.

    Sellers are the distinct non-null ``seller_id`` values of ads, known users or not.
    """
    per_ad = _offers_per_ad(market)
    ads = market.ads.where(F.col("seller_id").isNotNull()).select("id", "seller_id", "status")
    joined = ads.join(per_ad, ads["id"] == per_ad["target_ads_id"], "left")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count(F.when(F.col("status") == "Active", 1)).alias("active_ads"),
        F.coalesce(F.sum("_offers"), F.lit(0)).cast("bigint").alias("offers_received"),
        F.coalesce(F.sum("_accepted"), F.lit(0)).cast("bigint").alias("accepted_offers"),
    )


def collection_demand(market: Market) -> DataFrame:
    """Per collection: ads, offers received by its ads, interactions with its ads and the
    number of distinct users who interacted. Collections without ads show zeros."""
    per_ad = _offers_per_ad(market)
    acts = (
        market.user_activities.where(F.col("ads_id").isNotNull())
        .groupBy("ads_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ads = market.ads.where(F.col("collection_id").isNotNull()).select("id", "collection_id")
    offer_side = (
        ads.join(per_ad, ads["id"] == per_ad["target_ads_id"], "left")
        .groupBy("collection_id")
        .agg(
            F.count(F.lit(1)).alias("_ads"),
            F.coalesce(F.sum("_offers"), F.lit(0)).alias("_offers"),
        )
    )
    # Per (collection, user) first, then per collection: two plain aggregates that combine
    # map-side, instead of a distinct count that would expand every row.
    act_side = (
        acts.join(ads, acts["ads_id"] == ads["id"])
        .groupBy("collection_id", "user_id")
        .agg(F.sum("_n").alias("_n"))
        .groupBy("collection_id")
        .agg(F.sum("_n").alias("_interactions"), F.count("user_id").alias("_users"))
    )
    c = market.collections.select("id")
    out = c.join(offer_side, c["id"] == offer_side["collection_id"], "left").drop("collection_id")
    out = out.join(act_side, out["id"] == act_side["collection_id"], "left")
    return out.select(
        F.col("id").alias("collection_id"),
        F.coalesce("_ads", F.lit(0)).cast("bigint").alias("ads"),
        F.coalesce("_offers", F.lit(0)).cast("bigint").alias("offers_received"),
        F.coalesce("_interactions", F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce("_users", F.lit(0)).cast("bigint").alias("interacting_users"),
    )


def stale_listings(market: Market, since: Column) -> DataFrame:
    """Active ads with neither offers nor interactions created at or after ``since``.

    Undated offers and interactions keep no ad off the list. The latest dates are aggregated
    per ad before the joins, so an ad with very many interactions is reduced inside each task.
    """
    offers = market.offers.groupBy(F.col("target_ads_id").alias("id")).agg(F.max("created_date").alias("last_offer_date"))
    interactions = market.user_activities.groupBy(F.col("ads_id").alias("id")).agg(
        F.max("created_date").alias("last_interaction_date")
    )
    ads = market.ads.where(F.col("status") == "Active").select("id", "name", "seller_id", "collection_id", "created_date")
    recent = (F.col("last_offer_date") >= since) | (F.col("last_interaction_date") >= since)
    return ads.join(offers, "id", "left").join(interactions, "id", "left").where(~F.coalesce(recent, F.lit(False)))
