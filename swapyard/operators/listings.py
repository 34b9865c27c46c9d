"""Listings: Active ads with their seller's and collection's names, newest first.

An ad is listed only when its status is exactly ``Active`` and both its seller and its
collection exist; positions count within the seller or the collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.functions.images import split_image_urls
from swapyard.operators.ranking import newest_first, rank_within
from swapyard.sources.tables import Market

LISTING_COLUMNS = [
    "id", "name", "type", "short_description", "description", "image_url", "seller_id",
    "seller_name", "location_distance", "status", "created_date", "collection_id",
    "collection_name",
]


def with_dimensions(ads: DataFrame, market: Market) -> DataFrame:
    """Inner-join ads to their collection and seller, adding both names."""
    collections = market.collections.select(
        F.col("id").alias("collection_id"), F.col("name").alias("collection_name")
    )
    sellers = market.users.select(F.col("id").alias("seller_id"), F.col("name").alias("seller_name"))
    return ads.join(collections, "collection_id").join(sellers, "seller_id")


def active_listings(market: Market, ads: DataFrame | None = None) -> DataFrame:
    """Listing rows for the Active ads among ``ads`` (default: all ads)."""
    ads = market.ads if ads is None else ads
    listed = with_dimensions(ads.where(F.col("status") == "Active"), market)
    return listed.select(
        *[split_image_urls("image_url").alias(c) if c == "image_url" else F.col(c)
          for c in LISTING_COLUMNS]
    )


def catalogue(market: Market, by: str, ads: DataFrame | None = None) -> DataFrame:
    """Listings numbered by ``position`` within each ``by`` value (seller or collection).

    Only (id, key, date) go through the ranking's shuffles; the wide listing rows (long
    descriptions) are shuffled once, to meet their positions by id.
    """
    listed = active_listings(market, ads)
    ranks = rank_within(
        listed.select("id", by, "created_date"), [by], newest_first(), "position"
    ).select(F.col("id").alias("_ranked_id"), "position")
    joined = listed.join(ranks, F.col("id") == F.col("_ranked_id"))
    return joined.select("position", *LISTING_COLUMNS)


def requested_keys(requests: DataFrame, route: str, key: str) -> DataFrame:
    """Distinct non-null ``key`` values asked for by requests of ``route``."""
    return (
        requests.where((F.col("route") == route) & F.col(key).isNotNull())
        .select(key)
        .distinct()
    )


def catalogue_for_requests(market: Market, requests: DataFrame, route: str, key: str) -> DataFrame:
    """Catalogues of the sellers or collections named in requests; one answer per key."""
    keys = requested_keys(requests, route, key)
    return catalogue(market, key, market.ads.join(keys, key, "left_semi"))


def with_offer_count(listings: DataFrame, market: Market) -> DataFrame:
    """Add ``total_offer``: offers received by each listed ad, any type or status, 0 if none."""
    ids = listings.select(F.col("id").alias("target_ads_id")).distinct()
    counts = (
        market.offers.join(ids, "target_ads_id", "left_semi")
        .groupBy("target_ads_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = listings.join(counts, listings["id"] == counts["target_ads_id"], "left")
    return out.withColumn("total_offer", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).drop(
        "_n", "target_ads_id"
    )


def collections_newest_first(market: Market) -> DataFrame:
    """Every collection as stored, with its newest-first ``position``."""
    ranked = rank_within(market.collections, [], newest_first(), "position")
    return ranked.select("position", "id", "name", "icon_url", "created_date")


def collection_ad_counts(market: Market) -> DataFrame:
    """Every collection with the number of ads of any status pointing to it (0 if none)."""
    counts = (
        market.ads.where(F.col("collection_id").isNotNull())
        .groupBy("collection_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    c = market.collections
    out = c.join(counts, c["id"] == counts["collection_id"], "left")
    return out.select(
        "id", "name", "icon_url",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_number_ads"),
    )
