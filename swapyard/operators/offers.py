"""Offers as seen on a card: the ad given in exchange and the bidder's name.

An offer targets one ad (``target_ads_id``). A swap offer also names the ad given in
exchange (``source_ads_id``); cash offers have none. Cards nest an ad's received offers as
an array, null (not empty) when there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.functions.images import split_image_urls
from swapyard.operators.joins import left_join_nullable
from swapyard.sources.tables import Market

DETAIL_COLUMNS = [
    "id", "target_ads_id", "owner_id", "ads_id", "ads_name", "image_url", "type", "price",
    "owner_name", "created_date", "status",
]


def offer_details(market: Market, offers: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per offer with its source ad's id, name and images and its owner's name.

    The three source fields are null for a missing or unknown source ad; offers whose
    target is unknown are kept. Columns of ``offers`` named in ``keep`` lead the output.
    """
    offers = market.offers if offers is None else offers
    sources = market.ads.select(
        F.col("id").alias("ads_id"),
        F.col("name").alias("ads_name"),
        split_image_urls("image_url").alias("_src_images"),
    )
    owners = market.users.select(F.col("id").alias("_owner_key"), F.col("name").alias("owner_name"))
    with_source = left_join_nullable(offers, sources, "source_ads_id", "ads_id")
    with_owner = left_join_nullable(with_source, owners, "owner_id", "_owner_key")
    return with_owner.select(
        *keep,
        *[F.col("_src_images").alias("image_url") if c == "image_url" else F.col(c)
          for c in DETAIL_COLUMNS]
    )


def offer_item(with_owner_id: bool = False) -> Column:
    """The nested offer object built from an :func:`offer_details` row."""
    fields = ["id", "ads_id", "ads_name", "image_url", "type", "price"]
    fields += ["owner_id"] if with_owner_id else []
    fields += ["owner_name", "created_date", "status"]
    return F.struct(*[F.col(f) for f in fields])


def offers_by_target(details: DataFrame, with_owner_id: bool = False) -> DataFrame:
    """Per target ad: ``offers`` (array of offer objects, by offer id) and ``total_offer``.

    ``collect_list`` and ``count`` both aggregate map-side first, so an ad drawing offers
    from everywhere is merged from per-task partial lists. The list is sorted by offer id
    (the first struct field) so a card reads the same on every run.
    """
    return (
        details.where(F.col("target_ads_id").isNotNull())
        .groupBy("target_ads_id")
        .agg(
            F.array_sort(F.collect_list(offer_item(with_owner_id))).alias("offers"),
            F.count(F.lit(1)).alias("total_offer"),
        )
    )


def offer_counts(offers: DataFrame) -> DataFrame:
    """Offers per non-null target ad."""
    return (
        offers.where(F.col("target_ads_id").isNotNull())
        .groupBy("target_ads_id")
        .agg(F.count(F.lit(1)).alias("total_offer"))
    )


def ad_offer_counts(market: Market) -> DataFrame:
    """Every ad with the number of offers it received, 0 when none."""
    counts = offer_counts(market.offers)
    ads = market.ads.select("id")
    out = ads.join(counts, ads["id"] == counts["target_ads_id"], "left")
    return out.select("id", F.coalesce("total_offer", F.lit(0)).cast("bigint").alias("total_offer"))


def ad_offer_arrays(market: Market, with_owner_id: bool = False) -> DataFrame:
    """Every ad with its received offers nested, null when it has none."""
    nested = offers_by_target(offer_details(market), with_owner_id)
    ads = market.ads.select("id")
    out = ads.join(nested, ads["id"] == nested["target_ads_id"], "left")
    return out.select("id", "offers")
