"""Read jobs: catalogues, cards, browsing and checks over one marketplace snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions.images import image_count, split_image_urls
from swapyard.operators import (
    activity, browse, cards, circles, integrity, listings, offers, promises, recommendations, search, summaries,
)
from swapyard.operators.ranking import newest_first, rank_within
from swapyard.sources import sinks
from swapyard.sources.storage import materialize, new_run_dir, write_once
from swapyard.sources.tables import load_market, read_named, snapshot_counts


def _market(spark: SparkSession, base: str):
    return load_market(spark, base)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "view_requests")


def load_market_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Read the five tables with their declared schemas and count the rows of each."""
    return snapshot_counts(_market(spark, base))


def list_collections(spark: SparkSession, base: str) -> DataFrame:
    """Every collection as stored, newest first."""
    return listings.collections_newest_first(_market(spark, base))


def collection_ad_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every collection with its number of ads of any status."""
    return listings.collection_ad_counts(_market(spark, base))


def seller_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Every seller's Active listings, newest first."""
    return listings.catalogue(_market(spark, base), "seller_id")


def collection_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Every collection's Active listings, newest first."""
    return listings.catalogue(_market(spark, base), "collection_id")


def ads_by_owner(spark: SparkSession, base: str) -> DataFrame:
    """Catalogues of the sellers named in ``by_owner`` requests."""
    return listings.catalogue_for_requests(
        _market(spark, base), _requests(spark, base), "by_owner", "seller_id"
    )


def ads_by_collection(spark: SparkSession, base: str) -> DataFrame:
    """Catalogues of the collections named in ``by_collection`` requests."""
    return listings.catalogue_for_requests(
        _market(spark, base), _requests(spark, base), "by_collection", "collection_id"
    )


def owner_ads_with_offer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requested sellers' catalogues, each listing with its number of offers received."""
    m = _market(spark, base)
    listed = listings.catalogue_for_requests(m, _requests(spark, base), "by_owner", "seller_id")
    return listings.with_offer_count(listed, m)


def ad_image_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every ad's image text as a list, with its length."""
    ads = _market(spark, base).ads
    images = split_image_urls("image_url")
    return ads.select("id", images.alias("image_url"), image_count(images).alias("image_count"))


def ad_offer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Offers received by every ad, 0 included."""
    return offers.ad_offer_counts(_market(spark, base))


def offer_details(spark: SparkSession, base: str) -> DataFrame:
    """Every offer, flat, with its source ad and owner's name."""
    return offers.offer_details(_market(spark, base))


def ad_offer_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Every ad's received offers nested, null when none."""
    return offers.ad_offer_arrays(_market(spark, base))


def nested_offers_with_owner(spark: SparkSession, base: str) -> DataFrame:
    """As ad_offer_arrays, each offer object also carrying the bidder's id."""
    return offers.ad_offer_arrays(_market(spark, base), with_owner_id=True)


def ad_cards(spark: SparkSession, base: str) -> DataFrame:
    """The viewer-independent card of every ad."""
    return cards.ad_cards(_market(spark, base))


def viewer_like_pairs(spark: SparkSession, base: str, action_types: Sequence[str] | None = None) -> DataFrame:
    """(user, ad) pairs whose like flag is true, with their number of interactions."""
    return cards.interaction_pairs(_market(spark, base).user_activities, action_types)


def rank_ads(spark: SparkSession, base: str) -> DataFrame:
    """Every ad's newest-first rank within its collection, and the collection's size."""
    return browse.rank_ads(_market(spark, base).ads)


def recency_order(spark: SparkSession, base: str) -> DataFrame:
    """All ads in one global newest-first order."""
    ads = _market(spark, base).ads.select("id", "created_date")
    return rank_within(ads, [], newest_first(), "position")


def collection_heads(spark: SparkSession, base: str) -> DataFrame:
    """Each collection's newest ad and size."""
    return browse.collection_heads(_market(spark, base).ads)


def collection_walk(spark: SparkSession, base: str) -> DataFrame:
    """Each collection walked with next steps from the start."""
    return browse.collection_walk(_market(spark, base).ads)


def ad_detail(spark: SparkSession, base: str) -> DataFrame:
    """Detail requests answered with the ad's card for the viewer."""
    m = _market(spark, base)
    reqs = browse.distinct_requests(_requests(spark, base), ["detail"])
    return browse.card_answers(m, materialize(browse.choose_detail(reqs)))


def _first(spark, base, as_written: bool) -> DataFrame:
    m = _market(spark, base)
    reqs = browse.distinct_requests(_requests(spark, base), ["first"])
    chosen = materialize(browse.choose_first(reqs, m.ads))
    return browse.card_answers(m, chosen, seller_name_from_ad=as_written)


def first_ad(spark: SparkSession, base: str) -> DataFrame:
    """First requests answered with the card of the collection's newest ad."""
    return _first(spark, base, False)


def first_ad_as_written(spark: SparkSession, base: str) -> DataFrame:
    """As first_ad, with the ad's own name as seller_name."""
    return _first(spark, base, True)


def next_ad(spark: SparkSession, base: str) -> DataFrame:
    """Next requests answered with the card right after position k."""
    m = _market(spark, base)
    reqs = browse.distinct_requests(_requests(spark, base), ["next"])
    return browse.card_answers(m, materialize(browse.choose_next(reqs, m.ads)))


def next_ad_as_written(spark: SparkSession, base: str) -> DataFrame:
    """Next requests in compatibility mode: the collection's oldest ad while k < N."""
    m = _market(spark, base)
    reqs = browse.distinct_requests(_requests(spark, base), ["next"])
    chosen = materialize(browse.choose_next_as_written(reqs, m.ads))
    return browse.card_answers(m, chosen, seller_name_from_ad=True)


def _previous(spark, base, as_written: bool) -> DataFrame:
    m = _market(spark, base)
    reqs = browse.distinct_requests(_requests(spark, base), ["previous"])
    chosen = materialize(browse.choose_previous(reqs, m.ads))
    return browse.card_answers(m, chosen, seller_name_from_ad=as_written)


def previous_ad(spark: SparkSession, base: str) -> DataFrame:
    """Previous requests answered with the card right before position k."""
    return _previous(spark, base, False)


def previous_ad_as_written(spark: SparkSession, base: str) -> DataFrame:
    """As previous_ad, with the ad's own name as seller_name."""
    return _previous(spark, base, True)


def browse_cards(spark: SparkSession, base: str) -> DataFrame:
    """A mixed log of first, next and previous requests answered in one job."""
    m = _market(spark, base)
    reqs = browse.distinct_requests(_requests(spark, base), browse.BROWSE_ROUTES)
    ranked = browse.ranked_ads(m.ads, browse.needed_collections(reqs))
    chosen = materialize(browse.browse_choices(reqs, m.ads, ranked=ranked))
    return browse.card_answers(m, chosen, with_route=True)


def export_card_replies(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the JSON reply to every card request to ``path``, or a new folder, and read it back."""
    m = _market(spark, base)
    reqs = materialize(browse.distinct_requests(_requests(spark, base), browse.CARD_ROUTES))
    browsing = reqs.where(F.col("route") != "detail")
    ranked = browse.ranked_ads(m.ads, browse.needed_collections(browsing))
    chosen = browse.browse_choices(browsing, m.ads, ranked=ranked).unionByName(
        browse.choose_detail(reqs.where(F.col("route") == "detail"))
    )
    replies = sinks.card_envelopes(reqs, browse.card_answers(m, materialize(chosen), with_route=True))
    path = path or new_run_dir(spark, "card-replies")
    sinks.write_envelopes(replies, path)
    return spark.read.schema(replies.schema).json(path)


def unmatched_requests(spark: SparkSession, base: str) -> DataFrame:
    """Card requests that find no ad."""
    return browse.unmatched_requests(_requests(spark, base), _market(spark, base).ads)


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose reference points at no row of the referenced table."""
    return integrity.dangling_references(_market(spark, base))


def seller_offer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: ads, Active ads, offers received and accepted offers received."""
    return summaries.seller_offer_summary(_market(spark, base))


def collection_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per collection: ads, offers received, interactions and distinct interacting users."""
    return summaries.collection_demand(_market(spark, base))


def stale_listings_report(spark: SparkSession, base: str, since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Active ads without offers or interactions since a UTC time, for a listing clean-up."""
    return summaries.stale_listings(_market(spark, base), F.lit(since).cast("timestamp_ntz"))


def swap_circles(spark: SparkSession, base: str) -> DataFrame:
    """Open swap offers that a circle of users could settle together."""
    return circles.swap_circles(read_named(spark, base, "offers"), read_named(spark, base, "ads"))


def double_promised_ads(spark: SparkSession, base: str) -> DataFrame:
    """Ads that several accepted offers promise away, one row per promise."""
    return promises.double_promised(read_named(spark, base, "offers"), read_named(spark, base, "ads"))


def recommend_ads(spark: SparkSession, base: str) -> DataFrame:
    """The ten ads most likely to interest each active user."""
    return recommendations.recommend(*(read_named(spark, base, t) for t in ("users", "ads", "user_activities")))


def daily_market_report(spark: SparkSession, base: str) -> DataFrame:
    """New users, ads and offers, interactions and active users, day by day."""
    return activity.daily_report(_market(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many users of each sign-up month are active in the months after."""
    return activity.retention(_market(spark, base))


def search_index(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write a ranked word index over all Active ads to ``path``, by default a new shared folder.

    The files are sorted by word, so looking up one word reads only the few blocks that hold it.
    """
    index = search.word_index(read_named(spark, base, "ads"))
    by_word = index.repartitionByRange("word", "ads_id").sortWithinPartitions("word", "ads_id")
    return spark.read.parquet(write_once(by_word, path or new_run_dir(spark, "search-index")))
