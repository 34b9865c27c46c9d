"""Position-based browsing of a collection: first, next and previous ad, and detail.

Positions number a collection's ads of every status newest first (null dates first, equal
dates by id descending). A request names a collection and, for next and previous, the
client's current position ``k``. The chosen rank is 1 for first, ``max(k, 0) + 1`` for next
and ``min(k - 1, N)`` for previous, N being the collection's size; a request whose rank falls
outside 1..N is not answered. Each answered request becomes one card.

Ranks are computed once for all requested collections, then each request finds its ad by an
equi-join on (collection, rank): no per-request query and no scan per collection.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.operators.cards import build_cards
from swapyard.operators.ranking import group_sizes, newest_first, rank_within
from swapyard.sources.tables import Market

CARD_ROUTES = ("detail", "first", "next", "previous")
BROWSE_ROUTES = ("first", "next", "previous")


def distinct_requests(requests: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Requests of the given routes, one per request_id.

    Repeated deliveries are exact copies, so a plain ``distinct`` collapses them with a hash
    aggregation that combines map-side, however often one request was delivered.
    """
    return requests.where(F.col("route").isin(list(routes))).distinct()


def _recency_key() -> F.Column:
    # Larger is newer: a null date counts as newest, equal dates go to the larger id.
    return F.struct(
        F.col("created_date").isNull(), F.col("created_date"), F.col("id")
    )


def collection_heads(ads: DataFrame) -> DataFrame:
    """Per collection with ads: its newest ad (rank 1), that ad's date and the size.

    Plain aggregates with map-side combining; no sort, so a huge collection costs no more
    than its scan.
    """
    return (
        ads.where(F.col("collection_id").isNotNull())
        .groupBy("collection_id")
        .agg(
            F.max_by(F.struct("id", "created_date"), _recency_key()).alias("_head"),
            F.count(F.lit(1)).alias("collection_size"),
        )
        .select(
            "collection_id", F.col("_head.id").alias("id"),
            F.col("_head.created_date").alias("created_date"), "collection_size",
        )
    )


def collection_tails(ads: DataFrame) -> DataFrame:
    """Per collection with ads: its oldest ad (rank N) and the size N."""
    return (
        ads.where(F.col("collection_id").isNotNull())
        .groupBy("collection_id")
        .agg(
            F.min_by("id", _recency_key()).alias("id"),
            F.count(F.lit(1)).alias("collection_size"),
        )
    )


def ranked_ads(ads: DataFrame, collections: DataFrame | None = None) -> DataFrame:
    """(id, collection_id, row_num) for ads with a collection; optionally only ``collections``."""
    narrow = ads.where(F.col("collection_id").isNotNull()).select("id", "collection_id", "created_date")
    if collections is not None:
        narrow = narrow.join(collections, "collection_id", "left_semi")
    return rank_within(narrow, ["collection_id"], newest_first()).select(
        "id", "collection_id", "row_num"
    )


def rank_ads(ads: DataFrame) -> DataFrame:
    """Every ad with a collection, its newest-first rank and the collection's size."""
    ranked = ranked_ads(ads)
    return ranked.join(group_sizes(ads, "collection_id"), "collection_id").select(
        "id", "collection_id", "row_num", "collection_size"
    )


def collection_walk(ads: DataFrame) -> DataFrame:
    """Every collection walked from k = 0 with repeated next steps until none remains.

    A next step from position k lands on rank ``max(k, 0) + 1`` and the client continues
    from that rank, so from 0 the walk visits ranks 1, 2, ..., N in turn and stops after N:
    step s is the ad of rank s. The whole walk is therefore one ranking, not N requests.
    """
    return ranked_ads(ads).select(
        "collection_id", F.col("row_num").alias("step"), "id", "row_num"
    )


def _choose_by_rank(requests: DataFrame, ranked: DataFrame, target: F.Column) -> DataFrame:
    """Requests joined to the ad at their target rank.

    Many requests ask for the same (collection, rank), such as the first ad of a popular
    collection. The distinct pairs are resolved against the ranks first (a map-side
    combined aggregate), and requests then meet a table with one row per requested pair,
    small enough for adaptive execution to broadcast in the usual case.
    """
    wanted = requests.withColumn("_target", target).where(F.col("_target").isNotNull())
    pairs = wanted.select(F.col("collection_id").alias("_rc"), F.col("_target").alias("_rt")).distinct()
    r = ranked.select("id", F.col("collection_id").alias("_rc"), F.col("row_num").alias("_rt"))
    resolved = pairs.join(r, ["_rc", "_rt"])
    joined = wanted.join(
        resolved, (F.col("collection_id") == F.col("_rc")) & (F.col("_target") == F.col("_rt"))
    )
    return joined.select(
        "request_id", "route", "viewer_id", "id", F.col("_target").cast("bigint").alias("row_num")
    )


def needed_collections(requests: DataFrame) -> DataFrame:
    """Distinct non-null collections named by ``requests``."""
    return requests.where(F.col("collection_id").isNotNull()).select("collection_id").distinct()


def choose_first(requests: DataFrame, ads: DataFrame) -> DataFrame:
    """Rank 1 of the requested collection, from the per-collection heads."""
    heads = collection_heads(ads.join(needed_collections(requests), "collection_id", "left_semi"))
    reqs = requests.where(F.col("collection_id").isNotNull())
    return reqs.join(heads.select("collection_id", "id"), "collection_id").select(
        "request_id", "route", "viewer_id", "id", F.lit(1).cast("bigint").alias("row_num")
    )


def choose_next(requests: DataFrame, ads: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Rank ``max(k, 0) + 1``; no answer beyond the collection's end or for a null k."""
    ranked = ranked_ads(ads, needed_collections(requests)) if ranked is None else ranked
    k = F.col("current_index")
    return _choose_by_rank(requests, ranked, F.try_add(F.when(k.isNotNull(), F.greatest(k, F.lit(0))), F.lit(1)))


def choose_previous(requests: DataFrame, ads: DataFrame, ranked: DataFrame | None = None,
                    sizes: DataFrame | None = None) -> DataFrame:
    """Rank ``min(k - 1, N)``; no answer below rank 1 or for a null k."""
    ranked = ranked_ads(ads, needed_collections(requests)) if ranked is None else ranked
    if sizes is None:
        sizes = group_sizes(ads.join(needed_collections(requests), "collection_id", "left_semi"), "collection_id")
    k = F.col("current_index")
    with_size = requests.join(sizes, "collection_id")
    # Positions up to 1 have nothing before them; 0 stands for all of them.
    target = F.when(k.isNotNull(), F.least(F.greatest(k, F.lit(1)) - 1, F.col("collection_size")))
    return _choose_by_rank(with_size, ranked, F.when(target >= 1, target))


def choose_next_as_written(requests: DataFrame, ads: DataFrame) -> DataFrame:
    """Compatibility "next": the oldest ad (rank N) whenever ``k < N``, negative k too.

    Legacy clients were answered by keeping the ranks above k, re-sorting them oldest first
    and taking one row, which yields the collection's last ad rather than the one after k.
    This mode reproduces those answers.
    """
    tails = collection_tails(ads.join(needed_collections(requests), "collection_id", "left_semi"))
    reqs = requests.where(F.col("current_index").isNotNull())
    joined = reqs.join(tails.withColumnRenamed("id", "_tail"), "collection_id")
    return joined.where(F.col("current_index") < F.col("collection_size")).select(
        "request_id", "route", "viewer_id", F.col("_tail").alias("id"),
        F.col("collection_size").cast("bigint").alias("row_num"),
    )


def choose_detail(requests: DataFrame) -> DataFrame:
    """The requested ad itself; row_num is always 1."""
    return requests.where(F.col("ads_id").isNotNull()).select(
        "request_id", "route", "viewer_id", F.col("ads_id").alias("id"),
        F.lit(1).cast("bigint").alias("row_num"),
    )


def browse_choices(requests: DataFrame, ads: DataFrame, ranked: DataFrame | None = None,
                   sizes: DataFrame | None = None) -> DataFrame:
    """First, next and previous requests resolved to (request, ad, rank) with one ranking.

    ``ranked`` and ``sizes`` may be given precomputed (a stream ranks once at start).
    """
    ranked = ranked_ads(ads, needed_collections(requests)) if ranked is None else ranked
    first = _choose_by_rank(
        requests.where(F.col("route") == "first"), ranked,
        F.when(F.col("collection_id").isNotNull(), F.lit(1)),
    )
    nxt = choose_next(requests.where(F.col("route") == "next"), ads, ranked)
    prev = choose_previous(requests.where(F.col("route") == "previous"), ads, ranked, sizes)
    return first.unionByName(nxt).unionByName(prev)


def card_answers(market: Market, chosen: DataFrame, seller_name_from_ad: bool = False,
                 with_route: bool = False) -> DataFrame:
    keep = ("request_id", "route") if with_route else ("request_id",)
    return build_cards(chosen, market, seller_name_from_ad=seller_name_from_ad, keep=keep)


def unmatched_requests(requests: DataFrame, ads: DataFrame) -> DataFrame:
    """Card requests that get no answer, with reason ``not_found``.

    Decided from collection sizes and ad existence alone, without building any card.
    """
    reqs = distinct_requests(requests, CARD_ROUTES)
    reason = F.lit("not_found").alias("reason")
    # Each kind of request meets only the table it asks about: requests without a value for the
    # other one's key would all land in one task there.
    details = reqs.where("route = 'detail'")
    asked = details.where("ads_id is not null")
    asked_ads = ads.select(F.col("id").alias("ads_id")).join(asked.select("ads_id").distinct(), "ads_id", "left_semi")
    unknown_ads = asked.join(asked_ads, "ads_id", "left_anti").unionByName(details.where("ads_id is null"))

    steps = reqs.where("route <> 'detail'")
    placed = steps.where("collection_id is not null")
    sizes = group_sizes(ads.join(needed_collections(placed), "collection_id", "left_semi"), "collection_id")
    n, k = F.coalesce(F.col("collection_size"), F.lit(0)), F.col("current_index")
    answered = (
        F.when(F.col("route") == "first", n > 0)
        .when(F.col("route") == "next", k.isNotNull() & (F.greatest(k, F.lit(0)) < n))
        .when(F.col("route") == "previous", k.isNotNull() & (F.least(F.greatest(k, F.lit(1)) - 1, n) >= 1))
    )
    unanswered = placed.join(sizes, "collection_id", "left").where(~F.coalesce(answered, F.lit(False)))
    parts = [unknown_ads, unanswered, steps.where("collection_id is null")]
    return reduce(DataFrame.unionByName, [p.select("request_id", "route", reason) for p in parts])
