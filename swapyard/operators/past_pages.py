"""Ad pages as they were when somebody looked at them, rebuilt from the write log.

Every part of a page is looked up as of the request's time: the ad, the ads given in exchange and
the offers' states. Such a lookup (:func:`latest_by_then`) sorts questions and changes together
over many tasks, so an ad that is changed and viewed all the time does not meet in one of them.

Most of what pages show has never changed. An ad's offers are therefore described and gathered once,
from the stored tables, and meet the requests in the last join. Only what had changed by the time of
a request is looked up for that request, and replaces the stored values in its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.functions.images import split_image_urls
from swapyard.operators import writes
from swapyard.operators.joins import left_join_nullable
from swapyard.operators.offers import offer_details
from swapyard.operators.ranking import rank_within
from swapyard.operators.validation import AD_FIELDS
from swapyard.sources.storage import materialize
from swapyard.sources.tables import Market

#: Rows of one key that a window may hold.
BLOCK_ROWS = 100_000


def latest_by_then(asked: DataFrame, changes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The largest ``seq`` among the changes of a ``key`` received up to a time: ``key``, ``at``, ``seq``.

    ``asked`` has ``key`` and ``at``, ``changes`` also ``seq``; no value of these may be null. Pairs
    without an earlier change are left out. A key's rows are numbered by time and cut into blocks;
    what earlier blocks hold comes from one row for each of them.
    """
    asked = asked.select("key", "at").distinct().join(changes.select("key").distinct(), "key", "left_semi")
    rows = changes.select("key", "at", "seq").unionByName(asked.withColumn("seq", F.lit(None).cast("long")))
    placed = rank_within(rows, ["key"], [F.col("at").asc(), F.col("seq").asc_nulls_last()], "nth")
    placed = placed.withColumn("block", F.floor((F.col("nth") - 1) / block_rows))
    in_block = Window.partitionBy("key", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("key", "block").agg(F.max("seq").alias("top")).select(
        "key", "block", F.max("top").over(earlier).alias("before")
    )
    found = placed.withColumn("within", F.max("seq").over(in_block)).where("seq is null").join(blocks, ["key", "block"])
    return found.select("key", "at", F.greatest("within", "before").alias("seq")).where("seq is not null")


def _inserted(commands: DataFrame, kinds: list[str], base) -> DataFrame:
    """Rows that accepted commands insert, and when each came (``since``)."""
    parts = [
        commands.where(F.col("kind") == kind).select(
            F.col("received_at").alias("since"), *writes.insert_columns(kind, base, F.col("received_at"))
        )
        for kind in kinds
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _likes(asked: DataFrame, activities: DataFrame, accepted: DataFrame) -> DataFrame:
    """When each asked viewer first dealt with the ad: ``viewer_id``, ``ads_id``, ``always``, ``since``."""
    new = _inserted(accepted, ["ads.interaction", "ads.heart"], F.lit(0)).select("user_id", "ads_id", "since")
    known = activities.select("user_id", "ads_id", F.lit(None).cast("timestamp_ntz").alias("since")).unionByName(new)
    pairs = asked.where("viewer_id is not null").select(F.col("viewer_id").alias("user_id"), "ads_id").distinct()
    return (
        known.join(pairs, ["user_id", "ads_id"], "left_semi").groupBy("user_id", "ads_id")
        .agg(F.bool_or(F.col("since").isNull()).alias("always"), F.min("since").alias("first_since"))
        .withColumnRenamed("user_id", "viewer_id")
    )


def _shown(asked: DataFrame, offers: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """The offers on each page whose ``column`` is the ``key`` of a change: ``request_id``, ``at``, ``key``."""
    changing = offers.select("target_ads_id", "since", F.col(column).alias("key")).join(
        changes.select("key").distinct(), "key", "left_semi"
    )
    shown = asked.select("request_id", "at", F.col("ads_id").alias("target_ads_id")).join(changing, "target_ads_id")
    return shown.where("since is null or since <= at").select("request_id", "at", "key")


def _by_request(shown: DataFrame, then: DataFrame, name: str, *fields: Column) -> DataFrame:
    """What had changed on each page: ``request_id`` and a map from ``key`` to the fields of that time."""
    entry = F.struct("key", F.struct(*fields))
    return shown.join(then, ["key", "at"]).groupBy("request_id").agg(F.map_from_entries(F.collect_set(entry)).alias(name))


def _offer_then(offer: Column) -> Column:
    """An offer as its page showed it, from its stored state and the page's changes."""
    source = F.try_element_at("sources", offer["ads_id"])
    status = F.try_element_at("statuses", offer["id"])["status"]
    return F.struct(
        offer["ads_id"].alias("ads_id"),
        F.when(source.isNotNull(), source["name"]).otherwise(offer["ads_name"]).alias("ads_name"),
        F.when(source.isNotNull(), source["image_url"]).otherwise(offer["image_url"]).alias("image_url"),
        *[offer[c].alias(c) for c in ["type", "price", "owner_name", "created_date"]],
        F.coalesce(status, offer["status"]).alias("status"),
    )


def pages_as_seen(requests: DataFrame, market: Market, commands: DataFrame) -> DataFrame:
    """The page that each detail request showed, from the market as it stood at that moment.

    ``requests`` has one row per request: ``request_id``, ``ads_id``, ``viewer_id`` and
    ``requested_at``. Stored rows count at any time; checked ``commands`` count from when they were
    received. Requests for ads that aren't stored are left out. ``update_seq`` is the update that
    the ad's state came from, null for the stored state.
    """
    asked = requests.where("ads_id is not null").select(
        "request_id", "ads_id", "viewer_id", F.col("requested_at").alias("at")
    ).join(market.ads.select(F.col("id").alias("ads_id")), "ads_id", "left_semi")
    asked = materialize(asked, "asked-pages")
    accepted = commands.where("reason is null")
    new = _inserted(accepted, ["offer.goods", "offer.cash", "offer.import"], writes.next_id_base(market.offers))
    offers = market.offers.select(F.lit(None).cast("timestamp_ntz").alias("since"), "*").unionByName(new)

    settled = accepted.where("kind = 'offer.status'").select(
        F.col("offer_id").alias("key"), F.col("received_at").alias("at"), "seq", "status"
    ).join(market.offers.select(F.col("id").alias("key")), "key", "left_semi")
    shown = materialize(_shown(asked, offers, "id", settled), "settled-offers")
    latest = latest_by_then(shown, settled).join(settled.select("seq", "status"), "seq")
    statuses = _by_request(shown, latest, "statuses", F.col("status"))

    updates = accepted.where("kind = 'ads.update'").select(
        F.col("path_ad_id").alias("key"), F.col("received_at").alias("at"), "seq", *AD_FIELDS
    ).join(market.ads.select(F.col("id").alias("key")), "key", "left_semi")
    shown = materialize(_shown(asked, offers, "source_ads_id", updates), "updated-sources")
    wanted = asked.select(F.col("ads_id").alias("key"), "at").unionByName(shown.select("key", "at"))
    updated = materialize(latest_by_then(wanted, updates).join(updates.select("seq", *AD_FIELDS), "seq"), "updated-ads")
    sources = _by_request(shown, updated, "sources", F.col("name"), split_image_urls("image_url").alias("image_url"))

    pages = asked.join(_likes(asked, market.user_activities, accepted), ["viewer_id", "ads_id"], "left")
    pages = pages.join(statuses, "request_id", "left").join(sources, "request_id", "left")
    updated = updated.withColumnRenamed("key", "ads_id")
    stored = market.ads.select(F.col("id").alias("ads_id"), F.lit(None).cast("long").alias("seq"), *AD_FIELDS)
    pages = pages.join(updated, ["ads_id", "at"], "left_anti").join(stored, "ads_id").unionByName(
        pages.join(updated, ["ads_id", "at"])
    ).withColumn("id", F.col("ads_id"))
    names = market.users.select(F.col("id").alias("_user"), F.col("name").alias("seller_name"))
    pages = left_join_nullable(pages, names, "seller_id", "_user")

    received = offers.join(asked.select(F.col("ads_id").alias("target_ads_id")), "target_ads_id", "left_semi")
    fields = ["id", "since", "ads_id", "ads_name", "image_url", "type", "price", "owner_name", "created_date", "status"]
    lists = offer_details(market, received, keep=["since"]).groupBy(F.col("target_ads_id").alias("ads_id")).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("received")
    )
    by_then = F.filter("received", lambda offer: offer["since"].isNull() | (offer["since"] <= F.col("at")))
    pages = pages.join(lists, "ads_id", "left").withColumn("offers", F.transform(by_then, _offer_then))
    return pages.select(
        "request_id", F.col("seq").alias("update_seq"), "id", "name", "short_description", "description",
        split_image_urls("image_url").alias("image_url"), "seller_name", "location_distance",
        F.coalesce(F.col("always") | (F.col("first_since") <= F.col("at")), F.lit(False)).alias("is_like"),
        F.coalesce(F.size("offers"), F.lit(0)).cast("long").alias("total_offer"),
        F.when(F.size("offers") > 0, F.col("offers")).alias("offers"),
    )
