"""Recommendations: the ads that each active user is most likely to open next.

The model says how likely a user's next interaction falls on an ad: the user turns to a collection
as often as before, leaning towards what everybody does, and there to an ad by its popularity.
So within one collection all users rank ads alike, and only their taste for collections differs.

The best ads of a user follow without scoring each ad for each user. They are among the first new
ads of the collections that the user knows, and the first new ads overall: in unknown collections
only popularity counts. How far down a ranking the first new ads are follows from the places of the
ads that the user has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapyard.operators.ranking import rank_within
from swapyard.sources.storage import materialize

#: Interactions' worth of everybody's taste that is mixed into each user's own.
SHARED_TASTE = 20.0


def seen_ads(users: DataFrame, ads: DataFrame, activities: DataFrame) -> DataFrame:
    """Each stored user's interactions, one row per ad: ``user_id``, ``ads_id`` and the ad's ``shelf``.

    The shelf is the ad's collection; ads without one share a shelf.
    """
    pairs = activities.where("user_id is not null and ads_id is not null").select("user_id", "ads_id").distinct()
    shelves = ads.select(F.col("id").alias("ads_id"), F.coalesce("collection_id", F.lit(-1)).alias("shelf"))
    return pairs.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(shelves, "ads_id")


def _first_new(skipped: str, top: int):
    """Places of the first ``top`` new ads, given how many seen ones lie before each."""
    return F.transform(F.sequence(F.lit(1), F.lit(top)), lambda k: k + F.coalesce(F.element_at(skipped, k), F.lit(0)))


def recommend(users: DataFrame, ads: DataFrame, activities: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` ads for every stored user with an interaction: ``user_id``, ``position``, ``ads_id``, ``score``.

    Recommended are Active ads that other stored users interacted with, but this one did not, and
    that are not the user's own. ``score`` is the logarithm of the ad's probability; equal scores
    are ordered by id.
    """
    seen = materialize(seen_ads(users, ads, activities), "seen-ads")
    tastes = materialize(seen.groupBy("user_id", "shelf").agg(F.count("*").alias("visits")), "tastes")
    per_user = tastes.groupBy("user_id").agg(F.sum("visits").alias("all_visits"))
    traffic = tastes.groupBy("shelf").agg(F.sum("visits").alias("traffic"))

    # One ranking per shelf and one of all ads; ranks go by popularity in both.
    open_ads = ads.where("status = 'Active'").select(F.col("id").alias("ads_id"), "seller_id")
    liked = materialize(seen.groupBy("ads_id", "shelf").agg(F.count("*").alias("fans")).join(open_ads, "ads_id"), "open-ads")
    both = F.array(F.struct(F.lit(False).alias("overall"), F.col("shelf").alias("list")), F.struct(F.lit(True).alias("overall"), F.lit(0).cast("long").alias("list")))
    listed = liked.select("ads_id", "shelf", "fans", F.inline(both))
    ranked = materialize(rank_within(listed, ["overall", "list"], [F.desc("fans"), F.col("ads_id")], "place"), "ranked-ads")

    # A seen ad at place p, the n-th seen one of its ranking, has p - n new ones before it.
    own = liked.where("seller_id is not null").select(F.col("seller_id").alias("user_id"), "ads_id")
    hidden = seen.select("user_id", "ads_id").unionByName(own.join(per_user, "user_id", "left_semi")).distinct()
    places = hidden.join(ranked.select("ads_id", "overall", "list", "place"), "ads_id").drop("ads_id")
    before = F.col("place") - F.col("nth")
    skipped = (
        rank_within(places, ["user_id", "overall", "list"], [F.col("place")], "nth").where(before < top)
        .groupBy("user_id", "overall", "list").agg(F.array(*[F.count_if(before < k) for k in range(1, top + 1)]).alias("skipped"))
    )

    skipped = materialize(skipped, "skipped-ads")

    # Users ask for few different places, mostly the first ones, so a small part of the rankings answers all.
    first = ranked.select("overall", "list").distinct().withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(top))))
    further = skipped.select("overall", "list", F.explode(_first_new("skipped", top)).alias("place"))
    asked = first.unionByName(further).distinct()
    answers = materialize(ranked.join(asked, ["overall", "list", "place"], "left_semi"), "asked-places")

    everybody = F.lit(SHARED_TASTE) / traffic.agg(F.sum("traffic")).scalar()
    # All that is known of a user lies in one row, from which the lists and places to look up follow.
    known = tastes.join(traffic, "shelf").groupBy("user_id").agg(
        F.sum("visits").alias("all_visits"),
        F.collect_list(F.struct(F.lit(False).alias("overall"), F.col("shelf").alias("list"), (F.col("visits") / F.col("traffic") + everybody).alias("taste"))).alias("lists"),
    )
    near = skipped.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct(F.struct("overall", "list"), "skipped"))).alias("near"))
    anywhere = F.array(F.struct(F.lit(True).alias("overall"), F.lit(0).cast("long").alias("list"), everybody.alias("taste")))
    lists = known.join(near, "user_id", "left").select(
        "user_id", "all_visits", "near", F.col("lists.list").alias("shelves"), F.inline(F.concat("lists", anywhere))
    )
    places = lists.withColumn("skipped", F.element_at("near", F.struct("overall", "list"))).drop("near").withColumn(
        "place", F.explode(_first_new("skipped", top))
    )
    # An ad found overall on a shelf that the user knows is among the first new ones there too.
    scored = places.join(answers, ["overall", "list", "place"]).where(~F.col("overall") | ~F.array_contains("shelves", F.col("shelf"))).select(
        "user_id", "ads_id", F.log(F.col("fans") * F.col("taste") / (F.col("all_visits") + SHARED_TASTE)).alias("score")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "ads_id")
    return (
        scored.withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= top)
        .select("user_id", "position", "ads_id", "score")
    )
