"""Every state that the stored ads have been in, rebuilt from the update commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.operators.ranking import rank_within
from swapyard.operators.validation import AD_FIELDS


def ad_versions(ads: DataFrame, commands: DataFrame) -> DataFrame:
    """One row per stored ad and state: ``ads_id``, ``version``, ``seq``, times and the nine fields.

    ``commands`` are checked commands, one per seq. Version 1 is the stored row; each valid update
    of the ad adds one, in order of ``seq``. ``replaced_at`` is the next version's ``changed_at``.

    Versions are numbered by a range-partitioned sort and meet their successors by (ad, version), so
    an ad that is updated all the time is spread over many tasks. Texts are moved once.
    """
    valid = commands.where((F.col("kind") == "ads.update") & F.col("reason").isNull()).select(
        F.col("path_ad_id").alias("ads_id"), "seq", "received_at", *AD_FIELDS
    )
    known = valid.select("ads_id", "seq", "received_at").join(ads.select(F.col("id").alias("ads_id")), "ads_id", "left_semi")
    numbered = rank_within(known, ["ads_id"], [F.col("seq").asc()], "nth").select(
        "ads_id", (F.col("nth") + 1).alias("version"), "seq", F.col("received_at").alias("changed_at")
    )
    following = numbered.select("ads_id", F.col("version") - 1, F.col("changed_at").alias("replaced_at"))
    stored = ads.select(
        F.col("id").alias("ads_id"), F.lit(1).cast("long").alias("version"), F.lit(None).cast("long").alias("seq"),
        F.col("created_date").alias("changed_at"), *AD_FIELDS,
    )
    states = stored.unionByName(numbered.join(valid.select("seq", *AD_FIELDS), "seq"))
    return states.join(following.toDF("ads_id", "version", "replaced_at"), ["ads_id", "version"], "left").select(
        "ads_id", "version", "seq", "changed_at", "replaced_at", "name", "type", "short_description", "description",
        "image_url", "seller_id", "location_distance", "status", "collection_id",
    )
