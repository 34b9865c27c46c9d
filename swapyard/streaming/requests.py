"""The request log as a stream: card requests answered against a fixed snapshot.

Everything that depends on the snapshot alone is computed once when the stream starts and
kept under ``<output>/serving``: the viewer-independent card parts of every ad (``card_parts``), the
distinct (user, ad) interaction pairs (``like_pairs``) and, for browsing, the ranks and
collection sizes. Each micro-batch then only joins its requests to these stored tables; no
batch re-groups the offer or activity tables, and all batches see one order, ties included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapyard.operators import browse, cards
from swapyard.operators.ranking import group_sizes
from swapyard.sources.storage import materialize, paths_like
from swapyard.sources.tables import Market
from swapyard.streaming.io import run_available, write_batch


def _distinct(requests: DataFrame, routes) -> DataFrame:
    return requests.where(F.col("route").isin(list(routes))).dropDuplicates(["request_id"])


def _serving_tables(spark: SparkSession, output: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The given tables as stored by the first start that wrote all of them.

    Each start that finds no such set writes a new one, so that a set left half written by a
    crash is never read. A set is whole once its last table is.
    """
    root, end = f"{output}/serving", f"/{list(tables)[-1]}/_SUCCESS"
    whole = [path.removesuffix(end) for path in paths_like(spark, f"{root}/*{end}")]
    folder = whole[0] if whole else f"{root}/{uuid.uuid4().hex}"
    if not whole:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
    return [spark.read.parquet(f"{folder}/{name}") for name in tables]


def _card_tables(market: Market) -> dict[str, DataFrame]:
    acts = market.user_activities.where(F.col("user_id").isNotNull() & F.col("ads_id").isNotNull())
    return {"card_parts": cards.card_parts(market), "like_pairs": acts.select("user_id", "ads_id").distinct()}


def answer_details(requests: DataFrame, market: Market, output: str, checkpoint: str) -> StreamingQuery:
    """Answer detail requests as they arrive; cards go to ``<output>/answers``."""
    parts, pairs = _serving_tables(market.ads.sparkSession, output, _card_tables(market))

    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen = materialize(browse.choose_detail(batch))
        write_batch(cards.cards_from_parts(chosen, parts, pairs), output, "answers", batch_id)

    return run_available(_distinct(requests, ["detail"]), handle, checkpoint)


def answer_browsing(requests: DataFrame, market: Market, output: str, checkpoint: str) -> StreamingQuery:
    """Answer first, next and previous requests as they arrive, one card each."""
    ranked, sizes, parts, pairs = _serving_tables(market.ads.sparkSession, output, {
        "ranks": browse.ranked_ads(market.ads), "sizes": group_sizes(market.ads, "collection_id"),
        **_card_tables(market),
    })

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Stored first, as each route reads the batch again.
        asked = materialize(batch)
        chosen = materialize(browse.browse_choices(asked, market.ads, ranked=ranked, sizes=sizes))
        answers = cards.cards_from_parts(chosen, parts, pairs, keep=("request_id", "route"))
        write_batch(answers, output, "answers", batch_id)

    return run_available(_distinct(requests, browse.BROWSE_ROUTES), handle, checkpoint)
