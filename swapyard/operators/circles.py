"""Swap circles: users who could all get the ad they want if each gives one away.

An open swap offer is an arrow from the bidder to the seller of the wanted ad. Users from whom
arrows lead to each other and back form a circle: a strongly connected component of that graph.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.sources.storage import materialize

#: Arrows that one task can settle alone, about 100 MB in Python.
ONE_TASK = 500_000


def open_wishes(offers: DataFrame, ads: DataFrame) -> DataFrame:
    """New swap offers for Active ads: ``offer_id``, ``ads_id``, ``bidder_id`` and ``seller_id``.

    Offers without a bidder, for ads without a seller, or on the bidder's own ad are left out.
    """
    bids = offers.where("type = 'Goods' and status = 'New' and owner_id is not null").select(
        F.col("id").alias("offer_id"), F.col("target_ads_id").alias("ads_id"), F.col("owner_id").alias("bidder_id")
    )
    wanted = ads.where("status = 'Active' and seller_id is not null").select(F.col("id").alias("ads_id"), "seller_id")
    return bids.join(wanted, "ads_id").where("bidder_id <> seller_id").select("offer_id", "ads_id", "bidder_id", "seller_id")


def _small_components(after: dict[int, list[int]], before: dict[int, list[int]]) -> Iterator[list[int]]:
    """Strongly connected components of a small graph, found by two passes in depth."""
    left, seen = [], set()
    for root in list(after):
        stack = [] if root in seen else [(root, iter(after[root]))]
        seen.add(root)
        while stack:
            node, rest = stack[-1]
            found = next((n for n in rest if n not in seen), None)
            if found is None:
                left.append(node)
                stack.pop()
            else:
                seen.add(found)
                stack.append((found, iter(after.get(found, ()))))
    taken = set()
    for root in reversed(left):
        if root in taken:
            continue
        taken.add(root)
        component = [root]
        for node in component:
            new = [n for n in dict.fromkeys(before.get(node, ())) if n not in taken]
            taken.update(new)
            component += new
        yield component


def _settle_in_one_task(edges: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, before = defaultdict(list), defaultdict(list)
        for batch in batches:
            for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
                after[a].append(b)
                before[b].append(a)
        rows = [(n, min(c)) for c in _small_components(after, before) if len(c) > 1 for n in c]
        nodes, components = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(components, pa.int64())], ["node", "component"])

    return edges.select("src", "dst").repartition(1).mapInArrow(run, "node long, component long")


def least_reach(edges: DataFrame) -> DataFrame:
    """Per node the smallest node that leads to it (``up``) and that it leads to (``down``).

    In every step a node takes over what its neighbours know, and what the node it has found so far
    knows. The second doubles the distance covered, so long chains take few steps.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels, before = nodes.select("node", F.col("node").alias("up"), F.col("node").alias("down")), None
    while True:
        labels = materialize(labels, "reach")
        state = labels.agg(F.sum(F.col("up").cast("decimal(38,0)")), F.sum(F.col("down").cast("decimal(38,0)"))).first()
        if state == before:
            return labels
        before = state
        ups, downs = labels.select("node", "up"), labels.select("node", "down")
        further_up = ups.withColumnRenamed("up", "src").join(ups.withColumnRenamed("node", "src"), "src").select("node", "up")
        further_down = downs.withColumnRenamed("down", "dst").join(downs.withColumnRenamed("node", "dst"), "dst").select("node", "down")
        near_up = edges.join(ups.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "up")
        near_down = edges.join(downs.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "down")
        known = [labels, further_up, further_down, near_up, near_down]
        labels = (
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known)
            .groupBy("node").agg(F.min("up").alias("up"), F.min("down").alias("down"))
        )


def without_dead_ends(edges: DataFrame, one_task: int = ONE_TASK) -> tuple[DataFrame, int]:
    """The arrows that may lie on a closed chain, and their number.

    Such an arrow starts where another one ends and ends where another one starts. Dropping the rest
    makes new dead ends. This goes on until a step drops less than a quarter, since a long chain
    would lose only its ends each time, or until one task can settle what is left.
    """
    left = edges.count()
    while left > one_task:
        entered, leaving = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = materialize(edges.join(entered, "src", "left_semi").join(leaving, "dst", "left_semi"), "arrows")
        before, left = left, edges.count()
        if 4 * left > 3 * before:
            break
    return edges, left


def strong_components(edges: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """Nodes on closed chains of arrows: ``node`` and ``component``, the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``. Dead ends go first: most users only bid or only sell,
    so few arrows are left to follow. Nodes whose smallest predecessor and successor are
    one and the same belong to its component. Arrows between nodes that differ in either cannot be
    part of a closed chain and are dropped, which splits the rest into ever smaller graphs. Once at
    most ``one_task`` arrows are left, a single task settles them.
    """
    edges = materialize(edges.select("src", "dst").where("src <> dst").distinct(), "arrows")
    settled = []
    while True:
        edges, left = without_dead_ends(edges, one_task)
        if left <= one_task:
            break
        labels = least_reach(edges)
        settled.append(labels.where("up = down").select("node", F.col("up").alias("component")))
        rest = labels.where("up <> down")
        ends = [rest.select(F.col("node").alias(end), F.col("up").alias(f"up_{end}"), F.col("down").alias(f"down_{end}")) for end in ("src", "dst")]
        inner = edges.join(ends[0], "src").join(ends[1], "dst").where("up_src = up_dst and down_src = down_dst")
        edges = materialize(inner.select("src", "dst"), "arrows")
    settled.append(_settle_in_one_task(edges))
    found = materialize(reduce(DataFrame.unionByName, settled), "components")
    return found.join(found.groupBy("component").agg(F.count("*").alias("members")).where("members > 1"), "component").select(
        "node", "component", "members"
    )


def swap_circles(offers: DataFrame, ads: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """Wishes that lie within a circle, with the circle's smallest user id and number of users."""
    wishes = materialize(open_wishes(offers, ads), "wishes")
    circles = strong_components(wishes.select(F.col("bidder_id").alias("src"), F.col("seller_id").alias("dst")), one_task)
    bidder = circles.select(F.col("node").alias("bidder_id"), F.col("component").alias("circle_id"), "members")
    seller = circles.select(F.col("node").alias("seller_id"), F.col("component").alias("circle_id"))
    return wishes.join(bidder, "bidder_id").join(seller, ["seller_id", "circle_id"]).select(
        "offer_id", "ads_id", "bidder_id", "seller_id", "circle_id", "members"
    )
