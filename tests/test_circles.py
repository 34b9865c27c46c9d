"""Swap circles against plain reachability, on random and on drawn-out graphs."""

import random

import pytest

from swapyard.operators import circles as circles_module
from swapyard.operators.circles import strong_components, swap_circles
from swapyard.sources.tables import read_named


def circles_of(edges):
    """Per node on a closed chain: the smallest node that reaches it and is reached by it."""
    after = {}
    for a, b in edges:
        if a != b:
            after.setdefault(a, set()).add(b)

    def reached(start):
        found, left = set(), [start]
        while left:
            new = after.get(left.pop(), set()) - found
            found |= new
            left += new
        return found

    reach = {n: reached(n) for n in after}
    both = {n: {m for m in reach[n] if n in reach.get(m, ())} for n in reach}
    return {n: (min(c), len(c)) for n, c in both.items() if len(c) > 1}


def graph(kind):
    rng = random.Random(3)
    if kind == "none":
        return []
    if kind == "dense":
        return [(rng.randrange(30), rng.randrange(30)) for _ in range(70)]
    if kind == "sparse":
        return [(rng.randrange(400), rng.randrange(400)) for _ in range(520)]
    if kind == "hub":
        return [(i, 0) for i in range(1, 200)] + [(0, i) for i in range(1, 200, 3)] + [(0, -5), (-5, -6)]
    ring = rng.sample(range(1000), 60)
    edges = list(zip(ring, ring[1:] + ring[:1]))  # a long circle
    chain = rng.sample(range(1000, 2000), 60)
    edges += list(zip(chain, chain[1:]))  # a chain that leads nowhere
    return edges + [(chain[30], ring[0]), (ring[9], 2000), (2000, 2001), (2001, 2000), (2001, 2002)]


@pytest.mark.parametrize("one_task", [0, 10**6])
@pytest.mark.parametrize("kind", ["none", "dense", "sparse", "hub", "long"])
def test_components(spark, kind, one_task):
    edges = graph(kind)
    df = spark.createDataFrame(edges, "src long, dst long")
    found = {r.node: (r.component, r.members) for r in strong_components(df, one_task).collect()}
    assert found == circles_of(edges)


def test_dead_ends_are_not_followed(spark, monkeypatch):
    """Users who only bid or only sell are dropped before any arrow is followed over many steps."""
    monkeypatch.setattr(circles_module, "least_reach", lambda edges: pytest.fail("followed dead ends"))
    edges = [(i, 0) for i in range(10, 200)] + [(1, i) for i in range(200, 400)] + [(0, 1), (1, 0)]
    found = strong_components(spark.createDataFrame(edges, "src long, dst long"), one_task=10)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 2), (1, 0, 2)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_wishes_in_circles(spark, data_dir, folder):
    offers, ads = (read_named(spark, f"{data_dir}/{folder}", t) for t in ("offers", "ads"))
    sellers = {a.id: a.seller_id for a in ads.collect() if a.status == "Active" and a.seller_id is not None}
    wishes = [
        (o.id, o.target_ads_id, o.owner_id, sellers[o.target_ads_id]) for o in offers.collect()
        if o.type == "Goods" and o.status == "New" and o.target_ads_id in sellers
        and o.owner_id is not None and o.owner_id != sellers[o.target_ads_id]
    ]
    circles = circles_of([w[2:] for w in wishes])
    expected = [(*w, *circles[w[2]]) for w in wishes if w[2] in circles and circles.get(w[3], (None,))[0] == circles[w[2]][0]]
    assert sorted(map(tuple, swap_circles(offers, ads).collect())) == sorted(expected)
