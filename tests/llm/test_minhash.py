"""MinHash groups against a comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from swapyard.llm.minhash import BAND_ROWS, band_count, find_near_copies, minima
from tests.llm.conftest import prose
from tests.llm.test_operators import brute_components


def groups(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("n, num, den", [(3, 85, 100), (5, 8, 10)])
def test_documents(docs, rows, n, num, den):
    assert groups(find_near_copies(docs, n, num, den)) == brute_components(rows, n, num, den)


def near_copies(seed, copies, edits, spots):
    """Copies of one text, each with a few words changed to one of three others."""
    rng, rows = random.Random(seed), []
    for i in range(copies):
        words = prose(seed, 148).split()
        for at in rng.sample(spots, rng.randint(*edits)):
            words[at] = f"edit{rng.randint(1, 3)}"
        rows.append((1000 * seed + i, " ".join(words)))
    return rows


def test_copies_around_the_threshold(spark):
    """Copies without their original: some link directly, some through others, some not at all."""
    spots = list(range(4, 140, 8))
    rows = near_copies(12, 150, (3, 7), spots) + near_copies(13, 40, (0, 3), spots) + near_copies(14, 30, (8, 12), spots)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = brute_components(rows, 3, 85, 100)
    assert 10 < len({c for _, c in expected.values()}) < 200
    assert groups(find_near_copies(docs, 3, 85, 100)) == expected


def test_repeated_and_missing_ids(spark, repeated, rows, no_docs):
    found = find_near_copies(repeated)
    assert found.count() == 2 * len(rows)
    assert groups(found) == brute_components(rows, 5, 8, 10)
    assert find_near_copies(no_docs).count() == 0
    text = prose(31, 90)
    odd = spark.createDataFrame([(None, text), (4, text + " end"), (4, "other words"), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, r.component_id, r.kept) for r in find_near_copies(odd).collect()]
    assert sorted(found, key=repr) == [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, False)]


def test_minima_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 1 << 63, 1200, np.uint64)
    one, other = minima([shingles[:1100], shingles[100:]], 4000).T
    assert abs((one == other).mean() - 1000 / 1200) < 0.03
    assert (1 - 0.85**BAND_ROWS) ** band_count(0.85) <= 1e-7
