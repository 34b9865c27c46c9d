"""Periodic runs against a direct search of all periods. All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from swapyard.llm import jobs
from swapyard.llm.word_runs import collapse_runs, periodic_runs


def runs_of(words):
    """Runs by trying every period at every place."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            if length >= max(24, 3 * q):
                run = words[start:j]
                if not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(seed):
    """A random sequence of few or many words with stretches that repeat."""
    rng = random.Random(seed)
    n, k = rng.randint(0, 300), rng.choice([1, 2, 3, 5, 50])
    words = [f"w{rng.randrange(k)}" for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n else 0):
        start, period = rng.randrange(n), rng.randint(1, 40)
        for i in range(start, min(n, start + rng.randint(period, period * 8 + 20))):
            words[i] = words[start + (i - start) % period]
        if rng.random() < 0.3:
            words[rng.randrange(n)] = "odd"
    return words


def test_runs_of_random_sequences():
    for seed in range(400):
        words = looping(seed)
        numbers = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, np.int64)
        assert list(zip(*[part.tolist() for part in periodic_runs(numbers)])) == runs_of(words)


def expected(doc_id, text):
    words = (text or "").encode().split()
    runs = runs_of(words)
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    digests = (
        "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode(),
        b" ".join(w for i, w in enumerate(words) if i not in dropped),
    )
    return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            *[hashlib.sha256(d).hexdigest() for d in digests])


def test_documents(spark, docs, rows, repeated, no_docs):
    looped = [(100 + i, "\t".join(looping(i)) + "\n", None, None, 0.5, 1, 2) for i in range(60)]
    all_docs = docs.unionByName(spark.createDataFrame(looped, docs.schema)).coalesce(1)
    assert sorted(map(tuple, jobs.periodic_runs(all_docs).collect())) == [
        expected(i, t) for i, t, *_ in sorted(rows + looped, key=lambda r: r[0])
    ]
    assert jobs.periodic_runs(repeated).count() == 2 * len(rows)
    assert jobs.periodic_runs(no_docs).count() == 0


@pytest.mark.parametrize("period", [1, 7, 200_000])
def test_very_long_run(spark, period):
    """One text of several slices that repeats from its first word to its last."""
    words = [str(i % period) for i in range(900_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "end")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 900_000, period)]
    assert found[1].text == " ".join(words[:period]) and found[2].text == "end"
