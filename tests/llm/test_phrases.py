"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swapyard.llm import phrases
from swapyard.llm.phrases import mine_collocations


def expected(rows, min_count, top):
    """Rank phrases by counting every one of them."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p[1]) > 1}
    found = []
    for (lang, words), a in frequent.items():
        score, _, l, r = min(
            (1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        )
        inside = any(
            n >= a and g == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (g, longer), n in frequent.items()
        )
        if not inside:
            found.append((lang, " ".join(words), a, l, r, total[lang], score))
    found.sort(key=lambda p: (p[0].encode(), -p[6], -p[2], p[1].encode()))
    rank = Counter()
    ranked = []
    for lang, *rest in found:
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], *rest))
    return ranked


@pytest.fixture(scope="module")
def chatter():
    """Random sentences of few words, with set phrases, odd gaps and both kinds of case."""
    rng = random.Random(4)
    vocabulary = ["the", "red", "Fox", "été", "i", "ß", "ÉT", "naïve", "x|y", "😀"]
    rows = []
    for i in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 30))]
        if i % 3:
            words[5:5] = ["once", "upon", "a", "time"]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "fr", "und", None]), text))
    return [*rows, ("en", None), (None, ""), ("de", "..."), ("de", "solo")]


@pytest.mark.parametrize("range_bytes", [phrases._RANGE_BYTES, 1000])
def test_collocations(spark, chatter, monkeypatch, range_bytes):
    monkeypatch.setattr(phrases, "_RANGE_BYTES", range_bytes)
    docs = spark.createDataFrame(chatter, "lang string, text string").repartition(5).withColumn("n", F.lit("clash"))
    found = mine_collocations(docs, min_count=12, top=25, shards=3).collect()
    assert sorted(map(tuple, found)) == sorted(expected(chatter, 12, 25))


def test_collocations_of_odd_rows(spark, rows, repeated, no_docs):
    pairs = [(lang, text) for _, text, _, lang, *_ in rows] * 2
    assert sorted(map(tuple, mine_collocations(repeated, min_count=3).collect())) == sorted(expected(pairs, 3, 2000))
    assert mine_collocations(no_docs).count() == 0


def test_counts_beyond_64_bits(spark):
    big = 3_000_000_000_001
    counts = spark.createDataFrame(
        [("en", 0, "", 10**15), ("en", 1, "a", big), ("en", 1, "b", big), ("en", 2, "a b", big - 1)],
        "lang string, length int, phrase string, n long",
    )
    row = phrases.score_phrases(counts).first()
    assert row.score == 1000 * (big - 1) * 10**15 // big**2
