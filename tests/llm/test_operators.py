"""Each operator against a plain statement of its result, on small odd tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from swapyard.llm import decontamination, exact_dedup, jaccard_join
from swapyard.llm.context_tree import count_grams, score_documents, sum_grams, weigh_grams
from swapyard.llm.cotraining import find_faults
from swapyard.llm.decontamination import find_contamination
from swapyard.llm.exact_dedup import find_exact_copies, split_buckets
from swapyard.llm.jaccard_join import join_similar
from swapyard.llm.language_id import fit_languages, identify_languages
from swapyard.llm.mixing import mix_sources
from swapyard.llm.repeated_passages import LENGTH, remove_repeats
from swapyard.llm.token_counts import count_tokens
from swapyard.llm.token_files import WordEncoder, read_documents, token_file_digests, write_token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


# Exact copies


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_copies(docs, rows, key_bits):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in rows}
    length = {i: len(t or "") for i, t, *_ in rows}
    found = by_id(find_exact_copies(docs, capacity=200, key_bits=key_bits))
    assert len(found) == len(rows)
    for i, r in found.items():
        group = [j for j in bare if bare[j] == bare[i]]
        keep = min(group, key=lambda j: (-length[j], j))
        digest = hashlib.sha256(bare[i].encode()).hexdigest()
        assert tuple(r) == (i, keep, len(group), i == keep, digest)


def test_exact_copies_of_repeated_rows_and_no_rows(repeated, no_docs, rows):
    found = find_exact_copies(repeated)
    assert found.count() == 2 * len(rows)
    assert found.where("doc_id = 9").first().group_size == 2
    assert find_exact_copies(no_docs).count() == 0


def test_directory_splits_overfull_buckets_only():
    load = np.array([9, 1, 1, 1, 1, 1, 1, 1])
    directory = split_buckets(load, 4)
    assert len(directory) == 8
    assert directory.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert split_buckets(load, 100).tolist() == [0]


# Similarity join


def brute_components(rows, n, num, den):
    sets = {}
    for i, t, *_ in rows:
        words = (t or "").encode().lower().split()
        m = min(n, len(words))
        sets[i] = {tuple(words[k : k + m]) for k in range(len(words) - m + 1)} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and shared * den >= len(sets[a] | sets[b]) * num:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("n, num, den", [(3, 90, 100), (5, 8, 10)])
def test_similar_documents(docs, rows, n, num, den):
    found = {i: (r.n_shingles, r.component_id) for i, r in by_id(join_similar(docs, n, num, den)).items()}
    assert found == brute_components(rows, n, num, den)


def test_chains_of_near_copies_form_one_group(spark):
    from tests.llm.conftest import prose

    words, rows = prose(11, 100).split(), []
    for i in range(12):
        rows.append((i, " ".join(words)))
        words[8 * i] = f"edit{i}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(join_similar(docs, 3, 90, 100))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == brute_components(rows, 3, 90, 100)
    assert {r.component_id for r in found.values()} == {0}


def test_near_copies_just_below_the_threshold(spark):
    """Many copies too far from the original to link with it; some share their changes."""
    from tests.llm.conftest import prose

    rng, rows = random.Random(5), []
    for i in range(150):
        words = prose(12, 148).split()
        for at in rng.sample(range(4, 140, 8), rng.randint(2, 5)):
            words[at] = f"edit{rng.randint(1, 3)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {i: (r.n_shingles, r.component_id) for i, r in by_id(join_similar(docs, 3, 90, 100)).items()}
    assert found == brute_components(rows, 3, 90, 100)


def test_no_documents_to_join(no_docs):
    assert join_similar(no_docs).count() == 0


def test_prefixes_hold_enough_shared_grams():
    for size in range(1, 400):
        length = jaccard_join.prefix_length(size, 9, 10)
        assert jaccard_join.needed(size) <= length <= size


def test_sketches_never_differ_more_than_sets():
    rng = np.random.default_rng(5)
    for size, changed in [(1, 1), (40, 3), (400, 30), (400, 400), (9000, 500)]:
        grams = rng.integers(0, 1 << 62, size + changed)
        a, b = (np.sort(g) for g in (grams[:size], grams[changed:]))
        differing = sum(int(x).bit_count() for x in (jaccard_join.sketch(a) ^ jaccard_join.sketch(b)).view(np.uint64))
        assert min(changed, 20) / 2 <= differing <= 2 * changed


# Decontamination


def brute_hits(text, items, window):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        for k in range(len(item) - n + 1 if item else 0):
            for p in range(len(own) - n + 1):
                if own[p : p + n] == item[k : k + n]:
                    hit.update(range(p, p + n))
                    names.add(name)
    return len(own), len(hit), sorted(names - {None})


@pytest.mark.parametrize("pass_bytes", [1 << 20, 30])
def test_benchmark_passages(spark, docs, rows, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    passage = rows[15][1]
    items = [("7", passage.upper()), ("10", "Two; words"), ("9", None), ("8", "..."), (None, "word"), ("7", passage)]
    found = by_id(find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")))
    for i, text, *_ in rows:
        r = found[i]
        assert (r.n_words, sum(h.length for h in r.hits), r.item_ids) == brute_hits(text, items, 10)


def test_proximity_allows_words_in_between(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two or three four"), (3, "four two one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    assert {i for i, r in by_id(find_contamination(docs, items)).items() if r.hits} == {1}
    assert {i for i, r in by_id(find_contamination(docs, items, slack=1)).items() if r.hits} == {1, 2}


def test_no_documents_and_no_items(spark, docs, no_docs):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert find_contamination(no_docs, items).count() == 0
    assert find_contamination(docs, items.where("false")).where("size(hits) > 0").count() == 0


# Repeated passages


def test_repeated_passages(docs, rows):
    found, seen = by_id(remove_repeats(docs)), set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        own = [data[p : p + LENGTH] for p in range(len(data) - LENGTH + 1)]
        gone = {q for p, w in enumerate(own) if w in seen for q in range(p, p + LENGTH)}
        seen.update(own)
        kept = bytes(b for q, b in enumerate(data) if q not in gone)
        r = found[i]
        assert {q for s in r.spans for q in range(s.start, s.start + s.length)} == gone
        assert (r.n_bytes, r.kept_sha256) == (len(data), hashlib.sha256(kept).hexdigest())


def test_repeated_rows_do_not_empty_each_other(repeated, no_docs, rows):
    found = remove_repeats(repeated)
    assert found.count() == 2 * len(rows)
    assert found.where("doc_id = 0 and size(spans) > 0").count() == 0
    assert remove_repeats(no_docs).count() == 0


# Mixing


def test_mix_reaches_targets(spark):
    sizes = {"a": 4000, "b": 1000, "c": 200, None: 1000}
    rows = [(f"{s}{k}", s, "w " * 10) for s, n in sizes.items() for k in range(n // 10)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id string, source string, text string"))
    assert mixed.count() == len(rows) and mixed.where("taken > 3 * size").count() == 0
    taken = {r.source_size: r for r in mixed.where("doc_id not like 'None%'").groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    # Shares 1:2:3:1 of 6200 would give the third 2657, above its limit of 600; the rest is shared 1:2:1.
    assert {s: r.target for s, r in taken.items()} == {4000: 1400.0, 1000: 2800.0, 200: 600.0}
    assert all(abs(r.taken - r.target) <= 10 for r in taken.values())


def test_mix_of_odd_rows(docs, no_docs, rows):
    first, again = by_id(mix_sources(docs)), by_id(mix_sources(docs))
    assert first == again and len(first) == len(rows)
    assert first[6].size == 0 and first[6].taken == 0
    assert mix_sources(no_docs).count() == 0


# Tokens


@needs_tokenizers
def test_token_counts(docs, rows, no_docs):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(count_tokens(docs, path, limit=2))
    for i, text, *_ in rows:
        n = len(model.encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 2)
    assert count_tokens(no_docs, path).count() == 0


@needs_tokenizers
def test_token_files(docs, rows, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    parts = write_token_files(docs, path, end_id=1, length=16)
    found, start = by_id(token_file_digests(parts)), 0
    for i, text, *_ in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    stored = [doc_id for r in parts.orderBy("part").collect() for doc_id, _ in read_documents(r.path)]
    assert stored == [i for i, *_ in rows]
    assert token_file_digests(write_token_files(no_docs, path, end_id=1)).count() == 0


@needs_tokenizers
def test_plain_texts_are_encoded_by_their_pieces():
    from tests.llm.conftest import prose

    encoder = WordEncoder(f"{TOKENIZERS}/word_bpe_49k.json")
    signs = [chr(c) for c in [*range(9, 14), *range(32, 127), *range(161, 173), *range(174, 0x250)]]
    texts = [f"ab{c}cd {c}{c} 1{c}'{c}" for c in signs] + ["we'll, don't 's're _a_b <b>", ""]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]
    encoder.forget()
    encoder.encode([" ".join(f"{a}-{b}" for a in prose(1, 50).split() for b in prose(2, 50).split())])
    assert not encoder.words and len(encoder.pieces) <= 101


# Models


def test_languages(spark, docs, rows, no_docs):
    # Made-up sample sentences of two languages.
    texts = {"en": "the cat and the dog went there with them", "de": "der hund und die katze gehen nicht dorthin"}
    known = [(i, texts[lang], lang) for i, lang in enumerate(["en", "de"] * 10)] + [(99, None, "en"), (98, "x", None)]
    model = fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "then the others came"), (2, "nicht die anderen"), (3, None), (4, "12 !!")], "doc_id long, text string")
    assert {i: r.lang_pred for i, r in by_id(identify_languages(new, model)).items()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert all(0 <= r.score <= 1 for r in identify_languages(docs, model).collect())
    unknown = fit_languages(no_docs)
    assert {r.lang_pred for r in identify_languages(docs, unknown).collect()} == {"und"}


def test_model_scores(docs, rows, no_docs):
    held_out = F.col("doc_id") % 5 == 2
    found = by_id(score_documents(docs, held_out))
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    seen = Counter(w for i, ws in tokens.items() if i % 5 != 2 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 2, len(ws), sum(w in seen for w in ws), total)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws))
        assert r.score < 0
    assert score_documents(no_docs, held_out).count() == 0


def test_tree_probabilities_add_up_and_learn(spark, docs):
    # Contexts that are often seen, seen once and never, each before every byte value.
    contexts = {b"aaaaa": 40, b"aaaab": 1, b"zzzzz": 0}
    rows = [(int.from_bytes(c, "big") << 8 | b, n * (b == 97)) for c, n in contexts.items() for b in range(256)]
    found = weigh_grams(spark.createDataFrame(rows, "gram long, n long")).toPandas()
    assert len(found) == len(rows)
    assert np.allclose((10.0 ** found["log10"]).groupby(found["gram"] // 256).sum(), 1, atol=1e-3)
    new = spark.createDataFrame([(-1, "aaaa aaaa"), (-2, "zqxj kvwy")], "doc_id long, text string")
    scores = by_id(score_documents(docs.select("doc_id", "text").union(new), F.col("doc_id") < 0))
    assert scores[-1].score > scores[-2].score


def test_tree_learns_rare_passages_of_a_large_corpus(spark):
    from tests.llm.conftest import prose

    passage, words, rng = "vjkq wzxy kkvj yqwx zjvk xwqy jzkv", prose(1, 60).split(), random.Random(2)
    rows = [(i, " ".join(rng.choices(words, k=1000))) for i in range(100)] + [(i, passage) for i in range(100, 103)]
    new = [(-1, passage), (-2, passage[::-1])]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string")
    found = by_id(score_documents(docs, F.col("doc_id") < 0))
    assert found[-1].bits_per_byte < 0.7 * found[-2].bits_per_byte


def test_grams_are_stored_in_few_bytes(spark, tmp_path):
    from tests.llm.conftest import prose

    words, rng = prose(1, 400).split(), random.Random(3)
    texts = [" ".join(rng.choices(words, k=500)).encode() + b"\n" for _ in range(60)]
    rows = [(i // 20, i % 5 == 0, bytearray(t)) for i, t in enumerate(texts)]
    count_grams(spark.createDataFrame(rows, "slice long, held_out boolean, written binary")).write.parquet(str(tmp_path / "grams"))
    seen, distinct = Counter(), set()
    for number, held_out, text in rows:
        padded = b"\n" * 5 + text
        for at in range(5, len(padded)):
            gram = int.from_bytes(padded[at - 5 : at][::-1] + padded[at : at + 1], "big")
            distinct.add((number, gram))
            seen[gram] += not held_out
    size = sum(f.stat().st_size for f in (tmp_path / "grams").glob("*.parquet"))
    assert size < 5 * len(distinct)
    assert {r.gram: r.n for r in sum_grams(spark.read.parquet(str(tmp_path / "grams"))).collect()} == seen


def test_faults_are_learned(spark, no_docs):
    from tests.llm.conftest import prose

    # Made-up texts; "grumblefoot" stands for an insult.
    rows = [(i, prose(i, 40) + (" grumblefoot" if i % 4 == 0 else ""), "s", "en") for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("rude"))
    found = by_id(find_faults(docs, labels, ["rude"]))
    assert len(found) == 401
    assert all(found[i].kept == (i % 4 != 0) for i in range(300, 400))
    assert find_faults(no_docs, labels, ["rude"]).count() == 0
