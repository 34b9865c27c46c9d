"""Jaccard similarity join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order, rare ones first: a 63-bit number whose leading bits say how
common the n-gram is likely to be. Two similar sets must share one of their first n-grams in
that order, which gives the candidate pairs. The order is cut into fragments; each set is
stored as one segment per fragment, the overlap of a pair is counted in every fragment
separately, and the counts are summed per pair.

Documents with the same set form one class and are compared once. Within a group of classes
that share an n-gram, all are first compared with one of them; only classes that are still in
different components after that are compared with each other, and of those only pairs that
share one of the few n-grams that two sets of their sizes can't both lack. In a large group of
near copies, these are n-grams of the copies' own changes. Such a group thus needs about as many
comparisons as it has members, and no link is lost. Texts that only have a passage in common are
told apart by sketches of their sets, which prove that two sets differ in too many n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices, text_bytes
from swapyard.llm.components import connected_components
from swapyard.llm.text_hashes import hashed_words, mix
from swapyard.llm.steps import materialize, release

FRAGMENTS = 8
#: Rounds in which near copies are compared with one leader only.
STAR_ROUNDS = 2
#: Documents read to learn which words and n-grams are common. Only the order, and so the
#: amount of work, depends on this sample; the result does not.
SAMPLE_DOCS = 5_000

#: Bytes of text hashed together. Hashing takes up to a hundred times as much memory.
_HASHED_BYTES = 1 << 20
_WORD_SLOTS = 1 << 20
#: Levels of the global order go to 127; those from here on hold n-grams common in the sample.
_COMMON = 96
_ID_SLOTS = 1 << 22
#: 64-bit words in the sketch of a set.
_SKETCH_WORDS = 8


@dataclass(frozen=True)
class GramOrder:
    """The global order of n-grams: what it knows of common words and n-grams, and its cuts."""

    word_level: np.ndarray
    common: np.ndarray
    common_level: np.ndarray
    cuts: np.ndarray


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams of a word sequence; a shorter sequence is one n-gram as a whole."""
    n = min(n, len(words))
    total = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        total = mix(total * np.uint64(0x2545F4914F6CDD1D) + words[i : i + len(total)])
    return total


def ordered_grams(words: np.ndarray, n: int, order: GramOrder) -> np.ndarray:
    """The set of n-grams of a word sequence as sorted numbers of the global order."""
    grams = gram_hashes(words, n)
    level = np.full(len(grams), 0, np.int64)
    word_level = order.word_level[(words >> np.uint64(44)).astype(np.int64)].astype(np.int64)
    for i in range(min(n, len(words))):
        level += word_level[i : i + len(grams)]
    level = np.minimum(level, _COMMON - 1)
    if len(order.common) and len(grams):
        at = np.minimum(np.searchsorted(order.common, grams), len(order.common) - 1)
        level = np.where(order.common[at] == grams, order.common_level[at], level)
    return np.unique((level << 56) | (grams >> np.uint64(8)).astype(np.int64))


def learn_order(docs: DataFrame, n: int, sample_docs: int = SAMPLE_DOCS) -> GramOrder:
    """Learn from about ``sample_docs`` documents which words and n-grams are common."""
    share = min(1.0, sample_docs / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 24)) <= int(share * (1 << 24))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=_HASHED_BYTES):
            split = hashed_words([t.lower() for t in text_bytes(part.column("text"))])
            slots, times = np.unique(np.concatenate(split) >> np.uint64(44), return_counts=True)
            yield _counted(False, slots, times)
            yield _counted(True, *np.unique(
                np.concatenate([np.unique(gram_hashes(w, n)) for w in split]), return_counts=True))

    counted = materialize(
        docs.where(chosen).select("text").mapInArrow(count, "gram boolean, code long, n long")
        .groupBy("gram", "code").agg(F.sum("n").alias("n")).where("n > 2"),
        "common-grams",
    )
    words = counted.where("not gram").toPandas()
    level = np.zeros(_WORD_SLOTS, np.uint8)
    # Of n words each adds at most an n-th of the levels below "common".
    most = (_COMMON - 1) // n
    if len(words):
        logs = np.log2(words["n"].to_numpy(float))
        level[words["code"].to_numpy()] = np.minimum(logs * most / max(logs.max(), 1), most)
    grams = counted.where("gram").toPandas()
    common = grams["code"].to_numpy(np.int64).view(np.uint64)
    by_code = np.argsort(common)
    steps = (2.5 * np.log2(grams["n"].to_numpy(float) / 2)).astype(np.int64)
    common, common_level = common[by_code], np.minimum(_COMMON + steps, 127)[by_code]
    order = GramOrder(level, common, common_level, np.zeros(0, np.int64))

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=_HASHED_BYTES):
            split = hashed_words([t.lower() for t in text_bytes(part.column("text"))])
            found = np.bincount(np.concatenate([ordered_grams(w, n, order) >> 56 for w in split]), minlength=128)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(128)), pa.array(found)], ["level", "n"])

    seen = docs.where(chosen).select("text").mapInArrow(levels, "level long, n long").groupBy("level").sum("n").toPandas()
    per_level = np.ones(128)
    per_level[seen["level"]] += seen["sum(n)"]
    upto = np.concatenate([[0], np.cumsum(per_level)]) / per_level.sum()
    cuts = np.interp(np.arange(1, FRAGMENTS) / FRAGMENTS, upto, np.arange(129.0)) * (1 << 56)
    return GramOrder(level, common, common_level, cuts.astype(np.int64))


def _counted(gram: bool, codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([gram] * len(codes), pa.bool_()), pa.array(codes.view(np.int64)), pa.array(n, pa.int64())],
        ["gram", "code", "n"],
    )


def prefix_length(size: int, num: int, den: int) -> int:
    """Leading n-grams of a set that hold ``needed(size)`` of those it shares with a similar set.

    Similar sets share at least ``num / den`` of each one's n-grams. In the global order, as
    many of them follow the k-th shared one as are left to share, so it cannot come late.
    """
    return size - -(-num * size // den) + needed(size)


def needed(size):
    """Shared n-grams asked of a set of this size, of those in its prefix; also for columns.

    Similar sets share nearly everything, while documents with a common passage share a few.
    """
    return 1 + (size // 16 if isinstance(size, int) else F.floor(size / 16))


def overlap(na: Column, nb: Column, num: int, den: int) -> Column:
    """N-grams that two sets of these sizes share at least if they are similar."""
    return F.ceil((na + nb) * num / (num + den))


def gram_sets(docs: DataFrame, n: int, order: GramOrder, num: int, den: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_id`` (a hash of the set), ``sketch``, ``prefix``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=_HASHED_BYTES):
            split = hashed_words([t.lower() for t in text_bytes(part.column("text"))])
            sets = [ordered_grams(w, n, sent.value) for w in split]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_hash(s) for s in sets], pa.int64()),
                    pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([s[: prefix_length(len(s), num, den)] if len(s) else s for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "sketch", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_id long, sketch array<long>, prefix array<long>"
    )


def set_hash(grams: np.ndarray) -> int:
    return int(mix(mix(grams.view(np.uint64)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams))).view(np.int64)[0])


def sketch(grams: np.ndarray) -> np.ndarray:
    """A row of bits, of which each n-gram of the set flips one.

    N-grams that two sets share flip the same bits, so the sets differ in at least as many n-grams
    as their sketches differ in bits.
    """
    flips = np.bincount(grams & (64 * _SKETCH_WORDS - 1), minlength=64 * _SKETCH_WORDS)
    return np.packbits(flips & 1).view(np.int64)


def differing_bits(a: str, b: str) -> Column:
    """Number of bits in which two columns of sketches differ."""
    return sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(_SKETCH_WORDS))


def gram_segments(docs: DataFrame, wanted: DataFrame, n: int, order: GramOrder) -> DataFrame:
    """The n-grams of each different set in ``wanted``, one row per fragment of the global order.

    The ids are sent to the tasks as a bitmap of fixed size. Where ids share a bit, some sets
    more are stored, which the joins on ``set_id`` ignore.
    """
    slot = F.col("set_id").bitwiseAND(F.lit(_ID_SLOTS - 1)).cast("int").alias("slot")
    bitmap = np.zeros(_ID_SLOTS, bool)
    bitmap[wanted.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    sent = docs.sparkSession.sparkContext.broadcast((order, np.packbits(bitmap)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, bits = sent.value
        done: set[int] = set()
        for part in slices(batches, size=_HASHED_BYTES):
            rows = []
            for words in hashed_words([t.lower() for t in text_bytes(part.column("text"))]):
                grams = ordered_grams(words, n, order)
                set_id = set_hash(grams)
                slot = set_id & (_ID_SLOTS - 1)
                if set_id in done or not bits[slot >> 3] >> (7 - (slot & 7)) & 1:
                    continue
                done.add(set_id)
                pieces = enumerate(np.split(grams, np.searchsorted(grams, order.cuts)))
                rows += [(set_id, i, piece) for i, piece in pieces if len(piece)]
            if rows:
                ids, fragments, grams = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(fragments, pa.int32()), pa.array(grams, pa.list_(pa.int64()))],
                    ["set_id", "fragment", "grams"],
                )

    return docs.select("text").mapInArrow(run, "set_id long, fragment int, grams array<long>").dropDuplicates(
        ["set_id", "fragment"]
    )


def similar_pairs(pairs: DataFrame, segments: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (``a``, ``na``, ``b``, ``nb``) whose sets are at least ``num / den`` similar."""
    left = segments.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("_a"))
    right = segments.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("_b"))
    overlap = F.size(F.array_intersect("_a", "_b"))
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "na", "nb", overlap.alias("n"))
    shared = counted.groupBy("a", "b", "na", "nb").agg(F.sum("n").alias("n"))
    return shared.where(F.col("n") * den >= (F.col("na") + F.col("nb") - F.col("n")) * num).select("a", "b")


def shared_grams(classes: DataFrame) -> DataFrame:
    """N-grams that several sets have in their prefixes: ``gram``, ``set_id``, ``size``, ``pos``, ``rank``.

    ``pos`` counts the n-grams of the set that come before this one in the global order. Sets that
    share too few n-grams with all others together are left out. ``rank`` is the share of a set's
    n-grams that others have too, in thousandths: among near copies, the original ranks first.
    """
    by_gram = Window.partitionBy("gram").orderBy("set_id")
    alone = F.lag("gram").over(by_gram).isNull() & F.lead("gram").over(by_gram).isNull()
    members, before = classes.select("set_id", "size", F.posexplode("prefix").alias("pos", "gram")), None
    for _ in range(2):
        several = members.withColumn("alone", alone).where("not alone")
        shared = materialize(several.select("gram", "set_id", "size", "pos"), "shared-grams")
        if before is not None:
            release(before)
        enough = (
            shared.groupBy("set_id", "size").agg(F.count("*").alias("n")).where(F.col("n") >= needed(F.col("size")))
            .select("set_id", (F.col("n") * 1000 / F.col("size")).cast("int").alias("rank"))
        )
        members, before = shared.join(enough, "set_id"), shared
    members = materialize(members, "shared-grams")
    release(before)
    return members


def _side(members: DataFrame, name: str, *more: str) -> DataFrame:
    return members.select(
        "gram", F.col("set_id").alias(name), F.col("size").alias(f"n{name}"), F.col("pos").alias(f"p{name}"),
        F.col("component").alias(f"_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in more],
    )


def link_sets(members: DataFrame, segments: DataFrame, sketches: DataFrame, num: int, den: int) -> DataFrame:
    """Links that connect all similar sets: ``a``, ``b``.

    ``members`` comes from :func:`shared_grams`; ``sketches`` has ``set_id`` and ``sketch``. In each
    of ``STAR_ROUNDS`` rounds, the sets under an n-gram are compared with the one of highest rank
    that has not led before. At last all that are still apart are compared with each other, unless
    their sketches show that they are too different.

    The k-th n-gram that two similar sets share is followed by all others that they share, so
    it can't come late in either set. Comparing with a leader asks for as many shared n-grams
    as :func:`needed` says; the last comparison looks at the first shared one only, which comes
    even earlier, and earliest in the smaller set.
    """
    na, nb = F.col("na"), F.col("nb")
    close = (na * den >= nb * num) & (nb * den >= na * num)
    asked = F.least(needed(na), needed(nb))
    least = overlap(na, nb, num, den)
    links = tested = None
    labelled = members.withColumn("component", F.col("set_id")).withColumn("led", F.lit(False))
    for step in range(STAR_ROUNDS + 1):
        if step < STAR_ROUNDS:
            other = _side(labelled, "b")
            first = F.max(F.struct(~F.col("led"), "rank", "set_id", "size", "pos", "component")).alias("lead")
            one = _side(labelled.groupBy("gram").agg(first).select("gram", "lead.*"), "a")
            early = (F.col("pa") < na - least + asked) & (F.col("pb") < nb - least + asked)
            found = one.join(other, "gram").where("_a <> _b").where(close & early)
            found = found.groupBy("a", "b", "na", "nb").agg(F.count("*").alias("shared")).where(F.col("shared") >= asked)
            found = found.drop("shared")
        else:
            sketched = labelled.join(sketches, "set_id")
            one, other = _side(sketched, "a", "sketch"), _side(sketched, "b", "sketch")
            one = one.where(F.col("pa") <= na - overlap(na, na, num, den))
            close &= differing_bits("sketch_a", "sketch_b") <= na + nb - 2 * least
            early = (F.col("pa") <= na - least) & (F.col("pb") <= nb - least)
            found = one.join(other, "gram").where("_a <> _b and (na < nb or na = nb and a < b)").where(close & early)
            found = found.select("a", "b", "na", "nb").distinct()
        if tested is not None:
            found = found.join(tested, ["a", "b"], "left_anti")
        found = materialize(found, "candidate-pairs")
        more = materialize(similar_pairs(found, segments, num, den), "similar-pairs")
        links = more if links is None else links.unionByName(more)
        if step < STAR_ROUNDS:
            pairs = found.select("a", "b").unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
            tested = pairs if tested is None else tested.unionByName(pairs)
            labelled = _still_apart(members, links, tested)
    return links


def _still_apart(members: DataFrame, links: DataFrame, tested: DataFrame) -> DataFrame:
    """The n-grams whose sets lie in different components, with each set's component."""
    components = connected_components(links).withColumnRenamed("node", "set_id")
    leaders = tested.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select(F.col("a").alias("set_id"), F.lit(True).alias("led"))
    labelled = (
        members.join(components, "set_id", "left").join(leaders, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id")).withColumn("led", F.coalesce("led", F.lit(False)))
    )
    labelled = materialize(labelled, "labelled-sets")
    apart = labelled.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return labelled.join(apart.where("lo <> hi").select("gram"), "gram")


def join_similar(docs: DataFrame, n: int = 5, num: int = 8, den: int = 10) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``num / den``.

    Takes ``doc_id`` and ``text``. A document's set holds its distinct ``n``-word shingles, with
    A-Z in lower case; a text of fewer words is one shingle, and one without words has an empty
    set and links with nothing. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, its own included. Repeated
    rows have equal sets and share a component.
    """
    order = learn_order(docs, n)
    # The prefixes are the bulk of these tables, which go as soon as the shared n-grams are known.
    with_prefix = materialize(gram_sets(docs, n, order, num, den), "gram-sets")
    sets = materialize(with_prefix.drop("prefix"), "set-ids")
    filled = sets.where("n_shingles > 0")
    prefixes = with_prefix.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix")
    )
    prefixes = materialize(prefixes, "gram-classes")
    release(with_prefix)
    members = shared_grams(prefixes)
    release(prefixes)
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    segments = materialize(gram_segments(docs, members.select("set_id"), n, order), "gram-segments")
    sketches = filled.select("set_id", "sketch").dropDuplicates(["set_id"])
    links = link_sets(members, segments, sketches, num, den)
    components = connected_components(links).withColumnRenamed("node", "set_id")
    release(members, segments)
    labelled = classes.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("set_id", "component_id")
    linked = filled.join(groups, "set_id").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(
        sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
