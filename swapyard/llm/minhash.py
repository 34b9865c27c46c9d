"""Near duplicates by MinHash: signatures, bands, checked links and connected components.

A document's signature holds the least value of its shingles under each of many universal hash
functions. Two signatures agree in about as many places as their sets are similar. Signatures are
cut into bands, and sets that agree in a whole band share a bucket. There are enough bands that
similar sets miss each other once in ten million links.

Documents with the same set form one class and are compared once. In each bucket, all classes are
first compared with one leader, the class that most others resemble. Pairs whose signatures agree
well enough are then compared by their full sets. Classes that are still apart after two leaders are
not compared pair by pair, which would take quadratic time where thousands of copies resemble each
other just too little. Their shingles are counted instead, and only classes that share one of their
rarest shingles are compared: similar sets always do.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices
from swapyard.llm.components import connected_components
from swapyard.llm.steps import materialize
from swapyard.llm.text_hashes import mix
from swapyard.llm.words import hash_windows, hash_words, split_words

BAND_ROWS = 5
#: How often a pair just similar enough may share no band, and may agree in too few minima.
_MISSED = 1e-7
_DEVIATIONS = 6
#: Leaders that each bucket's classes are compared with.
LEADERS = 2


def band_count(threshold: float) -> int:
    """Bands that sets of this similarity need in order to share one."""
    return ceil(log(_MISSED) / log(1 - threshold**BAND_ROWS))


def shingle_sets(part: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """Sorted hashes of the different ``n``-word shingles of each text."""
    words = split_words(part.column("text"), lower=True)
    codes = hash_words(words) if len(words.starts) else np.zeros(0, np.uint64)
    windows = hash_windows(codes, n)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        size = min(n, end - start)
        own = windows[start : end - n + 1] if size == n else hash_windows(codes[start:end], size)
        sets.append(np.unique(own) if size else windows[:0])
    return sets


def set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    total = mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The least value of each set under ``count`` hash functions, one row per function.

    The functions are ``a * x + b`` modulo 2^64 with odd ``a``. No set may be empty.
    """
    factors = np.random.default_rng(7).integers(0, 1 << 64, (count, 2), np.uint64)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets)
    return np.stack([np.minimum.reduceat((a | np.uint64(1)) * shingles + b, starts) for a, b in factors])


def signatures(docs: DataFrame, n: int, bands: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_id``, the ``buckets`` of its bands and its ``signature``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part, n)
            filled = [i for i, s in enumerate(sets) if len(s)]
            buckets, signature = [None] * len(sets), [None] * len(sets)
            if filled:
                least = mix(minima([sets[i] for i in filled], bands * BAND_ROWS))
                keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], len(filled), 1)
                for row in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + least[row::BAND_ROWS])
                short = np.ascontiguousarray((least >> np.uint64(56)).astype(np.uint8).T)
                for i, key, places in zip(filled, keys.view(np.int64).T, short):
                    buckets[i], signature[i] = key, places.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_hash(s) for s in sets], pa.int64()),
                    pa.array(buckets, pa.list_(pa.int64())), pa.array(signature, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "buckets", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_id long, buckets array<long>, signature binary"
    )


def full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The whole shingle set of each class in ``wanted``: ``set_id`` and ``shingles``."""
    firsts = wanted.select(F.col("first_id").alias("_first")).distinct()
    chosen = docs.select("doc_id", "text").join(firsts, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [s for s in shingle_sets(part, n) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "shingles"],
            )

    return chosen.mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def agreeing(pairs: DataFrame, classes: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs whose sizes and signatures allow them to be similar, with sizes ``na`` and ``nb``."""
    sides = [classes.select(F.col("set_id").alias(s), F.col("size").alias(f"n{s}"), F.col("signature").alias(f"s{s}")) for s in "ab"]
    close = (F.col("na") * den >= F.col("nb") * num) & (F.col("nb") * den >= F.col("na") * num)
    both = pairs.join(sides[0], "a").join(sides[1], "b").where(close).select("a", "b", "na", "nb", "sa", "sb")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sa", "sb")
            )
            places, share = one.shape[1], num / den
            least = places * share - _DEVIATIONS * (places * share * (1 - share)) ** 0.5
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array((one == other).sum(1) >= least))

    return both.mapInArrow(run, "a long, b long, na long, nb long")


def similar(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs whose full sets are at least ``num / den`` similar."""
    shared = F.size(F.array_intersect("_a", "_b")).cast("long")
    return (
        pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b")), "b")
        .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a")), "a")
        .select("a", "b", "na", "nb", shared.alias("n"))
        .where(F.col("n") * den >= (F.col("na") + F.col("nb") - F.col("n")) * num).select("a", "b")
    )


def rare_shingle_pairs(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of different components that share one of their rarest shingles, if similar sets must.

    ``sets`` has ``set_id``, ``component`` and ``shingles``. With shingles in one order for all sets,
    two similar sets share so many that their first shared one cannot come late in either.
    """
    single = sets.select("set_id", "component", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (
        single.join(common, "shingle").groupBy("set_id", "component")
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shingles"))
        .join(sets.select("set_id", F.size("shingles").cast("long").alias("size")), "set_id")
    )
    # Shingles that no other set has come first in the order.
    alone = F.col("size") - F.size("shingles")
    placed = ordered.select("set_id", "component", "size", alone.alias("alone"), F.posexplode("shingles").alias("pos", "at"))
    placed = placed.select("set_id", "component", "size", (F.col("alone") + F.col("pos")).alias("pos"), "at.shingle")
    placed = materialize(placed.where(F.col("pos") <= F.col("size") - F.ceil(F.col("size") * num / den)), "rare-shingles")
    one, other = (placed.select("shingle", *[F.col(c).alias(c + s) for c in ("set_id", "component", "size", "pos")]) for s in "ab")
    least = F.ceil((F.col("sizea") + F.col("sizeb")) * num / (num + den))
    early = (F.col("posa") <= F.col("sizea") - least) & (F.col("posb") <= F.col("sizeb") - least)
    return (
        one.join(other, "shingle").where("set_ida < set_idb and componenta <> componentb").where(early)
        .select(F.col("set_ida").alias("a"), F.col("set_idb").alias("b")).distinct()
    )


def _members(classes: DataFrame) -> DataFrame:
    """Classes that share buckets: ``bucket``, ``set_id``, ``component`` and ``rank``.

    The rank counts the classes met in all buckets: among near copies, the original ranks first.
    """
    single = classes.select("set_id", F.explode("buckets").alias("bucket"))
    shared = materialize(
        single.join(single.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "shared-buckets"
    )
    ranks = shared.groupBy("set_id").agg(F.sum("n").alias("rank"))
    return shared.join(ranks, "set_id").select("bucket", "set_id", "rank", F.col("set_id").alias("component"))


def _apart(members: DataFrame) -> DataFrame:
    """Each bucket that holds several components, with its leader."""
    leader = F.max(F.struct("rank", "set_id", "component")).alias("leader")
    found = members.groupBy("bucket").agg(leader, F.min("component").alias("lo"), F.max("component").alias("hi"))
    return found.where("lo <> hi").select("bucket", F.col("leader.set_id").alias("a"), F.col("leader.component").alias("led"))


def link_classes(classes: DataFrame, docs: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """The smallest class reachable from each linked class: ``set_id``, ``component``."""
    members = materialize(_members(classes), "bucket-members")
    wanted = classes.join(members.select("set_id").distinct(), "set_id", "left_semi")
    sets = materialize(full_sets(docs, wanted, n), "full-sets")
    links = None
    for step in range(LEADERS + 1):
        if step < LEADERS:
            led = materialize(members.join(_apart(members), "bucket").where("set_id <> a"), "led-buckets")
            pairs = led.where("component <> led").select("a", F.col("set_id").alias("b")).distinct()
        else:
            rest = members.join(_apart(members).select("bucket"), "bucket").select("set_id", "component").distinct()
            pairs = rare_shingle_pairs(materialize(sets.join(rest, "set_id"), "sets-apart"), num, den)
        found = materialize(agreeing(pairs, classes, num, den), "candidate-pairs")
        found = materialize(similar(found, sets, num, den), "similar-pairs")
        links = found if links is None else links.unionByName(found)
        components = connected_components(links).withColumnRenamed("node", "set_id")
        if step < LEADERS:
            members = materialize(
                led.select("bucket", "set_id", "rank").join(components, "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")),
                "bucket-members",
            )
    return components


def find_near_copies(docs: DataFrame, n: int = 5, num: int = 8, den: int = 10) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``num / den``.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document's set holds its different
    ``n``-word shingles, with A-Z in lower case; a text of fewer words is one shingle. Missing and
    wordless texts have empty sets and link with nothing. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest ``doc_id`` reachable by links, its own included,
    and ``kept``, whether that is its own. Repeated rows have equal sets and share a component; all
    rows of its smallest id are kept. Rows without an id are linked as well, but are never kept.
    """
    sets = materialize(signatures(docs, n, band_count(num / den)), "signatures")
    filled = sets.where("n_shingles > 0")
    classes = materialize(
        filled.groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"),
            F.first("buckets").alias("buckets"), F.first("signature").alias("signature"),
        ),
        "set-classes",
    )
    components = link_classes(classes, docs, n, num, den)
    labelled = classes.select("set_id", "first_id").join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("set_id", "component_id")
    linked = filled.join(groups, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(
        sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
    return linked.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
