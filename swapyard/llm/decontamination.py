"""Benchmark decontamination with a positional inverted index of the training texts.

The index is a table of blocks. A block covers some whole documents and stores, for every
term in them, the sorted positions at which it occurs. Phrases are then looked up block by
block: the postings of a phrase's rarest term give the possible starts, and each further term,
rarest first, keeps those starts at which its own postings, moved back by its offset in the
phrase, have a position too. Exact matches ask for the same position; proximity matches let
each term be a few words off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices, text_bytes
from swapyard.llm.steps import materialize

#: Words of a phrase that must be found together.
WINDOW = 10
#: Benchmark bytes searched for in one pass over the index; more text takes more passes.
PASS_BYTES = 8 << 20

#: ASCII letters lower-cased, digits kept, other ASCII turned into spaces; bytes of all other
#: characters are parts of words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``doc_id`` and ``text``, one row per block of documents.

    ``doc_ids`` and ``doc_ends`` give the documents and the position after each one's last
    word; ``terms`` holds the block's terms, separated by spaces, in byte order; ``term_ends`` and
    ``positions`` (32-bit integers) hold their postings. A text longer than a block is a
    block of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = [words(t) for t in text_bytes(part.column("text"))]
            ends = np.cumsum([len(w) for w in split], dtype=np.int64)
            number: dict[bytes, int] = {}
            flat = np.fromiter(
                (number.setdefault(w, len(number)) for doc in split for w in doc), np.int64, int(ends[-1])
            )
            terms = sorted(number)
            rank = np.empty(len(terms), np.int64)
            rank[[number[t] for t in terms]] = np.arange(len(terms))
            postings = np.sort(rank[flat] << 32 | np.arange(len(flat))) if len(flat) else flat
            term_ends = np.cumsum(np.bincount(postings >> 32, minlength=len(terms)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(part.column("doc_id").type)),
                    pa.array([ends.astype("<i4").tobytes()]),
                    pa.array([b" ".join(terms)]),
                    pa.array([term_ends.astype("<i4").tobytes()]),
                    pa.array([(postings & 0xFFFFFFFF).astype("<i4").tobytes()]),
                ],
                ["doc_ids", "doc_ends", "terms", "term_ends", "positions"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_ids array<{id_type}>, doc_ends binary, terms binary, term_ends binary, positions binary",
    )


class Phrases:
    """Windows of consecutive words of a set of items, grouped by length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW) -> None:
        self.items: list[str] = []
        self.terms: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item_id, text in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words(text)]
            if not ids:
                continue
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1):
                phrase = tuple(ids[start : start + size])
                found.setdefault(size, {}).setdefault(phrase, set()).add(len(self.items))
            self.items.append(item_id)
        self.by_length = {n: (np.array(list(p)), list(p.values())) for n, p in found.items()}


class BlockPostings:
    """One block of the index, cut down to the terms of some phrases."""

    def __init__(self, block: dict, phrases: Phrases) -> None:
        self.doc_ids = block["doc_ids"]
        self.doc_ends = np.frombuffer(block["doc_ends"], "<i4")
        ends = np.frombuffer(block["term_ends"], "<i4")
        positions = np.frombuffer(block["positions"], "<i4")
        lists: list[np.ndarray] = [positions[:0]] * len(phrases.terms)
        start = 0
        for term, end in zip(block["terms"].split(b" "), ends):
            known = phrases.terms.get(term)
            if known is not None:
                lists[known] = positions[start:end]
            start = end
        self.counts = np.array([len(p) for p in lists], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        # All postings as one sorted list of (term, position).
        self.keys = np.repeat(np.arange(len(lists)), self.counts) << 32
        if len(self.keys):
            self.keys |= np.concatenate(lists)

    def holds(self, terms: np.ndarray, positions: np.ndarray, slack: int) -> np.ndarray:
        """Whether each term occurs within ``slack`` words of the position beside it."""
        wanted = (terms << 32) + np.maximum(positions - slack, 0)
        at = np.searchsorted(self.keys, wanted)
        inside = at < len(self.keys)
        nearest = self.keys[np.minimum(at, len(self.keys) - 1)]
        return inside & (nearest <= (terms << 32) + positions + slack) & (positions >= 0)

    def find(self, phrases: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of one length: phrase number and position of the first word."""
        frequency = self.counts[phrases]
        live = np.flatnonzero(frequency.min(axis=1) > 0)
        order = np.argsort(frequency[live], axis=1, kind="stable")
        rarest = phrases[live, order[:, 0]]
        n = self.counts[rarest]
        which = np.repeat(np.arange(len(live)), n)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        starts = (self.keys[self.starts[rarest][which] + nth] & 0xFFFFFFFF) - order[which, 0]
        for step in range(1, phrases.shape[1]):
            offset = order[which, step]
            kept = self.holds(phrases[live[which], offset], starts + offset, slack)
            which, starts = which[kept], starts[kept]
        # A phrase must begin and end within one document.
        size = phrases.shape[1]
        inside = (starts >= 0) & (
            np.searchsorted(self.doc_ends, starts, "right")
            == np.searchsorted(self.doc_ends, starts + size - 1, "right")
        )
        return live[which[inside]], starts[inside]


def _passes(items: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Items in groups of at most ``PASS_BYTES``, read one partition at a time."""
    held, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.encode("text", "utf-8")).where(
        F.col("text").isNotNull()
    )
    for item_id, text in rows.toLocalIterator():
        if held and size + len(text) > PASS_BYTES:
            yield held
            held, size = [], 0
        held.append((item_id, bytes(text)))
        size += len(text)
    yield held


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Find every window of the items in an index, exactly or (``slack`` > 0) in proximity.

    ``items`` has ``item_id`` and ``text``. Returns one row per indexed document: ``doc_id``,
    ``n_words``, ``hits`` (position and length of each matched stretch of words, merged and in
    order) and ``item_ids`` (items with a matched window, as sorted strings; an item with a
    null id is found but not listed). Items without words match nothing.
    """
    spark = index.sparkSession
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (
        f"block long, nth int, doc_id {id_type}, n_words long, "
        "hits array<struct<start:long,length:long>>, item_ids array<string>"
    )
    numbered = index.withColumn("block", F.monotonically_increasing_id())

    def one_pass(group: list[tuple[str, bytes]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(Phrases(group, window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield _block_matches(batch.slice(i, 1), sent.value, slack)

        return numbered.mapInArrow(run, schema)

    found = [one_pass(group) for group in _passes(items)]
    if len(found) == 1:
        return found[0].drop("block", "nth")
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    merged = everything.groupBy("block", "nth").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    return merged.withColumn("hits", _merge_stretches(F.col("hits"))).drop("block", "nth")


def _merge_stretches(hits):
    """Join overlapping or touching stretches of a sorted list."""
    empty = F.array().cast("array<struct<start:long,length:long>>")

    def add(done, hit):
        last = F.element_at(done, -1)
        end = last["start"] + last["length"]
        longer = F.struct(
            last["start"].alias("start"),
            (F.greatest(end, hit["start"] + hit["length"]) - last["start"]).alias("length"),
        )
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        touches = (F.size(done) > 0) & (hit["start"] <= end)
        return F.when(touches, joined).otherwise(F.concat(done, F.array(hit)))

    return F.aggregate(hits, empty, add)


def _block_matches(row: pa.RecordBatch, phrases: Phrases, slack: int) -> pa.RecordBatch:
    block = row.to_pylist()[0]
    postings = BlockPostings(block, phrases)
    ends = postings.doc_ends
    begins = np.concatenate([[0], ends[:-1]])
    items: list[set[int]] = [set() for _ in ends]
    change = np.zeros(int(ends[-1]) + 1, np.int64)
    for size, (windows, owners) in phrases.by_length.items():
        which, starts = postings.find(windows, slack)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + size, -1)
        for phrase, doc in set(zip(which.tolist(), np.searchsorted(ends, starts, "right").tolist())):
            items[doc] |= owners[phrase]
    covered = np.concatenate([[0], (np.cumsum(change)[:-1] > 0).astype(np.int8), [0]])
    # A stretch also ends where its document does.
    cuts = np.diff(covered)
    first, last = np.flatnonzero(cuts == 1), np.flatnonzero(cuts == -1)
    hits: list[list[dict]] = [[] for _ in ends]
    for a, b in zip(first.tolist(), last.tolist()):
        doc = int(np.searchsorted(ends, a, "right"))
        while a < b:
            end = min(b, int(ends[doc]))
            if end > a:
                hits[doc].append({"start": a - int(begins[doc]), "length": end - a})
            a, doc = end, doc + 1
    names = [sorted({phrases.items[i] for i in found} - {None}) for found in items]
    n = len(ends)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([block["block"]] * n, pa.int64()),
            pa.array(np.arange(n), pa.int32()),
            row.column("doc_ids").flatten(),
            pa.array(ends - begins, pa.int64()),
            pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            pa.array(names, pa.list_(pa.string())),
        ],
        ["block", "nth", "doc_id", "n_words", "hits", "item_ids"],
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Index ``docs``, store the index in the shared folder and search it for ``items``.

    See :func:`search_index` for the result. A null or empty text has no words; each repeated
    row gets its own result; an empty table gives an empty result.
    """
    return search_index(materialize(build_index(docs), "positional-index"), items, window, slack)
