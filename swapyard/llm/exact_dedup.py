"""Exact duplicates through an extendible-hash index on shared files.

The index maps the hash of a text without white space to its groups of equal texts. It grows
as an extendible hash table does: a directory, indexed by the leading bits of the hash, points
to buckets; an overfull bucket is split on its next bit, and the directory doubles when a
bucket has used all bits that the directory knows. Each bucket then has one owner task, which
reads its range of keys in order, chains the different texts under one key and compares their
bytes. Copies are merged inside each reading task first, so a text with very many copies
reaches its owner a few times only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import arrow_schema, batch_of, slices, text_bytes
from swapyard.llm.steps import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of different texts that a bucket holds before it is split.
BUCKET_BYTES = 16 << 20
#: Most leading bits that the directory uses. Buckets that are still overfull stay so: their
#: owner reads them in order and does not hold them.
MAX_DEPTH = 16
#: Bytes of text that a reading task holds while it merges copies.
_HELD_BYTES = 48 << 20


def split_buckets(load: np.ndarray, capacity: int) -> np.ndarray:
    """The directory for ``load``, the bytes under each prefix of the largest depth.

    Returns the bucket number of each directory slot. Buckets hold at most ``capacity`` unless
    they cover a single prefix. The directory has as many slots as the deepest bucket needs.
    """
    prefixes = len(load)
    total = np.concatenate([[0], np.cumsum(load)])
    directory, todo, owner = np.zeros(1, np.int64), [(0, 1)], 0
    # A pair (slot, slots) covers one slot of a directory of that size.
    while todo:
        slot, slots = todo.pop()
        span = prefixes // slots
        if span > 1 and total[(slot + 1) * span] - total[slot * span] > capacity:
            todo += [(2 * slot + 1, 2 * slots), (2 * slot, 2 * slots)]
            continue
        while len(directory) < slots:
            directory = np.repeat(directory, 2)
        share = len(directory) // slots
        directory[slot * share : (slot + 1) * share] = owner
        owner += 1
    return directory


def text_keys(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """Per row: ``doc_id``, ``n_chars``, ``n_bytes``, ``text_sha256`` and the index key.

    The last two describe the text without white space. ``key`` is made of ``key_bits`` leading
    bits of the digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            column = part.column("text")
            bare = [t.translate(None, WHITE_SPACE) for t in text_bytes(column)]
            digests = [hashlib.sha256(t) for t in bare]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pc.fill_null(pc.utf8_length(column), 0).cast(pa.int64()),
                    pa.array([len(t) for t in bare], pa.int64()),
                    pa.array([d.hexdigest() for d in digests]),
                    pa.array([index_key(d.digest(), key_bits) for d in digests], pa.int64()),
                ],
                ["doc_id", "n_chars", "n_bytes", "text_sha256", "key"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_chars long, n_bytes long, text_sha256 string, key long"
    )


def index_key(digest: bytes, key_bits: int) -> int:
    """Leading bits of a digest as the top bits of a 63-bit number."""
    return int.from_bytes(digest[:8], "big") >> (64 - key_bits) << (64 - key_bits) >> 1


def plan_directory(keys: DataFrame, capacity: int = BUCKET_BYTES) -> np.ndarray:
    """Directory of the index, from the bytes of different keys under each prefix."""
    load = np.zeros(1 << MAX_DEPTH, np.int64)
    different = keys.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    prefix = F.shiftright("key", 63 - MAX_DEPTH).cast("int").alias("prefix")
    found = different.groupBy(prefix).agg(F.sum("n_bytes").alias("n_bytes")).toPandas()
    load[found["prefix"]] = found["n_bytes"]
    return split_buckets(load, capacity)


def _better(a: tuple, b: tuple) -> tuple:
    """Of two entries (characters, id, copies): the one that stays, with the copies of both."""
    (n, x, _), (m, y, _) = a, b
    first = a if n > m or (n == m and x is not None and (y is None or x <= y)) else b
    return (*first[:2], a[2] + b[2])


def build_index(docs: DataFrame, directory: np.ndarray, key_bits: int = 64) -> DataFrame:
    """Groups of equal texts: ``bucket``, ``key``, ``text_sha256``, ``keep_id``, ``group_size``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    entry = f"bucket int, key long, bare binary, n_chars long, doc_id {id_type}, copies long"
    group = f"bucket int, key long, text_sha256 string, keep_id {id_type}, group_size long"
    entry_schema, group_schema = arrow_schema(entry), arrow_schema(group)
    shift = 63 - (len(directory).bit_length() - 1)
    sent = docs.sparkSession.sparkContext.broadcast(directory)

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple] = {}
        size = 0
        for part in slices(batches):
            column = part.column("text")
            lengths = pc.fill_null(pc.utf8_length(column), 0).to_pylist()
            for text, n, doc_id in zip(text_bytes(column), lengths, part.column("doc_id").to_pylist()):
                bare = text.translate(None, WHITE_SPACE)
                if bare in held:
                    held[bare] = _better(held[bare], (n, doc_id, 1))
                else:
                    held[bare] = (n, doc_id, 1)
                    size += len(bare)
            if size > _HELD_BYTES:
                yield entries(held)
                held, size = {}, 0
        if held:
            yield entries(held)

    def entries(held: dict[bytes, tuple]) -> pa.RecordBatch:
        keys = [index_key(hashlib.sha256(t).digest(), key_bits) for t in held]
        rows = [(int(sent.value[k >> shift]), k, t, *found) for k, (t, found) in zip(keys, held.items())]
        return batch_of(rows, entry_schema)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the texts under each key; equal keys arrive one after the other."""
        now, texts, done = None, {}, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != now:
                    done += finished(now, texts)
                    now, texts = row[:2], {}
                bare, found = row[2], row[3:]
                texts[bare] = _better(texts[bare], found) if bare in texts else found
            if done:
                yield batch_of(done, group_schema)
                done = []
        done += finished(now, texts)
        if done:
            yield batch_of(done, group_schema)

    def finished(now: tuple | None, texts: dict[bytes, tuple]) -> list[tuple]:
        return [(*now, hashlib.sha256(t).hexdigest(), doc_id, copies) for t, (_, doc_id, copies) in texts.items()]

    return (
        docs.select("doc_id", "text").mapInArrow(merge_copies, entry)
        .repartitionById(int(directory.max()) + 1, F.col("bucket")).sortWithinPartitions("bucket", "key")
        .mapInArrow(chain, group)
    )


def find_exact_copies(docs: DataFrame, capacity: int = BUCKET_BYTES, key_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Takes ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``keep_id`` (the
    longest original text of its group, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (hex digest of the text without white space). Null texts count as empty and
    equal each other. Repeated rows count in ``group_size`` and share one verdict. Ids that are
    null are kept last.
    """
    keys = materialize(text_keys(docs, key_bits), "text-keys")
    index = materialize(build_index(docs, plan_directory(keys, capacity), key_bits), "text-index")
    groups = index.select("key", "text_sha256", "keep_id", "group_size")
    return keys.join(groups, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
