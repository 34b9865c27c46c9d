"""Removal of passages that an earlier document already has, wherever they start.

A passage counts from ``LENGTH`` bytes on. Instead of sorting the suffixes that start at every
byte, the corpus is compared in cells. A cell is a run of neighbouring windows of ``LENGTH``
bytes whose smallest hashed 20-byte part, the cell's mark, is the same. The mark depends on a
window's bytes only, so equal windows in two documents always lie in cells with equal marks.

1. The cells, about one in 16 bytes, are sorted by mark and hash. Equal cells are decided as a
   whole: all documents but the first lose them.
2. Where different cells share a mark, a passage begins or ends inside them; their windows are
   compared one by one, for the first document of each cell only.
3. Each document gets the hashes of what it loses and finds them again in its own text.

Only hashes are sorted, never the texts' bytes. Where documents read together have a cell in
common, only the first of them takes part in the sort, so that a passage in very many documents
does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices, text_bytes
from swapyard.llm.text_hashes import SpanHasher
from swapyard.llm.steps import materialize

LENGTH = 50
_PART = 20


class Cells:
    """The cells of some texts: ``text`` number, first window's ``start``, ``windows``, ``mark``, ``cell``.

    ``cell`` is a hash of the bytes that the windows cover; ``start`` counts from the first text.
    """

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        self.offsets = ends - sizes
        self.hasher = SpanHasher(data)
        if len(data) < LENGTH:
            self.text = self.start = self.windows = np.zeros(0, np.int64)
            self.mark = self.cell = np.zeros(0, np.int64)
            return
        least, span, parts = self.hasher.windows(_PART), 1, LENGTH - _PART + 1
        while span * 2 <= parts:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < parts:
            least = np.minimum(least[: len(least) - (parts - span)], least[parts - span :])
        text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
        whole = np.arange(len(least)) + LENGTH <= ends[text]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], len(least))
        starts, stops = starts[whole[starts]], stops[whole[starts]]
        self.text, self.start, self.windows = text[starts], starts, stops - starts
        self.mark = least[starts].view(np.int64)
        self.cell = self.hasher.spans(starts, stops + LENGTH - 1).view(np.int64)

    def among(self, wanted: pa.Array) -> np.ndarray:
        """Numbers of the cells whose hash is in the list of their text."""
        return _among(self.text, self.cell, wanted)

    def single_windows(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and hash of every window of the given cells."""
        windows = self.windows[cells]
        first = np.repeat(self.start[cells] - np.cumsum(windows) + windows, windows)
        start = first + np.arange(len(first))
        hashes = self.hasher.spans(start, start + LENGTH).view(np.int64)
        return np.repeat(self.text[cells], windows), start, hashes


def _among(text: np.ndarray, values: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Positions of the values that are in the list of their text; ``text`` ascends."""
    bounds = np.searchsorted(text, np.arange(len(wanted) + 1))
    found = [
        a + np.flatnonzero(np.isin(values[a:b], listed.values.to_numpy()))
        for a, b, listed in zip(bounds, bounds[1:], wanted) if b > a and listed.is_valid
    ]
    return np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)


def _held(ids: pa.Array, text: np.ndarray, mark: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    """Which document holds which value, once each: ``mark``, ``value``, ``doc_id``, ``later``.

    ``later`` says that a smaller ``doc_id`` of this batch holds the value too.
    """
    rank = pc.rank(ids, tiebreaker="dense").to_numpy()[text]
    order = np.lexsort((rank, value, mark))
    text, mark, value, rank = text[order], mark[order], value[order], rank[order]
    new = np.ones(len(order), bool)
    new[1:] = (value[1:] != value[:-1]) | (mark[1:] != mark[:-1])
    later = rank > rank[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    once = new.copy()
    once[1:] |= rank[1:] != rank[:-1]
    return pa.RecordBatch.from_arrays(
        [pa.array(mark[once]), pa.array(value[once]), ids.take(pa.array(text[once])), pa.array(later[once])],
        ["mark", "value", "doc_id", "later"],
    )


def _judge(held: DataFrame) -> DataFrame:
    """Tell for each ``doc_id`` and ``value`` whether it is ``repeated``, held by a smaller id.

    ``mixed`` says that documents hold different values under the same mark. Rows known to be
    ``later`` need no comparison and are spread by document.
    """
    spread = held.withColumn("mark", F.when(F.col("later"), F.xxhash64("doc_id", "value")).otherwise(F.col("mark")))
    by_mark = Window.partitionBy("mark", "later")
    by_value = Window.partitionBy("mark", "later", "value").orderBy("doc_id")
    return spread.select(
        "doc_id", "value",
        (F.col("later") | (F.first("doc_id").over(by_value) < F.col("doc_id"))).alias("repeated"),
        ((F.min("value").over(by_mark) < F.max("value").over(by_mark))
         & (F.min("doc_id").over(by_mark) < F.max("doc_id").over(by_mark))).alias("mixed"),
    )


def repeated_cells(docs: DataFrame) -> DataFrame:
    """Per document: hashes of ``cells`` it loses, and of ``edges`` to compare window by window."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Cells(text_bytes(part.column("text")))
            yield _held(part.column("doc_id"), found.text, found.mark, found.cell)

    judged = _judge(docs.mapInArrow(run, f"mark long, value long, doc_id {id_type}, later boolean"))
    return judged.where("repeated or mixed").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("value"))).alias("cells"),
        F.collect_list(F.when(~F.col("repeated"), F.col("value"))).alias("edges"),
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document: hashes of the single ``windows`` it loses, of those in its ``edges``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Cells(text_bytes(part.column("text")))
            text, _, window = found.single_windows(found.among(part.column("edges")))
            yield _held(part.column("doc_id"), text, window, window)

    judged = _judge(docs.mapInArrow(run, f"mark long, value long, doc_id {id_type}, later boolean"))
    return judged.where("repeated").groupBy("doc_id").agg(F.collect_list("value").alias("windows"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every document the passages that a document with a smaller id has too.

    Takes ``doc_id`` and ``text``, as UTF-8 bytes. Each byte covered by a ``LENGTH``-byte string
    that also starts in a document with a smaller id goes, judged on the texts as given. Returns
    one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``length`` of the
    removed runs) and ``kept_sha256`` (hex digest of what is left). Null texts are empty, rows
    that share a ``doc_id`` do not take passages from each other, and rows without one neither
    lose passages nor take them.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    cells = materialize(repeated_cells(known), "repeated-cells")
    edges = cells.where(F.size("edges") > 0).select("doc_id", "edges")
    windows = materialize(repeated_windows(known.join(edges, "doc_id")), "repeated-windows")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = text_bytes(part.column("text"))
            # Texts that lose nothing need no cells.
            found = Cells([t if lost else b"" for t, lost in zip(texts, part.column("cells").is_valid().to_pylist())])
            lost = found.among(part.column("cells"))
            text, start, window = found.single_windows(found.among(part.column("edges")))
            single = _among(text, window, part.column("windows"))
            starts = np.concatenate([found.start[lost], start[single]])
            stops = np.concatenate([found.start[lost] + found.windows[lost], start[single] + 1]) + LENGTH - 1
            change = np.zeros(len(found.hasher.sums), np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, stops, -1)
            gone = np.cumsum(change) > 0
            spans, digests = [], []
            for text, offset, judged in zip(texts, found.offsets.tolist(), part.column("cells").is_valid().to_pylist()):
                here = gone[offset : offset + len(text)] if judged else np.zeros(len(text), bool)
                edges = np.flatnonzero(np.diff(here.astype(np.int8), prepend=0, append=0))
                spans.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
                kept = np.frombuffer(text, np.uint8)[~here].tobytes() if len(edges) else text
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(digests),
                ],
                ["doc_id", "n_bytes", "spans", "kept_sha256"],
            )

    return docs.join(cells.join(windows, "doc_id", "left"), "doc_id", "left").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,length:long>>, kept_sha256 string"
    )
