"""Detection of periodic runs: stretches of text that repeat the same words over and over.

A run of period q is a diagonal of matches: each of its words equals the one q words earlier. All
diagonals of a text are followed at once. A word's earlier occurrence extends the diagonal of its
lag, and a diagonal that ends after enough matches is a run.

A frequent word has so many earlier occurrences that following them all takes quadratic time. So
words are looked up together with those after them, in windows of 8, 16, 32 and so on, and only the
nearest earlier occurrence of a window counts. That loses no run: inside a run of period q, a window
of at least q words never occurs nearer than q words back. Each doubling finds the periods between
half its window and the whole of it, in time that grows with the length of the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices
from swapyard.llm.text_hashes import mix
from swapyard.llm.words import hash_windows, number_words, split_words

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The shortest window; a run of a period up to this has more matches in a row than it is long.
_WINDOW = 8


def periodic_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in a sequence of numbered words."""
    found = []
    window, least = _WINDOW, 1
    hashes = hash_windows(mix(codes.astype(np.uint64)), window)
    places = np.arange(len(hashes))
    while len(places):
        order = places[np.argsort(hashes[places], kind="stable")]
        same = hashes[order[1:]] == hashes[order[:-1]]
        at, lag = order[1:][same], (order[1:] - order[:-1])[same]
        near = (lag >= least) & (lag <= window)
        at, lag = at[near], lag[near]
        by_place = np.argsort(at)
        at, lag = at[by_place], lag[by_place]
        # Neighbouring places with one lag lie on one diagonal.
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0)) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(at)]]) - 1
        if len(at):
            period = lag[first]
            start, length = at[first] - period, at[last] - at[first] + window + period
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append((start[long], length[long], period[long]))
        # A window that occurs once is part of no longer window that occurs twice.
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        hashes = mix(hashes[:-window] * np.uint64(0x2545F4914F6CDD1D) + hashes[window:]) if len(hashes) > window else hashes[:0]
        places = np.flatnonzero(repeated[: len(hashes)])
        window, least = 2 * window, window + 1
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _collapse(part: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(part.column("text"))
    numbers, different = number_words(words)
    # A number of its own behind each text keeps runs from crossing into the next one.
    text_of, texts = words.text_of(), part.num_rows
    codes = np.empty(len(numbers) + texts, np.int64)
    codes[np.arange(len(numbers)) + text_of] = numbers
    codes[words.first[1:] + np.arange(texts)] = len(different) + np.arange(texts)
    start, length, period = periodic_runs(codes)
    run_text = np.searchsorted(words.first[1:] + np.arange(texts), start)
    start = start - run_text

    # Keep each word with one byte behind it, but no word after the first period of a run.
    kept = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(kept, words.starts, 1)
    np.add.at(kept, words.ends + 1, -1)
    dropped = np.zeros(len(numbers) + 1, np.int32)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    out = np.cumsum(dropped[:-1]) > 0
    np.add.at(kept, words.starts[out], -1)
    np.add.at(kept, words.ends[out] + 1, 1)
    keep = np.cumsum(kept[:-1]) > 0
    # The last kept word of a text has nothing behind it.
    places = np.flatnonzero(keep)
    upto = np.searchsorted(places, words.offsets)
    keep[places[upto[1:][np.diff(upto) > 0] - 1]] = False
    spaced = words.data.copy()
    spaced[words.ends] = ord(" ")
    sizes = np.concatenate([[0], np.cumsum(np.add.reduceat(keep.astype(np.int64), words.offsets[:-1]))])
    text = pa.LargeStringArray.from_buffers(texts, pa.py_buffer(sizes), pa.py_buffer(spaced[keep])).cast(pa.string())

    runs = pa.StructArray.from_arrays(
        [pa.array(start - words.first[run_text]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    upto = np.searchsorted(run_text, np.arange(texts + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(upto), runs), text],
        ["doc_id", "n_words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and keep only the first period of each.

    Takes ``doc_id`` and ``text``; words are parted by white space. A run has at least 24 words
    and three periods, cannot be extended, and has its smallest period. Returns one row per
    input row: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start, then period) and ``text``, the words that no run repeats, joined by one space. Null is
    an empty text, which has no runs. Rows are handled one by one, repeated or not, and other
    columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield _collapse(part)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string",
    )


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; ties go to the first one. Null if none."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"].cast("decimal(19,0)") * best["period"] > best["length"].cast("decimal(19,0)") * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)
