"""Token counts under a SentencePiece BPE vocabulary, without running most merges.

Spaces become the mark U+2581, and no vocabulary piece holds that mark after another
character. Merges therefore never cross from a character to a following space, so a text is
the concatenation of independent pre-tokens, each a run of spaces and what follows it. That
property is checked when the vocabulary is loaded. Many pre-tokens are themselves pieces that
encode to exactly one token; these are found once per vocabulary, by encoding every piece
alone, and counted directly. Only the other pre-tokens are merged by the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices, text_bytes, texts

SPACE_MARK = "▁"
#: Pre-tokens whose counts a Python worker remembers before it starts over.
REMEMBERED = 1_000_000

_PRE_TOKEN = re.compile(" +[^ ]*")


class PreTokenCounter:
    """Counts the tokens of texts under one SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        crossing = [p for p in pieces if SPACE_MARK in p.lstrip(SPACE_MARK)]
        if crossing or SPACE_MARK not in pieces:
            raise ValueError(f"texts cannot be split at spaces with this vocabulary: {crossing[:3]}")
        self.whole = self._whole_tokens(pieces)
        self.counts = dict(self.whole)

    def _whole_tokens(self, pieces: list[str]) -> dict[str, int]:
        """Pre-tokens that are one piece and that the library encodes as just that piece."""
        words = [p.replace(SPACE_MARK, " ") for p in pieces if p.startswith(SPACE_MARK)]
        encoded = self.model.encode([w[1:] for w in words], num_threads=1)
        # The library adds no mark to an empty text, so the mark alone is looked up instead.
        return {w: 1 for w, ids in zip(words, encoded) if len(ids) == 1 or w == " "}

    def count(self, batch: list[str]) -> list[int]:
        """Number of tokens of each text."""
        split = [
            _PRE_TOKEN.findall(" " + t.replace(SPACE_MARK, " ")) if t else [] for t in batch
        ]
        unknown = list({w for words in split for w in words}.difference(self.counts))
        if len(self.counts) + len(unknown) > REMEMBERED:
            self.counts = dict(self.whole)
            unknown = list({w for words in split for w in words}.difference(self.counts))
        # The library itself puts one space mark before a text, hence the cut first space.
        for word, ids in zip(unknown, self.model.encode([w[1:] for w in unknown], num_threads=1)):
            self.counts[word] = len(ids)
        return [sum(map(self.counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def pre_token_counter(model_file: str) -> PreTokenCounter:
    """The counter of a model file, kept by each Python worker."""
    return PreTokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``model_file`` must be readable
    on every machine. Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` (no begin or end tokens) and ``over_limit`` (more than ``limit`` tokens).
    A null or empty text has 0 bytes and 0 tokens; repeated rows are counted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = pre_token_counter(model_file)
        for part in slices(batches):
            column = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(b) for b in text_bytes(column)], pa.int64()),
                    pa.array(counter.count(texts(column)), pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
