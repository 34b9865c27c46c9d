"""Mining of collocations: phrases whose words stand together more often than by chance.

Phrases of up to five words are counted by partitioning. The corpus is dealt into a fixed number of
shards, and each shard is mined completely at its share of the required count: a phrase that is
frequent in the whole corpus reaches that share in at least one shard. The phrases that do are
then counted exactly over all shards, and only these ever leave a task as text.

Shards grow with the corpus, so no task mines a whole one. Tasks send the hashes of their phrases,
cut into ranges, and each range of a shard is sorted and counted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices
from swapyard.llm.steps import materialize
from swapyard.llm.text_hashes import mix
from swapyard.llm.words import WHITE_SPACE, Words, hash_spellings, hash_windows, number_words, split_words

SHARDS = 16
MOST_WORDS = 5
#: Characters that end a piece of text, which no phrase crosses.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of hashes that a range of a shard has at most; usually it has a third of that.
_RANGE_BYTES = 192 << 20
#: Slots of the filter of locally frequent phrases; it has one bit each, 16 MB in all. Phrases that
#: share a slot with one of these are counted too and left out when the exact counts are known.
_SLOTS = 1 << 27
#: Parts that the rows of one language are dealt into where they meet the language's word count.
_SALTS = 64


class _Slice:
    """The words of a slice of documents and the hashes of their phrases."""

    def __init__(self, part: pa.RecordBatch) -> None:
        words: Words = split_words(part.column("text"), WHITE_SPACE + PIECE_ENDS, lower=True)
        self.numbers, self.spellings = number_words(words)
        self.langs = pc.fill_null(part.column("lang"), "und").to_pylist()
        self.text_of = words.text_of()
        lang_codes = hash_spellings([lang.encode() for lang in self.langs])
        codes = hash_spellings(self.spellings.to_pylist())[self.numbers] if len(self.numbers) else np.zeros(0, np.uint64)
        self.codes = mix(codes + lang_codes[self.text_of]) if len(codes) else codes
        ends = np.zeros(256, bool)
        ends[list(PIECE_ENDS)] = True
        self.piece = np.cumsum(ends[words.data])[words.starts]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all phrases of ``length`` words and the places of their first words."""
        hashes = hash_windows(self.codes, length)
        places = np.flatnonzero(self.piece[: len(hashes)] == self.piece[length - 1 :])
        return hashes[places], places

    def spell(self, places: np.ndarray, length: int) -> pa.Array:
        words = [self.spellings.take(pa.array(self.numbers[places + i])) for i in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.string())


def locally_frequent(docs: DataFrame, min_count: int, shards: int) -> tuple[DataFrame, int]:
    """Hashes (``code``) of the phrases that reach their share of ``min_count`` in some shard.

    Also returns how far a phrase's hash is shifted to give its code.
    """
    least = -(-min_count // shards)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Every two bytes of text start at most one phrase of each length, and each takes four bytes.
    range_bits = max(0, int(np.ceil(np.log2(max(1.0, 2 * MOST_WORDS * size / shards / _RANGE_BYTES)))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for part in slices(batches):
            words = _Slice(part)
            hashes = np.sort(np.concatenate([words.phrases(n)[0] for n in range(1, MOST_WORDS + 1)]))
            # More than the share of one phrase need not be sent.
            hashes = hashes[np.concatenate([np.ones(min(least, len(hashes)), bool), hashes[least:] != hashes[:-least]])]
            codes = hashes >> np.uint64(32 - range_bits)
            cuts = np.searchsorted(codes, np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(32))
            ranges = [r.astype(np.uint32).tobytes() for r in np.split(codes, cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(ranges), pa.int32()), pa.array(range(len(ranges)), pa.int32()), pa.array(ranges, pa.binary())],
                ["shard", "part", "codes"],
            )

    def mine(key: tuple, rows: pa.Table) -> pa.Table:
        codes = np.sort(np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint32))
        found = np.unique(codes[least - 1 :][codes[least - 1 :] == codes[: len(codes) - least + 1]])
        return pa.table({"code": found.astype(np.int64) | (key[1].as_py() << 32)})

    sent = docs.select("lang", "text").mapInArrow(send, "shard int, part int, codes binary")
    mined = sent.groupBy("shard", "part").applyInArrow(mine, "code long")
    return materialize(mined.distinct(), "frequent-phrases"), 32 - range_bits


def _filter_of(candidates: DataFrame) -> np.ndarray:
    """One bit for each slot that a candidate falls into."""
    slot = F.col("code").bitwiseAND(F.lit(_SLOTS - 1)) + 1
    blocks = (
        candidates.groupBy(F.bitmap_bucket_number(slot).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator()
    )
    bits = np.zeros(_SLOTS // 8, np.uint8)
    for row in blocks:
        block = np.frombuffer(row.bits, np.uint8)
        bits[(row.block - 1) * len(block) : row.block * len(block)] = block
    return bits


def count_phrases(docs: DataFrame, min_count: int = 100, shards: int = SHARDS) -> DataFrame:
    """Count every phrase of up to five words that occurs at least ``min_count`` times.

    Returns ``lang``, ``length`` (in words), ``phrase`` and ``n``; the row of length 0 holds the
    number of all words of a language. See :func:`mine_collocations` for words and phrases.
    """
    candidates, shift = locally_frequent(docs, min_count, shards)
    sent = docs.sparkSession.sparkContext.broadcast(_filter_of(candidates))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent.value
        for part in slices(batches):
            words = _Slice(part)
            per_text = np.bincount(words.text_of, minlength=part.num_rows)
            yield _counted(pa.array(words.langs), 0, pa.array([""] * part.num_rows), per_text)
            for length in range(1, MOST_WORDS + 1):
                hashes, places = words.phrases(length)
                slots = ((hashes >> np.uint64(shift)) & np.uint64(_SLOTS - 1)).astype(np.int64)
                wanted = (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                _, first, n = np.unique(hashes[wanted], return_index=True, return_counts=True)
                first = places[wanted][first]
                langs = pa.array(words.langs).take(pa.array(words.text_of[first]))
                yield _counted(langs, length, words.spell(first, length), n)

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, length int, phrase string, n long")
    counted = counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
    return materialize(counted.where((F.col("n") >= min_count) | (F.col("length") == 0)), "phrase-counts")


def _counted(langs: pa.Array, length: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs.cast(pa.string()), pa.array(np.full(len(n), length, np.int32)), phrases, pa.array(n.astype(np.int64))],
        ["lang", "length", "phrase", "n"],
    )


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score each phrase at its weakest cut: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a``, ``l`` and ``r`` count the phrase and its parts before and after the cut, ``n`` all words.
    The score is ``1000 * a * n / (l * r)``, rounded down; of equal cuts, the earliest counts.
    """
    words = F.split("phrase", " ")
    cuts = counts.where("length > 1").select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    ).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
        F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int").alias("salt"),
    )
    parts = counts.where("length > 0")
    totals = counts.where("length = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, ["lang", "salt"])
        # Products of counts may pass 64 bits.
        .withColumn("score", F.expr("1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0)) div (cast(l as decimal(18,0)) * r)"))
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("at"))
    return weakest.select("lang", "phrase", "at.a", "at.l", "at.r", "at.n", "at.score")


def without_fragments(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Leave out phrases that never occur outside one longer frequent phrase.

    It is enough to look at phrases longer by one word: any between two phrases that occur equally
    often occurs just as often.
    """
    words = F.split("phrase", " ")
    longer = counts.where("length > 2").select("lang", "n", words.alias("words"))
    inner = F.array(
        F.array_join(F.slice("words", F.lit(1), F.size("words") - 1), " "),
        F.array_join(F.slice("words", F.lit(2), F.size("words") - 1), " "),
    )
    within = longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    return scored.join(within, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")


def mine_collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Takes ``lang`` and ``text``; other columns are ignored. Texts are cut into pieces at ``.,;:!?``
    and line ends, and pieces into words at spaces and tabs, with A-Z in lower case. A phrase is two
    to five neighbouring words of a piece that occur at least ``min_count`` times in the language.
    Phrases that occur only inside a longer one are left out. Returns ``lang``, ``rank`` (from 1, by
    score, then count, then phrase), ``phrase`` and the columns of :func:`score_phrases`. A missing
    language is ``und``, a missing text has no words, and repeated rows count each time.
    """
    counts = count_phrases(docs, min_count, shards)
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_fragments(score_phrases(counts), counts).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
