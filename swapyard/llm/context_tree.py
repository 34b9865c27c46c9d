"""Language-model scores by context-tree weighting over bytes.

A text is scored as its words in lower case (A-Z), joined by single spaces and closed by an end
byte. Each byte is predicted bit by bit. For every bit position in the byte's binary tree, the
contexts of up to ``DEPTH`` preceding bytes form a tree; each context estimates the bit with the
Krichevsky-Trofimov rule, and context-tree weighting mixes the estimates of all depths by how well
each has coded the training texts.

The tree grows with the corpus: it has every context that the training texts repeat. Those seen
once share a node under their shorter form, which so learns what follows a new context. Contexts
with the same last two bytes are weighted together inside a task, and only the 257 shortest
contexts on the driver. The result is a stored table with the probability of every byte after
every context that occurs in any text, from which each slice of texts gets its own.

A slice lists its grams (a byte after its context) once. Between tasks, they travel packed: one row
holds all grams of a slice whose contexts end in the same two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices, text_bytes
from swapyard.llm.text_hashes import hashed_words
from swapyard.llm.steps import materialize, release

DEPTH = 5
#: Times that training texts have a context which gets a node of its own.
REPEATED = 2
#: Words that fill at least one in this many tokens are looked up inside the scoring tasks.
FREQUENT = 1 << 16

#: A slice has about two to this power bytes of text. Longer slices repeat fewer grams between them.
SLICE_BITS = 24
#: At most two to this power texts are scored at once, so that a gram and its text fit 64 bits.
_TEXT_BITS = 15

#: Bytes of text turned into grams or word hashes at once, which take many times their size.
_PIECE = 1 << 20

_END = b"\n"
#: Grams weighted together inside a task, unless more end their context in the same two bytes.
_CHUNK = 1 << 19
_BITS = 255


def canonical(text: bytes) -> bytes:
    """The bytes that are scored: lower-cased words, single spaces, end byte."""
    return b" ".join(text.lower().split()) + _END


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one buffer, each after ``DEPTH`` end bytes, and where each text's bytes end."""
    data = np.frombuffer(b"".join(_END * DEPTH + t for t in texts), np.uint8)
    return data, np.cumsum([len(t) + DEPTH for t in texts])


def _scored(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of the bytes to predict: all but the padding."""
    padding = np.concatenate([[0], ends[:-1]])[:, None] + np.arange(DEPTH)
    keep = np.ones(len(data), bool)
    keep[padding.ravel()] = False
    return np.flatnonzero(keep)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict after its context, nearest byte first, and how many each text has."""
    data, ends = _joined(texts)
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for back in [*range(1, DEPTH + 1), 0]:
        grams <<= 8
        grams |= data[DEPTH - back : len(data) - back]
    return grams[_scored(data, ends) - DEPTH], np.diff(ends, prepend=0) - DEPTH


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams of all parts, and the sum of each one's counts."""
    gram, n = map(np.concatenate, zip(*parts))
    order = np.argsort(gram, kind="stable")
    gram, n = gram[order], n[order]
    starts = np.flatnonzero(np.diff(gram, prepend=-1))
    return gram[starts], np.add.reduceat(n, starts)


def _pack(values: np.ndarray) -> bytes:
    """Values of four bytes each: the first bytes of all, then the second ones. This compresses well."""
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(kind).ravel()


_PACKED = "slice long, ending int, grams binary"


def _pack_grams(number: int, gram: np.ndarray, name: str, values: np.ndarray) -> pa.RecordBatch:
    """Grams and their values of four bytes, a row for each run of contexts with the same last two bytes."""
    # The last two bytes of a context lead its gram.
    ending, rest = gram >> 32, gram.astype(np.uint32)
    starts = np.flatnonzero(np.diff(ending, prepend=-1))
    parts = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(gram)))]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(starts), number)), pa.array(ending[starts].astype(np.int32)),
            pa.array([_pack(rest[i]) for i in parts], pa.binary()), pa.array([_pack(values[i]) for i in parts], pa.binary()),
        ],
        ["slice", "ending", "grams", name],
    )


def _unpack_grams(rows: pa.RecordBatch | pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_pack_grams` packed, from at least one row."""
    found = [_unpack(p, np.uint32) for p in rows.column("grams").to_pylist()]
    endings = np.repeat(rows.column("ending").to_numpy().astype(np.int64), [len(f) for f in found])
    return endings << 32 | np.concatenate(found), np.concatenate([_unpack(p, kind) for p in rows.column(name).to_pylist()])


def count_grams(texts: DataFrame) -> DataFrame:
    """The grams in each slice of texts, packed, and ``n``, the times of each in training texts.

    Takes ``slice``, ``held_out`` and ``written``, the canonical text. A gram may have several
    entries in a slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for part in slices(batches, "written", _PIECE):
            of, kept = part.column("slice").to_numpy(), pc.fill_null(part.column("held_out"), True).to_numpy(False)
            written = part.column("written").to_pylist()
            for number in np.unique(of):
                if held and number != current:
                    yield _pack_grams(current, held[0][0], "n", held[0][1].astype(np.uint32))
                    held = []
                current = number
                for held_out in (False, True):
                    rows = np.flatnonzero((of == number) & (kept == held_out))
                    if len(rows):
                        found, n = np.unique(_grams([written[i] for i in rows])[0], return_counts=True)
                        held.append((found, n * (not held_out)))
                held = [_summed(held)]
        if held:
            yield _pack_grams(current, held[0][0], "n", held[0][1].astype(np.uint32))

    return texts.select("slice", "held_out", "written").mapInArrow(run, f"{_PACKED}, n binary")


def sum_grams(found: DataFrame) -> DataFrame:
    """Add up the packed counts of all slices: ``gram`` and ``n``, with one row per gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n in _whole_contexts(_unpack_grams(b, "n", np.uint32) for b in batches if b.num_rows):
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n.astype(np.int64))], ["gram", "n"])

    together = found.select("ending", "grams", "n").repartition("ending").sortWithinPartitions("ending")
    return together.mapInArrow(run, "gram long, n long")


_HALVES = np.concatenate([[0], np.cumsum(np.log(np.arange(1 << 12) + 0.5))])
_WHOLES = np.concatenate([[0], np.cumsum(np.log(np.arange(1 << 12) + 1.0))])


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    both = zeros + ones
    large = both >= len(_WHOLES)
    if not large.any():
        return _HALVES[zeros] + _HALVES[ones] - _WHOLES[both]
    out = np.zeros(both.shape)
    out[~large] = _log_kt(zeros[~large], ones[~large])
    zeros, ones = zeros[large], ones[large]
    out[large] = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument up by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How well contexts code their bits, and the weight of their own estimate in that.

    ``longer`` is how well the contexts one byte longer code the same bits.
    """
    alone = _log_kt(zeros, ones)
    coded = np.logaddexp(alone, longer) - np.log(2)
    return coded, np.exp(alone - np.log(2) - coded)


def _whole_contexts(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct grams and their counts, cut only between contexts that differ in their last two bytes.

    The parts come in the order of these two bytes.
    """
    held, size, limit = [], 0, _CHUNK
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= limit:
            gram, n = _summed(held)
            cut = int(np.searchsorted(gram, gram[-1] >> 32 << 32))
            if cut:
                yield gram[:cut], n[:cut]
            held, size = [(gram[cut:], n[cut:])], len(gram) - cut
            limit = max(_CHUNK, 2 * size)
    if size:
        yield _summed(held)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return _whole_contexts((b.column("gram").to_numpy(), b.column("n").to_numpy()) for b in batches)


def _own_depth(gram: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Length of the longest context of each gram that has its own node; 1 if below two bytes."""
    depth = np.ones(len(gram), np.int8)
    for d in range(2, DEPTH + 1):
        context = gram >> (8 * (DEPTH + 1 - d))
        starts = np.flatnonzero(np.diff(context, prepend=-1))
        depth += np.repeat(np.add.reduceat(n, starts) >= REPEATED, np.diff(starts, append=len(gram)))
    return depth


def _weigh_contexts(gram: np.ndarray, n: np.ndarray, top: np.ndarray | None) -> np.ndarray:
    """Weight all contexts of two bytes and more.

    Without ``top``, returns what contexts of one byte need to know of them: zeros, ones, the
    zeros and ones of contexts without their own node, and how well the others code theirs, by
    last byte and bit position. With the result of :func:`_weigh_top`, returns the log10
    probability of each gram's last byte.
    """
    own, byte = _own_depth(gram, n), (gram & 255).astype(np.uint8)
    sums, logs = np.zeros((5, 256 * _BITS)), np.zeros(len(gram))
    for k in range(8):
        before = (byte.astype(np.int64) >> (8 - k)).astype(np.uint8)
        order = np.argsort(before, kind="stable")
        bit = (byte[order] >> (7 - k)) & 1
        # Nodes of one depth are neighbours: sorted by the byte's bits so far, then by context.
        key, first = before[order].astype(np.int64) << (8 * DEPTH) | gram[order] >> 8, np.arange(len(gram))
        zeros, ones = n[order] * (1 - bit), n[order] * bit
        levels, coded = [], None
        for d in range(DEPTH, 1, -1):
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            above = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(key)))
            if d < DEPTH:
                rest = np.add.reduceat(np.where(has_node, 0, zeros), starts), np.add.reduceat(np.where(has_node, 0, ones), starts)
                longer = np.add.reduceat(np.where(has_node, coded, 0), starts) + _log_kt(*rest)
            zeros, ones = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
            if d < DEPTH:
                coded, weight = _weigh(zeros, ones, longer)
                rest_estimate = _estimate(*rest)
            else:
                coded, weight, rest_estimate = _log_kt(zeros, ones), 1.0, 0.0
            first = first[starts]
            has_node = own[order[first]] >= d
            levels.append((above, has_node, weight, _estimate(zeros, ones), rest_estimate))
            key = key[starts] >> 8
        place = (key & 255) * _BITS + (1 << k) - 1 + (key >> 8)
        if top is None:
            for i, values in enumerate(
                [zeros, ones, np.where(has_node, 0, zeros), np.where(has_node, 0, ones), np.where(has_node, coded, 0)]
            ):
                sums[i] += np.bincount(place, values, 256 * _BITS)
            continue
        share, mixed, one = top[:, place]
        for above, has_node, weight, estimate, rest_estimate in reversed(levels):
            mixed = mixed + share * weight * estimate
            share = share * (1 - weight)
            one = np.where(has_node, mixed + share * rest_estimate, one)
            share, mixed, one = share[above], mixed[above], one[above]
        logs[order] += np.log10(np.where(bit, one, 1 - one))
    return sums if top is None else logs


def _weigh_top(sums: np.ndarray) -> np.ndarray:
    """Weight the contexts of one byte and of none.

    Returns by last byte and bit position: the share left to longer contexts, the mixture so
    far, and the probability of a one where no longer context has a node.
    """
    sums = sums.reshape(5, 256, _BITS)
    zeros, ones, rest_zeros, rest_ones = np.rint(sums[:4]).astype(np.int64)
    coded, weight = _weigh(zeros, ones, sums[4] + _log_kt(rest_zeros, rest_ones))
    has_node = (zeros + ones)[:, :1] >= REPEATED
    rest = np.where(has_node, 0, zeros).sum(axis=0), np.where(has_node, 0, ones).sum(axis=0)
    all_zeros, all_ones = zeros.sum(axis=0), ones.sum(axis=0)
    _, root = _weigh(all_zeros, all_ones, np.where(has_node, coded, 0).sum(axis=0) + _log_kt(*rest))
    mixed = root * _estimate(all_zeros, all_ones)
    alone = mixed + (1 - root) * _estimate(*rest)
    mixed = mixed + (1 - root) * weight * _estimate(zeros, ones)
    share = (1 - root) * (1 - weight)
    one = np.where(has_node, mixed + share * _estimate(rest_zeros, rest_ones), alone)
    return np.stack([share, mixed, one]).reshape(3, 256 * _BITS)


def weigh_grams(grams: DataFrame) -> DataFrame:
    """log10 probability of the last byte of each gram after its context: ``gram``, ``log10``.

    Takes ``gram`` and ``n``, with one row per gram; those with ``n`` 0 teach nothing.
    """
    # The last two bytes of a context lead its gram.
    together = grams.select("gram", "n").repartition(F.shiftright("gram", 32)).sortWithinPartitions("gram")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((5, 256 * _BITS))
        for gram, n in _counted(batches):
            total += _weigh_contexts(gram, n, None)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["place", *"abcde"])

    parts = together.mapInArrow(summed, "place long, a double, b double, c double, d double, e double")
    found = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in "abcde"]).toPandas()
    sums = np.zeros((5, 256 * _BITS))
    sums[:, found["place"].to_numpy(np.int64)] = found[list("abcde")].to_numpy().T
    top = grams.sparkSession.sparkContext.broadcast(_weigh_top(sums))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n in _counted(batches):
            logs = _weigh_contexts(gram, n, top.value)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(logs.astype(np.float32))], ["gram", "log10"])

    return together.mapInArrow(weighed, "gram long, log10 float")


def look_up(found: DataFrame, logs: DataFrame) -> DataFrame:
    """The grams of each slice, packed, with the ``log10`` of each from the result of :func:`weigh_grams`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_grams(-1, batch.column("gram").to_numpy(), "log10", batch.column("log10").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, gram, log10 = None, [], None, None
        for batch in batches:
            answers = []
            for number, ending, grams, logs in zip(*(c.to_pylist() for c in batch.columns)):
                if number < 0:
                    if ending != current:
                        current, known = ending, []
                    known.append((_unpack(grams, np.uint32), _unpack(logs, np.float32)))
                    continue
                if known:
                    gram, log10 = map(np.concatenate, zip(*known))
                    order = np.argsort(gram)
                    gram, log10, known = gram[order], log10[order], []
                answers.append(_pack(log10[np.searchsorted(gram, _unpack(grams, np.uint32))]))
            asked = batch.filter(pc.greater_equal(batch.column("slice"), 0))
            yield asked.set_column(3, "log10", pa.array(answers, pa.binary()))

    # Within an ending, the probabilities (slice -1) come before the slices that ask for them.
    asked = found.select("slice", "ending", "grams", F.lit(None).cast("binary").alias("log10"))
    together = logs.mapInArrow(pack, f"{_PACKED}, log10 binary").union(asked)
    return together.repartition("ending").sortWithinPartitions("ending", "slice").mapInArrow(run, f"{_PACKED}, log10 binary")


def score_texts(texts: DataFrame) -> DataFrame:
    """log10 probability of each text under the tree of those not held out: ``row``, ``score``.

    Takes ``row``, ``slice``, ``held_out`` and ``written``, the canonical text.
    """
    found = materialize(count_grams(texts), "byte-grams")
    counts = materialize(sum_grams(found), "gram-counts")
    logs = materialize(weigh_grams(counts), "gram-scores")

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        gram, log10 = _unpack_grams(known, "log10", np.float32)
        order = np.argsort(gram)
        gram, log10 = gram[order], log10[order].astype(np.float64)
        scores = []
        for part in slices(texts.to_batches(1 << _TEXT_BITS), "written", _PIECE):
            asked, sizes = _grams(part.column("written").to_pylist())
            # Sorted with the number of its text, each gram is looked up once.
            asked = np.sort(asked << _TEXT_BITS | np.repeat(np.arange(len(sizes)), sizes))
            of, asked = asked & ((1 << _TEXT_BITS) - 1), asked >> _TEXT_BITS
            starts = np.flatnonzero(np.diff(asked, prepend=-1))
            logs = np.repeat(log10[np.searchsorted(gram, asked[starts])], np.diff(starts, append=len(asked)))
            scores.append(np.bincount(of, logs, len(sizes)))
        return pa.table({"row": texts.column("row"), "score": np.concatenate(scores)})

    known = look_up(found, logs).groupBy("slice")
    scored = texts.select("row", "slice", "written").groupBy("slice").cogroup(known).applyInArrow(run, "row long, score double")
    scored = materialize(scored, "text-scores")
    release(found, counts, logs)
    return scored


def _token_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of a text's lower-cased words and, last, of its end (0)."""
    return [np.append(w.view(np.int64), 0) for w in hashed_words([t.lower() for t in texts])]


def count_tokens_seen(texts: DataFrame) -> DataFrame:
    """Counts of all words and ends: ``token`` (a hash) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens = [t for piece in slices([part], size=_PIECE) for t in _token_hashes(text_bytes(piece.column("text")))]
            found, n = np.unique(np.concatenate(tokens), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["token", "n"])

    return texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with models learned from those not ``held_out``.

    Takes ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under word frequencies with one added to each count),
    ``score`` (log10 probability under the context tree) and ``bits_per_byte``, the tree's code
    length. A null text counts as empty and has its end only. Without training texts every byte
    value is equally likely.
    """
    spark = docs.sparkSession
    training = docs.where(~held_out)
    counts = materialize(count_tokens_seen(training), "token-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most FREQUENT tokens can each fill one in FREQUENT places.
    often = counts.where(F.col("n") * FREQUENT >= tokens).orderBy("token").toPandas()
    frequent = spark.sparkContext.broadcast((often["token"].to_numpy(np.int64), np.log10(often["n"].to_numpy(float) + 1)))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId(), 0
        for part in slices(batches):
            written = [canonical(t) for t in text_bytes(part.column("text"))]
            number = pa.array([task << 32 | done >> SLICE_BITS] * len(written), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), number, pa.array(written, pa.binary())],
                ["doc_id", "held_out", "slice", "written"],
            )
            done += sum(map(len, written))

    written = materialize(
        docs.select("doc_id", held_out.alias("held_out"), "text")
        .mapInArrow(write, f"doc_id {id_type}, held_out boolean, slice long, written binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "written-texts",
    )
    scores = score_texts(written)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = frequent.value
        for part in slices(batches, "written", _PIECE):
            rows = []
            for words in _token_hashes(part.column("written").to_pylist()):
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                found = known[at] == words if len(known) else np.zeros(len(words), bool)
                rows.append((len(words), int(found.sum()), float(logs[at[found]].sum()), words[~found]))
            n, n_known, log_sum, rare = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in ("row", "doc_id", "held_out", "n_bytes")), pa.array(n, pa.int64()),
                    pa.array(n_known, pa.int64()), pa.array(log_sum, pa.float64()), pa.array(rare, pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "log_sum", "rare"],
            )

    # The words are looked up after the texts are scored, so that the disks never hold both steps.
    sized = materialize(
        written.select("row", "doc_id", "held_out", F.octet_length("written").alias("n_bytes"), "written").mapInArrow(
            run,
            f"row long, doc_id {id_type}, held_out boolean, n_bytes int, n_tokens long, n_known long, log_sum double, "
            "rare array<long>",
        ),
        "text-tokens",
    )
    release(written)
    # Rare tokens find their counts by a join; unseen ones add log10(0 + 1) = 0.
    rare = (
        sized.select("row", F.explode("rare").alias("token")).join(counts, "token")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_log"))
    )
    joined = sized.drop("rare").join(scores, "row").join(rare, "row", "left")
    unit = float(np.log10(tokens + kinds + 1))
    return joined.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("more_log", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
