"""Document quality by co-training two classifiers that see different sides of a document.

One view sees the words of the text, the other its metadata: source, language, length and
layout. Each is a naive Bayes classifier over the features that clearly tell documents with a
fault from those without. Both start from a bounded sample of labelled documents. In every round
each view labels the other documents of the whole corpus that it is sure about, and the other
view learns from those labels too. In the end both views are calibrated together on labelled
documents that neither has learned from, and every document is scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import slices, texts
from swapyard.llm.decontamination import words
from swapyard.llm.steps import materialize

#: Labelled documents used at most (about), chosen by a hash of their id.
MAX_LABELLED = 20_000
ROUNDS = 2
#: Probability from which a view's label is passed to the other view.
SURE = 0.98
#: One in this many labelled documents is kept for calibration.
CALIBRATE = 5

_SLOTS = 1 << 18
#: Features whose slots a Python worker remembers before it starts over.
_REMEMBERED = 500_000
#: Standard errors by which a feature's weight must differ from zero.
_CLEAR = 4.0
_SYMBOLS = re.compile(r"[^\w\s]{2,}|[|<>{}\\@#$%^*_=+~]")
_CAPITALS = re.compile("[A-ZÀ-ÖØ-Þ]")
VIEWS = ("text", "metadata")
_SEEN = [f"seen_{view}" for view in VIEWS]


def text_features(text: str) -> set[bytes]:
    """Words of the text, and its runs of punctuation."""
    return {*words(text.encode("utf-8", "replace")), *(s[:3].encode() for s in set(_SYMBOLS.findall(text)))}


def metadata_features(text: str, source: object, lang: object) -> set[bytes]:
    """Source, language, length and layout, each in a few steps."""
    n = max(len(text), 1)
    lines, found = text.split("\n"), text.split()
    shares = {
        "capitals": len(_CAPITALS.findall(text)) / n,
        "symbols": sum(map(len, _SYMBOLS.findall(text))) / n * 5,
        "spaces": text.count(" ") / n * 2,
        "repeated lines": 1 - len(set(lines)) / len(lines),
        "repeated words": 1 - len(set(found)) / max(len(found), 1),
    }
    steps = [f"{name}={int(min(share, 1) * 10)}" for name, share in shares.items()]
    return {f.encode() for f in (f"source={source}", f"lang={lang}", f"length={n.bit_length()}", *steps)}


class _FeatureSlots(dict):
    """Slot of each feature, remembered; the hash is the same on every machine."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        slot = self[feature] = zlib.crc32(feature) % _SLOTS
        return slot


_slot_of = _FeatureSlots().__getitem__


def feature_slots(features: set[bytes]) -> np.ndarray:
    """Different slots of a set of features."""
    return np.unique(np.fromiter(map(_slot_of, features), np.int64, len(features)))


@dataclass
class View:
    """Weights of one view's features; positive ones speak for the fault."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum())

    def probability(self, slots: np.ndarray) -> float:
        return float(_logistic(self.slope * self.score(slots) + self.offset))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_view(seen: np.ndarray, documents: np.ndarray) -> View:
    """A view from ``seen[class, slot]``, the documents of each class that have a feature."""
    share = (seen + 0.5) / (documents[:, None] + 1)
    weights = np.log(share[1]) - np.log(share[0])
    error = np.sqrt(1 / (seen[0] + 1) + 1 / (seen[1] + 1))
    return View(np.where(np.abs(weights) > _CLEAR * error, weights, 0.0))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression (the last is the constant), lightly regularised."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ beta)
        slope = x.T @ (y - p) - 1e-3 * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step / max(1.0, np.abs(step).max())
    return beta


def document_features(docs: DataFrame) -> DataFrame:
    """What both views see of each document: ``doc_id`` and the slots ``seen_text`` and ``seen_metadata``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            described = list(zip(texts(part.column("text")), part.column("source").to_pylist(), part.column("lang").to_pylist()))
            seen = [
                [feature_slots(text_features(text)) for text, _, _ in described],
                [feature_slots(metadata_features(*row)) for row in described],
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(slots, pa.list_(pa.int32())) for slots in seen)], ["doc_id", *_SEEN]
            )

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(
        run, ", ".join([f"doc_id {id_type}", *(f"{name} array<int>" for name in _SEEN)])
    )


def _views_of(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of each row, by view."""
    seen = [part.column(name) for name in _SEEN]
    yield from zip(*(np.split(s.flatten().to_numpy(), (s.offsets.to_numpy() - s.offsets[0].as_py())[1:-1]) for s in seen))


def _learn(rows: DataFrame, faults: list[str], views: list[list[View]] | None) -> list[list[View]]:
    """Fit both views of every fault to the rows' labels.

    Given earlier ``views``, each view also learns the labels that the other one is sure of.
    """
    sent = rows.sparkSession.sparkContext.broadcast(views)
    shape = (len(faults), len(VIEWS), 2, _SLOTS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The slot after the last counts documents.
        seen = np.zeros(shape, np.int32)
        for part in filter(len, batches):
            known = [part.column(f).to_pylist() for f in faults]
            for row, slots in enumerate(_views_of(part)):
                for fault in range(len(faults)):
                    labels = [known[fault][row]] * 2
                    if labels[0] is None:
                        labels = [_sure(view, s) for view, s in zip(sent.value[fault], slots)][::-1]
                    for view, label in enumerate(labels):
                        if label is not None:
                            cells = seen[fault, view, label]
                            cells[slots[view]] += 1
                            cells[_SLOTS] += 1
        flat = seen.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used], pa.int64())], ["cell", "n"])

    cells = (
        rows.select(*_SEEN, *faults).mapInArrow(count, "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n"))
        # A feature of one or two documents says nothing clearly.
        .where("n > 2").toPandas()
    )
    seen = np.zeros(int(np.prod(shape)))
    seen[cells["cell"]] = cells["n"]
    return [[fit_view(s[:, :_SLOTS], s[:, _SLOTS]) for s in both] for both in seen.reshape(shape)]


def _sure(view: View, slots: np.ndarray) -> int | None:
    """The view's label if it is sure, else None."""
    p = view.probability(slots)
    return int(p > 0.5) if max(p, 1 - p) >= SURE else None


def _scores(part: pa.RecordBatch, views: list[list[View]]) -> np.ndarray:
    """Scores of each row by fault and view."""
    return np.array([
        [[view.score(s) for view, s in zip(both, slots)] for both in views] for slots in _views_of(part)
    ])


def _calibrate(rows: DataFrame, faults: list[str], views: list[list[View]]) -> list[np.ndarray]:
    """Calibrate each view, and return the coefficients that combine both, for every fault."""
    sent = rows.sparkSession.sparkContext.broadcast(views)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in filter(len, batches):
            scores = _scores(part, sent.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(scores.reshape(len(scores), -1))), pa.array(list(zip(*(part.column(f).to_pylist() for f in faults))))],
                ["scores", "labels"],
            )

    found = rows.select(*_SEEN, *faults).mapInArrow(
        score, "scores array<double>, labels array<long>").collect()
    scores = np.array([r.scores for r in found]).reshape(len(found), len(faults), len(VIEWS))
    combine = []
    for i, both in enumerate(views):
        y = np.array([r.labels[i] for r in found], float)
        for v, view in enumerate(both):
            view.slope, view.offset = fit_logistic(scores[:, i, v : v + 1], y)
        combine.append(fit_logistic(scores[:, i], y))
    return combine


def find_faults(
    docs: DataFrame, labels: DataFrame, faults: list[str], max_labelled: int = MAX_LABELLED, rounds: int = ROUNDS
) -> DataFrame:
    """Estimate for every document how likely it has each of some faults.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has ``doc_id`` and one
    column for each of ``faults``, 1 if the document has it, else 0. Labels with a null are not
    used, and of the others about ``max_labelled``. Returns one row per input row: ``doc_id``,
    the probability of each fault under its name, and ``kept`` (none reaches a half). Null texts
    count as empty; a null source or language is a value of its own. Without labels every
    probability is a half, and nothing is kept.
    """
    known = labels.select("doc_id", *faults).dropna().groupBy("doc_id").agg(*[F.max(f).cast("int").alias(f) for f in faults])
    share = min(1.0, max_labelled / max(known.count(), 1))
    place = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 24))
    # The sample has a fixed size, so it may be sent to every task.
    sample = F.broadcast(known.where(place <= int(share * (1 << 24))))
    fold = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("fold")), F.lit(CALIBRATE))
    # Every round reads all features again, which take far longer to find than to read.
    docs = materialize(document_features(docs), "document-features")
    labelled = docs.join(sample, "doc_id")
    checked = labelled.where(fold == 0)
    views = _learn(labelled.where(fold > 0), faults, None)
    combine = _calibrate(checked, faults, views)
    # Documents used for calibration stay hidden from both views.
    others = docs.join(sample, "doc_id", "left").where(F.col(faults[0]).isNull() | (fold > 0))
    for _ in range(rounds):
        views = _learn(others, faults, views)
        combine = _calibrate(checked, faults, views)
    sent = docs.sparkSession.sparkContext.broadcast((views, combine))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views, combine = sent.value
        for part in filter(len, batches):
            scores = _scores(part, views)
            found = [pa.array(_logistic(scores[:, i] @ c[:-1] + c[-1])) for i, c in enumerate(combine)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found], ["doc_id", *faults])

    scored = docs.mapInArrow(score, ", ".join([f"doc_id {id_type}", *(f"{f} double" for f in faults)]))
    return scored.withColumn("kept", F.greatest(F.lit(0.0), *faults) < 0.5)
