"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities, languages by hashed n-grams. Its size depends
on the number of languages only, so it is sent to every task, which scores its documents with
one sparse sum per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swapyard.llm.arrow_tasks import slices, texts

#: Label of a text without letters.
UNDETERMINED = "und"
BUCKETS = 1 << 16
NGRAMS = (1, 2, 3)
#: Labelled documents used for fitting, at most (about): chosen by a hash of their id.
MAX_LABELLED = 20_000

_MIX = np.uint32(0x9E3779B1)
#: N-grams scored together; bounds the memory that a long text takes.
_CHUNK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, i]`` is the log probability of an n-gram bucket in ``languages[i]``.

    All languages are taken as equally frequent: a text has far more n-grams than a prior counts.
    """

    languages: list[str]
    log_prob: np.ndarray


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all character n-grams of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    parts, code = [], np.zeros(len(chars), np.uint32)
    for n in NGRAMS:
        if len(chars) < n:
            break
        code = (code[: len(chars) - n + 1] ^ chars[n - 1 :]) * _MIX
        parts.append((code ^ np.uint32(n)) >> np.uint32(16))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def fit_languages(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang`` of labelled documents.

    About ``max_labelled`` rows are used, chosen by a hash of ``doc_id`` so that reruns agree.
    Rows with a null ``lang`` or ``text`` teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull())
    rows = known.count()
    share = min(1.0, max_labelled / max(rows, 1))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches):
            for lang, text in zip(part.column("lang").to_pylist(), texts(part.column("text"))):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[lang] = totals[lang] + found if lang in totals else found
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
                ["lang", "bucket", "n"],
            )

    counted = (
        known.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    totals = np.ones((BUCKETS, len(languages)))
    where = {lang: i for i, lang in enumerate(languages)}
    totals[counted["bucket"], counted["lang"].map(where)] += counted["n"]
    log_prob = np.log(totals / totals.sum(axis=0))
    return LanguageModel(languages, log_prob.astype(np.float32))


def any_language() -> LanguageModel:
    """A model for corpora without labels: every text with letters is in its one language, ``mis``."""
    return LanguageModel(["mis"], np.zeros((BUCKETS, 1), np.float32))


def score_texts(model: LanguageModel, batch: list[str]) -> np.ndarray:
    """Log-likelihood of each text under each language."""
    out = np.zeros((len(batch), len(model.languages)))
    for row, text in enumerate(batch):
        buckets = ngram_buckets(text)
        for start in range(0, len(buckets), _CHUNK):
            out[row] += model.log_prob[buckets[start : start + _CHUNK]].sum(axis=0, dtype=np.float64)
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every document from its text alone.

    Returns one row per input row: the columns named in ``carry``, ``lang_pred`` and ``score``,
    the posterior probability of the predicted language (0 to 1). A null text, or one without
    any letter, gets ``und`` with score 0, as does every text if the model knows no language.
    Equally likely languages go to the first by name.
    """
    carry = list(carry)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.select(*carry).schema.fields]).add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for part in slices(batches):
            batch = texts(part.column("text"))
            readable = [bool(model.languages) and any(map(str.isalpha, t)) for t in batch]
            names, scores = [UNDETERMINED] * len(batch), [0.0] * len(batch)
            rows = [i for i, ok in enumerate(readable) if ok]
            if rows:
                logs = score_texts(model, [batch[i] for i in rows])
                best = logs.argmax(axis=1)
                posterior = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                for i, b, p in zip(rows, best, posterior):
                    names[i], scores[i] = model.languages[b], float(p)
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, carry), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*carry, "lang_pred", "score"],
            )

    return docs.select("text", *[c for c in carry if c != "text"]).mapInArrow(run, schema)
