"""A ranked word index over the texts of all Active ads."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapyard.sources.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXTS = ["name", "short_description", "description"]
#: A letter or digit with all letters, digits and accents that follow.
_WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
#: How soon further occurrences stop counting, and how much long texts are marked down (BM25).
_SATURATION, _LENGTH_SHARE = 1.2, 0.75


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text with each letter and its accents as one character where there is one (NFC)."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def word_counts(ads: DataFrame) -> DataFrame:
    """Occurrences of each word in each Active ad, with the ad's number of words: ``length``."""
    # Words never cross a line break, so the texts can be read as one.
    text = F.lower(composed(F.concat_ws("\n", *_TEXTS)))
    texts = ads.where("status = 'Active'").select(F.col("id").alias("ads_id"), text.alias("text"))
    words = texts.select("ads_id", F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)).alias("words"))
    single = words.select("ads_id", F.size("words").cast("long").alias("length"), F.explode("words").alias("word"))
    return single.groupBy("word", "ads_id", "length").agg(F.count("*").alias("occurrences"))


def word_index(ads: DataFrame) -> DataFrame:
    """One row per word and Active ad: ``word``, ``ads_id``, ``occurrences`` and ``score``.

    An ad's rank in a search follows from the sum of its scores for the searched words. Rare words
    count more, and so do short ads.
    """
    counts = materialize(word_counts(ads), "word-counts")
    total = ads.where("status = 'Active'").count()
    words = counts.agg(F.sum("occurrences")).first()[0] or 0
    spread = counts.groupBy("word").agg(F.count("*").alias("ads"))
    rarity = F.log(1 + (total - F.col("ads") + 0.5) / (F.col("ads") + 0.5))
    size = F.col("length") * total / F.lit(float(max(words, 1)))
    n = F.col("occurrences")
    score = rarity * (_SATURATION + 1) * n / (n + _SATURATION * (1 - _LENGTH_SHARE + _LENGTH_SHARE * size))
    return counts.join(spread, "word").select("word", "ads_id", "occurrences", score.alias("score"))
