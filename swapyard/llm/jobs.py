"""The text operators run over the tables of a folder: ``job(spark, base)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.llm.context_tree import score_documents
from swapyard.llm.cotraining import find_faults
from swapyard.llm.decontamination import find_contamination
from swapyard.llm.exact_dedup import find_exact_copies
from swapyard.llm.jaccard_join import join_similar
from swapyard.llm.language_id import fit_languages, identify_languages
from swapyard.llm.minhash import find_near_copies
from swapyard.llm.mixing import mix_sources
from swapyard.llm.phrases import mine_collocations
from swapyard.llm.repeated_passages import remove_repeats
from swapyard.llm.token_counts import count_tokens
from swapyard.llm.token_files import token_file_digests, write_token_files
from swapyard.llm.word_runs import collapse_runs, strongest_run
from swapyard.sources.tables import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int = 2):
    """Whether a document is kept from training: CRC-32 of its id, as text, picks its fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mix_sources(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["length"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, and which one stays."""
    return find_exact_copies(read_table(spark, base, "documents"))


def piece_token_counts(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document under a SentencePiece vocabulary."""
    return count_tokens(read_table(spark, base, "documents"), model_file or tokenizer_path("piece_bpe_32k.model"))


def token_stream(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, and report each document as read back from them."""
    docs = read_table(spark, base, "documents")
    parts = write_token_files(docs, tokenizer_file or tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_file_digests(parts, docs.schema["doc_id"].dataType.simpleString())


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside the test fold."""
    docs = read_table(spark, base, "documents")
    model = fit_languages(docs.where(~held_out(4)))
    return identify_languages(docs, model).withColumn("held_out", held_out(4))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return join_similar(read_table(spark, base, "documents"), n=3, num=90, den=100)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of each document under a byte model and under plain word frequencies."""
    return score_documents(read_table(spark, base, "documents"), held_out(7))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Whether each document is of good quality and free of insults."""
    labels = read_table(spark, base, "labels")
    faults = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return find_faults(read_table(spark, base, "documents"), faults, ["poor", "toxic"])


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    found = remove_repeats(read_table(spark, base, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document, the strongest one, and what collapsing them leaves."""
    found = collapse_runs(docs).withColumn("run", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.*",
        F.expr("run.length * 1000 div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of each language that stand together more often than by chance."""
    return mine_collocations(read_table(spark, base, "documents"))


def minhash_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles, and which one stays."""
    return find_near_copies(read_table(spark, base, "documents"), n=3, num=85, den=100)
