"""Corpus jobs over a table folder: each applies one operator to the whole documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe.llm import quality_rules
from audioframe.llm.conversation_trie import conversation_trie
from audioframe.llm.decontamination import find_leaks
from audioframe.llm.language_id import fit_languages, identify_languages
from audioframe.llm.mixing import mix_sources, reading_order
from audioframe.llm.near_duplicates import near_duplicates
from audioframe.llm.nearest_vectors import nearest_vectors
from audioframe.llm.quality_classifier import fit_quality, score_quality
from audioframe.llm.repeated_passages import remove_repeats
from audioframe.llm.sharding import kd_shards
from audioframe.llm.source_divergence import source_divergence
from audioframe.llm.token_counts import token_counts
from audioframe.llm.toxicity import fit_toxicity, score_toxicity
from audioframe.tables import read_table

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def count_document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 4,096."""
    model_path = model_path or os.path.join(os.environ[TOKENIZER_DIR_VARIABLE], "piece_bpe_32k.model")
    return token_counts(read_table(spark, tables_dir, "documents"), model_path, 4096)


def check_document_rules(spark: SparkSession, tables_dir: str, policy: str = "v2") -> DataFrame:
    """Rule measurements, failure bits and a policy's verdict for every document."""
    rows = quality_rules.apply_policy(quality_rules.ledger(read_table(spark, tables_dir, "documents")), policy)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, "fail_bits")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words at a similarity of 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2, percent=80)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; every fifth fold is held out from fitting."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(5) != 0).select("doc_id", F.col("toxic").alias("label")))
    return _predicted(score_toxicity(docs, model), 0.5)


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; every third fold is held out from fitting."""
    docs = read_table(spark, tables_dir, "documents")
    model, languages = fit_languages(docs, docs.where(fold(3) != 1).select("doc_id", F.col("lang").alias("label")))
    return (identify_languages(docs, model, languages)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items quoted by each document, how many of its words they cover, and the longest quote."""
    leaks = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10)
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one holds."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept_text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """All documents dealt to shards of near-equal bytes."""
    rows = kd_shards(read_table(spark, tables_dir, "documents"), shards=shards)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def mix_document_sources(spark: SparkSession, tables_dir: str, max_passes: float = 2.0) -> DataFrame:
    """Which documents each training pass reads, and in what order, with small sources read up to twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return reading_order(mix_sources(docs, max_passes=max_passes)).select("doc_id", "source", "mix_pass", "mix_key")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; every fifth fold is held out from fitting."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return _predicted(score_quality(docs, model), 0.3)


def audit_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each favours."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def search_nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest rows for every embedding whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k=20)


def build_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shared opening of the rebuilt conversations, with the words that sharing it saves."""
    return conversation_trie(read_table(spark, tables_dir, "conversations"))


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
