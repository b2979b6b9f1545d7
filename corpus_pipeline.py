"""A training corpus from the documents table: clean, deduplicate, decontaminate, mix and shard.

Every stage takes the rows that the one before it kept, applies one operator
and returns a DataFrame. :func:`run` stores each stage's rows, so a lost
executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe.llm.decontamination import find_leaks
from audioframe.llm.mixing import mix_sources, reading_order
from audioframe.llm.near_duplicates import drop_near_duplicates
from audioframe.llm.sharding import kd_shards
from audioframe.llm.storage import stored
from audioframe.llm.text import free_name
from audioframe.llm.toxicity import fit_toxicity, score_toxicity
from audioframe.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, by a model fitted on the labels table."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    score = free_name(docs, "toxicity")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), docs.columns, score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no ten words in a row from the benchmark table."""
    names = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    leaks = find_leaks(docs.withColumnsRenamed(names), read_table(spark, sf_dir, "benchmark"), 10, [*names.values(), "text"])
    clean = leaks.where("n_hit = 0").withColumnsRenamed({v: k for k, v in names.items()})
    return clean.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, to level the sources' shares.

    The number of the pass that reads a row is kept as mix_pass.
    """
    return mix_sources(docs, max_passes=2.0)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every row, in 16 shards of near-equal bytes; a shard's slots follow the passes."""
    return kd_shards(reading_order(docs), shards=16, order="mix_key")


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
