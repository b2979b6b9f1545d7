"""Mix sources to target weights by temperature, with every document used at least once.

A source's weight is its token share raised to an exponent between 0 (all
sources equal) and 1 (as they are). The exponent is found by bisection, as the
smallest that keeps the weights' entropy or the sources' repetition within a
limit. Each source is then read in passes over a random order of its blocks,
until its budget is used up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audioframe.llm.storage import stored

#: Blocks of a source; the last pass over a source ends at a block's end.
BLOCKS = 256
#: Size of the table of blocks up to which it is sent to every task, so that no text is shuffled.
MAX_SENT_BYTES = 64 << 20


@dataclass
class Mix:
    """Exponent, weights, and how often each source is read; in the order of the given shares."""

    exponent: float
    weights: np.ndarray
    passes: np.ndarray


def temperature_mix(tokens: np.ndarray, max_passes: float | None = None, entropy: float | None = None) -> Mix:
    """The flattest mix in which no source is read more than ``max_passes`` times, or whose
    entropy in bits is at most ``entropy``.

    The budget is the least with which every source is read once. An entropy
    that even the sources' own shares exceed gives these shares.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")
    share = np.asarray(tokens, np.float64) / max(1e-300, float(np.sum(tokens)))

    def at(exponent: float) -> Mix:
        weights = share ** exponent
        weights /= weights.sum()
        passes = weights / share
        return Mix(exponent, weights, passes / passes.min())

    def fits(mix: Mix) -> bool:
        if max_passes is not None:
            return mix.passes.max() <= max_passes
        return -(mix.weights * np.log2(mix.weights)).sum() <= entropy

    if not len(share):
        return Mix(1.0, share, share)
    low, high = 0.0, 1.0
    if fits(at(low)):
        return at(low)
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(at(middle)) else (middle, high)
    return at(high)


def mix_sources(docs: DataFrame, max_passes: float | None = 2.0, entropy: float | None = None) -> DataFrame:
    """Every row of ``docs`` once for each time the mix reads it, with a pass number from 0.

    ``docs`` needs doc_id, text and source; all its columns are kept, and
    ``mix_pass`` is added (an input column of that name is replaced). Tokens
    are words between white space; a text without any counts as one, so that
    it is still read. A null source is a source. Repeated rows are read each.
    One total per source passes through the driver. Documents are shuffled only
    if the table of the sources' blocks is larger than ``MAX_SENT_BYTES``.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_pass")
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    tokens = F.greatest(F.lit(1), F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)))
    blocks = stored(docs.groupBy("source", block.alias("block")).agg(F.sum(tokens).alias("tokens")), "mix-blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total")).orderBy("source").collect()
    mix = temperature_mix(np.array([r.total for r in totals], np.float64), max_passes, entropy)
    passes = spark.createDataFrame([(r.source, float(r.total), float(p)) for r, p in zip(totals, mix.passes)],
                                   "named string, total double, passes double")

    # The last pass takes blocks in random order while at least half of a block fits the budget.
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", "source"), "block")
    rest = (F.col("passes") - F.floor("passes")) * F.col("total")
    reads = (blocks.join(passes, F.col("source").eqNullSafe(F.col("named")))
             .withColumn("middle", F.sum("tokens").over(order) - F.col("tokens") / 2)
             .select(F.col("source").alias("named"), F.col("block").alias("numbered"),
                     (F.floor("passes") + (F.col("middle") <= rest).cast("int")).cast("int").alias("reads")))
    if BLOCKS * sum(len((r.source or "").encode()) + 64 for r in totals) <= MAX_SENT_BYTES:
        reads = F.broadcast(reads)
    return (docs.join(reads, docs["source"].eqNullSafe(F.col("named")) & (block == F.col("numbered")))
            .select(*[docs[c] for c in docs.columns], F.explode(F.expr("sequence(0, reads - 1)")).alias("mix_pass")))


def reading_order(mixed: DataFrame) -> DataFrame:
    """``mixed`` with mix_key: sorting by it reads the passes as random block orders, sources interleaved.

    A block's rows of one pass are neighbours up to the blocks of other
    sources; every pass has an order of its own.
    """
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    return mixed.withColumn("mix_key", F.struct(
        F.col("mix_pass").alias("pass"), F.xxhash64("source", block, "mix_pass").alias("block"),
        F.xxhash64("doc_id", "mix_pass").alias("row")))
