"""Assemble chunk texts into transcripts and shape them for the result tables.

Assembly is a two-level aggregation. Chunk texts are first joined within
buckets of consecutive chunk indices, then the bucket segments are joined per
recording. A recording with millions of chunks is thereby split over many
tasks in the first level, and the second level only sees one short list of
segments per recording.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audioframe.functions import sources as S

# Chunk indices joined together in the first level of assembly.
DEFAULT_BUCKET_CHUNKS = 1024
SEPARATOR = " "


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ordered_join(value: str, order: str, sep: str) -> Column:
    return F.expr(f"listagg({_q(value)}, '{sep}') WITHIN GROUP "
                  f"(ORDER BY {_q(order)} ASC NULLS LAST)")


def assemble_texts(df: DataFrame, keys: Sequence[str], order: str = "chunk_index",
                   text: str = "text", out: str = "transcription",
                   level1: dict[str, Column] | None = None,
                   level2: dict[str, Column] | None = None,
                   bucket_chunks: int = DEFAULT_BUCKET_CHUNKS,
                   sep: str = SEPARATOR) -> DataFrame:
    """Join each group's texts in ``order``, ``sep`` apart, into ``out``.

    Null texts are skipped and empty texts kept, so an empty text leaves two
    separators side by side; a group whose texts are all null gets ''. Rows
    with equal ``order`` values are joined in text order, and rows with a
    null ``order`` come last. ``level1`` holds
    extra aggregates computed per bucket and ``level2`` how to combine them
    per group (for example a count and then a sum of counts).
    """
    keys = list(keys)
    level1 = dict(level1 or {})
    level2 = dict(level2 or {})
    bucket = F.floor(F.col(order) / bucket_chunks).alias("_bucket")
    first = (df.groupBy(*keys, bucket)
               .agg(F.expr(f"listagg({_q(text)}, '{sep}') WITHIN GROUP "
                           f"(ORDER BY {_q(order)} ASC NULLS LAST, {_q(text)})").alias("_segment"),
                    *[c.alias(n) for n, c in level1.items()]))
    second = (first.groupBy(*keys)
                   .agg(F.coalesce(_ordered_join("_segment", "_bucket", sep), F.lit(""))
                        .alias(out),
                        *[c.alias(n) for n, c in level2.items()]))
    return second


def assemble_transcripts(chunk_texts: DataFrame, keys: Sequence[str] = ("source",),
                         bucket_chunks: int = DEFAULT_BUCKET_CHUNKS) -> DataFrame:
    """One row per recording: transcription, n_chunks and n_failed.

    ``chunk_texts`` has the ``keys``, ``chunk_index``, ``text`` and ``error``.
    ``n_chunks`` counts distinct chunk indices and ``n_failed`` chunks with an
    error. Each chunk must appear once.
    """
    return assemble_texts(
        chunk_texts, keys, bucket_chunks=bucket_chunks,
        level1={"_n": F.count("chunk_index"),
                "_f": F.count(F.when(F.col("error").isNotNull() & F.col("chunk_index").isNotNull(),
                                     F.lit(1)))},
        level2={"n_chunks": F.sum("_n").cast("long"), "n_failed": F.sum("_f").cast("long")})


def transcripts_from_chunks(chunk_texts: DataFrame,
                            keys: Sequence[str] = ("source", "source_type", "absolute_path"),
                            on_error: str = "keep",
                            bucket_chunks: int = DEFAULT_BUCKET_CHUNKS,
                            sep: str = SEPARATOR) -> DataFrame:
    """Transcripts with the error policy of a transcription run.

    Input rows are chunk texts plus placeholder rows (null ``chunk_index``)
    for recordings without chunks, whose ``error`` says why when the media
    could not be read or decoded. A recording whose media failed, or any of
    whose chunks failed, gets a null transcription and an ``error``; media
    errors also null ``n_chunks``. With ``on_error="fail"`` such a recording
    fails the job instead.
    """
    if on_error not in ("keep", "fail"):
        raise ValueError("on_error must be 'keep' or 'fail'")
    placeholder = F.col("chunk_index").isNull()
    out = assemble_texts(
        chunk_texts, keys, bucket_chunks=bucket_chunks, sep=sep,
        level1={"_n": F.count("chunk_index"),
                "_f": F.count(F.when(~placeholder & F.col("error").isNotNull(), F.lit(1))),
                "_fk": F.max(F.when(~placeholder, F.col("error"))),
                "_me": F.max(F.when(placeholder, F.col("error")))},
        level2={"_n": F.sum("_n"), "_f": F.sum("_f"), "_fk": F.max("_fk"), "_me": F.max("_me")})
    failed = F.col("_f") > 0
    error = F.coalesce(
        F.col("_me"),
        F.when(failed, F.concat(F.lit("recognition failed for "), F.col("_f").cast("string"),
                                F.lit(" chunk(s): "), F.col("_fk"))))
    if on_error == "fail":
        error = F.when(error.isNotNull(), F.raise_error(F.concat(
            F.lit("transcription failed: "), F.col(keys[0]), F.lit(": "), error)))
    ok = F.col("_me").isNull() & ~failed
    return out.select(
        *keys,
        F.when(ok, F.col("transcription")).alias("transcription"),
        F.when(F.col("_me").isNull(), F.col("_n")).cast("long").alias("n_chunks"),
        error.alias("error"))


def file_transcripts(transcripts: DataFrame) -> DataFrame:
    """Rows for the file result table: local files without error, (audio_path, transcription)."""
    return (transcripts
            .filter((F.col("source_type") == S.FILE_TYPE) & F.col("error").isNull())
            .select(F.col("source").alias("audio_path"), "transcription"))


def remote_transcripts(transcripts: DataFrame) -> DataFrame:
    """Rows for the remote result table: links without error, (youtube, absolute_path, transcription)."""
    return (transcripts
            .filter((F.col("source_type") == S.LINK_TYPE) & F.col("error").isNull())
            .select(F.col("source").alias("youtube"), "absolute_path", "transcription"))


# Characters of a transcript that decide its range. Spark samples some hundred keys for each range on the driver.
RANGE_KEY_CHARS = 250


def range_partition_transcripts(transcripts: DataFrame, n: int = 250,
                                text: str = "transcription") -> DataFrame:
    """Lay rows out in at most ``n`` partitions of disjoint text ranges.

    Boundaries come from Spark's sampling of the texts' first
    ``RANGE_KEY_CHARS`` characters, as whole transcripts would fill the
    driver; texts that agree in them share a partition. Rows within a
    partition stay unsorted. Adds ``part_id``, the partition's position in
    text order, which never decreases as the text increases.
    """
    laid = transcripts.repartitionByRange(n, F.substring(F.col(text), 1, RANGE_KEY_CHARS))
    return laid.withColumn("part_id", F.spark_partition_id().cast("int"))
