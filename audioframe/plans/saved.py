"""Maintenance of the two result tables: duplicates, conflicts, diffs and merges.

The result tables have no key, so appending a batch twice duplicates rows
and reruns can leave one recording with several texts. These jobs clean,
compare and merge them with aggregations and joins on the key strings only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe import tables as TB
from audioframe.operators import transcripts as TR
from audioframe.operators.arrow_map import spread
from audioframe.plans import transcribe as T

FILE_TARGET = "file"
REMOTE_TARGET = "remote"

# Status of a recording when fresh transcripts are compared with saved ones.
NEW = "new"
SAVED_ONLY = "saved_only"
UNCHANGED = "unchanged"
CHANGED = "changed"


def dedupe_saved(spark: SparkSession, saved: DataFrame, output: str | None = None) -> DataFrame:
    """One row per distinct (audio_path, transcription) with ``n_copies``, rewritten to ``output``.

    Values compare exactly. The cleaned table is written as Parquet and the
    written rows are returned.
    """
    out = saved.groupBy("audio_path", "transcription").agg(
        F.count(F.lit(1)).alias("n_copies"))
    path = output or TB.new_output_dir(spark, "file-transcripts-deduped")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def conflicting_saved(file_saved: DataFrame, remote_saved: DataFrame) -> DataFrame:
    """Saved recordings ('file') and links ('remote') with two or more distinct transcripts."""
    rows = file_saved.select(F.lit(FILE_TARGET).alias("target"),
                             F.col("audio_path").alias("source"), "transcription") \
        .unionByName(remote_saved.select(F.lit(REMOTE_TARGET).alias("target"),
                                         F.col("youtube").alias("source"), "transcription"))
    per_text = rows.groupBy("target", "source", "transcription").agg(
        F.count(F.lit(1)).alias("n"))
    length = F.char_length("transcription")
    out = per_text.groupBy("target", "source").agg(
        F.count(F.lit(1)).alias("n_texts"), F.sum("n").cast("long").alias("n_rows"),
        F.min(length).alias("shortest_len"), F.max(length).alias("longest_len"))
    return out.filter(F.col("n_texts") >= 2)


def diff_saved(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    """Per recording in either table: new, saved_only, unchanged or changed.

    ``fresh`` holds at most one row per audio_path. Both sides are tagged and
    aggregated together, first per (path, text) and then per path, so no
    join is needed and map-side combining applies.
    """
    tagged = fresh.select("audio_path", "transcription", F.lit(True).alias("is_fresh"),
                          F.lit(False).alias("is_saved")) \
        .unionByName(saved.select("audio_path", "transcription", F.lit(False).alias("is_fresh"),
                                  F.lit(True).alias("is_saved")))
    per_text = tagged.groupBy("audio_path", "transcription").agg(
        F.max("is_fresh").alias("f"), F.max("is_saved").alias("s"))
    per_path = per_text.groupBy("audio_path").agg(
        F.max(F.when(F.col("f"), F.col("transcription"))).alias("new_text"),
        F.max(F.col("f")).alias("any_fresh"),
        F.count(F.when(F.col("s"), F.lit(1))).alias("n_saved_texts"),
        F.max(F.col("f") & F.col("s")).alias("same"))
    status = (F.when(F.col("n_saved_texts") == 0, F.lit(NEW))
              .when(~F.col("any_fresh"), F.lit(SAVED_ONLY))
              .when(F.col("same"), F.lit(UNCHANGED))
              .otherwise(F.lit(CHANGED)))
    return per_path.select("audio_path", status.alias("status"), "new_text", "n_saved_texts")


def merged(fresh: DataFrame, saved: DataFrame, key: str) -> DataFrame:
    """Every fresh row, plus the saved rows whose ``key`` has no fresh row (duplicates kept)."""
    keys = fresh.select(key).distinct()
    kept = saved.join(keys, key, "left_anti")
    return fresh.unionByName(kept.select(*fresh.columns))


def upsert(spark: SparkSession, fresh: DataFrame, saved: DataFrame, key: str,
           output: str | None = None) -> DataFrame:
    """Write the merge of ``fresh`` into ``saved`` as a new table version and read it back.

    A key's fresh row replaces all its saved rows; other saved rows stay as
    stored. The merge is idempotent: merging the same fresh rows again gives
    the same table.
    """
    path = output or TB.new_output_dir(spark, f"merged-{key}")
    merged(fresh, saved, key).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def transcribe_new_files(spark: SparkSession, files: DataFrame, saved: DataFrame,
                         opts: T.TranscribeOptions, target: str | None = None,
                         spread_files: bool = False) -> DataFrame:
    """Transcribe catalog files whose path is not in the file table, and append their rows.

    ``target`` is the file table as a Parquet folder; it is created from
    ``saved`` when None. The new paths are found on path strings only; the
    file contents are then read for those paths alone. Returns the appended
    rows; a second run over the same data appends nothing. With
    ``spread_files`` (for ``files`` read straight from files), the catalog is
    spread over the cores before its bytes are decoded.
    """
    if target is None:
        target = TB.new_output_dir(spark, "file-transcripts")
        saved.select("audio_path", "transcription").write.mode("errorifexists").parquet(target)
    table = spark.read.parquet(target)
    done = table.select(F.col("audio_path").alias("path"))
    new_paths = files.select("path").join(done, "path", "left_anti")
    if spread_files:
        files = spread(files, "path")
    todo = files.join(new_paths, "path", "left_semi")
    rows = T.stable(TR.file_transcripts(T.transcribe_files(todo, opts)))
    rows.write.mode("append").parquet(target)
    return rows
