"""SubRip subtitle files from chunk texts: one caption per chunk, one file per recording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audioframe.functions.sources import idiv, sha256_hex
from audioframe.operators.arrow_map import map_rows
from audioframe.operators.transcripts import transcripts_from_chunks
from audioframe.sources.media import write_complete


def clock(ms: str) -> Column:
    """Milliseconds as HH:MM:SS,mmm; hours take more digits when they need them."""
    t = F.col(ms)
    return F.format_string("%02d:%02d:%02d,%03d", idiv(t, 3_600_000), idiv(t, 60_000) % 60, idiv(t, 1000) % 60, t % 1000)


def captions(chunk_texts: DataFrame, keys: list[str]) -> DataFrame:
    """The subtitle text of every recording: the keys, captions, n_captions and error.

    ``chunk_texts`` has chunk_index, start_ms, end_ms, text and error, with a
    placeholder row (null chunk_index) for a recording without chunks. Line
    breaks in a text become one space. A recording with a failed chunk, or
    whose media failed, has null captions and an error.
    """
    line = F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n|\r|\n", " ")
    number = (F.col("chunk_index") + 1).cast("string")
    caption = F.concat(number, F.lit("\n"), clock("start_ms"), F.lit(" --> "), clock("end_ms"), F.lit("\n"), line, F.lit("\n\n"))
    rows = chunk_texts.withColumn("text", F.when(F.col("chunk_index").isNotNull(), caption))
    return transcripts_from_chunks(rows, keys, sep="").withColumnsRenamed({"transcription": "captions", "n_chunks": "n_captions"})


def _write_row(path, text):
    write_complete(path, text.encode())
    yield (path,)


def write_subtitles(subtitles: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``captions`` to ``<folder>/<sha256 of the source>.srt``; adds the file's ``path``.

    A file is complete or absent, and a repeated task leaves the same file.
    ``folder`` must be reachable from every executor.
    """
    named = subtitles.withColumn("_path", F.concat(F.lit(folder.rstrip("/") + "/"), sha256_hex("source"), F.lit(".srt")))
    return map_rows(named, subtitles.columns, ["_path", "captions"], [T.StructField("path", T.StringType(), True)], fn=_write_row)
