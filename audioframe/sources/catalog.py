"""Source tables: lists, folder listings and link-list files, typed and deduplicated.

A *source* is a string naming a recording: a file path or a video link. Its
``source_type`` is decided by the link prefix rule in
:mod:`audioframe.functions.sources`. Everything here is plain DataFrame work
on strings; no media is touched.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe.functions import sources as S

SOURCE_SCHEMA = "source string"

# Status of a link-list line.
LINE_BLANK = "blank"
LINE_GLUED = "glued"
LINE_LINK = "link"
LINE_PATH = "path"

# Host names counted to tell two links glued into one line.
LINK_HOSTS = ("youtube.com", "youtu.be")


def source_list(spark: SparkSession, items: Iterable[str],
                pattern: str = S.LINK_PATTERN) -> DataFrame:
    """A typed source table from a driver-side list, entries taken as they are.

    Meant for short hand-written lists; large inputs should arrive as a
    DataFrame and go through :func:`classify_sources`. An empty list gives
    an empty table with the usual columns.
    """
    df = spark.createDataFrame([(s,) for s in items], SOURCE_SCHEMA)
    return classify_sources(df, pattern=pattern)


def classify_sources(df: DataFrame, col: str = "source", pattern: str = S.LINK_PATTERN,
                     name: str = "source_type") -> DataFrame:
    """Adds ``source_type``: 'youtube_urls' for links by the prefix rule, else 'audio_files'."""
    return df.withColumn(name, S.source_type(col, pattern))


def folder_listing(files: DataFrame, folder: str, path: str = "path") -> DataFrame:
    """Files directly inside ``folder`` (which ends in '/'), without recursion or a name filter.

    ``files`` is a file catalog such as Spark's ``binaryFile`` listing; empty
    files and names starting with '_' or '.' are kept.
    """
    if not folder.endswith("/"):
        folder += "/"
    p = F.col(path)
    inside = p.startswith(folder) & ~F.substring(p, len(folder) + 1, 1 << 30).contains("/") \
        & (F.length(p) > len(folder))
    return files.filter(inside)


def source_directory(files: DataFrame, folder: str, path: str = "path",
                     length: str = "length") -> DataFrame:
    """Sources for the regular files directly inside ``folder``: folder, source, n_bytes."""
    if not folder.endswith("/"):
        folder += "/"
    return folder_listing(files, folder, path).select(
        F.lit(folder).alias("folder"), F.col(path).alias("source"),
        F.col(length).cast("long").alias("n_bytes"))


def manifest_sources(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """Link-list lines as sources: trimmed of spaces, tabs and CR, blank lines dropped.

    Every other column of ``lines`` is kept, so repeated lines stay separate
    rows. A line with two links glued together stays one source.
    """
    t = S.trim_line(raw)
    return lines.withColumn("source", t).filter(F.col("source") != "")


def read_manifest_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Link-list text files as lines: manifest (file path), line_no from 1, and raw."""
    lists = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("manifest"), "value")
    lines = F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("at", "raw")
    return lists.select("manifest", lines).select("manifest", (F.col("at") + 1).alias("line_no"), "raw")


def union_sources(directory: DataFrame, manifests: DataFrame,
                  pattern: str = S.LINK_PATTERN) -> DataFrame:
    """Directory sources followed by link-list sources, every duplicate kept (UNION ALL)."""
    d = directory.select(F.lit("directory").alias("origin"), "source")
    m = manifests.select(F.lit("manifest").alias("origin"), "source")
    return classify_sources(d.unionByName(m), pattern=pattern)


def dedupe_sources(listed: DataFrame, pattern: str = S.LINK_PATTERN) -> DataFrame:
    """One row per distinct source string with how often and in how many manifests it was listed.

    ``listed`` has ``source`` and ``manifest`` (null for directory rows).
    Only strings are shuffled, and Spark combines counts map-side.
    """
    out = listed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_distinct("manifest").alias("n_manifests"))
    return classify_sources(out, pattern=pattern).select(
        "source", "source_type", "n_listed", "n_manifests")


def distinct_sources(*frames: DataFrame, pattern: str = S.LINK_PATTERN) -> DataFrame:
    """The distinct ``source`` values of several tables, typed."""
    out = None
    for f in frames:
        s = f.select("source")
        out = s if out is None else out.unionByName(s)
    return classify_sources(out.distinct(), pattern=pattern)


def validate_manifest_lines(lines: DataFrame, raw: str = "raw",
                            pattern: str = S.LINK_PATTERN) -> DataFrame:
    """Adds ``value`` (the trimmed line) and ``status``: blank, glued, link or path.

    A line is 'glued' when it names the video hosts more than once, which is
    what two links written without a separator look like.
    """
    v = S.trim_line(raw)
    hosts = sum((S.count_occurrences(v, h) for h in LINK_HOSTS[1:]),
                S.count_occurrences(v, LINK_HOSTS[0]))
    status = (F.when(v == "", F.lit(LINE_BLANK))
              .when(hosts > 1, F.lit(LINE_GLUED))
              .when(v.rlike(pattern), F.lit(LINE_LINK))
              .otherwise(F.lit(LINE_PATH)))
    return lines.withColumn("value", v).withColumn("status", status)
