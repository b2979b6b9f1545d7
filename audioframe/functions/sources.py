"""Column expressions for source strings: trimming, link detection, routing labels.

Everything here is a JVM-side expression, so it stays inside whole-stage codegen
and can be pushed below Python stages by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A source is a video link when it starts, case-sensitively, with an optional
# "http://" or "https://", an optional "www.", then "youtube.com" or "youtu.be".
# Nothing after the host matters, so the pattern is anchored only at the start.
LINK_PATTERN = r"^(https?://)?(www\.)?(youtube\.com|youtu\.be)"

# The two source types a source can have.
LINK_TYPE = "youtube_urls"
FILE_TYPE = "audio_files"

# Characters stripped from both ends of a link-list line: space, tab and CR.
LINE_TRIM_CHARS = " \t\r"

# Placeholder provenance for media read from a local file rather than fetched.
LOCAL_PROVENANCE = "-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_line(c: str | Column) -> Column:
    """Strip spaces, tabs and carriage returns at both ends of a link-list line."""
    return F.btrim(_col(c), F.lit(LINE_TRIM_CHARS))


def is_link(c: str | Column, pattern: str = LINK_PATTERN) -> Column:
    """True when the source matches the link prefix rule (null for a null source)."""
    return _col(c).rlike(pattern)


def source_type(c: str | Column, pattern: str = LINK_PATTERN) -> Column:
    """'youtube_urls' for links, 'audio_files' for everything else, null for null."""
    s = _col(c)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s.rlike(pattern), F.lit(LINK_TYPE))
            .otherwise(F.lit(FILE_TYPE)))


def count_occurrences(c: str | Column, needle: str) -> Column:
    """Number of non-overlapping occurrences of a literal substring."""
    s = _col(c)
    return ((F.length(s) - F.length(F.replace(s, F.lit(needle), F.lit(""))))
            / F.lit(len(needle))).cast("bigint")


def sha256_hex(c: str | Column) -> Column:
    """Lowercase hex SHA-256 of a string's UTF-8 bytes or of a binary value."""
    return F.sha2(_col(c), 256)


def folder_of(c: str | Column) -> Column:
    """The path up to and including its last '/', or '' when it has none."""
    s = _col(c)
    return F.regexp_extract(s, r"^(.*/)", 1)


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division of non-negative integer columns, rounded down, as a long."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("long")
