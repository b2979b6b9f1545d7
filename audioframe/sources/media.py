"""Media for sources: local files by path, remote links through a fetcher, and the archive.

The *media* shape, shared by both branches, is ``source``, ``content``
(binary, null when nothing was found) and ``error`` (non-null exactly when
``content`` is null), plus branch-specific facts.

Fetchers are pluggable. :class:`RecordedFetcher` answers from a table of
recorded download attempts with a join, which is also how a team replays a
fetch log. :class:`HttpFetcher` downloads over HTTP inside Arrow-batched
tasks, one session per task. Either way each distinct link is fetched once,
and the bytes are archived by :func:`archive_media` in the same pass.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audioframe.functions import sources as S
from audioframe.operators.arrow_map import map_rows
from audioframe.tables import local_path

# Join hint for the narrow side of a join whose other side carries media
# bytes. Size estimates of byte columns are unreliable (bytes made by Python
# stages are invisible to the optimizer), so such joins never broadcast:
# both sides are shuffled once, the narrow side is hashed, and the rows with
# bytes stream past it without being sorted or held.
BUILD_NARROW = "shuffle_hash"

# Error messages of the media branches.
MISSING_FILE = "file not found"
NO_SUCCESSFUL_FETCH = "no successful fetch"

# File name extension of archived media, by content type; others get ".bin".
ARCHIVE_EXTENSIONS = {
    "audio/wav": ".wav",
    "audio/x-wav": ".wav",
    "audio/wave": ".wav",
    "audio/webm": ".webm",
    "audio/mpeg": ".mp3",
    "audio/mp4": ".m4a",
    "audio/ogg": ".ogg",
}
DEFAULT_EXTENSION = ".bin"


def load_audio_files(sources: DataFrame, files: DataFrame, path: str = "path",
                     content: str = "content") -> DataFrame:
    """The bytes of the file each source names, by exact path.

    ``files`` is a file catalog with ``path`` and ``content`` (a table of
    file contents, or Spark's ``binaryFile`` listing). Sources with no such
    file get null content and an error; empty files load as empty content.
    """
    f = files.select(F.col(path).alias("_path"), F.col(content).alias("content"))
    out = sources.hint(BUILD_NARROW).join(f, sources["source"] == f["_path"], "left") \
        .drop("_path")
    return out.withColumn("n_bytes", F.length("content").cast("long")) \
              .withColumn("error", F.when(F.col("content").isNull(), F.lit(MISSING_FILE)))


def folder_names(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """The paths of the regular files directly in folders on disk or in a store.

    Empty files and names starting with '_' or '.' are included, which Spark's
    own file sources leave out. No file is opened.
    """
    from pyarrow import fs

    names = set()
    for folder in [folders] if isinstance(folders, str) else folders:
        store, target = file_store(folder)
        names |= {(f"{folder.rstrip('/')}/{f.base_name}",) for f in store.get_file_info(fs.FileSelector(target))
                  if f.type == fs.FileType.File}
    return spark.createDataFrame(sorted(names), "path string")


class StoredBytes:
    """A file's bytes by position: a slice is read from storage when it is taken."""

    def __init__(self, path: str):
        store, target = file_store(path)
        self.file = store.open_input_file(target)
        self.size = self.file.size()

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: slice) -> bytes:
        start, stop, _ = at.indices(self.size)
        return self.file.read_at(max(stop - start, 0), start)

    def __enter__(self) -> "StoredBytes":
        return self

    def __exit__(self, *error) -> None:
        self.file.close()


class Fetcher:
    """Turns a table of distinct link sources into fetched media."""

    def fetch(self, links: DataFrame) -> DataFrame:
        """Columns: source, content, content_type, fetched_at, n_attempts, last_status, error."""
        raise NotImplementedError


@dataclass(frozen=True)
class RecordedFetcher(Fetcher):
    """Answers each link with its recorded download attempts.

    ``downloads`` has ``fetch_id``, ``url``, ``fetched_at``, ``http_status``,
    ``content_type`` and ``content``. The media of a link is its latest
    attempt with status 200, by ``fetched_at`` then ``fetch_id``. Attempts
    are ranked on their narrow columns; content is joined only to the winning
    attempt of each requested link, by a shuffle join that hashes the links
    and streams the contents, never a broadcast.
    """

    downloads: DataFrame

    def attempts(self, links: DataFrame) -> DataFrame:
        """Per link: n_attempts, last_status and the winning fetch_id (null if none)."""
        d = self.downloads.select("url", "fetch_id", "fetched_at", "http_status")
        order = F.struct("fetched_at", "fetch_id")
        ok_order = F.when(F.col("http_status") == 200, order)
        stats = d.groupBy("url").agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.max_by("http_status", order).alias("last_status"),
            F.max_by("fetch_id", ok_order).alias("_win"))
        out = links.join(stats, links["source"] == stats["url"], "left").drop("url")
        return out.withColumn("n_attempts", F.coalesce("n_attempts", F.lit(0)).cast("long"))

    def fetch(self, links: DataFrame) -> DataFrame:
        tried = self.attempts(links.select("source"))
        got = self.downloads.filter(F.col("http_status") == 200).select("fetch_id", "content", "content_type", "fetched_at")
        won = tried.filter(F.col("_win").isNotNull()).hint(BUILD_NARROW) \
            .join(got, tried["_win"] == got["fetch_id"], "inner") \
            .select("source", "content", "content_type", "fetched_at", "n_attempts",
                    "last_status", F.lit(None).cast("string").alias("error"))
        lost = tried.filter(F.col("_win").isNull()).select(
            "source", F.lit(None).cast("binary").alias("content"),
            F.lit(None).cast("string").alias("content_type"),
            F.lit(None).cast("timestamp").alias("fetched_at"), "n_attempts", "last_status",
            F.lit(NO_SUCCESSFUL_FETCH).alias("error"))
        return won.unionByName(lost)


class _HttpFetchFn:
    def __init__(self, cfg: "HttpFetcher"):
        import requests

        self.cfg = cfg
        self.requests = requests
        self.session = requests.Session()

    def __call__(self, url):
        import time

        status, body, ctype, failure = None, None, None, None
        if "://" not in url:
            url = f"https://{url}"
        for attempt in range(1, self.cfg.max_attempts + 1):
            try:
                r = self.session.get(url, timeout=self.cfg.timeout_s)
                status, ctype, body = r.status_code, r.headers.get("content-type"), r.content
            except self.requests.RequestException as e:
                status, body, ctype, failure = None, None, None, type(e).__name__
            if status == 200 or (status is not None and status != 429 and status < 500):
                break
            if attempt < self.cfg.max_attempts:
                time.sleep(self.cfg.backoff_s * (2 ** (attempt - 1)))
        now = time.time_ns() // 1000
        if status == 200:
            yield (body, ctype, now, attempt, status, None)
        else:
            yield (None, None, None, attempt, status, f"fetch failed: {failure}" if status is None else f"fetch failed with status {status}")

    def close(self):
        self.session.close()


@dataclass(frozen=True)
class HttpFetcher(Fetcher):
    """Downloads each link with HTTP GET: timeout, bounded retries on 429, 5xx and errors.

    Links must already resolve to media; resolving a video page to its
    audio stream is left to a service in front of this fetcher.
    """

    timeout_s: float = 60.0
    max_attempts: int = 3
    backoff_s: float = 1.0
    partitions: int | None = None

    def fetch(self, links: DataFrame) -> DataFrame:
        src = links.select("source")
        if self.partitions:
            src = src.repartition(self.partitions)
        fields = [T.StructField("content", T.BinaryType()),
                  T.StructField("content_type", T.StringType()),
                  T.StructField("fetched_at", T.LongType()),
                  T.StructField("n_attempts", T.IntegerType()),
                  T.StructField("last_status", T.IntegerType()),
                  T.StructField("error", T.StringType())]
        fields = [T.StructField(f.name, f.dataType, True) for f in fields]
        out = map_rows(src, ["source"], ["source"], fields, make_fn=lambda: _HttpFetchFn(self))
        return out.withColumn("fetched_at", F.timestamp_micros("fetched_at")) \
                  .withColumn("n_attempts", F.col("n_attempts").cast("long"))


def fetch_remote_audio(links: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each distinct link once through ``fetcher``."""
    return fetcher.fetch(links.select("source").distinct())


# ------------------------------------------------------------------ archive

def archive_path_expr(archive_dir: str, source: str = "source",
                      content_type: str | None = "content_type"):
    """Archive location of a source: ``<dir>/<sha256 of the source>.<extension>``."""
    ext = F.lit(DEFAULT_EXTENSION)
    if content_type is not None:
        m = F.create_map(*[x for k, v in ARCHIVE_EXTENSIONS.items() for x in (F.lit(k), F.lit(v))])
        ext = F.coalesce(F.element_at(m, F.lower(F.split(F.col(content_type), ";")[0])), ext)
    return F.concat(F.lit(archive_dir.rstrip("/") + "/"), S.sha256_hex(source), ext)


def file_store(path: str):
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3a:`` and others), and the path in it."""
    from pyarrow import fs

    local = local_path(path)
    if local is not None:
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_complete(path: str, data) -> None:
    """Write ``data`` to ``path`` completely or not at all, replacing what an earlier write left."""
    store, target = file_store(path)
    folder, _, name = target.rpartition("/")
    store.create_dir(folder, recursive=True)
    # Readers of the folder skip names that start with a dot.
    part = f"{folder}/.{name}.part-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, target)


def _archive_row(load):
    def fn(path, content):
        if content is not None and path is not None:
            write_complete(path, content if load is None else load(content))
        yield (path if content is not None else None,)
    return fn


def archive_media(media: DataFrame, archive_dir: str, load: Callable[[object], bytes] | None = None) -> DataFrame:
    """Keep each row's media once under ``archive_dir``, named by the SHA-256 of its source.

    Adds ``absolute_path`` (null for rows without content). Files are written
    to a temporary name and renamed, so a file is complete or absent, and a
    rerun or task retry leaves the same files, and a later fetch replaces an
    earlier one. ``archive_dir`` must be a folder that every executor reaches.
    With ``load``, the file holds ``load(content)``, and ``content`` stays as it is.
    """
    ctype = "content_type" if "content_type" in media.columns else None
    cols = [c for c in media.columns if c != "absolute_path"]
    staged = media.select(*cols, archive_path_expr(archive_dir, "source", ctype)
                          .alias("_archive_path"))
    field = [T.StructField("absolute_path", T.StringType(), True)]
    return map_rows(staged, cols, ["_archive_path", "content"], field, fn=_archive_row(load))


def media_summary(media: DataFrame) -> DataFrame:
    """Adds ``n_bytes`` and ``sha256_content`` of each row's media."""
    return media.withColumn("n_bytes", F.length("content").cast("long")) \
                .withColumn("sha256_content", F.sha2(F.col("content"), 256))


def route_sizes(sources: DataFrame, files: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Send links to the fetcher and paths to the file catalog; report the size of what each gave.

    Adds ``route`` ('fetch' or 'file'), ``n_bytes`` and ``error``. A link is
    never read from disk, nor a path fetched. File bytes are measured where
    they are scanned, so only their sizes meet the sources.
    """
    size = F.length("content").cast("long").alias("n_bytes")
    links = sources.filter(F.col("source_type") == S.LINK_TYPE).select("source", "source_type")
    paths = sources.filter(F.col("source_type") == S.FILE_TYPE).select("source", "source_type")
    fetched = links.join(fetch_remote_audio(links, fetcher).select("source", size, "error"), "source", "left") \
        .withColumn("route", F.lit("fetch"))
    loaded = paths.join(files.select(F.col("path").alias("source"), size), "source", "left") \
        .withColumn("error", F.when(F.col("n_bytes").isNull(), F.lit(MISSING_FILE))) \
        .withColumn("route", F.lit("file"))
    return fetched.unionByName(loaded)


def local_provenance(sources: DataFrame, files: DataFrame) -> DataFrame:
    """File sources that the catalog holds, with '-' as ``absolute_path``; moves path strings only."""
    held = files.filter(F.col("content").isNotNull()).select(F.col("path").alias("source"))
    return sources.filter(F.col("source_type") == S.FILE_TYPE).join(held, "source") \
        .select("source", "source_type", F.lit(S.LOCAL_PROVENANCE).alias("absolute_path"))


def unavailable_links(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Distinct links no attempt ever fetched with status 200.

    ``links`` has one row per listing line (``source``); adds ``n_attempts``,
    ``last_status`` and ``n_manifest_lines``. Only narrow download columns
    are read.
    """
    listed = links.groupBy("source").agg(F.count(F.lit(1)).alias("n_manifest_lines"))
    tried = RecordedFetcher(downloads).attempts(listed)
    return tried.filter(F.col("_win").isNull()).select(
        "source", "n_attempts", "last_status", F.col("n_manifest_lines").cast("long"))


def download_volume(downloads: DataFrame) -> DataFrame:
    """Fetch traffic per UTC day: attempts, successes, links tried and fetched, bytes fetched.

    ``downloads`` is a fetch log (``url``, ``fetched_at``, ``http_status``,
    ``content``). A success is an attempt with status 200; ``n_bytes`` sums
    the content length of successes. Attempts are first combined per day
    and link, so the distinct-link counts are exact and a link that was
    tried very often is pre-aggregated before the shuffle by day.
    """
    micros_per_day = 86_400_000_000
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / micros_per_day).cast("int"))
    ok = F.col("http_status") == 200
    per_link = downloads.select("url", day.alias("day"), F.coalesce(ok, F.lit(False)).alias("ok"),
                                F.length("content").alias("size")) \
        .groupBy("day", "url").agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
            F.sum(F.when(F.col("ok"), F.col("size"))).alias("size"))
    return per_link.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_attempts"),
        F.sum("n_ok").cast("long").alias("n_ok"),
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("n_ok") > 0, 1)).alias("n_links_ok"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_bytes"))
