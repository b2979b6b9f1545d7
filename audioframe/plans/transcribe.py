"""Transcription flows: from sources or media to one transcript per recording.

The flow is one chain of narrow stages and two aggregations:

    media -> prepare_chunks (decode, 16 kHz mono, 30 s WAV chunks)
          -> [balance over N tasks] -> recognise each chunk
          -> assemble texts per recording (two-level, skew-safe)

Without a concurrency cap the recogniser runs in the task that prepared
the chunks, so WAV bytes never cross a shuffle; with one, chunks are spread
over exactly N tasks. Only short texts reach the assembly shuffle. Results
that feed several outputs are checkpointed once (``stable``), so each chunk
is recognised once however many tables are written.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe.functions import sources as S
from audioframe.functions.decoders import DEFAULT_DECODERS, Decoder
from audioframe.functions import wav as wavlib
from audioframe.operators.arrow_map import deal, spread
from audioframe.operators.audio import prepare_chunks, prepare_stored_files
from audioframe.operators.recognition import transcribe_chunks
from audioframe.operators.recognizers import Recognizer
from audioframe.operators.transcripts import transcripts_from_chunks
from audioframe.sinks.subtitles import captions, write_subtitles
from audioframe.sources import catalog, media as M
from audioframe.tables import archive_dir as default_archive_dir
from audioframe.tables import shared_dir

TRANSCRIPT_KEYS = ["source", "source_type", "absolute_path"]
TRANSCRIPT_COLUMNS = TRANSCRIPT_KEYS + ["transcription", "n_chunks", "error"]


@dataclass(frozen=True)
class TranscribeOptions:
    """Settings of a transcription run.

    ``concurrency`` caps simultaneous recogniser calls by spreading chunks
    over that many tasks; None recognises chunks where they were prepared.
    ``on_error`` is 'keep' (error rows) or 'fail' (fail the job).
    ``segment_chunks`` cuts recordings into pieces of that many chunks and
    prepares the pieces in parallel, for inputs where a few long recordings
    hold much of the audio; None prepares each recording where it was read.
    ``decoders`` read the media formats (:mod:`audioframe.functions.decoders`).
    ``load`` turns a media row's ``content`` into the recording's bytes in the
    task that needs them, for media that is large but named or described by
    few bytes; None when ``content`` holds the bytes.
    """

    recognizer: Recognizer
    chunk_ms: int = wavlib.DEFAULT_CHUNK_MS
    concurrency: int | None = None
    on_error: str = "keep"
    segment_chunks: int | None = None
    decoders: tuple[Decoder, ...] = DEFAULT_DECODERS
    load: Callable[[object], bytes] | None = None


def stable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint goes to the session's shared checkpoint folder, so later
    actions and lost executors re-read it instead of recomputing (and
    re-sending requests).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def transcribe_media(media: DataFrame, opts: TranscribeOptions, spread: bool = False) -> DataFrame:
    """One transcript per media row.

    ``media`` has ``source``, ``source_type``, ``absolute_path``,
    ``content`` and ``error`` (set when the media could not be obtained).
    Result columns: source, source_type, absolute_path, transcription,
    n_chunks, error. ``spread`` spreads the media over the cores first; give
    it only for media read straight from files.
    """
    prepared = prepare_chunks(media, keep=TRANSCRIPT_KEYS, content="content", error="error",
                              chunk_ms=opts.chunk_ms, spread=spread,
                              segment_chunks=opts.segment_chunks, decoders=opts.decoders, load=opts.load)
    return transcripts_of(prepared, opts)


def transcripts_of(prepared: DataFrame, opts: TranscribeOptions) -> DataFrame:
    """One transcript per recording from its prepared chunks."""
    texts = transcribe_chunks(prepared, opts.recognizer, keep=TRANSCRIPT_KEYS,
                              concurrency=opts.concurrency)
    return transcripts_from_chunks(texts, TRANSCRIPT_KEYS, on_error=opts.on_error)


def subtitle_media(media: DataFrame, opts: TranscribeOptions, folder: str) -> DataFrame:
    """Transcribe media and write one subtitle file per recording without error.

    Columns: source, n_captions, captions and the file's path. The result is
    checkpointed, so each chunk is requested once.
    """
    prepared = prepare_chunks(media, TRANSCRIPT_KEYS, error="error", chunk_ms=opts.chunk_ms,
                              segment_chunks=opts.segment_chunks, decoders=opts.decoders, load=opts.load)
    texts = transcribe_chunks(prepared, opts.recognizer, keep=["source", "start_ms", "end_ms"], concurrency=opts.concurrency)
    done = captions(texts, ["source"]).filter(F.col("error").isNull())
    return stable(write_subtitles(done.select("source", "n_captions", "captions"), folder))


def file_media(files: DataFrame) -> DataFrame:
    """Every row of a file catalog as media of a local-file source."""
    return files.select(F.col("path").alias("source"), F.lit(S.FILE_TYPE).alias("source_type"),
                        F.lit(S.LOCAL_PROVENANCE).alias("absolute_path"), "content",
                        F.lit(None).cast("string").alias("error"))


def transcribe_files(files: DataFrame, opts: TranscribeOptions, spread: bool = False) -> DataFrame:
    """Transcribe every file of a catalog (``path``, ``content``) as a local-file source.

    ``spread`` is as in :func:`transcribe_media`.
    """
    return transcribe_media(file_media(files), opts, spread=spread)


def sources_media(sources: DataFrame, files: DataFrame, fetcher: M.Fetcher,
                  archive_dir: str, spread_files: bool = False) -> DataFrame:
    """Media for distinct typed sources, the catalog's files read in place.

    File sources found in ``files`` take their bytes from the catalog scan
    itself, so file contents are never shuffled; file sources not found get
    an error row, found by an anti-join on path strings. Links are fetched
    once each and archived under ``archive_dir`` in the same pass. With
    ``spread_files`` (for ``files`` read straight from files), the catalog is
    spread over the cores before its bytes are decoded.
    """
    if spread_files:
        files = spread(files, "path")
    paths = sources.filter(F.col("source_type") == S.FILE_TYPE).select("source")
    catalog_paths = files.select(F.col("path").alias("source"))
    found = files.join(paths.withColumnRenamed("source", "path"), "path", "left_semi")
    missing = paths.join(catalog_paths, "source", "left_anti").select(
        "source", F.lit(S.FILE_TYPE).alias("source_type"),
        F.lit(S.LOCAL_PROVENANCE).alias("absolute_path"),
        F.lit(None).cast("binary").alias("content"), F.lit(M.MISSING_FILE).alias("error"))
    links = sources.filter(F.col("source_type") == S.LINK_TYPE).select("source")
    return file_media(found).unionByName(missing).unionByName(link_media(links, fetcher, archive_dir))


def link_media(links: DataFrame, fetcher: M.Fetcher, archive_dir: str,
               load: Callable[[object], bytes] | None = None) -> DataFrame:
    """Media of distinct links (``source``), fetched once each and archived in the same pass.

    ``load`` is as in :class:`TranscribeOptions`, for what the fetcher returns.
    """
    fetched = M.fetch_remote_audio(links, fetcher).select("source", "content", "content_type", "error")
    if load is not None:
        fetched = deal(fetched, "source")
    archived = M.archive_media(fetched, archive_dir, load)
    return archived.select("source", F.lit(S.LINK_TYPE).alias("source_type"), "absolute_path", "content", "error")


def catalog_media(files: DataFrame, listed: DataFrame, fetcher: M.Fetcher,
                  archive_dir: str, spread_files: bool = False,
                  load: Callable[[object], bytes] | None = None) -> DataFrame:
    """Media for every catalog file plus every listed source, each source once.

    ``listed`` has a ``source`` column (for example trimmed link-list lines).
    Catalog files are read in place without a join; listed paths missing from
    the catalog get an error row; listed links are fetched once.
    ``spread_files`` is as in :func:`sources_media` and ``load`` as in
    :class:`TranscribeOptions`.
    """
    typed_files = catalog.classify_sources(files.select(F.col("path").alias("source")))
    file_paths = typed_files.filter(F.col("source_type") == S.FILE_TYPE)
    listed = catalog.classify_sources(listed.select("source").distinct())
    extra_paths = listed.filter(F.col("source_type") == S.FILE_TYPE) \
        .join(file_paths.select("source"), "source", "left_anti")
    missing = extra_paths.select(
        "source", "source_type", F.lit(S.LOCAL_PROVENANCE).alias("absolute_path"),
        F.lit(None).cast("binary").alias("content"), F.lit(M.MISSING_FILE).alias("error"))
    links = listed.filter(F.col("source_type") == S.LINK_TYPE).select("source") \
        .unionByName(typed_files.filter(F.col("source_type") == S.LINK_TYPE).select("source")) \
        .distinct()
    local = files.filter(S.source_type("path") == S.FILE_TYPE)
    if spread_files:
        local = spread(local, "path")
    return file_media(local).unionByName(missing).unionByName(link_media(links, fetcher, archive_dir, load))


def transcribe_sources(files: DataFrame, listed: DataFrame, fetcher: M.Fetcher,
                       archive_dir: str, opts: TranscribeOptions,
                       spread_files: bool = False) -> DataFrame:
    """One transcript per distinct source of a file catalog and a list of sources.

    ``spread_files`` is as in :func:`sources_media`.
    """
    media = catalog_media(files, listed, fetcher, archive_dir, spread_files=spread_files, load=opts.load)
    return transcribe_media(media, opts)


def transcribe_folder(spark: SparkSession, folders: str | Sequence[str], list_files: str | Sequence[str] | None,
                      fetcher: M.Fetcher, opts: TranscribeOptions, archive_dir: str | None = None,
                      root: str = "") -> DataFrame:
    """Transcribe every file directly in folders on disk and every source of link-list files, once each.

    Files are read from storage by the tasks that prepare them, each byte once,
    and listed paths wherever they lie. With ``root``, sources are named without
    it and listed paths are looked up below it. Media that cannot be had or
    decoded gives an error row. The result is checkpointed, so it can be saved
    to several tables without a second request.
    """
    names = M.folder_names(spark, folders).select(F.expr(f"substring(path, {len(root) + 1})").alias("source"))
    paths, links = names, None
    if list_files is not None:
        lists = list_files if isinstance(list_files, str) else list(list_files)
        listed = catalog.classify_sources(catalog.manifest_sources(catalog.read_manifest_files(spark, lists)))
        paths = names.unionByName(listed.filter(F.col("source_type") == S.FILE_TYPE).select("source"))
        links = listed.filter(F.col("source_type") == S.LINK_TYPE).select("source").distinct()
    named = paths.distinct().select(
        "source", F.lit(S.FILE_TYPE).alias("source_type"), F.lit(S.LOCAL_PROVENANCE).alias("absolute_path"),
        F.concat(F.lit(root), "source").alias("path"))
    size = {} if opts.segment_chunks is None else {"segment_chunks": opts.segment_chunks}
    prepared = prepare_stored_files(named, TRANSCRIPT_KEYS, chunk_ms=opts.chunk_ms, decoders=opts.decoders, **size)
    if links is not None:
        media = link_media(links, fetcher, archive_dir or default_archive_dir(spark))
        prepared = prepared.unionByName(prepare_chunks(media, TRANSCRIPT_KEYS, error="error", chunk_ms=opts.chunk_ms,
                                                       decoders=opts.decoders))
    return stable(transcripts_of(prepared, opts).select(*TRANSCRIPT_COLUMNS))


def transcribe_long_files(files: DataFrame, opts: TranscribeOptions) -> DataFrame:
    """The text of every chunk of stored recordings of any length, with its start.

    ``files`` has ``source`` and ``path``. Several tasks share each recording
    (:func:`audioframe.operators.audio.prepare_stored_files`). Columns: source,
    chunk_index, start_ms, text, error; a recording that cannot be read has one
    row with its error and no chunk.
    """
    size = {} if opts.segment_chunks is None else {"segment_chunks": opts.segment_chunks}
    prepared = prepare_stored_files(files, ["source"], chunk_ms=opts.chunk_ms, decoders=opts.decoders, **size)
    texts = transcribe_chunks(prepared, opts.recognizer, keep=["source", "start_ms"], concurrency=opts.concurrency)
    return texts.where("chunk_index IS NOT NULL OR error IS NOT NULL").select("source", "chunk_index", "start_ms", "text", "error")
