"""Batch jobs over a table folder.

Each job takes a SparkSession and a *table folder* (one ``<table>.parquet``
per table; see :mod:`audioframe.tables`) and returns a DataFrame. Jobs read
only the columns they use. Jobs with side effects (archive files, CSV
folders, checkpoints) write under the session's shared folders.

Tables: ``audio_files`` (path, modification_time, length, content) is the
intake file catalog; ``url_manifests`` (line_id, manifest, line_no, raw) the
link-list lines; ``downloads`` the recorded fetch attempts;
``recognizer_replies`` the recogniser request log; ``file_transcripts_saved``
and ``remote_transcripts_saved`` the two result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe import tables as TB
from audioframe.functions import sources as S
from audioframe.functions import wav as wavlib
from audioframe.operators import audio as A
from audioframe.operators import reply_log as RL
from audioframe.operators import spoken_words as SW
from audioframe.operators import transcripts as TR
from audioframe.operators.recognition import DEFAULT_CONCURRENCY
from audioframe.operators.recognition import balance_recognition as _balance
from audioframe.operators.recognition import transcribe_chunks as _transcribe_chunks
from audioframe.operators.recognizers import Recognizer
from audioframe.plans import resume as RS
from audioframe.plans import saved as SV
from audioframe.plans import transcribe as T
from audioframe.sinks import csv as CSV
from audioframe.sinks import jdbc as JD
from audioframe.sources import catalog as C
from audioframe.sources import media as M


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, name)


def _files(spark, tables_dir, *cols) -> DataFrame:
    df = _t(spark, tables_dir, TB.AUDIO_FILES)
    return df.select(*cols) if cols else df


def _lines(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, TB.URL_MANIFESTS)


def _replies(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, TB.RECOGNIZER_REPLIES)


def _manifest_sources(spark, tables_dir) -> DataFrame:
    return C.manifest_sources(_lines(spark, tables_dir).select("line_id", "manifest", "line_no",
                                                                "raw"))


def _all_listed(spark, tables_dir) -> DataFrame:
    """Every catalog path and every non-blank trimmed link-list line, with its manifest."""
    files = _files(spark, tables_dir, "path").select(
        F.col("path").alias("source"), F.lit(None).cast("string").alias("manifest"))
    lines = _manifest_sources(spark, tables_dir).select("source", "manifest")
    return files.unionByName(lines)


def _distinct_sources(spark, tables_dir) -> DataFrame:
    return C.distinct_sources(_files(spark, tables_dir, "path").withColumnRenamed("path", "source"),
                              _manifest_sources(spark, tables_dir))


def _fetcher(spark, tables_dir) -> M.RecordedFetcher:
    return M.RecordedFetcher(_t(spark, tables_dir, TB.DOWNLOADS))


def _opts(recognizer: Recognizer, chunk_ms: int = wavlib.DEFAULT_CHUNK_MS,
          concurrency: int | None = None, on_error: str = "keep",
          segment_chunks: int | None = None) -> T.TranscribeOptions:
    return T.TranscribeOptions(recognizer, chunk_ms, concurrency, on_error,
                               segment_chunks)


# ------------------------------------------------------------------ sources

def source_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link-list line, taken as it is, typed by the link prefix rule."""
    lines = _lines(spark, tables_dir).select("line_id", F.col("raw").alias("source"))
    return C.classify_sources(lines)


def source_directory(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Files directly inside ``folder``, or inside every folder when it is None."""
    files = _files(spark, tables_dir, "path", "length")
    if folder is not None:
        return C.source_directory(files, folder)
    return files.select(S.folder_of("path").alias("folder"), F.col("path").alias("source"),
                        F.col("length").cast("long").alias("n_bytes"))


def source_url_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link-list lines as sources: trimmed, blank lines dropped, duplicates kept."""
    return _manifest_sources(spark, tables_dir).select("manifest", "line_no", "source")


def classify_sources(spark: SparkSession, tables_dir: str,
                     pattern: str = S.LINK_PATTERN) -> DataFrame:
    """Each distinct source of the catalog and the link lists with its source type."""
    files = _files(spark, tables_dir, "path").withColumnRenamed("path", "source")
    return C.distinct_sources(files, _manifest_sources(spark, tables_dir), pattern=pattern)


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory listing followed by the link-list sources, all duplicates kept."""
    files = _files(spark, tables_dir, "path").withColumnRenamed("path", "source")
    return C.union_sources(files, _manifest_sources(spark, tables_dir))


def dedupe_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sources with how often and in how many manifests they were listed."""
    return C.dedupe_sources(_all_listed(spark, tables_dir))


def validate_manifest_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Every link-list line with its trimmed value and status (blank, glued, link, path).

    Glued lines are written to the ``quarantine`` table and usable ones, links
    and paths, to ``output``; blank lines go to neither.
    """
    lines = _lines(spark, tables_dir).select("line_id", "manifest", "line_no", "raw")
    checked = C.validate_manifest_lines(lines).select("line_id", "manifest", "line_no", "value", "status")
    glued = F.col("status") == C.LINE_GLUED
    checked.filter(glued).write.mode("errorifexists").parquet(quarantine or TB.new_output_dir(spark, "quarantined-lines"))
    checked.filter(~glued & (F.col("status") != C.LINE_BLANK)).write.mode("errorifexists").parquet(
        output or TB.new_output_dir(spark, "usable-lines"))
    return checked


def classify_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source type of every web page address, as stored."""
    pages = _t(spark, tables_dir, "pages").select("page_id", "url")
    return C.classify_sources(pages, "url")


# -------------------------------------------------------------------- media

def load_audio_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every path source (catalog paths and path lines), errors for missing files."""
    files = _files(spark, tables_dir, "path", "content")
    lines = C.classify_sources(_manifest_sources(spark, tables_dir).select("source"))
    extra = lines.filter(F.col("source_type") == S.FILE_TYPE).select("source").distinct()
    found = files.select(F.col("path").alias("source"), "content",
                         F.length("content").cast("long").alias("n_bytes"),
                         F.lit(None).cast("string").alias("error"))
    missing = extra.join(files.select(F.col("path").alias("source")), "source", "left_anti") \
        .select("source", F.lit(None).cast("binary").alias("content"),
                F.lit(None).cast("long").alias("n_bytes"), F.lit(M.MISSING_FILE).alias("error"))
    return found.unionByName(missing)


def _link_sources(spark, tables_dir) -> DataFrame:
    lines = C.classify_sources(_manifest_sources(spark, tables_dir).select("source"))
    return lines.filter(F.col("source_type") == S.LINK_TYPE).select("source").distinct()


def fetch_remote_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct link of the link lists fetched once by the recorded-download fetcher."""
    out = M.fetch_remote_audio(_link_sources(spark, tables_dir), _fetcher(spark, tables_dir))
    return out.select("source", "content", "content_type", "fetched_at", "n_attempts",
                      F.col("last_status").cast("int"), "error")


def route_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct source sent to the file loader or the fetcher, with its media size."""
    sources = _distinct_sources(spark, tables_dir)
    routed = M.route_sizes(sources, _files(spark, tables_dir, "path", "content"),
                           _fetcher(spark, tables_dir))
    return routed.select("source", "source_type", "route", "n_bytes", "error")


def archive_remote_media(spark: SparkSession, tables_dir: str,
                         archive_dir: str | None = None) -> DataFrame:
    """Archive every fetched link's media under the SHA-256 of the link; report where it is."""
    archive_dir = archive_dir or TB.archive_dir(spark)
    fetched = M.fetch_remote_audio(_link_sources(spark, tables_dir), _fetcher(spark, tables_dir))
    got = fetched.filter(F.col("content").isNotNull()).select("source", "content", "content_type")
    archived = M.archive_media(got, archive_dir)
    return T.stable(M.media_summary(archived).select("source", "absolute_path", "n_bytes",
                                                     "sha256_content"))


def media_provenance(spark: SparkSession, tables_dir: str,
                     archive_dir: str | None = None) -> DataFrame:
    """Where each source's media came from: '-' for files, the archived copy for links."""
    archive_dir = archive_dir or TB.archive_dir(spark)
    sources = _distinct_sources(spark, tables_dir)
    local = M.local_provenance(sources, _files(spark, tables_dir, "path", "content"))
    fetched = M.fetch_remote_audio(sources.filter(F.col("source_type") == S.LINK_TYPE), _fetcher(spark, tables_dir))
    got = fetched.filter(F.col("content").isNotNull()).select("source", "content", "content_type")
    links = M.archive_media(got, archive_dir).select(
        "source", F.lit(S.LINK_TYPE).alias("source_type"), "absolute_path")
    out = local.unionByName(links)
    return T.stable(out.withColumn("is_archived", F.col("source_type") == S.LINK_TYPE))


def download_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch traffic from the download log, to size the fetch stage."""
    d = _t(spark, tables_dir, TB.DOWNLOADS).select("url", "fetched_at", "http_status", "content")
    return M.download_volume(d)


def unavailable_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of the link lists that no fetch attempt ever returned with status 200."""
    lines = C.classify_sources(_manifest_sources(spark, tables_dir).select("source"))
    links = lines.filter(F.col("source_type") == S.LINK_TYPE)
    out = M.unavailable_links(links, _t(spark, tables_dir, TB.DOWNLOADS))
    return out.select("source", "n_attempts", F.col("last_status").cast("int"),
                      "n_manifest_lines")


# -------------------------------------------------------------------- audio

def decode_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intake file decoded to 16-bit PCM, or an error row."""
    out = A.decode_audio(_files(spark, tables_dir, "path", "content"), ["path"], spread=True)
    return out.select("path", "sample_rate", "channels", "bits", "n_frames", "duration_ms",
                      "pcm", "error")


def _decoded(spark, tables_dir) -> DataFrame:
    out = A.decode_audio(_files(spark, tables_dir, "path", "content"), ["path"], spread=True)
    return out.filter(F.col("error").isNull())


def resample_audio(spark: SparkSession, tables_dir: str,
                   target_rate: int = wavlib.TARGET_RATE) -> DataFrame:
    """Every decodable file at 16 kHz with its channels, and its level reading."""
    res = A.resample_audio(_decoded(spark, tables_dir), ["path"], target_rate)
    return A.level_reading(res, ["path", "sample_rate", "channels", "n_frames"])


def downmix_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable file mixed to one channel at its own rate, and its level reading."""
    mixed = A.downmix_audio(_decoded(spark, tables_dir), ["path"])
    return A.level_reading(mixed, ["path", "sample_rate", "channels", "n_frames"])


def _mono(spark, tables_dir) -> DataFrame:
    out = A.to_mono16k(_files(spark, tables_dir, "path", "content"), ["path"], spread=True)
    return out.filter(F.col("error").isNull()).drop("error")


def chunk_audio(spark: SparkSession, tables_dir: str,
                chunk_ms: int = wavlib.DEFAULT_CHUNK_MS) -> DataFrame:
    """Every decodable file at 16 kHz mono cut into chunks, each with its level reading."""
    chunks = A.chunk_audio(_mono(spark, tables_dir), chunk_ms)
    out = A.level_reading(chunks, ["path", "chunk_index", "start_ms", "end_ms", "n_frames"],
                          name="text")
    return out


def encode_wav_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 30 s chunk as a standalone 16 kHz mono 16-bit WAV file, with its header fields."""
    chunks = A.chunk_audio(_mono(spark, tables_dir))
    wavs = A.encode_wav_chunks(chunks)
    return A.wav_header_fields(wavs).select("path", "chunk_index", "n_bytes", "sample_rate",
                                            "channels", "bits", "wav")


def explode_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per 30 s chunk of each decodable file; a placeholder row for empty recordings."""
    coll = A.chunk_collection(_mono(spark, tables_dir))
    return A.explode_chunks(coll.select("path", "chunks")).select("path", "chunk_index")


def prepare_chunks(spark: SparkSession, tables_dir: str,
                   chunk_ms: int = wavlib.DEFAULT_CHUNK_MS,
                   segment_chunks: int | None = None) -> DataFrame:
    """Every intake file as recogniser-ready WAV chunks.

    One pass per file by default; with ``segment_chunks``, long files are cut
    into pieces of that many chunks that are prepared in parallel.
    """
    files = _files(spark, tables_dir, "path", "content").withColumnRenamed("path", "source")
    return A.prepare_chunks(files, ["source"], chunk_ms=chunk_ms, spread=segment_chunks is None,
                            segment_chunks=segment_chunks).select(
        "source", "chunk_index", "start_ms", "end_ms", "n_bytes", "wav", "error")


def balance_recognition(spark: SparkSession, tables_dir: str,
                        n: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Prepared chunks spread over ``n`` tasks, rows unchanged."""
    chunks = prepare_chunks(spark, tables_dir).filter(F.col("chunk_index").isNotNull())
    return _balance(chunks.select("source", "chunk_index", "n_bytes"), n)


def transcribe_chunks(spark: SparkSession, tables_dir: str, *,
                       recognizer: Recognizer,
                      concurrency: int | None = None) -> DataFrame:
    """Text for every prepared chunk from the recogniser, one request per chunk."""
    files = _files(spark, tables_dir, "path", "content").withColumnRenamed("path", "source")
    prepared = A.prepare_chunks(files, ["source"], spread=True) \
        .filter(F.col("chunk_index").isNotNull())
    out = _transcribe_chunks(prepared, recognizer, keep=["source"],
                             concurrency=concurrency)
    return out.select("source", "chunk_index", "text", "error")


def quarantine_bad_media(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Intake files that cannot be decoded, with the reason, written to a table of their own.

    :func:`good_media` gives the remaining files to the next job.
    """
    probed = A.probe_audio(_files(spark, tables_dir, "path", "length", "content"), ["path", "length"])
    path = output or TB.new_output_dir(spark, "quarantined-media")
    probed.filter(F.col("reason").isNotNull()).select("path", "length", "reason").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def good_media(spark: SparkSession, tables_dir: str, quarantined: DataFrame) -> DataFrame:
    """The intake catalog without the quarantined paths, ready to be transcribed."""
    return _files(spark, tables_dir).join(quarantined.select("path"), "path", "left_anti")


def duplicate_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of intake files with identical non-empty bytes.

    Files are grouped by the SHA-256 of their content, computed where each
    file is read; only hashes and paths are shuffled.
    """
    files = _files(spark, tables_dir, "path", "length", "content").filter(F.col("length") > 0)
    hashed = files.select("path", "length", F.sha2("content", 256).alias("content_sha256"))
    groups = hashed.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("length").alias("n_bytes"),
        F.sort_array(F.collect_list("path")).alias("paths"))
    return groups.filter(F.col("n_files") >= 2)


def reconcile_reply_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per intake file, the chunks its length implies against those its request log answered."""
    probed = A.probe_audio(_files(spark, tables_dir, "path", "content"), ["path"])
    frames = S.idiv(F.coalesce("n_frames", F.lit(0)) * wavlib.TARGET_RATE, F.coalesce("sample_rate", F.lit(1)))
    per_chunk = wavlib.TARGET_RATE * wavlib.DEFAULT_CHUNK_MS // 1000
    expected = probed.select("path", F.ceil(frames / per_chunk).cast("long").alias("expected_chunks"))
    return RL.reconcile(expected, _t(spark, tables_dir, TB.INTAKE_REPLIES))


def recognition_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per intake folder: files, decodable files, audio length and 30 s chunk requests."""
    probed = A.probe_audio(_files(spark, tables_dir, "path", "length", "content"), ["path", "length"])
    ok = F.col("reason").isNull()
    frames16k = S.idiv(F.col("n_frames") * wavlib.TARGET_RATE, F.col("sample_rate"))
    w = A.chunk_frames(wavlib.DEFAULT_CHUNK_MS)
    return probed.groupBy(S.folder_of("path").alias("folder")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(ok, F.lit(1))).alias("n_decodable"),
        F.coalesce(F.sum(F.when(ok, S.idiv(F.col("n_frames") * 1000, F.col("sample_rate")))),
                   F.lit(0)).cast("long").alias("audio_ms"),
        F.coalesce(F.sum(F.when(ok, F.ceil(frames16k / w))), F.lit(0)).cast("long")
        .alias("n_requests"),
        F.sum("length").cast("long").alias("n_bytes"))


# ---------------------------------------------------------- recogniser log

def extract_transcription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and error kind of every distinct logged reply."""
    return RL.extract_transcription(_replies(spark, tables_dir))


def final_chunk_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last attempt of every logged chunk."""
    return RL.final_chunk_replies(_replies(spark, tables_dir))


def assemble_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts assembled from the last attempt of every logged chunk."""
    return RL.assemble_from_log(_replies(spark, tables_dir))


def pending_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks still to request after a stop: never sent or last attempt failed."""
    return RL.pending_chunks(_replies(spark, tables_dir))


def index_spoken_words(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Where every word of the logged speech is spoken, written as a table in word order."""
    path = output or TB.new_output_dir(spark, "word-index")
    log = _replies(spark, tables_dir)
    tasks = SW.index_tasks(log)
    SW.write_index(SW.index_words(RL.final_chunk_replies(log, tasks).select("source", "chunk_index", "text")), path, tasks)
    return spark.read.parquet(path)


def retry_outcomes(spark: SparkSession, tables_dir: str, max_attempts: int = 4) -> DataFrame:
    """How every logged chunk resolves through rounds of retries."""
    return RL.retry_outcomes(_replies(spark, tables_dir), max_attempts)


def transcription_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: how far recognition has come."""
    return RL.transcription_progress(_replies(spark, tables_dir))


def recognition_errors_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed replies per source and error kind."""
    return RL.recognition_errors_by_source(_replies(spark, tables_dir))


def dedupe_reply_log(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The recogniser log without shipped-twice copies, written as a cleaned table."""
    cleaned = RL.dedupe_reply_log(_replies(spark, tables_dir))
    path = output or TB.new_output_dir(spark, "reply-log-deduped")
    cleaned.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def range_partition_transcripts(spark: SparkSession, tables_dir: str, n: int = 250) -> DataFrame:
    """Logged transcripts laid out in at most ``n`` partitions of disjoint text ranges."""
    tr = RL.assemble_from_log(_replies(spark, tables_dir)).select("source", "transcription")
    return TR.range_partition_transcripts(tr, n)


def recognizer_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per UTC day and status."""
    return RL.recognizer_latency_quantiles(_replies(spark, tables_dir))


def daily_sources_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: successful replies and approximate distinct recordings and chunks."""
    return RL.daily_sources_approx(_replies(spark, tables_dir))


def daily_recognition_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily recogniser traffic."""
    return RL.daily_recognition_volume(_replies(spark, tables_dir))


def peak_in_flight_requests(spark: SparkSession, tables_dir: str,
                            timeout_s: int = RL.DEFAULT_TIMEOUT_S) -> DataFrame:
    """Most requests open at one instant each UTC day."""
    return RL.peak_in_flight_requests(_replies(spark, tables_dir), timeout_s)


def slowest_requests(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` slowest answered requests."""
    return RL.slowest_requests(_replies(spark, tables_dir), k)


def reply_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per outcome with the chunks and sources they cover."""
    return RL.reply_status_summary(_replies(spark, tables_dir))


# ------------------------------------------------------------ transcription

def transcribe_sources(spark: SparkSession, tables_dir: str, *,
                       recognizer: Recognizer,
                       folder: str | None = None,
                       manifest: str | None = None,
                       archive_dir: str | None = None,
                       concurrency: int | None = None,
                       on_error: str = "keep",
                       segment_chunks: int | None = None) -> DataFrame:
    """One transcript per distinct source of the intake catalog and the link lists.

    With ``folder``, only files directly inside it are read, and with
    ``manifest`` only the lines of that list. Paths in a list are looked up in
    the whole catalog.

    The result is checkpointed, so writing it to several outputs recognises
    each chunk once. ``segment_chunks`` splits long recordings (see
    :class:`audioframe.plans.transcribe.TranscribeOptions`).
    """
    archive_dir = archive_dir or TB.archive_dir(spark)
    files = _files(spark, tables_dir, "path", "content")
    listed = _manifest_sources(spark, tables_dir)
    if manifest is not None:
        listed = listed.filter(F.col("manifest") == manifest)
    listed = listed.select("source")
    if folder is not None:
        # Named files of other folders stay; the rest of the catalog is dropped before its bytes are read.
        inside = C.folder_listing(files.select("path"), folder if folder.endswith("/") else f"{folder}/")
        wanted = inside.select("path").unionByName(listed.select(F.col("source").alias("path"))).distinct()
        files = wanted.hint(M.BUILD_NARROW).join(files, "path").select("path", "content")
    out = T.transcribe_sources(files, listed, _fetcher(spark, tables_dir), archive_dir,
                               _opts(recognizer, concurrency=concurrency, on_error=on_error,
                                     segment_chunks=segment_chunks),
                               spread_files=segment_chunks is None and folder is None)
    return T.stable(out.select(*T.TRANSCRIPT_COLUMNS))


def transcribe_directory(spark: SparkSession, tables_dir: str, folder: str | None = None, *,
                         recognizer: Recognizer,
                         concurrency: int | None = None) -> DataFrame:
    """Transcribe every file directly inside ``folder`` (every folder when None)."""
    files = _files(spark, tables_dir, "path", "content")
    if folder is not None:
        files = C.folder_listing(files, folder)
    out = T.transcribe_files(files, _opts(recognizer, concurrency=concurrency), spread=True)
    return out.select(*T.TRANSCRIPT_COLUMNS)


def file_transcripts(spark: SparkSession, tables_dir: str, *, recognizer: Recognizer) -> DataFrame:
    """Local-file transcripts in the file result table's shape."""
    return TR.file_transcripts(transcribe_sources(spark, tables_dir, recognizer=recognizer))


def remote_transcripts(spark: SparkSession, tables_dir: str, *, recognizer: Recognizer) -> DataFrame:
    """Link transcripts in the remote result table's shape."""
    return TR.remote_transcripts(transcribe_sources(spark, tables_dir, recognizer=recognizer))


def transcribe_to_csv(spark: SparkSession, tables_dir: str, *, recognizer: Recognizer,
                      output: str | None = None) -> DataFrame:
    """Transcribe all sources, write the four transcript columns as CSV, read them back."""
    tr = transcribe_sources(spark, tables_dir, recognizer=recognizer).select(*T.TRANSCRIPT_KEYS, "transcription")
    path = output or TB.new_output_dir(spark, "transcripts-csv")
    CSV.write_csv(tr, path)
    return CSV.read_csv(spark, path, tr.schema)


def sink_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the remote result table as a CSV folder and read it back."""
    rows = _t(spark, tables_dir, TB.REMOTE_TRANSCRIPTS_SAVED).select(
        "youtube", "absolute_path", "transcription")
    path = output or TB.new_output_dir(spark, "remote-csv")
    CSV.write_csv(rows, path)
    return CSV.read_csv(spark, path, rows.schema)


def transcribe_new_files(spark: SparkSession, tables_dir: str, target: str | None = None, *,
                         recognizer: Recognizer) -> DataFrame:
    """Transcribe intake files not yet in the file result table and append them.

    ``target`` is a Parquet copy of the file result table; when None, a new
    one is started from ``file_transcripts_saved``. Returns the appended rows.
    """
    saved = _t(spark, tables_dir, TB.FILE_TRANSCRIPTS_SAVED)
    return SV.transcribe_new_files(spark, _files(spark, tables_dir, "path", "content"), saved,
                                   _opts(recognizer), target, spread_files=True)


def transcribe_and_save(spark: SparkSession, tables_dir: str, file_target: JD.JdbcTarget, remote_target: JD.JdbcTarget, *,
                        recognizer: Recognizer, folder: str | None = None, manifest: str | None = None,
                        mode: str = "append", run_id: str | None = None) -> DataFrame:
    """Transcribe a folder and a link list (everything when None) and save both database result tables.

    With ``run_id``, rows are appended once for that id however often the job
    is repeated, and ``mode`` must be 'append'. Returns the transcripts.
    """
    if run_id is not None and mode != "append":
        raise ValueError("a run with an id can only append")
    transcripts = transcribe_sources(spark, tables_dir, recognizer=recognizer, folder=folder, manifest=manifest)
    if run_id is None:
        JD.save_transcripts(transcripts, file_target, remote_target, mode)
    else:
        JD.save_run_once(transcripts, run_id, file_target, remote_target)
    return transcripts


def export_subtitles(spark: SparkSession, tables_dir: str, *, recognizer: Recognizer,
                     output: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Write the text of every catalog file and listed link as a subtitle file, timed by its chunks."""
    media = T.catalog_media(_files(spark, tables_dir, "path", "content"), _manifest_sources(spark, tables_dir),
                            _fetcher(spark, tables_dir), archive_dir or TB.archive_dir(spark), spread_files=True)
    out = T.subtitle_media(media, _opts(recognizer), output or TB.new_output_dir(spark, "subtitles"))
    return out.select("source", "n_captions", "captions")


def finish_stopped_run(spark: SparkSession, tables_dir: str, *, recognizer: Recognizer, store: str | None = None,
                       target: str | None = None, concurrency: int | None = None) -> DataFrame:
    """Finish the intake folders' recognition run and append its complete transcripts to the file table.

    ``store`` keeps this run's replies; pass it again after another stop.
    ``target`` is the file result table as a Parquet folder. Both start new
    when None.
    """
    files = _files(spark, tables_dir, "path", "modification_time", "content")
    done = T.stable(RS.finish_run(spark, files, _t(spark, tables_dir, TB.INTAKE_REPLIES),
                                  store or TB.new_output_dir(spark, "reply-store"), _opts(recognizer, concurrency=concurrency)))
    done.where("transcription IS NOT NULL").select("audio_path", "transcription").write.mode("append").parquet(
        target or TB.new_output_dir(spark, "file-transcripts"))
    return done


# ------------------------------------------------------------ result tables

def dedupe_saved_transcripts(spark: SparkSession, tables_dir: str,
                             output: str | None = None) -> DataFrame:
    """The file result table without duplicate rows, rewritten, with copy counts."""
    saved = _t(spark, tables_dir, TB.FILE_TRANSCRIPTS_SAVED)
    return SV.dedupe_saved(spark, saved, output)


def conflicting_saved_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved recordings and links holding more than one different transcript."""
    return SV.conflicting_saved(_t(spark, tables_dir, TB.FILE_TRANSCRIPTS_SAVED),
                                _t(spark, tables_dir, TB.REMOTE_TRANSCRIPTS_SAVED))


def diff_saved_transcripts(spark: SparkSession, tables_dir: str, *, recognizer: Recognizer) -> DataFrame:
    """Fresh file transcripts against saved ones: new, changed, unchanged or saved only."""
    fresh = TR.file_transcripts(transcribe_directory(spark, tables_dir, recognizer=recognizer))
    return SV.diff_saved(fresh, _t(spark, tables_dir, TB.FILE_TRANSCRIPTS_SAVED))


def upsert_file_transcripts(spark: SparkSession, tables_dir: str, *,
                            recognizer: Recognizer, output: str | None = None) -> DataFrame:
    """Fresh file transcripts merged into the file result table, written and read back."""
    fresh = T.stable(TR.file_transcripts(transcribe_directory(spark, tables_dir, recognizer=recognizer)))
    saved = _t(spark, tables_dir, TB.FILE_TRANSCRIPTS_SAVED)
    return SV.upsert(spark, fresh, saved, "audio_path", output)


def upsert_remote_transcripts(spark: SparkSession, tables_dir: str, *,
                              recognizer: Recognizer, output: str | None = None) -> DataFrame:
    """Fresh link transcripts merged into the remote result table, written and read back."""
    fresh = TR.remote_transcripts(transcribe_sources(spark, tables_dir, recognizer=recognizer))
    saved = _t(spark, tables_dir, TB.REMOTE_TRANSCRIPTS_SAVED)
    return SV.upsert(spark, fresh, saved, "youtube", output)
