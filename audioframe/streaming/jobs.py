"""Structured Streaming jobs: transcribe arriving files and links, follow the reply log.

Every job reads its table as a file stream, keeps a checkpoint, and writes
its sink as Parquet partitioned by ``batch_id``. Each micro-batch first
removes what the sink already holds, so a batch replayed after a stop
neither writes a row twice nor sends an already written file to the
recogniser again. ``run_available`` drains what has arrived (trigger
``availableNow``) and stops; the same query definitions run continuously
with any other trigger.

Output and checkpoint folders are parameters; to resume after a stop, pass
the same two folders again.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from audioframe import tables as TB
from audioframe.functions import replies as R
from audioframe.operators import transcripts as TR
from audioframe.operators.arrow_map import spread
from audioframe.operators.recognizers import Recognizer
from audioframe.plans import transcribe as T
from audioframe.sources import catalog as C
from audioframe.sources import media as M

BATCH_COLUMN = "batch_id"
WINDOW = "10 minutes"
# Chunk rows of the reply-assembly stream are filed by a hash bucket of their
# source, so a batch rereads only the buckets of the sources it touched.
SOURCE_BUCKETS = 256
BUCKET_COLUMN = "source_bucket"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its sink and its checkpoint."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, label: str) -> "StreamPaths":
        return StreamPaths(TB.new_output_dir(spark, f"{label}-out"),
                           TB.new_output_dir(spark, f"{label}-checkpoint"))


def _stream(spark: SparkSession, tables_dir: str, name: str,
            max_files_per_trigger: int | None) -> DataFrame:
    path = TB.table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = TB.local_path(path)
    if local is not None and os.path.isfile(local):
        # A table stored as one file: watch its folder for that file name.
        folder, file_name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _append(df: DataFrame, output: str, batch_id: int) -> None:
    df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append") \
        .partitionBy(BATCH_COLUMN).parquet(output)


def run_available(query_builder) -> None:
    """Start a stream with trigger ``availableNow``, wait until it has drained, and stop."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------ intake files

def transcribe_intake(spark: SparkSession, files: DataFrame, paths: StreamPaths,
                      recognizer: Recognizer, key: str = "path"):
    """A stream writer that transcribes each arriving file once and appends its row."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch.select("path", "content"), "path")
        done = TB.read_written(spark, paths.output)
        if done is not None:
            batch = batch.join(done.select(F.col("source").alias("path")), "path", "left_anti")
        rows = T.transcribe_files(batch, T.TranscribeOptions(recognizer))
        _append(rows.select(*T.TRANSCRIPT_COLUMNS), paths.output, batch_id)

    return files.writeStream.foreachBatch(per_batch) \
        .option("checkpointLocation", paths.checkpoint)


def stream_transcribe_intake(spark: SparkSession, tables_dir: str, *,
                             recognizer: Recognizer, paths: StreamPaths | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Transcribe intake files as they land, each once; returns the sink's rows."""
    paths = paths or StreamPaths.fresh(spark, "intake")
    files = _stream(spark, tables_dir, TB.AUDIO_FILES, max_files_per_trigger)
    run_available(transcribe_intake(spark, files, paths, recognizer))
    return spark.read.parquet(paths.output).drop(BATCH_COLUMN)


# ------------------------------------------------------------ link lists

def transcribe_manifest_lines(spark: SparkSession, lines: DataFrame, files: DataFrame,
                              fetcher: M.Fetcher, archive_dir: str, paths: StreamPaths,
                              recognizer: Recognizer):
    """A stream writer that transcribes each new source of arriving link-list lines once."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sources = C.classify_sources(C.manifest_sources(batch.select("raw"))
                                     .select("source").distinct())
        done = TB.read_written(spark, paths.output)
        if done is not None:
            sources = sources.join(done.select("source"), "source", "left_anti")
        media = T.sources_media(sources, files, fetcher, archive_dir, spread_files=True)
        rows = T.transcribe_media(media, T.TranscribeOptions(recognizer))
        _append(rows.select(*T.TRANSCRIPT_COLUMNS), paths.output, batch_id)

    return lines.writeStream.foreachBatch(per_batch) \
        .option("checkpointLocation", paths.checkpoint)


def stream_transcribe_manifests(spark: SparkSession, tables_dir: str, *,
                                recognizer: Recognizer, paths: StreamPaths | None = None,
                                archive_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch and transcribe each new link-list source once; returns the sink's rows."""
    paths = paths or StreamPaths.fresh(spark, "manifests")
    lines = _stream(spark, tables_dir, TB.URL_MANIFESTS, max_files_per_trigger)
    files = TB.read_table(spark, tables_dir, TB.AUDIO_FILES).select("path", "content")
    fetcher = M.RecordedFetcher(TB.read_table(spark, tables_dir, TB.DOWNLOADS))
    run_available(transcribe_manifest_lines(
        spark, lines, files, fetcher, archive_dir or TB.archive_dir(spark), paths,
        recognizer))
    return spark.read.parquet(paths.output).drop(BATCH_COLUMN)


# ------------------------------------------------------------ reply log

def chunk_updates(replies: DataFrame) -> DataFrame:
    """Streaming per-chunk state: the last attempt's text and error kind.

    The last attempt is the largest (attempt, reply_id), which is the same
    whatever order replies arrive in and however often a row is replayed.
    """
    parsed = R.read_replies(replies)
    order = F.struct("attempt", "reply_id")
    return parsed.groupBy("source", "chunk_index").agg(
        F.max_by(F.struct("attempt", "reply_id", "text", "error_kind"), order).alias("last"))


def current_transcripts(chunks: DataFrame) -> DataFrame:
    """Transcripts from the chunk rows a stream has written so far."""
    last = chunks.groupBy("source", "chunk_index").agg(
        F.max_by(F.struct("text", "error_kind"), F.struct("attempt", "reply_id")).alias("l"))
    state = last.select("source", "chunk_index", F.col("l.text").alias("text"),
                        F.col("l.error_kind").alias("error"))
    return TR.assemble_transcripts(state, ["source"])


def assemble_replies(spark: SparkSession, replies: DataFrame, paths: StreamPaths):
    """A stream writer that keeps every source's transcript current.

    Each batch writes the chunks whose last attempt changed, filed by a hash
    bucket of their source, then the new transcripts of the sources they
    belong to. To rebuild those transcripts it reads back only the buckets
    the batch touched (at most ``SOURCE_BUCKETS`` bucket numbers pass
    through the driver), so a batch's cost follows the sources it touched
    rather than the whole history of the stream.
    """
    chunks_out = paths.output.rstrip("/") + "/chunks"
    transcripts_out = paths.output.rstrip("/") + "/transcripts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("source"), F.lit(SOURCE_BUCKETS)).cast("int")
        updated = batch.select("source", "chunk_index", "last.attempt", "last.reply_id",
                               "last.text", "last.error_kind", bucket.alias(BUCKET_COLUMN))
        batch_dir = f"{chunks_out}/{BATCH_COLUMN}={batch_id}"
        updated.repartition(BUCKET_COLUMN).write.mode("overwrite") \
            .partitionBy(BUCKET_COLUMN).parquet(batch_dir)
        written = TB.read_written(spark, batch_dir)
        if written is None:
            return
        buckets = [r[0] for r in written.select(BUCKET_COLUMN).distinct().collect()]
        touched = written.select("source").distinct()
        chunks = spark.read.parquet(chunks_out) \
            .filter(F.col(BUCKET_COLUMN).isin(buckets)) \
            .join(touched, "source", "left_semi")
        _append(current_transcripts(chunks), transcripts_out, batch_id)

    return chunk_updates(replies).writeStream.outputMode("update").foreachBatch(per_batch) \
        .option("checkpointLocation", paths.checkpoint)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of each key from its latest batch."""
    cols = [c for c in df.columns if c not in (key, BATCH_COLUMN)]
    last = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("r"))
    return last.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def stream_assemble_replies(spark: SparkSession, tables_dir: str,
                            paths: StreamPaths | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the reply log and return each source's current transcript."""
    paths = paths or StreamPaths.fresh(spark, "assemble")
    replies = _stream(spark, tables_dir, TB.RECOGNIZER_REPLIES, max_files_per_trigger)
    run_available(assemble_replies(spark, replies, paths))
    out = spark.read.parquet(paths.output.rstrip("/") + "/transcripts")
    return latest_per_key(out, "source").select("source", "transcription", "n_chunks", "n_failed")


def error_windows(replies: DataFrame, lateness: str, window: str = WINDOW) -> DataFrame:
    """Streaming counts of replies, failures and timeouts per event-time window of sending."""
    parsed = R.read_replies(replies.withWatermark("sent_at", lateness)
                            .dropDuplicatesWithinWatermark(["reply_id"]))
    return parsed.groupBy(F.window("sent_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count("error_kind").alias("n_failed"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).alias("n_timeouts")) \
        .select(F.col("w.start").alias("window_start"), "n_replies", "n_failed", "n_timeouts")


class LateRows(StreamingQueryListener):
    """Counts the rows that queries dropped as too late, over every batch."""

    def __init__(self):
        self.dropped: Counter = Counter()
        self.ended: defaultdict = defaultdict(threading.Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.dropped[str(event.progress.runId)] += sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended[str(event.runId)].set()

    def total(self, run_id: str, timeout_s: float = 60.0) -> int:
        """The count of a finished query, once its last event has arrived."""
        if not self.ended[run_id].wait(timeout_s):
            raise TimeoutError(f"the end of streaming run {run_id} was not reported")
        return self.dropped[run_id]


def stream_error_windows(spark: SparkSession, tables_dir: str, lateness: str = "400 days",
                         paths: StreamPaths | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reply and failure counts in ten-minute windows, rows later than ``lateness`` dropped.

    The number of rows dropped as too late is written beside the windows,
    in ``<output>/late_rows``.
    """
    paths = paths or StreamPaths.fresh(spark, "error-windows")
    windows_out = paths.output.rstrip("/") + "/windows"
    replies = _stream(spark, tables_dir, TB.RECOGNIZER_REPLIES, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{windows_out}/{BATCH_COLUMN}={batch_id}")

    late = LateRows()
    spark.streams.addListener(late)
    q = error_windows(replies, lateness).writeStream.outputMode("update") \
        .foreachBatch(per_batch).option("checkpointLocation", paths.checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    dropped = late.total(str(q.runId))
    spark.streams.removeListener(late)
    spark.createDataFrame([(int(dropped),)], "rows_dropped long").write.mode("append") \
        .parquet(paths.output.rstrip("/") + "/late_rows")
    out = spark.read.parquet(windows_out)
    return latest_per_key(out, "window_start")
