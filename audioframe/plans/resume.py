"""Finish a recognition run that stopped, from the replies it has already been given.

Every reply is kept in a reply store as it arrives, in the columns of the request
log. The next run reads the log and the store before it sends anything, so only
chunks without a usable reply are decoded and requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audioframe import tables as TB
from audioframe.functions.replies import read_replies
from audioframe.operators import reply_log as RL
from audioframe.operators import transcripts as TR
from audioframe.operators.audio import prepare_chunks
from audioframe.operators.recognition import balance_recognition, send_chunks
from audioframe.plans.transcribe import TranscribeOptions, stable

LOG_COLUMNS = ["reply_id", "source", "chunk_index", "attempt", "sent_at", "received_at", "http_status", "body"]


def usable_replies(files: DataFrame, log: DataFrame) -> DataFrame:
    """The last reply of every logged chunk of the files as they are now.

    Replies sent before a file's ``modification_time`` are about other audio
    and are left out, as are those of paths that are not among the files.
    """
    current = files.select(F.col("path").alias("source"), "modification_time")
    return RL.final_chunk_replies(log.join(current, "source").where("sent_at >= modification_time").select(*LOG_COLUMNS))


def finish_run(spark: SparkSession, files: DataFrame, log: DataFrame, store: str, opts: TranscribeOptions) -> DataFrame:
    """Complete transcripts of every decodable file, requesting only chunks without a usable reply.

    ``files`` is the file catalog (path, modification_time, content), ``log``
    the request log and ``store`` the folder of kept replies, which may be new.
    Columns: audio_path, transcription, n_chunks, n_reused and n_requested. A
    recording with a chunk whose request failed has a null transcription; the
    next run asks for that chunk again. Logged chunks beyond a recording's end
    are ignored, and a recording without frames has the text ''.
    """
    kept = TB.read_written(spark, store)
    log = log.select(*LOG_COLUMNS)
    last = stable(usable_replies(files, log if kept is None else log.unionByName(kept.select(*LOG_COLUMNS)))
                  .select("source", "chunk_index", "attempt", "text", "error_kind"))
    answered = F.col("error_kind").isNull()
    state = last.groupBy("source").agg(F.collect_list(F.when(answered, F.col("chunk_index"))).alias("answered"),
                                       (F.max("attempt") + 1).alias("next"))
    media = (files.select(F.col("path").alias("source"), "content").join(state, "source", "left")
             .withColumn("attempt", F.coalesce("next", F.lit(1)).cast("int")))
    chunks = prepare_chunks(media, ["source", "attempt"], chunk_ms=opts.chunk_ms, decoders=opts.decoders, skip="answered")
    if opts.concurrency is not None:
        chunks = balance_recognition(chunks, opts.concurrency)
    # The requests are made here, once.
    sent = stable(send_chunks(chunks, opts.recognizer, ["source", "attempt", "chunk_index", "error"], store))
    fresh = read_replies(sent).select(
        "source", "chunk_index", F.col("_sent").alias("requested"), F.when(F.col("_sent"), F.col("text")).alias("new_text"),
        F.when(F.col("_sent"), F.col("error_kind")).alias("failed"), F.col("error").alias("unreadable"))
    texts = fresh.join(last.where(answered).select("source", "chunk_index", "text"), ["source", "chunk_index"], "left")
    out = TR.assemble_texts(
        texts.withColumn("text", F.when(F.col("requested"), F.col("new_text")).otherwise(F.col("text"))), ["source"],
        level1={"_n": F.count("chunk_index"), "_r": F.count_if("requested"), "_f": F.count("failed"), "_u": F.count("unreadable")},
        level2={c: F.sum(c) for c in ("_n", "_r", "_f", "_u")})
    return out.where("_u = 0").select(
        F.col("source").alias("audio_path"), F.when(F.col("_f") == 0, F.col("transcription")).alias("transcription"),
        F.col("_n").alias("n_chunks"), (F.col("_n") - F.col("_r")).alias("n_reused"), F.col("_r").alias("n_requested"))
