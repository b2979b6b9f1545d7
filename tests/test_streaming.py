"""Streaming jobs: restarts from a checkpoint give the batch result without duplicates."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from audio_fixtures import script_wav
from audioframe.operators import reply_log as RL
from audioframe.operators.recognizers import LevelRecognizer
from audioframe.streaming import jobs as SJ
from conftest import tables


def _write(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_intake_stream_resumes_without_rewriting(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    schema = pa.schema([("path", pa.string()), ("content", pa.binary())])
    first = pa.table({"path": ["/in/1.wav", "/in/2.wav"],
                      "content": [script_wav("one"), script_wav("two", 8000, 2)]}, schema)
    _write(land, "part-0.parquet", first)
    files = spark.readStream.schema("path string, content binary").parquet(land)
    SJ.run_available(SJ.transcribe_intake(spark, files, paths, LevelRecognizer()))
    # More files land, one of them a path already written; the job restarts.
    second = pa.table({"path": ["/in/3.wav", "/in/1.wav", "/in/4.txt"],
                       "content": [script_wav("three"), script_wav("one"), b"not audio"]}, schema)
    _write(land, "part-1.parquet", second)
    files = spark.readStream.schema("path string, content binary").parquet(land)
    SJ.run_available(SJ.transcribe_intake(spark, files, paths, LevelRecognizer()))
    out = spark.read.parquet(paths.output).collect()
    got = sorted((r["source"], r["transcription"]) for r in out)
    assert got == [("/in/1.wav", "one"), ("/in/2.wav", "two"), ("/in/3.wav", "three"),
                   ("/in/4.txt", None)]


def test_assemble_stream_equals_batch_assembly(spark, scratch_dir):
    src = os.path.join(tables("sf0.01"), "recognizer_replies.parquet")
    full = pq.read_table(src)
    land = os.path.join(scratch_dir, "replies")
    # Arrive newest first, in three files, with the first file replayed as a copy.
    order = full.sort_by([("reply_id", "descending")])
    n = order.num_rows
    parts = [order.slice(0, n // 3), order.slice(n // 3, n // 3), order.slice(2 * (n // 3))]
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    for i, part in enumerate(parts):
        _write(land, f"p{i}.parquet", part)
        replies = spark.readStream.schema(spark.read.parquet(src).schema) \
            .option("maxFilesPerTrigger", 1).parquet(land)
        SJ.run_available(SJ.assemble_replies(spark, replies, paths))
    shutil.copy(os.path.join(land, "p0.parquet"), os.path.join(land, "p0-copy.parquet"))
    replies = spark.readStream.schema(spark.read.parquet(src).schema).parquet(land)
    SJ.run_available(SJ.assemble_replies(spark, replies, paths))
    out = SJ.latest_per_key(spark.read.parquet(paths.output + "/transcripts"), "source")
    got = sorted(map(tuple, out.select("source", "transcription", "n_chunks", "n_failed").collect()))
    want = sorted(map(tuple, RL.assemble_from_log(spark.read.parquet(src)).collect()))
    assert got == want


def test_error_windows_stream(spark):
    out = SJ.stream_error_windows(spark, tables("sf0.01"))
    log = spark.read.parquet(os.path.join(tables("sf0.01"), "recognizer_replies.parquet"))
    d = RL.parse_replies(RL.dedupe_reply_log(log)).collect()
    want = {}
    for r in d:
        t = r["sent_at"].replace(tzinfo=None)
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        a = want.setdefault(start, [0, 0, 0])
        a[0] += 1
        a[1] += r["error_kind"] is not None
        a[2] += r["http_status"] is None
    got = {r["window_start"].replace(tzinfo=None): [r["n_replies"], r["n_failed"], r["n_timeouts"]]
           for r in out.collect()}
    assert got == want
