"""Whole transcription flows over small tables built here, odd rows included."""

from __future__ import annotations

import datetime
import hashlib
import json
import os
import sys
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from audio_fixtures import pieces, script_wav
from audioframe.functions import wav as W
from audioframe.operators import audio as A
from audioframe.operators import transcripts as TR
from audioframe.operators.recognition import balance_recognition, transcribe_chunks
from audioframe.operators.recognizers import LevelRecognizer, Recognizer
from audioframe.plans import transcribe as T
from audioframe.sources import media as M

# Recognisers defined here run on the executors, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG = ("Assalomu alaykum 2027 " * 160)[:3500]
SHORT = "qisqa matn"
LINK_OK = "https://www.youtube.com/watch?v=abc"
LINK_BAD = "youtu.be/zzz"


@dataclass(frozen=True)
class CountingRecognizer(Recognizer):
    """The level recogniser, also appending one line per request to a log file."""

    log_path: str

    def open(self):
        return _CountingSession(self.log_path)


class _CountingSession:
    def __init__(self, path):
        self.inner = LevelRecognizer().open()
        self.path = path

    def recognize(self, wav):
        with open(self.path, "a") as fh:
            fh.write(hashlib.sha256(wav).hexdigest() + "\n")
        return self.inner.recognize(wav)

    def close(self):
        pass


def _requests(path):
    if not os.path.exists(path):
        return []
    with open(path) as fh:
        return fh.read().split()


@pytest.fixture
def catalog(spark):
    one = script_wav(LONG, 8000, 2, 16)
    rows = [
        ("/in/a/one.wav", one),
        ("/in/a/copy of one.wav", one),
        ("/in/a/short.WAV", script_wav(SHORT, 44100, 1, 24, extensible=True, list_chunk=True)),
        ("/in/a/zero.wav", W.wav_header(0)),
        ("/in/a/empty.wav", b""),
        ("/in/a/_SUCCESS", b""),
        ("/in/a/cut.wav", script_wav(SHORT)[:20]),
        ("/in/a/notes.txt", "oʻzbek matni, not audio".encode()),
        ("/in/a/old/deep.wav", script_wav(SHORT, 48000, 2, 32)),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


@pytest.fixture
def downloads(spark):
    ts = datetime.datetime(2026, 3, 1, 12, 0, 0)
    good = script_wav(SHORT + " link", 16000)
    rows = [
        (1, LINK_OK, ts, 503, "text/html", b"<html>busy</html>"),
        (2, LINK_OK, ts + datetime.timedelta(seconds=5), 200, "audio/wav", good),
        (3, LINK_OK, ts - datetime.timedelta(days=2), 200, "audio/wav", script_wav("old")),
        (4, LINK_BAD, ts, 404, "text/html", b"gone"),
        (5, LINK_BAD, ts, None, None, None),
    ]
    return spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, "
                                       "http_status int, content_type string, content binary")


@pytest.fixture
def listed(spark):
    rows = [(LINK_OK,), (LINK_OK,), (LINK_BAD,), ("/in/a/one.wav",), ("/in/missing.wav",),
            ("https://m.youtube.com/watch?v=abc",)]
    return spark.createDataFrame(rows, "source string")


def _by_source(df):
    return {r["source"]: r.asDict() for r in df.collect()}


def test_transcribe_sources_end_to_end(spark, catalog, downloads, listed, scratch_dir):
    log = os.path.join(scratch_dir, "requests.log")
    archive = os.path.join(scratch_dir, "archive")
    opts = T.TranscribeOptions(CountingRecognizer(log))
    out = T.stable(T.transcribe_sources(catalog, listed, M.RecordedFetcher(downloads), archive,
                                        opts))
    rows = _by_source(out)
    assert len(rows) == out.count() == 13
    assert rows["/in/a/one.wav"]["transcription"] == pieces(LONG)
    assert rows["/in/a/one.wav"]["n_chunks"] == 2
    assert rows["/in/a/copy of one.wav"]["transcription"] == pieces(LONG)
    assert rows["/in/a/short.WAV"]["transcription"] == SHORT
    assert rows["/in/a/old/deep.wav"]["transcription"] == SHORT
    zero = rows["/in/a/zero.wav"]
    assert (zero["transcription"], zero["n_chunks"], zero["error"]) == ("", 0, None)
    for bad in ("/in/a/empty.wav", "/in/a/_SUCCESS", "/in/a/cut.wav", "/in/a/notes.txt",
                "/in/missing.wav", LINK_BAD, "https://m.youtube.com/watch?v=abc"):
        r = rows[bad]
        assert r["error"] and r["transcription"] is None and r["n_chunks"] is None, bad
    link = rows[LINK_OK]
    assert link["source_type"] == "youtube_urls"
    assert link["transcription"] == SHORT + " link"
    name = os.path.basename(link["absolute_path"])
    assert name.split(".")[0] == hashlib.sha256(LINK_OK.encode()).hexdigest()
    with open(link["absolute_path"], "rb") as fh:
        assert fh.read() == script_wav(SHORT + " link", 16000)
    assert all(r["absolute_path"] == "-" for s, r in rows.items() if s.startswith("/in/"))
    # Two outputs from the checkpointed result send no further requests.
    TR.file_transcripts(out).write.format("noop").mode("overwrite").save()
    TR.remote_transcripts(out).write.format("noop").mode("overwrite").save()
    assert len(_requests(log)) == 2 + 2 + 1 + 1 + 1


def test_result_does_not_depend_on_partitioning(spark, catalog):
    opts = T.TranscribeOptions(LevelRecognizer())
    a = T.transcribe_files(catalog, opts)
    b = T.transcribe_files(catalog.repartition(5).orderBy(F.rand(7)),
                           T.TranscribeOptions(LevelRecognizer(), concurrency=2))
    cols = T.TRANSCRIPT_COLUMNS
    assert sorted(map(tuple, a.select(*cols).collect()), key=str) == \
        sorted(map(tuple, b.select(*cols).collect()), key=str)


def test_fail_policy_stops_on_bad_media(spark, catalog):
    opts = T.TranscribeOptions(LevelRecognizer(), on_error="fail")
    with pytest.raises(Exception, match="transcription failed"):
        T.transcribe_files(catalog, opts).collect()


def test_prepare_chunks_offsets_and_sizes(spark, catalog):
    out = A.prepare_chunks(catalog.withColumnRenamed("path", "source"), ["source"])
    one = sorted((r["chunk_index"], r["start_ms"], r["end_ms"], r["n_bytes"])
                 for r in out.filter(F.col("source") == "/in/a/one.wav").collect())
    assert one == [(0, 0, 30000, 960044), (1, 30000, 35000, 44 + 2 * 80000)]
    zero = out.filter(F.col("source") == "/in/a/zero.wav").collect()
    assert len(zero) == 1 and zero[0]["chunk_index"] is None and zero[0]["error"] is None


@pytest.mark.parametrize("chunk_ms,segment_chunks", [(5000, 1), (5000, 3), (30000, 1)])
def test_segmented_preparation_gives_the_same_chunks(spark, catalog, chunk_ms, segment_chunks):
    media = catalog.withColumnRenamed("path", "source")

    def rows(df):
        return sorted(((r["source"], r["chunk_index"] if r["chunk_index"] is not None else -1),
                       (r["start_ms"], r["end_ms"], r["n_bytes"],
                        bytes(r["wav"]) if r["wav"] is not None else None, r["error"]))
                      for r in df.collect())

    one_pass = A.prepare_chunks(media, ["source"], chunk_ms=chunk_ms)
    segmented = A.prepare_chunks(media, ["source"], chunk_ms=chunk_ms,
                                 segment_chunks=segment_chunks)
    a, b = rows(one_pass), rows(segmented)
    assert len(a) == len(b) and a == b


def test_sql_cutting_matches_fused_preparation(spark, catalog):
    mono = A.to_mono16k(catalog, ["path"]).filter(F.col("error").isNull()).drop("error")
    wavs = A.wav_header_fields(A.encode_wav_chunks(A.chunk_audio(mono)))
    fused = A.prepare_chunks(catalog.withColumnRenamed("path", "source"), ["source"]) \
        .filter(F.col("chunk_index").isNotNull())
    a = {(r["path"], r["chunk_index"]): bytes(r["wav"]) for r in wavs.collect()}
    b = {(r["source"], r["chunk_index"]): bytes(r["wav"]) for r in fused.collect()}
    assert a == b
    assert {(r["sample_rate"], r["channels"], r["bits"]) for r in wavs.collect()} == {(16000, 1, 16)}


def test_explode_keeps_a_placeholder_for_empty_recordings(spark, catalog):
    mono = A.to_mono16k(catalog, ["path"]).filter(F.col("error").isNull())
    rows = A.explode_chunks(A.chunk_collection(mono).select("path", "chunks")).collect()
    per = {}
    for r in rows:
        per.setdefault(r["path"], []).append(r["chunk_index"])
    assert per["/in/a/zero.wav"] == [None]
    assert sorted(per["/in/a/one.wav"]) == [0, 1]


def test_balance_uses_at_most_n_tasks_and_keeps_rows(spark, catalog):
    chunks = A.prepare_chunks(catalog.withColumnRenamed("path", "source"), ["source"]) \
        .filter(F.col("chunk_index").isNotNull())
    spread = balance_recognition(chunks, 3)
    assert spread.rdd.getNumPartitions() == 3
    assert sorted((r["source"], r["chunk_index"]) for r in spread.collect()) == \
        sorted((r["source"], r["chunk_index"]) for r in chunks.collect())


class _FlakySession:
    """Answers every other request with a made-up server error body."""

    def __init__(self):
        self.n = 0

    def recognize(self, wav):
        self.n += 1
        if self.n % 2 == 0:
            return 503, "<html>unavailable</html>", 4
        return 200, json.dumps({"model": "x", "transcription": " spaced "}), 1

    def close(self):
        pass


@dataclass(frozen=True)
class FlakyRecognizer(Recognizer):
    def open(self):
        return _FlakySession()


def test_failed_requests_give_error_rows(spark, catalog):
    chunks = A.prepare_chunks(catalog.withColumnRenamed("path", "source"), ["source"])
    out = transcribe_chunks(chunks.filter(F.col("chunk_index").isNotNull()).coalesce(1),
                            FlakyRecognizer()).collect()
    assert {(r["text"], r["error"]) for r in out} <= {(" spaced ", None), (None, "server_error")}
    assert any(r["error"] == "server_error" for r in out)
