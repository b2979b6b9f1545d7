"""Runs that stop and go on, formats other than WAV, and long stored recordings."""

from __future__ import annotations

import datetime
import json
import os
import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import cloudpickle

from audio_fixtures import levels, pieces, script_wav
from audioframe import tables as TB
from audioframe.functions.decoders import Decoder, WavDecoder
from audioframe.operators.audio import prepare_stored_files
from audioframe.operators.recognizers import LevelRecognizer, Recognizer
from audioframe.plans import resume as RS
from audioframe.plans import transcribe as T
from audioframe.sources import media as M

# Classes defined here run on the executors, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OLD, NEW = datetime.datetime(2026, 3, 1), datetime.datetime(2026, 4, 1)
SCRIPT = ("salom dunyo 2027 " * 1000)[:9500]


@dataclass(frozen=True)
class LoggingRecognizer(Recognizer):
    """The level recogniser, which notes every text it reads and may break off after some requests."""

    log_path: str
    stop_after: int = 10 ** 9

    def open(self):
        return _LoggingSession(self)


class _LoggingSession:
    def __init__(self, cfg):
        self.cfg, self.inner, self.n = cfg, LevelRecognizer().open(), 0

    def recognize(self, wav):
        if self.n >= self.cfg.stop_after:
            raise RuntimeError("stopped for the test")
        self.n += 1
        reply = self.inner.recognize(wav)
        with open(self.cfg.log_path, "a") as fh:
            fh.write(json.loads(reply[1])["transcription"] + "\n")
        return reply

    def close(self):
        pass


def _lines(path):
    if not os.path.exists(path):
        return []
    with open(path) as fh:
        return fh.read().splitlines()


def _log(spark, *rows):
    """Made-up log rows: (reply_id, source, chunk_index, attempt, sent_at, status, text)."""
    return spark.createDataFrame(
        [(i, s, c, a, at, at, status, json.dumps({"transcription": t})) for i, s, c, a, at, status, t in rows],
        "reply_id long, source string, chunk_index int, attempt int, sent_at timestamp, received_at timestamp, http_status int, body string")


def test_a_stopped_run_requests_only_what_it_lacks(spark, scratch_dir):
    files = spark.createDataFrame(
        [("/a.wav", OLD, script_wav(SCRIPT)), ("/new.wav", NEW, script_wav("yangi")), ("/none.wav", OLD, script_wav("hech")),
         ("/empty.wav", OLD, script_wav("")), ("/bad.txt", OLD, b"text")], "path string, modification_time timestamp, content binary")
    log = _log(spark, (1, "/a.wav", 0, 1, NEW, 200, "logged "), (1, "/a.wav", 0, 1, NEW, 200, "logged "), (2, "/a.wav", 1, 1, NEW, 200, "was ok"),
               (3, "/a.wav", 1, 2, NEW, 500, None), (4, "/a.wav", 2, 1, NEW, 200, None), (5, "/a.wav", 9, 1, NEW, 200, "beyond the end"),
               (6, "/new.wav", 0, 1, OLD, 200, "before the change"), (7, "/gone.wav", 0, 1, NEW, 200, "gone"))
    store, requests = f"{scratch_dir}/store", f"{scratch_dir}/requests"
    opts = T.TranscribeOptions(LoggingRecognizer(requests))
    want = {"/a.wav": (f"logged  {SCRIPT[3000:6000]} {SCRIPT[9000:]}", 4, 2, 2), "/new.wav": ("yangi", 1, 0, 1),
            "/none.wav": ("hech", 1, 0, 1), "/empty.wav": ("", 0, 0, 0)}
    first = {r.audio_path: tuple(r)[1:] for r in RS.finish_run(spark, files, log, store, opts).collect()}
    assert first == want
    assert sorted(_lines(requests)) == sorted([SCRIPT[3000:6000], SCRIPT[9000:], "yangi", "hech"])
    again = {r.audio_path: tuple(r)[1:] for r in RS.finish_run(spark, files, log, store, opts).collect()}
    assert again == {path: (text, n, n, 0) for path, (text, n, _, _) in want.items()}
    assert len(_lines(requests)) == 4


def test_a_run_that_breaks_off_keeps_the_replies_it_got(spark, scratch_dir):
    files = spark.createDataFrame([("/a.wav", OLD, script_wav(SCRIPT))], "path string, modification_time timestamp, content binary")
    log, store, requests = _log(spark).limit(0), f"{scratch_dir}/store", f"{scratch_dir}/requests"
    with pytest.raises(Exception, match="stopped for the test"):
        RS.finish_run(spark, files, log, store, T.TranscribeOptions(LoggingRecognizer(requests, stop_after=2)))
    assert TB.read_written(spark, store).count() == 2
    row, = RS.finish_run(spark, files, log, store, T.TranscribeOptions(LoggingRecognizer(requests))).collect()
    assert tuple(row) == ("/a.wav", pieces(SCRIPT), 4, 2, 2)
    assert sorted(_lines(requests)) == sorted(SCRIPT[i:i + 3000] for i in range(0, 9500, 3000))


MAGIC = b"ZIPPED16"


@dataclass(frozen=True)
class ZippedDecoder(Decoder):
    """A format made up for the test: compressed 16-bit mono samples at 8,000 Hz."""

    def accepts(self, head):
        return head.startswith(MAGIC)

    def open(self, data):
        return _Zipped(np.frombuffer(zlib.decompress(bytes(data[len(MAGIC):])), "<i2"))


class _Zipped:
    sample_rate, channels = 8000, 1

    def __init__(self, samples):
        self.samples, self.n_frames = samples, len(samples)

    def frames(self, data, start, stop):
        return self.samples[start:stop, None]


def _zipped(script):
    return MAGIC + zlib.compress(levels(script, 8000).astype("<i2").tobytes())


@pytest.mark.parametrize("segment_chunks", [None, 1])
def test_bytes_decide_which_decoder_serves_a_recording(spark, segment_chunks):
    rows = [("/a.wav", _zipped(SCRIPT)), ("/b.zip", script_wav("wav")), ("/cut.zip", _zipped("x" * 50)[:20]), ("/c.txt", b"notes"), ("/d", b"")]
    files = spark.createDataFrame(rows, "path string, content binary")
    both = T.TranscribeOptions(LevelRecognizer(), segment_chunks=segment_chunks, decoders=(WavDecoder(), ZippedDecoder()))
    out = {r.source: r for r in T.transcribe_files(files, both).collect()}
    assert (out["/a.wav"].transcription, out["/a.wav"].n_chunks) == (pieces(SCRIPT), 4)
    assert {s for s, r in out.items() if r.error} == {"/cut.zip", "/c.txt", "/d"} and "decoder failed" in out["/cut.zip"].error
    only_wav = T.transcribe_files(files, T.TranscribeOptions(LevelRecognizer(), segment_chunks=segment_chunks)).collect()
    assert {r.source for r in only_wav if r.error is None} == {"/b.zip"}


def test_tasks_share_a_stored_recording_and_read_only_their_part(spark, scratch_dir, monkeypatch):
    for name, data in {"long.wav": script_wav(SCRIPT, 44100, 2), "z.wav": script_wav(""), "zip": _zipped(SCRIPT)}.items():
        with open(f"{scratch_dir}/{name}", "wb") as fh:
            fh.write(data)
    names = [(n, f"{scratch_dir}/{n}") for n in ("long.wav", "z.wav", "zip", "missing")]
    files = spark.createDataFrame(names, "source string, path string")
    opts = T.TranscribeOptions(LevelRecognizer(), segment_chunks=1, decoders=(WavDecoder(), ZippedDecoder()))
    rows = sorted(map(tuple, T.transcribe_long_files(files, opts).collect()), key=str)
    want = [(s, i, 30_000 * i, SCRIPT[3000 * i:3000 * (i + 1)], None) for s in ("long.wav", "zip") for i in range(4)]
    assert rows == sorted([*want, ("missing", None, None, None, M.MISSING_FILE)], key=str)

    class Counted(M.StoredBytes):
        read = 0

        def __getitem__(self, at):
            part = super().__getitem__(at)
            Counted.read += len(part)
            return part

    from audioframe.operators import audio as A

    monkeypatch.setattr(A, "StoredBytes", Counted)
    list(A._stored_chunks_row(30_000, (WavDecoder(),))(f"{scratch_dir}/long.wav", 2, 3, None))
    assert Counted.read < 1.01 * 30 * 44100 * 4
    plan = prepare_stored_files(files, ["source"])._jdf.queryExecution().optimizedPlan().toString()
    assert "binary" not in plan.split("RepartitionByExpression")[1]


def test_listed_files_are_read_wherever_they_lie(spark, scratch_dir):
    for name, data in {"in/a.wav": script_wav("bir"), "in/_b.wav": b"", "far/away/c.wav": script_wav("uch")}.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "wb") as fh:
            fh.write(data)
    with open(f"{scratch_dir}/list.txt", "w") as fh:
        fh.write("/in/a.wav\r\n\t/far/away/c.wav\n/in/none.wav\nyoutu.be/x\n")
    downloads = spark.createDataFrame([(1, "youtu.be/x", NEW, 200, "audio/wav", script_wav("havola"))],
                                      "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, content binary")
    out = T.transcribe_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/list.txt", M.RecordedFetcher(downloads),
                              T.TranscribeOptions(LevelRecognizer()), f"{scratch_dir}/archive", root=scratch_dir)
    assert {r.source: r.transcription for r in out.collect()} == {
        "/in/a.wav": "bir", "/in/_b.wav": None, "/far/away/c.wav": "uch", "/in/none.wav": None, "youtu.be/x": "havola"}
