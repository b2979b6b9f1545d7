"""Subtitle files, the word index, word errors, and quarantined rows."""

from __future__ import annotations

import hashlib
import os
import random

from audio_fixtures import script_wav
from audioframe.operators.recognizers import LevelRecognizer
from audioframe.plans import jobs as J
from audioframe.plans import transcribe as T
from audioframe.sinks.subtitles import captions
from conftest import tables

TEXTS = "source string, chunk_index int, start_ms long, end_ms long, text string, error string"


def test_captions_are_numbered_timed_and_on_one_line(spark):
    rows = [("a", 1, 30_000, 59_999, "two\r\nlines\rand\nmore", None), ("a", 0, 0, 30_000, " first ", None),
            ("a", 2, 360_000_000, 360_000_001, "", None), ("none", None, None, None, None, None),
            ("bad", 0, 0, 1, "x", None), ("bad", 1, 1, 2, None, "timeout")]
    out = {r.source: r for r in captions(spark.createDataFrame(rows, TEXTS), ["source"]).collect()}
    assert out["a"].captions == ("1\n00:00:00,000 --> 00:00:30,000\n first \n\n2\n00:00:30,000 --> 00:00:59,999\ntwo lines and more\n\n"
                                 "3\n100:00:00,000 --> 100:00:00,001\n\n\n")
    assert (out["a"].n_captions, out["none"].captions, out["none"].n_captions) == (3, "", 0)
    assert out["bad"].captions is None and out["bad"].error


def test_every_recording_gets_one_whole_subtitle_file(spark, scratch_dir):
    files = spark.createDataFrame([("/a.wav", script_wav("x" * 3001)), ("/z.wav", script_wav("")), ("/bad", b"?")], "path string, content binary")
    for _ in range(2):  # a repeated run leaves the same files
        rows = T.subtitle_media(T.file_media(files), T.TranscribeOptions(LevelRecognizer()), f"{scratch_dir}/srt").collect()
        assert {r.source: r.n_captions for r in rows} == {"/a.wav": 2, "/z.wav": 0}
        for r in rows:
            assert os.path.basename(r.path) == hashlib.sha256(r.source.encode()).hexdigest() + ".srt"
            with open(r.path, encoding="utf-8") as fh:
                assert fh.read() == r.captions
        assert len(os.listdir(f"{scratch_dir}/srt")) == 2


def test_quarantined_rows_are_stored_apart(spark, scratch_dir):
    folder = tables("sf0.1")
    bad = J.quarantine_bad_media(spark, folder, output=f"{scratch_dir}/bad")
    assert bad.count() > 0 and spark.read.parquet(f"{scratch_dir}/bad").count() == bad.count()
    good = J.good_media(spark, folder, bad)
    assert {r.error for r in T.transcribe_files(good.select("path", "content"), T.TranscribeOptions(LevelRecognizer())).collect()} == {None}

    lines = J.validate_manifest_lines(spark, folder, f"{scratch_dir}/glued", f"{scratch_dir}/usable").collect()
    for path, kinds in ((f"{scratch_dir}/glued", {"glued"}), (f"{scratch_dir}/usable", {"link", "path"})):
        assert sorted(r.line_id for r in spark.read.parquet(path).collect()) == sorted(r.line_id for r in lines if r.status in kinds)
