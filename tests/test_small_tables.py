"""Jobs over a few made-up recordings and link lists, with every expected value written by hand."""

from __future__ import annotations

import datetime
import struct
import uuid

import numpy as np
import pytest

from audio_fixtures import encode, script_wav
from audioframe.operators.audio import decode_audio, downmix_audio
from audioframe.operators.recognizers import LevelRecognizer
from audioframe.plans import jobs as J

LINK = "https://youtu.be/a"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder with five files, two link lists and a download log, made up for the tests."""
    root = str(tmp_path_factory.mktemp("tables"))
    stereo = encode(np.array([[100, 300], [-5, -8], [32767, 32767]]), 8000)
    files = [("/in/8bit.wav", encode(np.array([[-32768], [0], [256]]), 16000, 8)), ("/in/stereo.wav", stereo),
             ("/in/24bit.wav", encode(np.array([[-2], [1234]]), 48000, 24)), ("/in/text.wav", b"no sound"),
             ("/in/slow.wav", script_wav("Hi you", 8000))]
    at = datetime.datetime(2026, 3, 1)
    tables = {
        "audio_files": ([(p, at, len(c), c) for p, c in files], "path string, modification_time timestamp, length long, content binary"),
        "url_manifests": ([(1, "a.txt", 1, f" {LINK} "), (2, "a.txt", 2, ""), (3, "a.txt", 3, LINK), (4, "b.txt", 1, "HTTPS://YOUTU.BE/a"),
                           (5, "b.txt", 2, "/in/slow.wav"), (6, "b.txt", 3, "https://youtu.be/lost")],
                          "line_id long, manifest string, line_no int, raw string"),
        "downloads": ([(1, LINK, at, 503, None, None), (2, LINK, at + datetime.timedelta(1), 200, "audio/wav", script_wav("Far away"))],
                      "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, content binary")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_listed_lines_are_typed_as_they_are(spark, folder):
    assert sorted((r.line_id, r.source, r.source_type) for r in J.source_list(spark, folder).collect()) == [
        (1, f" {LINK} ", "audio_files"), (2, "", "audio_files"), (3, LINK, "youtube_urls"),
        (4, "HTTPS://YOUTU.BE/a", "audio_files"), (5, "/in/slow.wav", "audio_files"), (6, "https://youtu.be/lost", "youtube_urls")]


def test_files_and_listed_sources_are_appended_with_copies(spark, folder):
    assert sorted(r.source for r in J.union_sources(spark, folder).collect()) == sorted([
        "/in/8bit.wav", "/in/stereo.wav", "/in/24bit.wav", "/in/text.wav", "/in/slow.wav",
        LINK, LINK, "HTTPS://YOUTU.BE/a", "/in/slow.wav", "https://youtu.be/lost"])


def test_samples_are_decoded_to_16_bits(spark, folder):
    rows = {r.path: r for r in J.decode_audio(spark, folder).collect()}
    assert bytes(rows["/in/8bit.wav"].pcm) == struct.pack("<3h", -32768, 0, 256)
    assert bytes(rows["/in/24bit.wav"].pcm) == struct.pack("<2h", -2, 1234)
    assert bytes(rows["/in/stereo.wav"].pcm) == struct.pack("<6h", 100, 300, -5, -8, 32767, 32767)
    assert tuple(rows["/in/slow.wav"])[1:6] == (8000, 1, 16, 480, 60)
    assert tuple(rows["/in/stereo.wav"])[1:6] == (8000, 2, 16, 3, 0)
    assert rows["/in/text.wav"].pcm is None and rows["/in/text.wav"].error


def test_rates_and_channels_are_levelled(spark, folder):
    fast = {r.path: r for r in J.resample_audio(spark, folder).collect()}
    assert {p: (r.sample_rate, r.channels, r.n_frames) for p, r in fast.items()} == {
        "/in/8bit.wav": (16000, 1, 3), "/in/24bit.wav": (16000, 1, 0), "/in/stereo.wav": (16000, 2, 6), "/in/slow.wav": (16000, 1, 960)}
    assert "Hi you" in tuple(fast["/in/slow.wav"])
    mono = {r.path: r for r in J.downmix_audio(spark, folder).collect()}
    assert {p: (r.sample_rate, r.channels, r.n_frames) for p, r in mono.items()} == {
        "/in/8bit.wav": (16000, 1, 3), "/in/24bit.wav": (48000, 1, 2), "/in/stereo.wav": (8000, 1, 3), "/in/slow.wav": (8000, 1, 480)}


def test_a_sample_of_two_channels_becomes_their_mean(spark, folder):
    files = spark.read.parquet(f"{folder}/audio_files.parquet").where("path = '/in/stereo.wav'")
    (row,) = downmix_audio(decode_audio(files, ["path"]), ["path"]).collect()
    first, second, third = struct.unpack("<3h", row.pcm)
    assert (first, third) == (200, 32767) and second in (-7, -6)


def test_links_are_saved_with_their_archived_media(spark, folder):
    (row,) = J.remote_transcripts(spark, folder, recognizer=LevelRecognizer()).collect()
    assert (row.youtube, row.transcription) == (LINK, "Far away")
    with open(row.absolute_path.removeprefix("file:"), "rb") as fh:
        assert fh.read() == script_wav("Far away")
