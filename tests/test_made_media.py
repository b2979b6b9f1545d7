"""Media that is made in the task that reads it."""

from __future__ import annotations

import datetime

from audio_fixtures import script_wav
from audioframe.operators.recognizers import LevelRecognizer
from audioframe.plans import transcribe as T
from audioframe.sources.media import RecordedFetcher


def test_media_can_be_made_where_it_is_prepared(spark, scratch_dir):
    # Made-up scripts stand for their recordings.
    files = spark.createDataFrame([("a", b"one two"), ("b", None)], "path string, content binary")
    links = spark.createDataFrame([(1, "https://youtu.be/c", datetime.datetime(2026, 3, 1), 200, "audio/wav", b"three")],
                                  "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, content binary")
    made = {script.encode(): script_wav(script) for script in ("one two", "three")}
    opts = T.TranscribeOptions(LevelRecognizer(), load=lambda content: made[bytes(content)])
    out = {r.source: r for r in T.transcribe_sources(files, links.selectExpr("url AS source"), RecordedFetcher(links), scratch_dir, opts).collect()}
    assert {s: r.transcription for s, r in out.items()} == {"a": "one two", "b": None, "https://youtu.be/c": "three"}
    with open(out["https://youtu.be/c"].absolute_path, "rb") as f:
        assert f.read() == script_wav("three")


def test_fetched_names_of_large_media_are_dealt_over_many_tasks(spark, scratch_dir):
    links = spark.createDataFrame([(1, "https://youtu.be/c", datetime.datetime(2026, 3, 1), 200, "audio/wav", b"three")],
                                  "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, content binary")
    media = T.link_media(links.selectExpr("url AS source"), RecordedFetcher(links), scratch_dir, load=bytes)
    assert media.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
