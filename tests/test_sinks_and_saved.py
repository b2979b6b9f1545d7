"""CSV and JDBC sinks, and result-table maintenance, over made-up rows."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest

from audioframe.plans import saved as SV

# Made-up transcript texts that CSV defaults would damage.
TRICKY = ["", " lead and trail ", "comma, inside", 'quote " inside', "back\\slash",
          "line\nbreak\r\nand more", "oʻzbek gʻ тест", "\\N", "null", '""']


def _derby(spark, ddl):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute(ddl)
    conn.close()
    return url


@pytest.fixture
def saved(spark):
    rows = [("/a", "x"), ("/a", "x"), ("/a", "y"), ("/b", "same"), ("/c", "gone"), ("/d", "")]
    return spark.createDataFrame(rows, "audio_path string, transcription string")


def test_dedupe_saved_counts_copies(spark, saved, scratch_dir):
    out = SV.dedupe_saved(spark, saved, os.path.join(scratch_dir, "d"))
    assert sorted(map(tuple, out.collect())) == [
        ("/a", "x", 2), ("/a", "y", 1), ("/b", "same", 1), ("/c", "gone", 1), ("/d", "", 1)]


def test_diff_saved_statuses(spark, saved):
    fresh = spark.createDataFrame([("/a", "y"), ("/b", "other"), ("/e", "new"), ("/d", "")],
                                  "audio_path string, transcription string")
    got = {r["audio_path"]: (r["status"], r["new_text"], r["n_saved_texts"])
           for r in SV.diff_saved(fresh, saved).collect()}
    assert got == {"/a": ("unchanged", "y", 2), "/b": ("changed", "other", 1),
                   "/c": ("saved_only", None, 1), "/d": ("unchanged", "", 1),
                   "/e": ("new", "new", 0)}


def test_upsert_replaces_a_key_and_is_idempotent(spark, saved, scratch_dir):
    fresh = spark.createDataFrame([("/a", "z"), ("/e", "new")],
                                  "audio_path string, transcription string")
    once = SV.upsert(spark, fresh, saved, "audio_path", os.path.join(scratch_dir, "1"))
    twice = SV.upsert(spark, fresh, once, "audio_path", os.path.join(scratch_dir, "2"))
    want = Counter([("/a", "z"), ("/e", "new"), ("/b", "same"), ("/c", "gone"), ("/d", "")])
    assert Counter(map(tuple, once.collect())) == want
    assert Counter(map(tuple, twice.collect())) == want


def test_conflicts_count_distinct_texts(spark, saved):
    remote = spark.createDataFrame([("u", "/x", "aʻ"), ("u", "/y", "abc"), ("v", "/z", "t")],
                                   "youtube string, absolute_path string, transcription string")
    got = {(r["target"], r["source"]): tuple(r)[2:] for r in SV.conflicting_saved(saved, remote).collect()}
    assert got == {("file", "/a"): (2, 3, 1, 1), ("remote", "u"): (2, 2, 2, 3)}
