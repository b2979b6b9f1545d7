"""Plan shapes that keep media bytes cheap to move."""

from __future__ import annotations

import contextlib
import datetime
import io
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from audioframe.functions import sources as S
from audioframe.operators import arrow_map as AM
from audioframe.operators.audio import prepare_chunks
from audioframe.operators.recognition import transcribe_chunks
from audioframe.operators.recognizers import LevelRecognizer
from audioframe.sources import media as M


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_fetched_content_is_joined_by_hashing_the_links(spark):
    t = datetime.datetime(2026, 3, 1)
    downloads = spark.createDataFrame(
        [(1, "https://youtu.be/a", t, 500, None, None),
         (2, "https://youtu.be/a", t + datetime.timedelta(minutes=1), 200, "audio/wav", b"RIFF-a"),
         (3, "https://youtu.be/b", t, 404, None, None)],
        "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, "
        "content binary")
    links = spark.createDataFrame([("https://youtu.be/a",), ("https://youtu.be/b",)], "source string")
    fetched = M.RecordedFetcher(downloads).fetch(links)
    plan = _plan(fetched)
    join_lines = [line for line in plan.splitlines() if "fetch_id" in line and "Join" in line]
    assert join_lines and all("ShuffledHashJoin" in line and "BuildLeft" in line
                              for line in join_lines), plan
    rows = {r["source"]: r for r in fetched.collect()}
    assert bytes(rows["https://youtu.be/a"]["content"]) == b"RIFF-a"
    assert rows["https://youtu.be/b"]["content"] is None
    assert rows["https://youtu.be/b"]["error"] == M.NO_SUCCESSFUL_FETCH


def test_file_bytes_are_never_broadcast_to_the_sources(spark):
    files = spark.createDataFrame([("/in/a.wav", b"RIFF-a"), ("/in/b.wav", b"")],
                                  "path string, content binary")
    sources = spark.createDataFrame([("/in/a.wav",), ("/in/b.wav",), ("/in/c.wav",)],
                                    "source string")
    loaded = M.load_audio_files(sources, files)
    plan = _plan(loaded)
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan, plan
    got = {r["source"]: (r["n_bytes"], r["error"]) for r in loaded.collect()}
    assert got == {"/in/a.wav": (6, None), "/in/b.wav": (0, None),
                   "/in/c.wav": (None, M.MISSING_FILE)}


class _OneByteFetcher(M.Fetcher):
    """Made up for the test: every link but one gives a single byte."""

    def fetch(self, links):
        lost = F.col("source").endswith("lost")
        return links.select("source", F.when(~lost, F.lit(b"x")).alias("content"),
                            F.when(lost, M.NO_SUCCESSFUL_FETCH).alias("error"))


def _moved_columns(df) -> set[str]:
    """Columns that any exchange or sort of the plan receives."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    inputs = re.findall(r"^\(\d+\) (?:Exchange|Sort|BroadcastExchange)\b.*\nInput \[\d+\]: \[(.*)\]", out.getvalue(), re.M)
    assert inputs, out.getvalue()
    return {re.sub(r"#.*", "", c.strip()) for row in inputs for c in row.split(",")}


def test_routing_moves_sizes_and_paths_but_no_file_bytes(spark, tmp_path):
    spark.createDataFrame([("/in/a.wav", b"RIFF-a"), ("/in/empty.wav", b""), ("/in/null.wav", None)],
                          "path string, content binary").write.parquet(str(tmp_path / "files"))
    files = spark.read.parquet(str(tmp_path / "files"))
    sources = spark.createDataFrame(
        [("/in/a.wav", S.FILE_TYPE), ("/in/empty.wav", S.FILE_TYPE), ("/in/null.wav", S.FILE_TYPE),
         ("/in/gone.wav", S.FILE_TYPE), ("https://youtu.be/a", S.LINK_TYPE), ("https://youtu.be/lost", S.LINK_TYPE)],
        "source string, source_type string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        routed, local = M.route_sizes(sources, files, _OneByteFetcher()), M.local_provenance(sources, files)
        assert "content" not in _moved_columns(routed) | _moved_columns(local)
        assert {r["source"]: (r["route"], r["n_bytes"], r["error"]) for r in routed.collect()} == {
            "/in/a.wav": ("file", 6, None), "/in/empty.wav": ("file", 0, None),
            "/in/null.wav": ("file", None, M.MISSING_FILE), "/in/gone.wav": ("file", None, M.MISSING_FILE),
            "https://youtu.be/a": ("fetch", 1, None), "https://youtu.be/lost": ("fetch", None, M.NO_SUCCESSFUL_FETCH)}
        assert {tuple(r) for r in local.collect()} == {
            (p, S.FILE_TYPE, "-") for p in ("/in/a.wav", "/in/empty.wav")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_arrow_byte_bound_keeps_a_setting_the_session_chose(spark):
    conf = AM.INPUT_BATCH_BYTES_CONF
    before = spark.conf.get(conf, None)
    try:
        spark.conf.set(conf, str(3 << 20))
        AM.bound_input_batches(spark)
        assert spark.conf.get(conf) == str(3 << 20)
        spark.conf.unset(conf)
        AM.bound_input_batches(spark)
        assert spark.conf.get(conf) == str(AM.DEFAULT_MAX_BATCH_BYTES)
    finally:
        if before is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, before)


def test_spread_adds_no_shuffle_when_a_scan_has_enough_partitions(spark):
    df = spark.range(0, 64, numPartitions=spark.sparkContext.defaultParallelism) \
        .withColumn("path", F.col("id").cast("string"))
    assert AM.spread(df, "path") is df
    few = spark.range(0, 64, numPartitions=1).withColumn("path", F.col("id").cast("string"))
    spread = AM.spread(few, "path")
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r["id"] for r in spread.collect()) == list(range(64))


def test_download_volume_counts_a_hot_link_exactly(spark):
    day = datetime.datetime(2026, 3, 1, 23, 59)
    rows = [(i, "https://youtu.be/hot", day + datetime.timedelta(minutes=i % 3),
             200 if i % 4 == 0 else 503, b"x" * (i % 5) if i % 4 == 0 else None)
            for i in range(40)]
    rows += [(100, "https://youtu.be/cold", day, None, None),
             (101, "https://youtu.be/cold", day, 200, None),
             (102, "clips/a.wav", day + datetime.timedelta(hours=1), 404, b"ignored")]
    downloads = spark.createDataFrame(
        rows, "fetch_id long, url string, fetched_at timestamp, http_status int, content binary")
    got = {r["day"]: tuple(r)[1:] for r in M.download_volume(downloads).collect()}
    want = {}
    for _, url, at, status, content in rows:
        d = at.date()
        n, ok, links, ok_links, size = want.get(d, (0, 0, set(), set(), 0))
        links.add(url)
        if status == 200:
            ok += 1
            ok_links.add(url)
            size += len(content or b"")
        want[d] = (n + 1, ok, links, ok_links, size)
    want = {d: (n, ok, len(links), len(ok_links), size)
            for d, (n, ok, links, ok_links, size) in want.items()}
    assert got == want


def test_passes_in_a_row_share_one_python_task_unless_the_first_is_kept(spark):
    number = [T.StructField("a", T.LongType(), True)]
    product = [T.StructField("b", T.LongType(), True)]
    first = AM.map_rows(spark.range(3), ["id"], ["id"], number, fn=lambda i: [(i,), (i + 1,)])
    second = AM.map_rows(first, ["id", "a"], ["a", "id"], product, fn=lambda a, i: [(10 * a + i,)])
    assert _plan(second).count("MapInArrow") == 1
    want = [(i, a, 10 * a + i) for i in range(3) for a in (i, i + 1)]
    assert sorted(map(tuple, second.collect())) == want
    first.persist()
    kept = AM.map_rows(first, ["id", "a"], ["a", "id"], product, fn=lambda a, i: [(10 * a + i,)])
    assert "InMemoryTableScan" in _plan(kept) and sorted(map(tuple, kept.collect())) == want
    first.unpersist()


def test_chunks_are_recognised_in_the_task_that_prepared_them(spark):
    media = spark.createDataFrame([("a", b"no media")], "source string, content binary")
    texts = transcribe_chunks(prepare_chunks(media, ["source"]), LevelRecognizer(), ["source", "start_ms", "end_ms"])
    assert _plan(texts).count("MapInArrow") == 1
