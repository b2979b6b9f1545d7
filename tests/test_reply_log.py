"""Reply-log analytics against brute-force Python over small made-up logs."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from audioframe.operators import reply_log as RL
from audioframe.operators import transcripts as TR

SCHEMA = ("reply_id long, source string, chunk_index int, n_chunks int, attempt int, "
          "sent_at timestamp, received_at timestamp, http_status int, body string")
T0 = dt.datetime(2026, 3, 1, 23, 58, 0)


def _ok(text):
    return json.dumps({"transcription": text, "duration": 30})


def _made_up_log(seed=3, n_sources=6):
    """A made-up log: retries, timeouts, broken bodies, copies and a day boundary."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for s in range(n_sources):
        src = f"/srv/made/up/{s}.wav"
        m = rnd.randint(1, 6)
        for c in range(m):
            if rnd.random() < 0.15:
                continue  # never sent
            for a in range(1, rnd.randint(1, 6) + 1):
                kind = rnd.choice(["ok", "ok", "429", "500", "timeout", "400", "cut", "empty",
                                   "null", "nofield"])
                status, body = {
                    "ok": (200, _ok(f"s{s}c{c}a{a}")), "429": (429, "<html/>"),
                    "500": (500, "<html/>"), "timeout": (None, None), "400": (400, "{}"),
                    "cut": (200, '{"transcription": "hal'), "empty": (200, _ok("")),
                    "null": (200, json.dumps({"transcription": None})), "nofield": (200, "{}"),
                }[kind]
                sent = T0 + dt.timedelta(seconds=rnd.randint(0, 400))
                recv = None if status is None else sent + dt.timedelta(milliseconds=rnd.randint(1, 90000))
                row = (rid, src, c, None if s == 0 else m, a, sent, recv, status, body)
                rows.append(row)
                if rnd.random() < 0.1:
                    rows.append(row)  # shipped twice
                rid += 1
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def log_rows():
    return _made_up_log()


@pytest.fixture
def log(spark, log_rows):
    return spark.createDataFrame(log_rows, SCHEMA).repartition(3)


def _kind(status, body):
    if status is None:
        return "timeout", None
    if status == 429:
        return "rate_limited", None
    if 500 <= status <= 599:
        return "server_error", None
    if status != 200:
        return "client_error", None
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "invalid_json", None
    if "transcription" not in obj:
        return "missing_field", None
    return None, obj["transcription"]


def _distinct(rows):
    return list({r[0]: r for r in rows}.values())


def test_retry_outcomes_match_round_by_round_simulation(log, log_rows):
    by_chunk = defaultdict(dict)
    for r in _distinct(log_rows):
        cur = by_chunk[(r[1], r[2])].get(r[4])
        if cur is None or r[0] > cur[0]:
            by_chunk[(r[1], r[2])][r[4]] = r
    want = {}
    for key, attempts in by_chunk.items():
        if 1 not in attempts:
            continue
        rnd, outcome, text = 1, None, None
        while True:
            rep = attempts.get(rnd)
            if rep is None:
                outcome, rnd = "incomplete", rnd - 1
                break
            kind, t = _kind(rep[7], rep[8])
            if kind is None:
                outcome, text = "ok", t
                break
            if kind not in ("timeout", "rate_limited", "server_error"):
                outcome = "failed"
                break
            if rnd == 4:
                outcome = "exhausted"
                break
            rnd += 1
        want[key] = (rnd, outcome, text)
    got = {(r["source"], r["chunk_index"]): (r["rounds"], r["outcome"], r["text"])
           for r in RL.retry_outcomes(log, 4).collect()}
    assert got == want


def test_peak_in_flight_matches_a_sweep_over_every_instant(log, log_rows):
    iv = [(r[5], r[6] or r[5] + dt.timedelta(seconds=60)) for r in _distinct(log_rows)]
    instants = sorted({t for s, e in iv for t in (s, e)})
    want = {}
    for t in instants:
        n = sum(1 for s, e in iv if s <= t < e)
        d = t.date()
        if d not in want or n > want[d][0]:
            want[d] = (n, t)
    for s, e in iv:  # a day touched only by carried-over intervals starts at midnight
        day = s.date() + dt.timedelta(days=1)
        while dt.datetime.combine(day, dt.time()) < e:
            t = dt.datetime.combine(day, dt.time())
            n = sum(1 for a, b in iv if a <= t < b)
            if day not in want or n > want[day][0] or (n == want[day][0] and t < want[day][1]):
                want[day] = (n, t)
            day += dt.timedelta(days=1)
    got = {r["day"]: (r["peak"], r["peak_at"].replace(tzinfo=None))
           for r in RL.peak_in_flight_requests(log, bucket_s=30).collect()}
    assert got == want


def test_assembly_ignores_row_order_and_copies(spark, log, log_rows):
    a = RL.assemble_from_log(log, bucket_chunks=2)
    shuffled = spark.createDataFrame(list(reversed(log_rows)) + log_rows[:7], SCHEMA).repartition(5)
    b = RL.assemble_from_log(shuffled, bucket_chunks=1000)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_assembly_skips_nulls_and_keeps_empty_texts(spark):
    rows = [("s", 0, "a", None), ("s", 1, None, "timeout"), ("s", 2, "", None), ("s", 3, "b", None),
            ("t", 0, None, None)]
    df = spark.createDataFrame(rows, "source string, chunk_index int, text string, error string")
    got = {r["source"]: (r["transcription"], r["n_chunks"], r["n_failed"])
           for r in TR.assemble_transcripts(df, ["source"], bucket_chunks=2).collect()}
    assert got == {"s": ("a  b", 4, 1), "t": ("", 1, 0)}


def test_range_partitions_hold_disjoint_ordered_ranges(spark):
    rows = [(f"s{i}", t) for i, t in enumerate(["b", "a", "", " a", "zz", "ʻo", "a", "m"] * 5)]
    df = spark.createDataFrame(rows, "source string, transcription string")
    out = TR.range_partition_transcripts(df, 4)
    got = out.collect()
    assert sorted((r["source"], r["transcription"]) for r in got) == sorted(rows)
    assert out.rdd.getNumPartitions() <= 4
    by_part = defaultdict(list)
    for r in got:
        by_part[r["part_id"]].append(r["transcription"].encode())
    parts = sorted(by_part)
    for lo, hi in zip(parts, parts[1:]):
        assert max(by_part[lo]) <= min(by_part[hi])


def test_transcript_ranges_are_chosen_from_short_keys(spark, capsys):
    rows = spark.createDataFrame([("s", "text " * 1000)], "source string, transcription string")
    TR.range_partition_transcripts(rows, 4).explain()
    assert "substring(transcription" in capsys.readouterr().out


def test_slowest_requests_rank_ties_by_reply_id(spark):
    rows = [(i, "s", 0, None, 1, T0, T0 + dt.timedelta(seconds=5 if i % 2 else 9), 200, _ok("x"))
            for i in range(6)]
    out = RL.slowest_requests(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert [(r["rank"], r["reply_id"], r["latency_ms"]) for r in out] == \
        [(1, 0, 9000), (2, 2, 9000), (3, 4, 9000)]


def test_quantiles_are_values_of_the_group_near_the_exact_rank(spark):
    rows = [(i, "s", i, None, 1, T0, T0 + dt.timedelta(milliseconds=i * 7 % 1000), 200, _ok("x"))
            for i in range(1000)]
    r = RL.recognizer_latency_quantiles(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    values = sorted(i * 7 % 1000 for i in range(1000))
    for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
        ranks = [k for k, x in enumerate(values) if x == v]
        assert ranks and min(abs(k + 1 - q * 1000) for k in ranks) <= 10
    assert (r["n_replies"], r["max_ms"]) == (1000, 999)


def test_approximate_daily_counts_are_close(spark):
    rows = [(i, f"s{i % 700}", i % 3, None, 1, T0 + dt.timedelta(hours=3), None, 200, _ok("x"))
            for i in range(3000)]
    r = RL.daily_sources_approx(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()[0]
    assert r["n_replies"] == 3000
    assert abs(r["n_sources"] - 700) <= 35 and abs(r["n_chunks"] - 2100) <= 105
