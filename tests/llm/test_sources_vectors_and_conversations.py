"""Source divergence, nearest vectors and the conversation trie against plain loops."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from audioframe.llm import conversation_trie as CT
from audioframe.llm import nearest_vectors as NV
from audioframe.llm import source_divergence as SD
from corpus_rows import documents, lower, odd_texts, words


def _gap(p, q):
    return (p - q) * (p - q) // (p + q)


def _divergence(rows, min_docs):
    """The same figures with a count for every term and source."""
    terms = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    held, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        found = Counter(terms.findall(lower(text)))
        held[lang or ""].update(found.keys())
        groups[lang or ""][source or ""] += found
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        share = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s, count in sources.items():
            peers = sorted((-sum(_gap(share[s][t], share[o][t]) for t in kept), o) for o in sources if o != s)
            favoured = sorted((-_gap(share[s][t], whole[t]), t.encode(), t) for t in kept if count[t] and share[s][t] > whole[t])
            out += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(peers, 1)]
            out += [(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(favoured[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_a_loop_over_all_terms(spark, monkeypatch, small):
    if small:  # many slices of terms and several blocks of peers
        monkeypatch.setattr(SD, "SLICE_POSTINGS", 7)
        monkeypatch.setattr(SD, "ROW_PLACES", 4)
    texts = [t and t[:3000] for t in odd_texts()] * 3
    docs = documents(spark, texts, repeat_first=True)
    got = sorted(map(tuple, SD.source_divergence(docs, min_docs=3).collect()))
    assert got == _divergence([(r.text, r.lang, r.source) for r in docs.collect()], 3)
    assert {r[2] for r in got} == {"pair", "term"}


def test_divergence_of_sources_without_terms_is_zero(spark):
    docs = spark.createDataFrame([(None, "xx", "a"), ("1 2", "xx", None)], "text string, lang string, source string")
    assert sorted(map(tuple, SD.source_divergence(docs).collect())) == [("xx", "", "pair", "a", 0, 1), ("xx", "a", "pair", "", 0, 1)]
    assert SD.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    n, total, terms = 7 * 10 ** 14 + 1, 9 * 10 ** 15 + 7, 123_457
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert row.select(SD._share("n", "total")).first()[0] == 1 + 10 ** 9 * (n + 2) // (total + 2 * terms)


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def test_near_vectors_reach_the_brute_force_ones(spark):
    rng = np.random.default_rng(3)
    # Made up for the test: vectors of differing length around 12 directions, one of them repeated 300 times.
    data = (rng.standard_normal((12, 24))[rng.integers(0, 12, 3000)] + 0.7 * rng.standard_normal((3000, 24))).astype(np.float32)
    data[1000:1300] = data[1000]
    bad = [None, [], [0.0] * 24, [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(data)] + [(5000 + 10 * i, v, "own") for i, v in enumerate(bad)]
    table = _vectors(spark, rows)
    found = defaultdict(list)
    for r in NV.nearest_vectors(table, table.where("vec_id % 10 = 0"), 20).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 10))
    exact, hits = data.astype(float), 0
    for query, got in found.items():
        got.sort()
        score = exact @ exact[query]
        want = [int(i) for i in np.lexsort((np.arange(3000), -score)) if i != query][:20]
        assert [r for r, *_ in got] == list(range(1, 21)) and query not in [v for _, v, _ in got]
        assert all(abs(score[v] - s) < 1e-9 for _, v, s in got)
        assert [(-s, v) for _, v, s in got] == sorted((-s, v) for _, v, s in got)
        hits += len(set(want) & {v for _, v, _ in got})
    assert hits >= 0.95 * 20 * len(found)
    copies = [v for _, v, _ in found[1100] if v in range(1000, 1300)]
    assert copies == list(range(1000, 1000 + len(copies)))


def test_few_or_no_vectors_give_all_other_rows(spark):
    table = _vectors(spark, [(0, [1.0, 0.0], None), (1, [0.5, 0.0], None), (2, [2.0, 1.0], None), (3, [1.0, 0.0], None)])
    rows = NV.nearest_vectors(table, table.where("vec_id = 0"), 20).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(1, 2, 2.0), (2, 3, 1.0), (3, 1, 0.5)]
    assert NV.nearest_vectors(table.limit(0), table, 20).count() == 0
    assert NV.nearest_vectors(table, table.limit(0), 20).count() == 0


def test_partial_distances_give_up_most_far_vectors_and_keep_near_ones():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2000, 256)).astype(np.float32)
    queries = vectors[:20] + 0.3 * rng.standard_normal((20, 256)).astype(np.float32)
    q, v = NV.scan(queries, np.full(20, 60.0), vectors)
    assert sorted(zip(q.tolist(), v.tolist())) == [(i, i) for i in range(20)]


def _trie(rows):
    """Every prefix of every rebuilt conversation in a dictionary."""
    turns, members, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        turns[conv].append(((turn is not None, turn or 0, hashlib.sha256(f"{len(role)} {role}{text}".encode()).digest()), (role, text)))
    turns = {c: [t for _, t in sorted(ts)] for c, ts in turns.items()}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, n = children[node], len(members[node])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = (n - 1) * (len(words(node[-1][1])) if node else 0) + sum(saved[b] for b in below)
        ids = ",".join(map(str, sorted(ends[node])))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(below), leaves[node],
                    saved[node], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


CONVERSATIONS = "conv_id long, turn long, role string, text string, depth string"


@pytest.mark.parametrize("block", [3, 4096])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, block):
    monkeypatch.setattr(CT, "BLOCK_TURNS", block)
    monkeypatch.setattr(CT, "BLOCK_IDS", block)
    rng = random.Random(4)
    # Chat turns made up for the test, from few texts, so that many conversations share openings.
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a b", "a b", "c", "", None, "d  e f"]), "own")
            for c in range(90) if c != 40 for t in range(rng.choice([1, 2, 3, 5, 9]))]
    rows += [(c, t, "user", "the same words", "own") for c in (200, *range(220, 240)) for t in range(6)]
    rows += [(3, None, "user", "no number", "own"), (3, 1, "user", "again", "own"), (3, 1, "user", "again", "own"), (None, 1, "user", "x", "own")]
    table = spark.createDataFrame(rows, CONVERSATIONS)
    want = _trie([r[:4] for r in rows if r[0] is not None])
    assert sorted(map(tuple, CT.conversation_trie(table).collect()), key=str) == want
    assert CT.conversation_trie(table.limit(0)).count() == 0


def test_equal_fingerprints_of_different_turns_lead_to_other_bases(spark, monkeypatch):
    table = spark.createDataFrame([(c, t, "user", f"{c} {t}", "") for c in range(5) for t in range(3)], CONVERSATIONS)
    want = _trie([tuple(r)[:4] for r in table.collect()])
    # A base of 0 gives every prefix the fingerprint 0.
    monkeypatch.setattr(CT, "BASES", ((0, 0, 0), CT.BASES[0]))
    monkeypatch.setattr(CT, "pow", lambda b, n, m: 0 if b == 0 and n < 0 else pow(b, n, m), raising=False)
    assert sorted(map(tuple, CT.conversation_trie(table).collect()), key=str) == want
