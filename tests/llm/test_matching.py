"""Near duplicates, benchmark leaks and repeated passages against brute force."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audioframe.llm import repeated_passages
from audioframe.llm.components import connected_components
from audioframe.llm.decontamination import find_leaks
from audioframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from audioframe.llm.repeated_passages import remove_repeats
from audioframe.llm import suffix_groups
from audioframe.llm.suffix_groups import suffix_array, suffix_arrays
from audioframe.llm.word_suffixes import WordSuffixes
from corpus_rows import documents, lower, odd_texts, prose, words


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("alone", [0, 2])
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=30), min_size=1, max_size=9))
def test_texts_sorted_side_by_side_equal_texts_sorted_alone(alone, texts):
    suffix_groups.SIDE_BY_SIDE, before = alone, suffix_groups.SIDE_BY_SIDE
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    got = suffix_arrays(np.concatenate(texts), starts).tolist()
    suffix_groups.SIDE_BY_SIDE = before
    assert got == [a + i for a, t in zip(starts, texts) for i in sorted(range(len(t)), key=lambda i: t[i:])]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def _groups(texts, size, percent):
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicate_groups_equal_all_pairs(spark):
    base = prose(9, 200).split(" ")
    texts = odd_texts() + [" ".join(w if k % 97 != i else "changed" for k, w in enumerate(base)) for i in range(12)]
    for size in (2, 5):
        rows = near_duplicates(documents(spark, texts, repeat_first=True), size, 80).collect()
        assert len(rows) == len(texts) + 1
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
        assert [found[i] for i in range(len(texts))] == _groups(texts, size, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_dropping_near_duplicates_keeps_one_of_each_group_and_all_columns(spark):
    docs = documents(spark, ["a b c d e f g"] * 4 + [None, "other words here"])
    nameless = spark.createDataFrame([(None, "a b c d e f g", None, None, None, "own", "own")], docs.schema)
    kept = drop_near_duplicates(docs.unionAll(docs.limit(1)).unionAll(nameless))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 4, 5, None]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_leaks_equal_a_search_for_every_window(spark):
    item = prose(20, 25)
    w = item.split(" ")
    benchmark = [(1, item), (2, "Short Item"), (3, None), (4, "..."), (5, " ".join(w[5:20]) + " end"), (11, item)]
    texts = [*odd_texts(), "start " + item.upper().replace("É", "é") + " " + item, " ".join(w[:9]), "a short, item!", " ".join(w[3:14])]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_leaks(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()}

    def alnum(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    for i, t in enumerate(texts):
        own, hit, longest = alnum(t), set(), {}
        for name, text in benchmark:
            b = alnum(text)
            for k in range(max(1, len(b) - 9)) if b else ():
                window = b[k:k + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        n = sum(1 for _ in itertools.takewhile(lambda x: x[0] == x[1], zip(own[p:], b[k:])))
                        longest[str(name)] = min(longest.get(str(name), (0, 0, 0)), (-n, p, k))
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(own), len(hit), sorted(longest)), i
        assert {m.item_id: (-m.n_words, m.doc_word, m.item_word) for m in rows[i].matches} == longest, i


def test_leaks_of_one_repeated_word(spark):
    benchmark = spark.createDataFrame([("a", "ha " * 400), ("b", "ha " * 12 + "ho"), ("c", "ho")], "item_id string, text string")
    rows = find_leaks(documents(spark, ["ha " * 20_000 + "ho", "ha " * 9]), benchmark).orderBy("doc_id").collect()
    assert [tuple(m) for m in rows[0].matches] == [("a", 0, 0, 400), ("b", 0, 19_988, 13), ("c", 0, 20_000, 1)]
    assert (rows[0].n_hit, rows[1].n_hit, rows[1].matches) == (20_001, 0, [])


@given(st.lists(st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=12), max_size=5))
def test_word_suffixes_are_sorted_as_lists(texts):
    codes, first = np.array(sum(texts, []), np.int64), np.cumsum([0] + [len(t) for t in texts])
    suffixes = [list(itertools.takewhile(bool, t[k:])) for t in texts for k in range(len(t))]
    assert [suffixes[p] for p in WordSuffixes(codes, first).order] == sorted(filter(None, suffixes))


def _equals_a_plain_scan(rows, texts):
    seen: set[bytes] = set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        assert bytes(rows[i].kept_text) == bytes(c for k, c in enumerate(data) if k not in gone), i
        assert sum(r.end - r.begin for r in rows[i].removed) == len(gone)
        assert all(a.end < b.begin for a, b in itertools.pairwise(rows[i].removed))


def test_repeated_bytes_equal_a_plain_scan(spark):
    texts = [t if t is None else t[:4000] for t in odd_texts()] + ["é" * 60, "xé" + "é" * 40, prose(1, 120)[17:90]]
    _equals_a_plain_scan({r.doc_id: r for r in remove_repeats(documents(spark, texts), 50).collect()}, texts)


def test_a_passage_in_every_document_is_dealt_out(spark, monkeypatch):
    # Texts made up for the test: one passage after and before differing words, which some documents share.
    texts = [prose(100 + i // 2, 12) + " " + prose(1, 30) + " " + prose(300 + i // 3, 12) for i in range(60)]
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", 1000)
    groups, made = [], repeated_passages._segment_rows

    def segment_rows(*args):
        rows = made(*args)
        groups.extend(rows.collect())
        return rows

    monkeypatch.setattr(repeated_passages, "_segment_rows", segment_rows)
    _equals_a_plain_scan({r.doc_id: r for r in remove_repeats(documents(spark, texts).coalesce(1), 50).collect()}, texts)
    held = Counter()
    for r in groups:
        for key, size in zip(np.frombuffer(r["keys"], np.uint32).tolist(), np.frombuffer(r["sizes"], np.int32).tolist()):
            held[r.bucket, key] += size
    assert held and max(held.values()) <= 1000


def test_equal_passages_are_found_by_sorting_suffixes(monkeypatch):
    text, sorted_texts, find = prose(5, 20).encode()[:60], [], repeated_passages.first_holders

    def first_holders(contents, *args):
        sorted_texts.extend(contents)
        return find(contents, *args)

    monkeypatch.setattr(repeated_passages, "first_holders", first_holders)
    number = lambda kind, *values: np.array(values, kind).tobytes()
    own = repeated_passages._first_held(pa.table({
        "bucket": [0], "claims": [b""], "docs": [number(np.int64, 4, 2)], "keys": [number(np.uint32, 7, 7)],
        "starts": [number(np.int64, 5, 9)], "sizes": [number(np.int32, 60, 60)], "common": [number(bool, False, False)],
        "bytes": [repeated_passages._squeezed(text + text)]}), 50)
    assert own.to_pylist() == [{"doc_id": 2, "begin": 9, "end": 20, "own": True}]
    assert sorted_texts == [text]
