"""Phrases found in speech, against a plain search of every position."""

from __future__ import annotations

import random

import pytest

from audioframe.operators.phrases import find_phrases

TEXTS = "source string, chunk_index int, text string"


def plain_search(rows, phrases):
    """Every place of every phrase, by walking each source's words."""
    found, listed = set(), {tuple(p.lower().split()) for p in phrases if p and p.split()}
    texts = {(s, c): t for s, c, t in rows if s is not None and c is not None and t is not None}
    for (source, chunk) in texts:
        speech, at = [], chunk
        while (source, at) in texts:
            speech += [(at, i, w) for i, w in enumerate(texts[source, at].lower().split())]
            at += 1
        for start in range(len(texts[source, chunk].split())):
            for phrase in listed:
                if tuple(w for _, _, w in speech[start:start + len(phrase)]) == phrase:
                    found.add((" ".join(phrase), source, chunk, start))
    return sorted(found)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_phrases_equal_a_plain_search(spark, block):
    rng = random.Random(block)
    rows = [(s, c, None if rng.random() < .1 else " ".join(rng.choices("aAb", k=rng.choice([0, 0, 1, 2, 5]))))
            for s in ("x", "y", "z") for c in range(40) if rng.random() < .95]
    rows += [(None, 0, "a b"), ("x", None, "a b"), ("quiet", 0, "a"), ("quiet", 30, "b")] + [("quiet", c, "") for c in range(1, 30)]
    phrases = ["a", "a b", "A  b", "a a a", "b a b a a b a", "c", "", None]
    out = find_phrases(spark.createDataFrame(rows, TEXTS), spark.createDataFrame([(p,) for p in phrases], "phrase string"), block)
    want = plain_search(rows, phrases)
    assert ("a b", "quiet", 0, 0) in want
    assert sorted(map(tuple, out.collect())) == want


def test_punctuation_case_and_gaps(spark):
    rows = [("s", 0, "Hello, NEW"), ("s", 1, "..."), ("s", 2, "York! new"), ("s", 3, None), ("s", 4, "york new"), ("s", 6, "york")]
    texts = spark.createDataFrame(rows, TEXTS)
    found = find_phrases(texts, spark.createDataFrame([("new-york",), ("New York",), ("!",)], "phrase string"))
    assert [tuple(r) for r in found.collect()] == [("new york", "s", 0, 1)]


def test_without_phrases_or_speech(spark):
    texts, phrases = spark.createDataFrame([("s", 0, "a")], TEXTS), spark.createDataFrame([("a",)], "phrase string")
    assert find_phrases(texts, phrases.limit(0)).collect() == []
    assert find_phrases(texts.limit(0), phrases).collect() == []
    assert [tuple(r) for r in find_phrases(texts, phrases).collect()] == [("a", "s", 0, 0)]
