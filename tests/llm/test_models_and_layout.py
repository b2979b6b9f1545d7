"""Classifiers on held-out rows, source mixing and sharding."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audioframe.llm import mixing, quality_classifier
from audioframe.llm import text as X
from audioframe.llm.boosted_trees import isotonic
from audioframe.llm.byte_cnn import SYMBOLS, WINDOW, ByteCnn
from audioframe.llm.language_id import fit_languages, identify_languages
from audioframe.llm.mixing import mix_sources, temperature_mix
from audioframe.llm.quality_classifier import fit_quality, score_quality
from audioframe.llm.sharding import kd_shards
from audioframe.llm.toxicity import INSULTS, SECOND_PERSON, features, fit_toxicity, score_toxicity
from corpus_pipeline import deal_to_shards, mix_to_weights
from corpus_rows import documents, odd_texts, prose

STEMS = {"aa": ("the", "ing", "wh", "ou"), "bb": ("schl", "ung", "ä", "ein")}


def _labelled(spark, docs, label):
    return docs.where("doc_id % 4 <> 0").select("doc_id", label.alias("label"))


def test_languages_of_unseen_texts(spark):
    texts = [prose(i, 40, STEMS["aa" if i % 2 else "bb"]) for i in range(200)]
    docs = documents(spark, texts + ["", None, "12 34 ! ² ① ½"])
    labels = _labelled(spark, docs.where("doc_id < 200"), F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    model, languages = fit_languages(docs, labels)
    rows = {r.doc_id: r for r in identify_languages(docs, model, languages).collect()}
    assert all(rows[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(0, 200, 4))
    assert [rows[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows.values())
    none = identify_languages(docs, *fit_languages(docs, labels.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    texts = [prose(i, 80) if i % 3 else prose(i, 80).replace(" ", "### ") for i in range(240)]
    docs = documents(spark, texts + odd_texts())
    labels = _labelled(spark, docs.where("doc_id < 240"), (F.col("doc_id") % 3 > 0).cast("int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(0, 240, 4))
    assert len(scores) == len(texts) + len(odd_texts()) and all(0 <= s <= 1 for s in scores.values())
    assert fit_quality(docs, labels.limit(0)).combine(np.zeros(0), np.array([0, 0])) == pytest.approx([0.5])


def test_quality_weights_are_fitted_on_every_chunk(spark, monkeypatch):
    # Texts made up for the test: every third has odd signs, and long ones have far more than 8 chunks.
    texts = [prose(i, 900 if i % 2 else 40).replace(" ", " " if i % 3 else "## ") for i in range(40)]
    docs, seen, fit, sum_up = documents(spark, texts), [], quality_classifier._logistic, quality_classifier.summaries
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    monkeypatch.setattr(quality_classifier, "_logistic", lambda x, y: seen.append(x) or fit(x, y))
    monkeypatch.setattr(quality_classifier, "summaries", lambda *args: seen.append(sum_up(*args)) or seen[0])
    model = fit_quality(docs, labels)
    rows, x = seen[0].orderBy("doc_id").collect(), seen[1]
    sizes = [len(t.encode()) for t in texts]
    assert [r.n_chunks for r in rows] == [1 + max(0, -(-(n - 256) // 192)) for n in sizes] and max(r.n_chunks for r in rows) > 8
    assert x.tolist() == [r.summary for r in rows]
    raw = np.frombuffer(texts[1].encode(), np.uint8)
    chunks = [model.network.read(raw[a:a + 256], np.array([0]), np.array([len(raw[a:a + 256])])) for a in range(0, len(raw) - 64, 192)]
    scores = [model.chunk_scores(c)[0] for c in chunks]
    assert x[1] == pytest.approx([1, np.mean(scores), min(scores), max(scores)], abs=1e-5)


def test_filter_responses_equal_a_plain_loop():
    rng = np.random.default_rng(1)
    model = ByteCnn(np.arange(256, dtype=np.uint8) % SYMBOLS, 3)
    windows = rng.integers(0, SYMBOLS, (2, WINDOW)).astype(np.uint8)
    for window, got in zip(windows, model.logits(windows)):
        pooled = [max(sum(f[k, window[at + k], n] for k in range(len(f))) for at in range(WINDOW - len(f) + 1))
                  for f in model.filters for n in range(f.shape[2])]
        assert got == pytest.approx(np.tanh(pooled) @ model.dense + model.bias, abs=1e-4)


def _toxic_features(text):
    """The features of one text, word by word."""
    found = [w.lower() for w in re.findall("[0-9A-Za-z\x80-\U0010FFFF]+", text)]
    plain = text.lower().translate(str.maketrans("01345789@$!|", "oieastbgasii"))
    hits, n, size = [w in INSULTS for w in found], max(1, len(found)), max(1, len(text.encode()))
    close = sum(h and any(w in SECOND_PERSON for w in found[max(0, i - 3):i + 4]) for i, h in enumerate(hits))
    disguised = sum(w in INSULTS for w in re.findall("[A-Za-z\x80-\U0010FFFF]+", plain))
    signs = sum(33 <= ord(c) < 127 and not c.isalnum() for c in text)
    return [np.log1p(len(found)), sum(hits), sum(hits) / n, sum(hits), 0, close, max(0, disguised - sum(hits)),
            sum("A" <= c <= "Z" for c in text) / size, signs / size, text.count("!") / n]


def test_toxic_features_equal_a_plain_loop_and_see_one_text_only():
    # Insults are made up for the test; the second text follows one that ends in a second-person word.
    texts = ["I like you", "idiot said the old man", "", "You are an IDIOT! 1d1ot", "scum a b c your", "scum a b your", "é", "liar"]
    raw, offsets = X.text_buffer(pa.array(texts))
    got = features(raw, offsets, np.zeros(0, np.uint64))
    assert got == pytest.approx(np.array([_toxic_features(t) for t in texts]))
    for i, text in enumerate(texts):
        assert features(*X.text_buffer(pa.array([text])), np.zeros(0, np.uint64))[0] == pytest.approx(got[i])


def test_toxicity_of_unseen_texts(spark):
    # Insults and labels are made up for the test.
    texts = [prose(i, 60) + (" you idiot, worthless scum! " if i % 5 == 0 else " ") + prose(i + 999, 30) for i in range(300)]
    docs = documents(spark, texts + odd_texts())
    labels = docs.where("doc_id < 300 AND doc_id % 3 <> 0").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(0, 300, 3))
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_isotonic_points_never_fall():
    rng = np.random.default_rng(0)
    x = rng.normal(size=400)
    points, values = isotonic(x, (rng.random(400) < 1 / (1 + np.exp(-3 * x))).astype(float))
    assert (np.diff(points) > 0).all() and (np.diff(values) > 0).all()


def test_temperature_meets_its_limit_and_keeps_every_source_whole():
    mix = temperature_mix(np.array([800, 150, 50]), max_passes=3.0)
    assert mix.passes.min() == pytest.approx(1) and mix.passes.max() == pytest.approx(3, abs=1e-6)
    assert temperature_mix(np.array([800, 150, 50]), max_passes=99).exponent == 0
    flat = temperature_mix(np.array([800, 150, 50]), entropy=1.2)
    assert -(flat.weights * np.log2(flat.weights)).sum() == pytest.approx(1.2, abs=1e-6)


def test_mixed_rows_cover_every_document_and_repeat_small_sources(spark):
    texts = [prose(i, 30) for i in range(400)]
    docs = documents(spark, texts + [None]).withColumn("source", F.when(F.col("doc_id") % 10 == 0, None).otherwise("big"))
    rows = mix_sources(docs, max_passes=2.0).collect()
    reads = Counter(r.doc_id for r in rows)
    assert set(reads) == set(range(401)) and max(reads.values()) == 2
    assert all(n == 1 for i, n in reads.items() if i % 10) and sum(n == 2 for n in reads.values()) >= 38
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixing_shuffles_documents_only_for_very_many_sources(spark, monkeypatch):
    docs = documents(spark, odd_texts()).repartition(3).checkpoint()
    sent = mix_sources(docs)
    monkeypatch.setattr(mixing, "MAX_SENT_BYTES", -1)
    shuffled = mix_sources(docs)
    assert sorted(map(str, sent.collect())) == sorted(map(str, shuffled.collect()))
    tree = sent._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner.*strategy=broadcast", tree), tree


def test_shards_are_even_whole_and_gapless(spark):
    texts = [prose(i, 20 + i % 50) for i in range(600)] + ["the same text again"] * 200 + odd_texts()[:12]
    docs = documents(spark, texts, repeat_first=True)
    rows = kd_shards(docs, shards=6).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(texts)), 0])
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
    assert sorted(slots) == list(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 3 * max(r["size"] for r in rows)
    assert kd_shards(docs.limit(0), target_bytes=100).count() == 0


def test_readings_of_a_document_lie_in_different_passes(spark):
    docs = documents(spark, [prose(i, 30) for i in range(150)]).withColumn(
        "source", F.when(F.col("doc_id") % 5 == 0, "small").otherwise("large"))
    rows = deal_to_shards(spark, mix_to_weights(spark, docs, ""), "").collect()
    slots = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.slot):
        slots[r.shard].append(r.doc_id)
    assert len(rows) > 150 and {d for ids in slots.values() for d in ids} == set(range(150))
    for shard, ids in slots.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(len(ids)))
        assert len(set(ids[:len(set(ids))])) == len(set(ids)), "every document is read before any is read again"
