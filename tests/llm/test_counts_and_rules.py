"""Token counts and quality rules against plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from audioframe.llm import quality_rules as Q
from audioframe.llm.token_counts import parts, token_counts
from corpus_rows import documents, odd_texts, words


def test_token_counts_equal_the_encoder_on_whole_texts(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*odd_texts(), "<s> </s> <unk>"]
    rows = {r.doc_id: r for r in token_counts(documents(spark, texts), path).collect()}
    for i, t in enumerate(texts):
        n = len(encoder.encode(t or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((t or "").encode()), n, n > 4096)
    long = texts[12]
    assert sum(len(encoder.encode(p)) for p in parts(long, 100)) == len(encoder.encode(long)) and len(list(parts(long, 100))) > 100


def test_rule_measurements_equal_a_plain_count(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in Q.apply_policy(Q.ledger(documents(spark, texts)), "v2").collect()}
    for i, t in enumerate(texts):
        w = words(t)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)), i
        assert r.n_symbols == sum((t or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_ablation_counts_what_each_rule_removes_alone(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "fail_bits long")
    found = {r.rule: (r.failed, r.failed_alone) for r in Q.ablation(ledger, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}
    assert all(r.failed == 0 for r in Q.ablation(ledger.limit(0), "v1").collect())


def test_the_ledger_runs_without_python(spark):
    plan = Q.ledger(documents(spark, ["a"]).select("doc_id", "text"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan
