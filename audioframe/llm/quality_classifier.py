"""A document quality classifier: a byte convolutional network over overlapping chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.byte_cnn import WINDOW, ByteCnn, cut_windows, frequent_symbols
from audioframe.llm.training import joined, labelled_sample, sampled_windows

#: Labelled documents that the classifier is fitted on, and chunks of each that train the network.
SAMPLE_DOCS, SAMPLE_CHUNKS = 4000, 8
EPOCHS = 3
#: Chunks start this many bytes apart, so neighbours share a quarter.
STEP = WINDOW * 3 // 4


class QualityModel:
    """Chunk network, and the weights that combine a document's chunk scores."""

    def __init__(self, network: ByteCnn):
        self.network = network
        self.weights = np.zeros(4)

    def chunk_scores(self, chunks: np.ndarray) -> np.ndarray:
        """Log-odds of each chunk, bounded so that no chunk decides alone."""
        out = self.network.logits(chunks)
        return np.clip(out[:, 1] - out[:, 0], -6, 6).astype(np.float64)

    def combine(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One probability per document from the mean, least and greatest chunk score."""
        return 1 / (1 + np.exp(-_summary(scores, first) @ self.weights))


def _summary(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A constant and the mean, least and greatest score; a document without chunks has zeros."""
    out = np.zeros((len(first) - 1, 4))
    out[:, 0] = 1
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full, 1] = np.add.reduceat(scores, first[full]) / np.diff(first)[full]
        out[full, 2] = np.minimum.reduceat(scores, first[full])
        out[full, 3] = np.maximum.reduceat(scores, first[full])
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """A classifier fitted on a bounded sample of ``labels`` (doc_id, label 0 or 1).

    With one label value or none in the sample, it gives every text that
    value's smoothed share. A repeated doc_id gives a row for each of its texts
    and labels. Only a few chunks of each text are collected to train the
    network; the scores of all its chunks are summed up where the text lies.
    """
    sample = labelled_sample(docs, labels, sample_docs)
    counts = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    rows = sampled_windows(sample, STEP, SAMPLE_CHUNKS)
    raw, starts, lengths = joined(rows["window"])
    model = QualityModel(ByteCnn(frequent_symbols(raw), 2))
    bad, good = counts.get(0, 0), counts.get(1, 0)
    if bad and good and len(rows):
        chunks, label = model.network.read(raw, starts, lengths), rows["label"].to_numpy(np.int64)
        # The rarer label is repeated until both weigh the same in the chunk network.
        weight = (bad + good) / (2 * np.array([bad, good])[label])
        again = np.repeat(np.arange(len(label)), np.maximum(1, np.round(weight)).astype(np.int64))
        model.network.fit(chunks[again], label[again], EPOCHS)
        # Least and greatest scores grow with the number of chunks, so the weights see all of them.
        whole = summaries(sample, model).orderBy("doc_id", "label", "summary").toPandas()
        model.weights = _logistic(np.stack(whole["summary"]), whole["label"].to_numpy(np.int64))
    else:
        share = (good + 1) / (bad + good + 2)
        model.weights[0] = np.log(share / (1 - share))
    return model


def summaries(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, label, the number of chunks and the summary of all chunk scores of every text."""

    def summarise(raw, offsets):
        starts, lengths, first = cut_windows(raw, offsets, STEP)
        summary = _summary(model.chunk_scores(model.network.read(raw, starts, lengths)), first)
        return [pa.array(np.diff(first)), pa.array(list(summary), pa.list_(pa.float64()))]

    return X.map_texts(docs, summarise, "n_chunks long, summary array<double>", ["doc_id", "label"])


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[1.0] * (x.shape[1] - 1)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(hessian + 1e-9 * np.eye(len(w)), x.T @ (y - p) - ridge @ w)
    return w


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every text; other columns are ignored.

    Chunks cover the whole text. Null and empty texts have no chunks and get
    the score of the constant alone. Repeated rows are scored each.
    """

    def score(raw, offsets):
        starts, lengths, first = cut_windows(raw, offsets, STEP)
        return [pa.array(model.combine(model.chunk_scores(model.network.read(raw, starts, lengths)), first))]

    return X.map_texts(docs, score, "score double")
