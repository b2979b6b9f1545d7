"""Language identification with a byte convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from audioframe.llm import text as X
from audioframe.llm.byte_cnn import WIDTHS, WINDOW, ByteCnn, cut_windows, frequent_symbols, softmax
from audioframe.llm.training import joined, labelled_sample, sampled_windows

#: Labelled documents that the network is fitted on, and windows taken from each.
SAMPLE_DOCS, SAMPLE_WINDOWS = 4000, 3
EPOCHS = 4
UNKNOWN = "und"

_STEP = WINDOW - max(WIDTHS) + 1


def fit_languages(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[ByteCnn, list[str]]:
    """A network and its languages, from a bounded sample of ``labels`` (doc_id, label).

    Without any labelled text the list of languages is empty. A repeated
    doc_id gives a row for each of its texts and labels. Windows are cut where
    the texts lie; only they are collected.
    """
    rows = sampled_windows(labelled_sample(docs, labels, sample_docs), _STEP, SAMPLE_WINDOWS)
    languages = sorted(set(rows["label"]))
    raw, starts, lengths = joined(rows["window"])
    model = ByteCnn(frequent_symbols(raw), max(1, len(languages)))
    if len(languages) > 1:
        model.fit(model.read(raw, starts, lengths), np.searchsorted(languages, rows["label"]), EPOCHS)
    return model, languages


def identify_languages(docs: DataFrame, model: ByteCnn, languages: list[str]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text; other columns are ignored.

    Windows cover the whole text and their class scores are averaged. A null
    text, one without a letter, and every text when no language was learned
    get ``und`` with score 0. Repeated rows are scored each.
    """

    def identify(raw, offsets):
        starts, lengths, first = cut_windows(raw, offsets, _STEP)
        names, scores = [UNKNOWN] * (len(offsets) - 1), np.zeros(len(offsets) - 1)
        full = np.flatnonzero(np.diff(first))
        if len(full) and languages:
            total = np.add.reduceat(model.logits(model.read(raw, starts, lengths)), first[full], axis=0)
            for i, p in zip(full, softmax(total / np.diff(first)[full, None])):
                if any(map(str.isalpha, raw[offsets[i]:offsets[i + 1]].tobytes().decode())):
                    names[i], scores[i] = languages[p.argmax()], min(1.0, float(p.max()))
        return [pa.array(names, pa.string()), pa.array(scores)]

    return X.map_texts(docs, identify, "lang_pred string, score double")
