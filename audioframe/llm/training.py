"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.byte_cnn import cut_windows


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, text and label of at most ``rows`` labelled documents, spread by a hash of the id.

    ``labels`` needs doc_id and label. The same tables give the same sample.
    The chosen labels are broadcast: their number is bounded by ``rows``.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sampled_windows(sample: DataFrame, step: int, most: int) -> pd.DataFrame:
    """Up to ``most`` windows spread over each sampled text: doc_id, label and the window's bytes.

    They are cut in the tasks that read the texts, so what is collected is
    bounded by the sample's rows, however long its texts are.
    """

    def cut(raw, offsets):
        starts, lengths, first = cut_windows(raw, offsets, step)
        count = np.diff(first)
        taken = np.minimum(count, most)
        bounds = np.concatenate([[0], np.cumsum(taken)])
        owner = np.repeat(np.arange(len(count)), taken)
        chosen = first[:-1][owner] + (2 * (np.arange(bounds[-1]) - bounds[:-1][owner]) + 1) * count[owner] // (2 * taken[owner])
        windows = pa.array([raw[a:a + n].tobytes() for a, n in zip(starts[chosen], lengths[chosen])], pa.binary())
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), windows)]

    found = X.map_texts(sample, cut, "windows array<binary>", ["doc_id", "label"])
    rows = found.select("doc_id", "label", F.posexplode("windows").alias("at", "window"))
    return rows.orderBy("doc_id", "label", "at", "window").toPandas()


def joined(windows: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' bytes one after another, with their starts and lengths."""
    lengths = np.array([len(w) for w in windows], np.int64)
    return np.frombuffer(b"".join(map(bytes, windows)), np.uint8), np.cumsum(lengths) - lengths, lengths
