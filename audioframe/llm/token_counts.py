"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches of about equal bytes and only the lengths leave
the task. A long text is cut at single spaces between two ASCII letters or
digits. No piece spans such a place and the normaliser changes nothing there,
so the parts' counts add up to the count of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X

#: Characters encoded in one call, and the length from which a text is cut.
BATCH_CHARS = 1 << 18
PART_CHARS = 1 << 16

# Encoders of a worker process by file name.
_encoders: dict = {}

_CUT = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` at the first safe space after every ``size`` characters.

    The space itself is dropped: the encoder puts one before every text.
    """
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_tokens(encoder, texts: list[str]) -> np.ndarray:
    """Tokens of each text, encoded in batches of about ``BATCH_CHARS``."""
    counts = np.zeros(len(texts), np.int64)
    batch, owners, size = [], [], 0

    def encode():
        lengths = [len(ids) for ids in encoder.encode(batch, num_threads=1)]
        np.add.at(counts, owners, lengths)

    for i, text in enumerate(texts):
        for part in parts(text) if text else ():
            batch.append(part)
            owners.append(i)
            size += len(part)
            if size >= BATCH_CHARS:
                encode()
                batch, owners, size = [], [], 0
    if batch:
        encode()
    return counts


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """n_bytes, n_tokens and over_limit (n_tokens > limit) of every text, with its doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty: 0 bytes and 0 tokens. Begin, end and other special tokens
    are not added, and their strings inside a text are ordinary text. Repeated
    rows are counted each. ``model_path`` is a SentencePiece model file that
    the driver can read; Spark sends it to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]

    def count(raw, offsets):
        from sentencepiece import SentencePieceProcessor

        if name not in _encoders:
            _encoders[name] = SentencePieceProcessor(model_file=SparkFiles.get(name))
        return [pa.array(np.diff(offsets)), pa.array(count_tokens(_encoders[name], X.texts(raw, offsets)))]

    counted = X.map_texts(docs, count, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
