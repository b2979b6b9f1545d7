"""Bytes, words and word hashes of Arrow text columns, vectorised in NumPy.

Word arrays are built for a slice of documents at a time (:func:`slices`), so
a task's memory follows the slice size and the longest single text, not the
Arrow batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from audioframe.deploy import ship_package

#: Text bytes worked on at once, unless a single text is longer.
SLICE_BYTES = 1 << 20

#: Space and the control characters tab to carriage return separate words.
NOT_WHITE = np.ones(256, dtype=bool)
NOT_WHITE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

# Words longer than this are hashed one by one.
_LONG_WORD = 256
_TAIL = [np.uint64((1 << (8 * k)) - 1) for k in range(8)] + [np.uint64(2 ** 64 - 1)]
_MASKS = np.array(_TAIL, dtype=np.uint64)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def map_texts(docs: DataFrame, fn: Callable[[np.ndarray, np.ndarray], list[pa.Array]], fields: str,
              keep: Iterable[str] = ("doc_id",), size: int | None = None) -> DataFrame:
    """The ``keep`` columns of every row and the ``fields`` (DDL) that ``fn`` makes of its text.

    ``fn`` gets the texts of a slice of rows as bytes and offsets. Only the
    kept columns and the text are sent to Python. A kept column that has the
    name of a new field is replaced by it.
    """
    new = T.StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    schema = T.StructType([docs.schema[c] for c in keep] + new.fields)

    def run(batches):
        with np.errstate(over="ignore"):
            for batch in batches:
                raw, offsets = text_buffer(batch.column("text"))
                for a, b in slices(offsets, size or SLICE_BYTES):
                    made = fn(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).slice(a, b - a) for c in keep] + made, schema.names)

    return map_batches(docs.select(*dict.fromkeys([*keep, "text"])), run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def texts(raw: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The slice's texts as strings."""
    data = raw.tobytes()
    return [data[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null has no bytes."""
    if not (pa.types.is_string(column.type) or pa.types.is_large_string(column.type)):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` text bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[raw]


def find_words(raw: np.ndarray, offsets: np.ndarray,
               member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``member`` bytes within each text.

    Returns the words' starts and ends in ``raw``, and the n + 1 positions at
    which each text's words begin.
    """
    inside = member[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    opens[full] = inside[full]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def eight_bytes(raw: np.ndarray) -> np.ndarray:
    """A view giving the 8 bytes from each position on as one integer; pads the end with zeros."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    return np.ndarray((len(raw) + 1,), "<u8", padded, strides=(1,))


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range that depends on its bytes alone."""
    words = eight_bytes(raw)
    length = ends - starts
    out = mix(length.astype(np.uint64) ^ (words[starts] & _MASKS[np.minimum(length, 8)]))
    rest = np.flatnonzero((length > 8) & (length <= _LONG_WORD))
    at = 8
    while len(rest):
        part = words[starts[rest] + at] & _MASKS[np.minimum(length[rest] - at, 8)]
        out[rest] = mix(out[rest] * np.uint64(0x9E3779B97F4A7C15) + part)
        at += 8
        rest = rest[length[rest] > at]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(raw[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    return out
