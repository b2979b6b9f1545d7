"""Exact removal of byte strings that an earlier document already holds.

Every string of ``length`` bytes is filed under the least hash of the short
strings in it, so equal strings of any two documents meet in one bucket. A first
pass over bare hashes drops what only one document has. The rest meets as short
segments of text, whose suffixes are sorted to find the equal strings and the
first document of each. Only that document hears of it: what is shared and not
a document's own is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.suffix_groups import suffix_arrays

#: Text bytes behind one bucket, segment bytes of one anchor that are sorted as one text,
#: and bytes of many anchors' texts that are sorted side by side.
BUCKET_BYTES = 8 << 20
SORT_BYTES = 1 << 18
TOGETHER_BYTES = 1 << 20
#: How much of a string its anchor is chosen from.
ANCHOR_SHARE = 0.4

# The last bits of an anchor's hash tell its neighbours apart.
_POSITION = np.uint64(63)
_PACKED = ("docs", "keys", "starts", "sizes", "common", "bytes")


def segments(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: anchor keys, first starts and stops.

    The anchor of a string is the least of the hashes of its parts of a
    set length, so it depends on the string's bytes alone.
    """
    part = int(length * ANCHOR_SHARE)
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = X.eight_bytes(raw)
    n = len(raw) - part + 1
    h = np.full(n, part, np.uint64)
    for k in range(0, part, 8):
        at = min(k, part - 8)
        h = (h ^ words[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    h = (X.mix(h) & ~_POSITION) | (np.arange(n, dtype=np.uint64) & _POSITION)
    width, have = length - part + 1, 1
    while have < width:
        step = min(have, width - have)
        h, have = np.minimum(h[:-step], h[step:]), have + step
    first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    return X.mix(h[first] | _POSITION), first, np.append(first[1:], len(h))


def _split(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, and the 32 bits that tell keys of a bucket apart."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), keys.astype(np.uint32)


def _by_bucket(bucket: np.ndarray, columns: list[np.ndarray]):
    """(bucket, packed columns) for every bucket that occurs."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(bucket[rows[0]]), rows, [c[rows].tobytes() for c in columns]


def _anchors(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Per slice of documents and bucket: each document's anchors, packed."""

    def run(batches):
        with np.errstate(over="ignore"):
            for batch in batches:
                raw, offsets = X.text_buffer(batch.column(1))
                ids = batch.column(0).to_numpy()
                for a, b in X.slices(offsets, 8 * X.SLICE_BYTES):
                    keys = [segments(raw[offsets[i]:offsets[i + 1]], length)[0] for i in range(a, b)]
                    bucket, low = _split(np.concatenate(keys), buckets)
                    owner = np.repeat(ids[a:b], [len(k) for k in keys])
                    rows = [(k, *packed) for k, _, packed in _by_bucket(bucket, [owner, low])]
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("bucket", "docs", "keys"), r)) for r in rows],
                        pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("keys", pa.binary())]))

    return X.map_batches(docs, run, "bucket int, docs binary, keys binary")


def _joined(table: pa.Table, column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def _named(bucket: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One integer for a bucket and a key in it."""
    return (bucket.astype(np.int64) << 32) | low.astype(np.int64)


def _shared_anchors(table: pa.Table, crowd: int, buckets: int) -> pa.Table:
    """The documents' anchors that another one has too, packed per part of the documents.

    Those with more than ``crowd`` segments are packed apart.
    """
    docs, keys = _joined(table, "docs", np.int64), _joined(table, "keys", np.uint32)
    order = np.argsort(keys, kind="stable")
    docs, keys = docs[order], keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(keys)))
    several = np.minimum.reduceat(docs, new) < np.maximum.reduceat(docs, new) if len(new) else np.zeros(0, bool)
    shared, crowded = np.repeat(several, count), np.repeat(several & (count > crowd), count)
    names = _named(np.full(len(keys), table["bucket"][0].as_py()), keys)
    rows = []
    for kind, values in ((shared & ~crowded, keys.astype(np.int64)), (crowded, names)):
        for part, _, packed in _by_bucket(docs[kind] % buckets, [docs[kind], values[kind]]):
            rows.append((part, kind is crowded, *packed))
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.bool_(), pa.binary(), pa.binary()))],
                    ["part", "crowded", "docs", "keys"])


def _of_each(ids: np.ndarray, docs: np.ndarray, *values: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The values that belong to each id."""
    order = np.argsort(docs, kind="stable")
    low, high = np.searchsorted(docs[order], ids, "left"), np.searchsorted(docs[order], ids, "right")
    return [tuple(v[order[a:b]] for v in values) for a, b in zip(low, high)]


def _squeezed(data: bytes) -> bytes:
    """Text that travels between tasks, compressed, after its size."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _stretched(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _reduce(docs: np.ndarray, keys: np.ndarray, common: np.ndarray,
            texts: list[bytes]) -> tuple[dict[tuple[int, bytes], int], np.ndarray, np.ndarray, np.ndarray]:
    """Number equal segments: each one's number, the number of every row, its first document, and whether others have it."""
    number: dict[tuple[int, bytes], int] = {}
    same = np.array([number.setdefault(named, len(number)) for named in zip(keys.tolist(), texts)], np.int64)
    holder = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(holder, same, docs)
    others = np.zeros(len(number), bool)
    others[same[(docs != holder[same]) | common]] = True
    return number, same, holder, others


def _segment_rows(docs: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """Text segments around shared anchors, packed per part of the documents and bucket.

    Of equal segments only those of the part's first document are sent. The
    strings of a crowded anchor are segments of their own, filed under their own
    hashes, so equal ones still meet but the anchor's group is dealt out. Each
    document's runs of string starts with shared anchors go along as claims.
    """
    schema = pa.schema([("bucket", pa.int32()), ("claims", pa.binary())] + [(c, pa.binary()) for c in _PACKED])

    def cut(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[dict] = []
        if not texts.num_rows or not anchors.num_rows:
            return schema.empty_table()
        raw, offsets = X.text_buffer(_whole(texts["text"]))
        ids = texts["doc_id"].to_numpy()
        usual, large = (_of_each(ids, _joined(t, "docs", np.int64), _joined(t, "keys", np.int64))
                        for t in (anchors.filter(pc.invert(anchors["crowded"])), anchors.filter(anchors["crowded"])))
        with np.errstate(over="ignore"):
            for a, b in X.slices(offsets, 8 * X.SLICE_BYTES):
                out += _cut_slice(raw, offsets, ids, usual, large, a, b, length, buckets)
        return pa.Table.from_pylist(out, schema)

    return (docs.groupBy("part").cogroup(shared.groupBy("part"))
            .applyInArrow(cut, "bucket int, claims binary, " + ", ".join(f"{c} binary" for c in _PACKED)))


def _whole(column: pa.ChunkedArray) -> pa.Array:
    """A text column as one array of any size."""
    return pa.chunked_array([c.cast(pa.large_string()) for c in column.chunks], pa.large_string()).combine_chunks()


def _cut_slice(raw, offsets, ids, usual, large, a: int, b: int, length: int, buckets: int) -> list[dict]:
    """The packed rows of documents ``a`` to ``b``."""
    found, claims = [], []
    for i in range(a, b):
        if not len(usual[i][0]) and not len(large[i][0]):
            continue
        text = raw[offsets[i]:offsets[i + 1]]
        keys, first, stop = segments(text, length)
        bucket, low = _split(keys, buckets)
        crowded = np.isin(_named(bucket, low), large[i][0])
        known = np.isin(low, usual[i][0].astype(np.uint32)) & ~crowded
        size = (stop - first)[known] + length - 1
        found.append((bucket[known], np.full(len(size), ids[i]), low[known], first[known], size, first[known] + offsets[i]))
        if crowded.any():
            alone = np.flatnonzero(np.repeat(crowded, stop - first))
            bucket, low = _split(X.mix(X.hash_words(text, alone, alone + length)), buckets)
            found.append((bucket, np.full(len(alone), ids[i]), low, alone, np.full(len(alone), length), alone + offsets[i]))
        begin, end = _runs(np.repeat(known | crowded, stop - first))
        claims.append(np.stack([np.full(len(begin), ids[i]), begin, end], axis=1))
    if not found:
        return []
    bucket, owner, low, first, size, place = (np.concatenate(c) for c in zip(*found))
    texts = [raw[p:p + n].tobytes() for p, n in zip(place, size)]
    _, same, holder, others = _reduce(owner, _named(bucket, low), np.zeros(len(owner), bool), texts)
    sent = np.flatnonzero(owner == holder[same])
    out = [{"bucket": int(ids[a]) % buckets, "claims": np.concatenate(claims).astype(np.int64).tobytes(), **dict.fromkeys(_PACKED, b"")}]
    for k, rows, packed in _by_bucket(bucket[sent], [c[sent] for c in (owner, low, first, size.astype(np.int32), others[same])]):
        out.append({"bucket": k, "claims": b"", **dict(zip(_PACKED, (*packed, _squeezed(b"".join([texts[r] for r in sent[rows]])))))})
    return out


def first_holders(contents: list[bytes], keys: list[int], holders: np.ndarray, length: int) -> np.ndarray:
    """For every string start of every content in turn, the least holder of an equal string.

    Equal strings have equal keys, so each key's contents (which lie together)
    are sorted as a text of their own.
    """
    sizes = np.array([len(c) for c in contents])
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    # Separators sort as the byte 255, which no UTF-8 text has.
    symbols = text.astype(np.int64)
    symbols[begin + sizes] = 255
    starts = sizes - length + 1
    owner = np.repeat(np.arange(len(contents)), starts)
    at = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    nth = np.full(len(text), -1)
    nth[at] = np.arange(len(at))
    own_text = np.flatnonzero([i == 0 or keys[i - 1] != key for i, key in enumerate(keys)])
    order = nth[suffix_arrays(symbols, begin[own_text])]
    order = order[order >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)[at[order]]
    new = np.flatnonzero(np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)]))
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(holders[owner[order]], new), np.diff(np.append(new, len(order))))
    return out


def _first_held(table: pa.Table, length: int) -> pa.Table:
    """Runs of string starts within one bucket: the claimed ones, and those that no earlier document holds (``own``)."""
    docs, keys = _joined(table, "docs", np.int64), _joined(table, "keys", np.uint32)
    starts, sizes = _joined(table, "starts", np.int64), _joined(table, "sizes", np.int32).astype(np.int64)
    data, ends = b"".join(map(_stretched, filter(None, table["bytes"].to_pylist()))), np.cumsum(sizes)
    number, same, holder, others = _reduce(docs, keys, _joined(table, "common", bool), [data[e - n:e] for e, n in zip(ends, sizes)])
    named = list(number)
    contents = sorted(range(len(named)), key=named.__getitem__)
    least: list[np.ndarray] = [np.zeros(0, np.int64)] * len(named)
    batch, size = [], 0

    def sort():
        found = first_holders([named[c][1] for c in batch], [named[c][0] for c in batch], holder[batch], length)
        for c, part in zip(batch, np.split(found, np.cumsum([len(named[c][1]) - length + 1 for c in batch])[:-1])):
            least[c] = part

    for i, c in enumerate(contents):
        key = named[c][0]
        alone = (i == 0 or named[contents[i - 1]][0] != key) and (i + 1 == len(contents) or named[contents[i + 1]][0] != key)
        if alone and not others[c]:
            # A string of a crowded anchor that one document alone has.
            least[c] = np.full(len(named[c][1]) - length + 1, holder[c])
            continue
        if size >= TOGETHER_BYTES and named[batch[-1]][0] != key:
            sort()
            batch, size = [], 0
        batch.append(c)
        size += len(named[c][1]) + 1
    if batch:
        sort()
    rows = np.flatnonzero(docs == holder[same])
    count = sizes[rows] - length + 1
    row = np.repeat(rows, count)
    at = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    own = np.concatenate([np.zeros(0, np.int64), *[least[c] for c in same[rows]]]) == docs[row]
    row, at = row[own], at[own]
    new = np.ones(len(at), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    claims = _joined(table, "claims", np.int64).reshape(-1, 3)
    return pa.table({"doc_id": np.concatenate([claims[:, 0], docs[row[first]]]), "begin": np.concatenate([claims[:, 1], at[first]]),
                     "end": np.concatenate([claims[:, 2], at[last] + 1]), "own": np.arange(len(claims) + len(first)) >= len(claims)})


def _spans(size: int, begin: np.ndarray, end: np.ndarray, own: np.ndarray, length: int) -> list[dict[str, int]]:
    """Maximal byte runs of a text under the strings that are claimed and not its own."""
    marks = np.zeros((2, size + 1), np.int64)
    np.add.at(marks, (own.astype(np.int64), np.minimum(begin, size)), 1)
    np.add.at(marks, (own.astype(np.int64), np.minimum(end, size)), -1)
    claimed, held = np.cumsum(marks, axis=1) > 0
    at = np.flatnonzero(claimed & ~held)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > length)
    opened, closed = at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)] + length
    return [{"begin": x, "end": min(y, size)} for x, y in zip(opened.tolist(), closed.tolist())]


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in an earlier document.

    ``docs`` needs doc_id and text; other columns are ignored. Earlier means a
    smaller doc_id. Texts are UTF-8 bytes, and strings are judged on the input.
    Columns: doc_id, n_bytes, removed (maximal runs of begin and end) and
    kept_text (the remaining bytes, which may cut a character). Null and empty
    texts have no bytes. Rows without a doc_id are left whole, and rows that
    repeat one are not held against each other.
    """
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    part = F.pmod("doc_id", F.lit(buckets)).alias("part")
    # Texts meet their anchors, and later their runs, in parts of about a bucket's size; both use one shuffle.
    named = docs.where("doc_id IS NOT NULL").select(part, "doc_id", "text")
    # A segment has less than twice the length, so the segments of an anchor fit one sort.
    crowd = SORT_BYTES // (2 * length)
    shared = (_anchors(named.select("doc_id", "text"), length, buckets).groupBy("bucket")
              .applyInArrow(lambda t: _shared_anchors(t, crowd, buckets), "part long, crowded boolean, docs binary, keys binary"))
    runs = (_segment_rows(named, shared, length, buckets)
            .groupBy("bucket").applyInArrow(lambda t: _first_held(t, length), "doc_id long, begin long, end long, own boolean")
            .select(part, "doc_id", "begin", "end", "own"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("removed", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.binary())])

    def cut(ids: pa.Array, texts: pa.Array, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        raw, offsets = X.text_buffer(texts)
        removed, kept = [], []
        for i, own in enumerate(found):
            text = raw[offsets[i]:offsets[i + 1]]
            spans = _spans(len(text), *own, length) if len(own[0]) else []
            bounds = [0, *[x for s in spans for x in (s["begin"], s["end"])], len(text)]
            removed.append(spans)
            kept.append(b"".join(text[x:y].tobytes() for x, y in zip(bounds[::2], bounds[1::2])))
        return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(offsets)), pa.array(removed, schema.field(2).type),
                                           pa.array(kept, pa.binary())], schema=schema)

    def cut_part(texts: pa.Table, held: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return schema.empty_table()
        found = _of_each(texts["doc_id"].to_numpy(), *[held[c].to_numpy() for c in ("doc_id", "begin", "end", "own")])
        return pa.Table.from_batches([cut(texts["doc_id"].combine_chunks(), _whole(texts["text"]), found)])

    def keep_whole(batches):
        none = (np.zeros(0, np.int64),) * 3
        for batch in batches:
            yield cut(batch.column(0), batch.column(1), [none] * batch.num_rows)

    columns = "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept_text binary"
    return (named.groupBy("part").cogroup(runs.groupBy("part")).applyInArrow(cut_part, columns)
            .unionAll(X.map_batches(docs.where("doc_id IS NULL"), keep_whole, columns)))
