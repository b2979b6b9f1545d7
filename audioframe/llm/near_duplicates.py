"""Near-duplicate documents by MinHash over word shingles.

Each text's distinct shingles are hashed once and dealt to bins; the least
hash of a bin is one value of the signature (one-permutation hashing), and an
empty bin takes the value of a filled one chosen by a hash sequence that all
texts share (optimal densification). Texts that agree on a whole band of the
signature share a bucket. A bucket gives one candidate edge per member, to its
smallest document, so candidates grow with the rows and not with their pairs.
Documents connected by candidate edges form a family, and only within a family
are full shingle sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.components import connected_components
from audioframe.llm.storage import stored

#: Bands and signature values in a band. A pair at a similarity of 0.8 shares no
#: band once in 1.6 million pairs.
BANDS, BAND_VALUES = 36, 5

#: Documents of a family compared in one task; larger families are cut into blocks.
BLOCK_DOCS = 1024

# Texts meet ids in a join that hashes the ids, at every size: they are neither broadcast nor sorted.
_HASH_IDS = "shuffle_hash"
_BINS = BANDS * BAND_VALUES
_ODD = np.uint64(0x9E3779B97F4A7C15)
_DONORS = np.random.default_rng(20).integers(0, _BINS, (64 * _BINS, _BINS), dtype=np.int16)


def shingle_hashes(raw: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    raw = X.lower_ascii(raw)
    starts, ends, first = X.find_words(raw, offsets, X.NOT_WHITE)
    word = X.hash_words(raw, starts, ends)
    shingle = word
    for k in range(1, words):
        shingle = X.mix(shingle[:-1] * _ODD + word[k:]) if len(shingle) > 1 else shingle[:0]
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(shingle[a:b - words + 1])
        else:
            whole = word[a:min(a + 1, b)]
            for k in range(a + 1, b):
                whole = X.mix(whole * _ODD + word[k:k + 1])
            yield whole


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash values of a sorted, non-empty shingle set."""
    bins = (((shingles >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    values, filled = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    if len(first) == 1:
        values[:] = shingles[0]
        return values
    own, empty, at = values.copy(), np.flatnonzero(~filled), 0
    while len(empty):
        donors = _DONORS[at % len(_DONORS):at % len(_DONORS) + 32, empty]
        found = filled[donors]
        done = found.any(axis=0)
        values[empty[done]] = own[donors[found.argmax(axis=0), np.arange(len(empty))][done]]
        empty, at = empty[~done], at + 32
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a signature."""
    bands = values.reshape(BANDS, BAND_VALUES)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        key = X.mix(key * _ODD + bands[:, k])
    return key


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit id of the shingle set, and its band keys."""

    def sketch(raw, offsets):
        sizes, ids, keys = [], [], []
        for s in shingle_hashes(raw, offsets, words):
            sizes.append(len(s))
            ids.append((int(X.mix(s).sum()), int(X.mix(s ^ _ODD).sum())))
            keys.append(band_keys(signature(s)) if len(s) else np.zeros(0, np.uint64))
        bounds = np.cumsum([0, *map(len, keys)])
        set_id = np.array(ids, np.uint64).view(np.int64)
        return [pa.array(sizes, pa.int64()), pa.array(set_id[:, 0]), pa.array(set_id[:, 1]),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))]

    return X.map_texts(docs, sketch, "n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id and the whole shingle set as packed 64-bit hashes."""

    def pack(raw, offsets):
        return [pa.array([s.tobytes() for s in shingle_hashes(raw, offsets, words)], pa.binary())]

    return X.map_texts(docs, pack, "shingles binary")


def linked_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the documents whose sets are similar enough, directly or in steps.

    Every document is held against all those not yet connected to it, by
    looking their shingles up in a table of its own.
    """
    sizes = np.array([len(s) for s in sets])
    token, start = np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes) - sizes
    table = np.zeros(token.max() + 1, np.int32)
    group, out = np.arange(len(ids)), []
    for i in range(len(ids)):
        if (group == group[i]).all():
            break
        own = token[start[i]:start[i] + sizes[i]]
        table[own] = 1
        both = np.add.reduceat(table[token], start).astype(np.int64)
        table[own] = 0
        near = 100 * both >= percent * (sizes + sizes[i] - both)
        for j in np.flatnonzero(near & (group != group[i])):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((int(ids[i]), int(ids[j])))
    return out


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents
    are linked if 100 * shared shingles >= percent * shingles of either. The
    result has one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, or its own) and kept (doc_id =
    component_id). Null and empty texts have no shingles and no links. Rows
    that repeat a doc_id count as one document and get the same component. A
    row without a doc_id stays alone: component_id is null and kept is true.
    """
    rows = stored(sketches(docs, words), "near-duplicate-sketches")
    full = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = same.select(F.col("first_id").alias("doc_id"), "set_a", "set_b")

    buckets = (full.join(firsts, ["doc_id", "set_a", "set_b"]).select("doc_id", F.explode("bands").alias("band")))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    star = buckets.join(hubs, "band").where("doc_id > hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    families = stored(connected_components(star).withColumnRenamed("node", "doc_id"), "near-duplicate-families")

    links = connected_components(
        _links(docs, families, words, percent)
        .unionAll(full.join(same, ["set_a", "set_b"]).where("doc_id > first_id")
                  .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return (rows.select("doc_id", "n_shingles")
            .join(links.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found by comparing full sets within each family, block against block."""
    blocks = (families.groupBy("component").count()
              .select("component", F.ceil(F.col("count") / BLOCK_DOCS).cast("int").alias("blocks")))
    placed = families.join(blocks, "component")
    sets = shingle_sets(docs.join(families.select("doc_id").hint(_HASH_IDS), "doc_id", "left_semi"), words)
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    met = (sets.join(placed, "doc_id")
           .withColumn("own", own)
           .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
           .where("blocks = 1 OR own <> other")
           .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                   "doc_id", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"].combine_chunks()]
        found = linked_within(table["doc_id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return met.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but the first document of every near-duplicate group.

    All columns are kept. Of rows that repeat a doc_id one stays; rows without
    a doc_id all stay.
    """
    found = stored(near_duplicates(docs, words, percent), "near-duplicates")
    ids = found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept"))
    dropped, repeated = ids.where("NOT kept OR n > 1"), ids.where("kept AND n > 1")
    out = docs.join(dropped.select("doc_id").hint(_HASH_IDS), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return out
    return out.unionAll(docs.join(repeated.select("doc_id").hint(_HASH_IDS), "doc_id", "left_semi")
                        .select(*docs.columns).dropDuplicates(["doc_id"]))
