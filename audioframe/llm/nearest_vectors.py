"""Nearest vectors by inner product, with candidates given up from some of their dimensions.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance, and a random rotation spreads every vector
evenly over the dimensions. Vectors are filed under the nearest of a few centres.
A query scans the lists around it in blocks of columns: after each block, the
distance so far says how large the whole one will be, and a test against the
query's bound gives a candidate up. The bound holds from the start, because it is
a distance that enough vectors of a sample keep; a query without one scans all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audioframe.llm import text as X
from audioframe.llm.storage import stored

#: Vectors from which centres, bounds and the number of lists to scan are learnt: a
#: quarter of them all, up to this many.
SAMPLE_VECTORS = 8192
#: Most centres, and vectors or queries in one block.
MAX_LISTS = 1024
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
#: Columns scanned between two tests, how far an estimate may exceed the bound
#: (falling with the root of the dimensions seen), and the share of near vectors
#: whose lists a query must reach.
COLUMNS, SLACK, REACH = 16, 1.5, 0.98

_PAIRS = pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


@dataclass(frozen=True)
class Index:
    """What is learnt from the sample: the rotation, the centres and how many lists to scan."""

    length: float
    rotation: np.ndarray
    centres: np.ndarray
    lists: int
    sample: np.ndarray
    sample_lists: np.ndarray

    def turned(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """The vectors with their extra coordinate, rotated; a query's is 0."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.length - (vectors * vectors).sum(axis=1), 0))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two blocks."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def fit_index(sample: np.ndarray, length: float, n: int, k: int) -> Index:
    """Learn an index for ``n`` vectors of at most ``length`` (squared) from some of them."""
    rng = np.random.default_rng(12)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
    index = Index(length, rotation, np.zeros((0, 0)), 1, sample, np.zeros(0, np.int64))
    turned = index.turned(sample)
    centres = turned[rng.permutation(len(turned))[:min(MAX_LISTS, 1 + int(n ** 0.5) // 4)]]
    for _ in range(10):
        near = distances(turned, centres).argmin(axis=1)
        held = np.bincount(near, minlength=len(centres))
        sums = np.zeros(centres.shape)
        np.add.at(sums, near, turned)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres).astype(np.float32)
    near = distances(turned, centres).argmin(axis=1)
    asked = sample[:512]
    products = asked @ sample.T
    products[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-products, axis=1)[:, :k]
    order = distances(index.turned(asked, queries=True), centres).argsort(axis=1)
    place = np.take_along_axis(order.argsort(axis=1), near[best], axis=1)
    reached = np.array([(place < lists).mean() for lists in range(1, len(centres) + 1)])
    return Index(length, rotation, centres, 1 + int(np.argmax(reached >= REACH)), sample, near)


def scan(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that no test gives up, by their places in the two blocks.

    While many candidates are left, all pairs advance together; then each goes on alone.
    """
    size, sums, seen = queries.shape[1], np.zeros((len(queries), len(vectors)), np.float32), 0

    def limit(bound):
        return bound * (1 + (SLACK / seen ** 0.5 if seen < size else 1e-4)) ** 2 * seen / size + 1e-6

    while True:
        sums += distances(queries[:, seen:seen + COLUMNS], vectors[:, seen:seen + COLUMNS])
        seen = min(seen + COLUMNS, size)
        alive = sums <= limit(bounds)[:, None]
        if seen == size or alive.mean() < 0.05:
            break
    q, v = np.nonzero(alive)
    left = sums[q, v]
    while seen < size and len(q):
        step = queries[q, seen:seen + COLUMNS] - vectors[v, seen:seen + COLUMNS]
        left += (step * step).sum(axis=1)
        seen = min(seen + COLUMNS, size)
        near = left <= limit(bounds[q])
        q, v, left = q[near], v[near], left[near]
    return q, v


def _matrix(column: pa.Array, kind: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size)


def _packed(vectors: DataFrame, size: int, kind: str) -> DataFrame:
    """vec_id and the vector's bytes, without vectors that are null, zero, of another size or not finite."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    good = vectors.where((F.size("embedding") == size) & whole & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())

    def pack(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().astype(kind) + 0.0
            data = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(size * np.dtype(kind).itemsize), batch.num_rows, [None, pa.py_buffer(values.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), data.cast(pa.binary())], ["vec_id", "vector"])

    return X.map_batches(good.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), pack, "vec_id long, vector binary")


def _blocks(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The rows of each list packed in blocks of about ``limit``, and the number of blocks of every list."""
    counts = rows.groupBy("list").agg(F.ceil(F.count("*") / limit).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vector"), "blocks").cast("int")
    packed = rows.join(F.broadcast(counts), "list").groupBy("list", block.alias("block")).agg(
        F.collect_list(F.struct(*[c for c in rows.columns if c != "list"])).alias("rows"))
    return packed, counts


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables need vec_id and embedding; other columns are ignored. A query
    never finds the row of its own vec_id. Columns: query_id, rank (from 1),
    vec_id and score, the inner product in double precision. Equal scores rank
    by vec_id. Rows whose vector is null, all zero, holds null or a number that
    is not finite, or has another size than most take no part. The search is
    approximate: see ``REACH`` and ``SLACK``. Equal vectors are searched once.
    No usable vector or query gives no rows.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return empty
    size = usual.n
    kind = "<f8" if isinstance(vectors.schema["embedding"].dataType.elementType, T.DoubleType) else "<f4"
    # Of equal vectors only the first k + 1 ids can be among a query's k nearest other rows.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(_packed(vectors, size, kind).withColumn("nth", first).where(F.col("nth") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = stored(_packed(queries, size, kind), "vector-queries")

    def lengths(batches):
        for batch in batches:
            rows = _matrix(batch.column(0), kind, size).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array((rows * rows).sum(axis=1))], ["length"])

    about = distinct.select("vector").mapInArrow(lengths, "length double").agg(F.count("*"), F.max("length")).first()
    if not about[0]:
        return empty
    rows = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(min(SAMPLE_VECTORS, 1 + about[0] // 4)).collect()
    index = fit_index(_matrix(pa.array([r[0] for r in rows]), kind, size).astype(float), about[1], about[0], k)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                turned = index.turned(_matrix(batch.column(0), kind, size).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distances(turned, index.centres).argmin(axis=1).astype(np.int32)), batch.column(0), batch.column(1),
                     pa.array([row.tobytes() for row in turned], pa.binary())], ["list", "vector", "ids", "turned"])

    def ask(batches):
        for batch in batches:
            for part in (batch.slice(i, BLOCK_QUERIES) for i in range(0, batch.num_rows, BLOCK_QUERIES)):
                own = _matrix(part.column(0), kind, size).astype(float)
                turned = index.turned(own, queries=True)
                order = distances(turned, index.centres).argsort(axis=1)
                scanned = np.ones(order.shape, bool)
                bounds = np.full(len(own), np.inf)
                if len(index.sample) > k:
                    # The k + 1 nearest of the sample hold k rows besides the query's own.
                    products = own @ index.sample.T
                    known = np.argpartition(-products, k, axis=1)[:, :k + 1]
                    least = np.take_along_axis(products, known, axis=1).min(axis=1)
                    bounds = np.maximum((own * own).sum(axis=1) + index.length - 2 * least, 0)
                    np.put_along_axis(scanned, order[:, index.lists:], False, axis=1)
                    np.put_along_axis(scanned, index.sample_lists[known], True, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([np.flatnonzero(row).astype(np.int32) for row in scanned], pa.list_(pa.int32())),
                     pa.array([row.tobytes() for row in turned], pa.binary()), pa.array(bounds)],
                    ["vector", "query", "lists", "turned", "bound"])

    def search(batches):
        for batch in batches:
            for held, asking in zip(batch.column(0), batch.column(1)):
                held, asking = held.values, asking.values
                q, v = scan(_matrix(asking.field("turned"), "<f4", size + 1), asking.field("bound").to_numpy(),
                            _matrix(held.field("turned"), "<f4", size + 1))
                a, b = (_matrix(side.field("vector"), kind, size).astype(float) for side in (asking, held))
                score = np.concatenate([np.zeros(0)] + [np.einsum("ij,ij->i", a[q[i:i + 65536]], b[v[i:i + 65536]])
                                                        for i in range(0, len(q), 65536)])
                ids = held.field("ids")
                least = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
                order = np.lexsort((least[v], -score, q))
                nth = np.arange(len(q)) - np.searchsorted(q[order], q[order])
                best = order[nth <= k]
                yield pa.RecordBatch.from_arrays([asking.field("query").take(pa.array(q[best])), ids.take(pa.array(v[best])),
                                                  pa.array(score[best])], schema=_PAIRS)

    filed = stored(X.map_batches(distinct.select("vector", "ids"), file, "list int, vector binary, ids array<long>, turned binary"), "vector-lists")
    held, parts = _blocks(filed, BLOCK_VECTORS)
    named = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    probes = stored(X.map_batches(named, ask, "vector binary, query long, lists array<int>, turned binary, bound double")
                    .select(F.explode("lists").alias("list"), "vector", "query", "turned", "bound"), "vector-probes")
    asking = (_blocks(probes, BLOCK_QUERIES)[0].select("list", F.col("rows").alias("asking"))
              .join(F.broadcast(parts), "list").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))))
    found = X.map_batches(held.join(asking, ["list", "block"]).select("rows", "asking"), search, "query long, ids array<long>, score double")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (found.select("query", F.explode("ids").alias("vec_id"), "score").withColumn("nth", F.row_number().over(order))
            .where(F.col("nth") <= k + 1).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(named, "vector").join(best, "query")
            .select("query_id", F.posexplode(others).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score"))
