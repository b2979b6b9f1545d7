"""A small bridge for per-recording Python work over Arrow batches.

``map_rows`` runs a Python generator once per input row inside ``mapInArrow``
and writes the rows it yields, together with pass-through key columns, in
output batches bounded by bytes. Binary inputs arrive as zero-copy buffers, so
a recording's bytes are not copied before NumPy reads them. A pass directly
over the result of another runs in the same Python task, row by row, so what the
first makes only for the second (such as WAV chunks) never leaves that task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from audioframe.deploy import ship_package

# Upper bound on the bytes of one output Arrow batch.
DEFAULT_MAX_BATCH_BYTES = 8 << 20
# Spark's bound on the bytes of one input Arrow batch. Rows here carry whole
# recordings, so the bound is lowered to the output bound unless it was set.
INPUT_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARROW = {
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.StringType: pa.string(),
    T.BinaryType: pa.binary(),
    T.BooleanType: pa.bool_(),
    T.DoubleType: pa.float64(),
    T.TimestampNTZType: pa.timestamp("us"),
}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    return _ARROW[type(dt)]


def _value(arr: pa.Array, i: int):
    s = arr[i]
    if not s.is_valid:
        return None
    if pa.types.is_binary(arr.type) or pa.types.is_large_binary(arr.type):
        return s.as_buffer()
    return s.as_py()


RowFn = Callable[..., Iterable[tuple]]


@dataclass(frozen=True)
class _Pass:
    """How a result of :func:`map_rows` was made, for a pass that follows directly."""

    source: DataFrame
    keep: list[str]
    inputs: list[str]
    fields: list[T.StructField]
    make_fn: Callable[[], RowFn]


# Where a DataFrame keeps the pass that made it; any further transformation starts without it.
_MADE_BY = "_audioframe_pass"


class _Chained:
    """Row function of two passes: the second reads each row that the first yields."""

    def __init__(self, first: RowFn, second: RowFn, n_first: int, reads: list[tuple[bool, int]], kept: list[int]):
        self.first, self.second = first, second
        self.n_first, self.reads, self.kept = n_first, reads, kept

    def __call__(self, *values):
        own = values[self.n_first:]
        for made in self.first(*values[:self.n_first]):
            left = tuple(made[k] for k in self.kept)
            for out in self.second(*[made[i] if is_made else own[i] for is_made, i in self.reads]):
                yield left + tuple(out)

    def close(self):
        for fn in (self.second, self.first):
            _close(fn)


def _close(fn: RowFn) -> None:
    close = getattr(fn, "close", None)
    if close is not None:
        close()


def _chained(before: _Pass, keep: list[str], inputs: list[str], fields: list[T.StructField],
             make_fn: Callable[[], RowFn]) -> _Pass:
    """Two passes as one over the first one's source."""
    made = {f.name: i for i, f in enumerate(before.fields)}
    own = [c for c in dict.fromkeys(inputs) if c not in made]
    reads = [(True, made[c]) if c in made else (False, own.index(c)) for c in inputs]
    kept = [made[c] for c in keep if c in made]
    n_first, make_first = len(before.inputs), before.make_fn
    return _Pass(before.source, [c for c in keep if c not in made], before.inputs + own,
                 [before.fields[k] for k in kept] + fields,
                 lambda: _Chained(make_first(), make_fn(), n_first, reads, kept))


def map_rows(df: DataFrame, keep: Sequence[str], inputs: Sequence[str],
             out_fields: Sequence[T.StructField],
             fn: RowFn | None = None,
             make_fn: Callable[[], RowFn] | None = None,
             max_batch_bytes: int = DEFAULT_MAX_BATCH_BYTES,
             spread_key: str | None = None) -> DataFrame:
    """For each row, ``fn(*inputs)`` yields output tuples matching ``out_fields``.

    The result has the ``keep`` columns of the row followed by ``out_fields``;
    a row may give zero, one or many output rows. Only ``keep`` and ``inputs``
    are sent to Python. ``make_fn``, when given instead of ``fn``, is called
    once per task to build the row function, so a task can open one
    connection and reuse it for all its rows. With ``spread_key``, rows are
    first spread by that key when the input has too few partitions to keep
    every core busy (see :func:`spread`); give it only for inputs read
    straight from files.
    """
    if (fn is None) == (make_fn is None):
        raise ValueError("give exactly one of fn and make_fn")
    keep = list(keep)
    before = df.__dict__.get(_MADE_BY)
    if spread_key is not None:
        df, before = spread(df.select(*dict.fromkeys([*keep, *inputs])), spread_key), None
    this = _Pass(df, keep, list(inputs), list(out_fields), make_fn or (lambda: fn))
    if before is not None and not df.is_cached:
        this = _chained(before, keep, this.inputs, this.fields, this.make_fn)
    out = _run_pass(this, max_batch_bytes)
    names = keep + [f.name for f in out_fields]
    if out.columns != names:
        return out.select(*names)
    if len(set(names)) == len(names):
        setattr(out, _MADE_BY, this)
    return out


def _run_pass(this: _Pass, max_batch_bytes: int) -> DataFrame:
    df, keep, inputs, make_fn = this.source, this.keep, this.inputs, this.make_fn
    cols = list(dict.fromkeys(keep + inputs))
    schema = T.StructType([df.schema[c] for c in keep] + this.fields)
    names = [f.name for f in this.fields]
    types = [_arrow_type(f.dataType) for f in this.fields]
    sized = [isinstance(f.dataType, (T.BinaryType, T.StringType)) for f in this.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_fn = make_fn()
        try:
            for batch in batches:
                in_arrays = [batch.column(c) for c in inputs]
                take: list[int] = []
                values: list[list] = [[] for _ in names]
                size = 0
                for i in range(batch.num_rows):
                    for out in row_fn(*[_value(a, i) for a in in_arrays]):
                        take.append(i)
                        for k, v in enumerate(out):
                            values[k].append(v)
                            if sized[k] and v is not None:
                                size += len(v)
                        if size >= max_batch_bytes:
                            yield _emit(batch, keep, take, names, types, values)
                            take, values, size = [], [[] for _ in names], 0
                if take:
                    yield _emit(batch, keep, take, names, types, values)
        finally:
            _close(row_fn)

    ship_package(df.sparkSession)
    bound_input_batches(df.sparkSession)
    return df.select(*cols).mapInArrow(run, schema)


def bound_input_batches(spark, max_bytes: int = DEFAULT_MAX_BATCH_BYTES) -> None:
    """Bound Spark's input Arrow batches by bytes, unless the session already sets a bound.

    Several Arrow-batched stages may run chained in one task, each holding
    an input and an output batch in direct memory, so with multi-megabyte
    rows a record-count bound alone lets a task hold far more than it needs.
    """
    if spark.conf.get(INPUT_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(INPUT_BATCH_BYTES_CONF, str(max_bytes))


def spread(df: DataFrame, key: str, min_tasks: int | None = None) -> DataFrame:
    """Hash-partition rows by ``key`` when ``df`` has fewer partitions than ``min_tasks``.

    Per-row Python work (decoding, resampling) costs far more than moving a
    row, so a scan of a few large row groups would otherwise leave most
    cores idle. Inputs that already have enough partitions, as large scans
    do, are left alone and no shuffle is added. ``min_tasks`` defaults to
    the application's default parallelism.

    Use it on DataFrames read straight from files (scans, projections,
    filters): their partition count is known without running anything. Below
    a shuffle, adaptive execution would have to run the shuffle to count
    partitions, and the job would then run it again.
    """
    target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def deal(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition short rows that each stand for much work over four tasks a core.

    Spark sizes tasks by bytes and would put very many such rows into one.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, key)


def _emit(batch, keep, take, names, types, values) -> pa.RecordBatch:
    idx = pa.array(take, type=pa.int64())
    arrays = [batch.column(c).take(idx) for c in keep]
    arrays += [pa.array(v, type=t) for v, t in zip(values, types)]
    return pa.RecordBatch.from_arrays(arrays, names=list(keep) + list(names))
