"""Shards of near-equal bytes by splitting document metadata like a k-d tree.

A node holding several shards is cut at the weighted median of its widest
dimension, so documents of similar size, language and source stay together.
Every dimension ends in a hash of the text and then of the id. Equal values can
therefore be cut anywhere, and equal texts lie side by side.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audioframe.llm.storage import stored

#: A dimension's keys: 16 bits of value, 22 of the text's hash and 24 of the id's.
_VALUE, _TEXT, _ID = 16, 22, 24
_KEY_BITS = _VALUE + _TEXT + _ID
#: Bits of a key that one histogram settles.
_STEP = 12
#: A cut is settled once it is at most this share of a shard off.
_TOLERANCE = 0.0005
_DIMENSIONS = ("size", "lang", "source")
_PARTS = 64


@dataclass
class _Node:
    shards: int
    first: int  # number of its first shard
    dimension: int = 0
    want: float = 0.0  # bytes that go left
    low: int = 0  # the cut lies in [low, low + 2 ** bits)
    below: int = 0  # bytes under low
    bits: int = _KEY_BITS


def _coordinates(docs: DataFrame, order: str | None) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    tie = (F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << _TEXT)), _ID)
           .bitwiseOR(F.pmod(F.xxhash64("doc_id", text), F.lit(1 << _ID))))
    top = (1 << _VALUE) - 1
    values = {
        "size": F.least(F.lit(top), (F.log2(size.cast("double")) * (1 << 11)).cast("long")),
        "lang": F.pmod(F.xxhash64("lang"), F.lit(top + 1)), "source": F.pmod(F.xxhash64("source"), F.lit(top + 1))}
    turn = [F.col(order).alias("turn")] if order else []
    return docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *turn, F.array(
        *[F.shiftleft(values[d].cast("long"), _TEXT + _ID).bitwiseOR(tie) for d in _DIMENSIONS]).alias("keys"))


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              order: str | None = None) -> DataFrame:
    """Deal every row to one of ``shards`` shards, or as many as ``target_bytes`` each asks for.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored. A
    row weighs the UTF-8 bytes of its text plus 1; a null text has no bytes.
    Columns: doc_id, size, text_crc32 (of the UTF-8 bytes), shard from 0 and
    slot, gapless from 0 in each shard. Nulls are values like any other.
    Repeated rows are dealt each; rows equal in id and text share a shard. An
    empty table gives no rows. ``order`` names a column of the form that
    :func:`audioframe.llm.mixing.reading_order` makes; slots then follow it.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    spark = docs.sparkSession
    rows = stored(_coordinates(docs, order), "shard-coordinates")
    kept = [c for c in rows.columns if c != "keys"]
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    rows = rows.withColumn("shard", F.lit(0))
    nodes = {0: _Node(shards, 0)}
    while any(n.shards > 1 for n in nodes.values()):
        open_nodes = {k: n for k, n in nodes.items() if n.shards > 1}
        _choose(rows, open_nodes)
        while _narrow(rows, open_nodes):
            pass
        cuts = _small_table(spark, "shard int, dimension int, cut long, right int",
                            [(k, n.dimension, n.low, k + n.shards // 2) for k, n in open_nodes.items()])
        rows = stored(
            rows.join(F.broadcast(cuts), "shard", "left")
            .withColumn("shard", F.when(F.get("keys", F.col("dimension")) >= F.col("cut"), F.col("right"))
                        .otherwise(F.col("shard")))
            .select(*kept, "keys", "shard"), "shard-level")
        nodes = {k: n for k, n in nodes.items() if n.shards == 1}
        for k, n in open_nodes.items():
            left = n.shards // 2
            nodes |= {k: _Node(left, k), k + left: _Node(n.shards - left, k + left)}
    return _slots(rows)


def _small_table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """A table of constants, planned without a job of its own."""
    names = [field.split()[0] for field in schema.split(", ")]
    data = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(data), f"array<struct<{schema}>>")))


def _choose(rows: DataFrame, nodes: dict[int, _Node]) -> None:
    """Set each node's widest dimension, as a share of the dimension's whole range, and its left bytes."""
    value = [F.shiftright(F.get("keys", F.lit(k)), _TEXT + _ID) for k in range(len(_DIMENSIONS))]
    ranges = rows.groupBy("shard").agg(F.sum("size"), *[F.min(v) for v in value], *[F.max(v) for v in value]).collect()
    d = len(_DIMENSIONS)
    whole = [max(1, max(r[2 + d + k] for r in ranges) - min(r[2 + k] for r in ranges)) for k in range(d)] if ranges else []
    for r in ranges:
        if n := nodes.get(r[0]):
            n.dimension = max(range(d), key=lambda k: (r[2 + d + k] - r[2 + k]) / whole[k])
            n.want = r[1] * (n.shards // 2) / n.shards


def _narrow(rows: DataFrame, nodes: dict[int, _Node]) -> bool:
    """Settle the next bits of every node's cut from one histogram; false when all are settled."""
    still = {k: n for k, n in nodes.items() if n.bits > 0}
    if not still:
        return False
    ranges = _small_table(
        rows.sparkSession, "shard int, dimension int, low long, high long, rest int",
        [(k, n.dimension, n.low, n.low + (1 << n.bits), max(0, n.bits - _STEP)) for k, n in still.items()])
    key = F.get("keys", F.col("dimension"))
    bars = (rows.join(F.broadcast(ranges), "shard").where((key >= F.col("low")) & (key < F.col("high")))
            .groupBy("shard", F.expr("shiftright(keys[dimension] - low, rest)").alias("bar"))
            .agg(F.sum("size").alias("size"), F.min(key).alias("least"), F.max(key).alias("most")).collect())
    for k, n in still.items():
        rest = max(0, n.bits - _STEP)
        own = sorted((r for r in bars if r.shard == k), key=lambda r: r.bar)
        for bar in own:
            if n.below + bar.size > n.want or bar is own[-1]:
                n.low += bar.bar << rest
                break
            n.below += bar.size
        n.bits = rest
        if own and (bar.least == bar.most or bar.size <= _TOLERANCE * n.want / (n.shards // 2)):
            # The bar's keys go to one side, whichever is nearer to the wanted bytes.
            n.low += (1 << rest) if n.want - n.below > n.below + bar.size - n.want else 0
            n.bits = 0
    return True


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard, part by part, so that no task sorts a whole shard."""
    part, within = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(_PARTS)), ["doc_id", "text_crc32"]
    if "turn" in rows.columns:
        # The top 6 bits of a block's hash cut each pass into parts that keep the order.
        part, within = F.col("turn.pass") * _PARTS + F.shiftright("turn.block", 58) + _PARTS // 2, ["turn", *within]
    rows = rows.withColumn("part", part.cast("int"))
    counts = rows.groupBy("shard", "part").count()
    before = counts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
                                             - F.col("count")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*within))
    return (rows.withColumn("nth", nth).join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("slot")))
