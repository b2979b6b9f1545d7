"""A prefix trie over conversations that open with the turns of a shared one.

A run of turns has a fingerprint that can be combined: with n turns and the sum
of each turn's hash times a base to the power of its place, ``a`` followed by
``b`` is (n_a + n_b, sum_a + base^n_a * sum_b) modulo a prime. The fingerprint of
every prefix of a rebuilt conversation therefore follows from the shared head and
the conversation's own turns, and no rebuilt text is ever made.

Prefixes with one fingerprint form a node. Its members must also agree on the
digest of their last turn; if any do not, other bases are taken. As the digest
also fixes the fingerprint of the prefix before it, equal fingerprints then mean
equal turns all the way up.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.storage import stored

#: Fingerprints are sums modulo this prime, one for each base.
PRIME = (1 << 31) - 1
BASES = ((1103515245, 69069, 1664525), (22695477, 134775813, 214013), (16807, 48271, 630360016))

#: Turns numbered together; a longer conversation is split at these turn numbers.
BLOCK_TURNS = 4096
#: Conversation ids joined in one string before a node's strings are hashed in order.
BLOCK_IDS = 4096

SHARED_TURNS = 3
_SUMS = ("f0", "f1", "f2")
_NODE = ("depth", *_SUMS)


def _power(base: int, n: Column) -> Column:
    """``base`` to the power of a whole number below 2^30, modulo the prime: one factor for every six bits."""
    out = F.lit(1).cast("long")
    for bits in range(0, 30, 6):
        factors = F.expr(f"array({', '.join(f'{pow(base, k << bits, PRIME)}L' for k in range(64))})")
        out = out * F.get(factors, F.shiftright(n, bits).bitwiseAND(63).cast("int")) % PRIME
    return out


def _place(digest: str, base: int, at: Column) -> Column:
    """What a turn adds to a fingerprint when it stands at place ``at``."""
    return F.pmod(F.xxhash64(digest, F.lit(base)), F.lit(PRIME)) * _power(base, at) % PRIME


def numbered_turns(conversations: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Every turn with its place from 1, its words, and the fingerprint and words of the prefix it ends.

    Turns are first numbered and summed within blocks, then the blocks of a
    conversation are combined, so a very long one is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62)).alias("block"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    block = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "digest")
    upto = block.rowsBetween(Window.unboundedPreceding, 0)
    local = turns.withColumn("at", F.row_number().over(block).cast("long"))
    for name, base in zip(_SUMS, bases):
        local = local.withColumn(name, F.sum(_place("digest", base, F.col("at"))).over(upto) % PRIME)
    local = local.withColumn("upto", F.sum("words").over(upto))

    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (local.groupBy("conv_id", "block").agg(F.max("at").alias("n"), F.sum("words").alias("w"),
                                                    *[F.max_by(s, "at").alias(s) for s in _SUMS])
              .withColumn("n", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .withColumn("w", F.coalesce(F.sum("w").over(earlier), F.lit(0))))
    for name, base in zip(_SUMS, bases):
        blocks = blocks.withColumn(f"b{name}", F.coalesce(F.sum(F.col(name) * _power(base, F.col("n")) % PRIME).over(earlier), F.lit(0)))
    joined = local.join(blocks.drop(*_SUMS), ["conv_id", "block"])
    return joined.select("conv_id", (F.col("n") + F.col("at")).alias("at"), "digest", "words", (F.col("w") + F.col("upto")).alias("upto"), *[
        ((F.col(f"b{s}") + _power(b, F.col("n")) * F.col(s)) % PRIME).alias(s) for s, b in zip(_SUMS, bases)])


def prefixes(turns: DataFrame, group_size: int, bases: tuple[int, ...]) -> DataFrame:
    """Every prefix of every rebuilt conversation: its node, last digest, and words up to its end and before it."""
    entry = F.struct("at", "digest", "words", "upto", *_SUMS)
    own = turns.groupBy("conv_id").agg(
        F.max("at").alias("length"), F.sum("words").alias("all_words"),
        F.sort_array(F.collect_list(F.when(F.col("at") <= SHARED_TURNS, entry))).alias("head"))
    shared = own.where(F.col("conv_id") % group_size == 0).select(F.col("conv_id").alias("shared_id"), F.col("head").alias("shared"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (SHARED_TURNS + 1)
    plan = (own.withColumn("taken", taken.cast("int")).withColumn("shared_id", F.col("conv_id") - F.col("conv_id") % group_size)
            .join(shared, "shared_id", "left")
            .withColumn("shared", F.slice(F.coalesce("shared", F.expr("slice(head, 1, 0)")), F.lit(1), F.col("taken")))
            .withColumn("opened", F.size("shared")).withColumn("left", F.get("head", F.col("taken") - 1))
            .withColumn("join", F.get("shared", F.col("opened") - 1))
            .withColumn("depths", F.col("opened") + F.greatest(F.col("length") - F.col("taken"), F.lit(0))))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    plan = plan.withColumn("total", zero("join.upto") + F.when(F.col("length") > F.col("taken"), F.col("all_words") - zero("left.upto")).otherwise(0))

    none = F.lit(0).cast("long")
    root = plan.select("conv_id", "depths", "total", none.alias("depth"), F.lit(b"").alias("digest"), none.alias("before"),
                       *[none.alias(s) for s in _SUMS])
    opening = plan.select("conv_id", "depths", "total", F.explode("shared").alias("t")).select(
        "conv_id", "depths", "total", F.col("t.at").alias("depth"), "t.digest", (F.col("t.upto") - F.col("t.words")).alias("before"),
        *[f"t.{s}" for s in _SUMS])
    # The own turns after the replaced ones follow the shared head: take off the replaced prefix, move, and add the head.
    moved = []
    for s, base in zip(_SUMS, bases):
        back = F.get(F.array(*[F.lit(pow(base, -k, PRIME)) for k in range(SHARED_TURNS + 1)]), F.col("taken") - F.col("opened"))
        moved.append(((zero(f"join.{s}") + F.pmod(F.col(s) - zero(f"left.{s}"), F.lit(PRIME)) * back) % PRIME).alias(s))
    rest = (turns.join(plan.select("conv_id", "depths", "total", "taken", "opened", "left", "join"), "conv_id").where("at > taken").select(
        "conv_id", "depths", "total", (F.col("at") - F.col("taken") + F.col("opened")).alias("depth"), "digest",
        (zero("join.upto") + F.col("upto") - F.col("words") - zero("left.upto")).alias("before"), *moved))
    return root.unionAll(opening).unionAll(rest)


def _hash_ends(batches):
    """The digest of each node's id strings, which arrive in order; only one node's hash is held at a time."""
    node, state = None, hashlib.sha256()

    def rows(done):
        return pa.RecordBatch.from_pylist([{**dict(zip(_NODE, key)), "ends_sha256": value} for key, value in done],
                                          pa.schema([(c, pa.int64()) for c in _NODE] + [("ends_sha256", pa.string())]))

    for batch in batches:
        done = []
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*_NODE, "ids")]):
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield rows(done)
    if node is not None:
        yield rows([(node, state.hexdigest())])


def _ends(members: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of the conversations that end there."""
    ids = F.expr("listagg(CAST(conv_id AS STRING), ',') WITHIN GROUP (ORDER BY conv_id)")
    joined = (members.where("depth = depths").groupBy(*_NODE, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(ids.alias("ids"))
              .repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids"))
    return X.map_batches(joined, _hash_ends, ", ".join(f"{c} long" for c in _NODE) + ", ends_sha256 string")


def conversation_trie(conversations: DataFrame, group_size: int = 20) -> DataFrame:
    """The prefix trie of conversations that each open with turns of their group's first one.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored. Conversation c takes its first h turns from conversation c - c %
    ``group_size``, h being the CRC-32 of its id modulo 4, and keeps its own
    turns after its first h. One row per distinct prefix, the empty one
    included: conv_id (the smallest that has it), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (words that the subtree's
    conversations share and a trie stores once) and ends_sha256 (of the ids
    that end there). A null role or text is empty, null turns come first, and
    rows of one turn number are each a turn, in the order of their digests.
    Rows without a conv_id are ignored. An empty table gives no rows.
    """
    named = conversations.where("conv_id IS NOT NULL")
    for bases in BASES:
        turns = stored(numbered_turns(named, bases), "conversation-turns")
        members = stored(prefixes(turns, group_size, bases), "conversation-prefixes")
        nodes = stored(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.min_by("before", "conv_id").alias("before"), F.max("depths").alias("deepest"),
            F.min("digest").alias("digest"), (F.min("digest") != F.max("digest")).alias("mixed")), "conversation-nodes")
        if nodes.where("mixed").isEmpty():
            break
    else:
        raise RuntimeError("different turns have the same fingerprint under every base")

    # A conversation is the smallest member of its nodes from some depth on; there its own part of the trie starts.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("start"), F.min_by("before", "depth").alias("shared_words"),
                                       F.max(F.col("depth") == F.col("deepest")).alias("leaf"))
    child = F.col("start").isNotNull() & (F.col("start") <= F.col("depth") + 1) & (F.col("depth") < F.col("depths"))
    sums = members.join(own, "conv_id", "left").groupBy(*_NODE).agg(
        F.count("*").alias("n_convs"), F.count_if(child).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("shared_words", "total") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    parent = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                          *[F.col(s).alias(f"p{s}") for s in _SUMS])
    linked = nodes.select(*_NODE, "conv_id", *[
        F.pmod(F.col(s) - _place("digest", b, F.col("depth")), F.lit(PRIME)).alias(f"p{s}") for s, b in zip(_SUMS, bases)])
    return (linked.join(parent, ["depth", *[f"p{s}" for s in _SUMS]], "left").join(sums, list(_NODE)).join(_ends(members), list(_NODE), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
