"""How differently the sources of a language use its words.

The counts of a language's terms form a sparse matrix with one row per source.
Comparing all rows is a product of that matrix with itself, done row by row: a
source looks its terms up in the term-major index and adds what each finds to a
dense accumulator with one place per peer. No pair of postings is ever emitted.
Every count is smoothed, so terms that one or both sources lack count too; they
are covered by baselines that need no look-up, and each look-up corrects them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.storage import stored

#: Postings of one slice of a language's terms (but no fewer than it has pairs of sources),
#: and places of the accumulators that one task returns.
SLICE_POSTINGS = 1 << 16
ROW_PLACES = 1 << 20

#: Shares are whole numbers of parts in this many.
SCALE = 1_000_000_000

#: ASCII letters and every byte of a non-ASCII character.
_LETTERS = X.ALPHANUMERIC.copy()
_LETTERS[0x30:0x3A] = False


def term_counts(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: its occurrences (n) and the documents that hold it (n_docs)."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("n_docs", pa.int64())])

    def count(batches):
        for batch in batches:
            raw, offsets = X.text_buffer(batch.column("text"))
            names = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
            groups, group = np.unique(names[0].indices.to_numpy().astype(np.int64) * len(names[1].dictionary)
                                      + names[1].indices.to_numpy(), return_inverse=True)
            for a, b in X.slices(offsets, 8 * X.SLICE_BYTES):
                part = X.lower_ascii(raw[offsets[a]:offsets[b]])
                starts, ends, first = X.find_words(part, offsets[a:b + 1] - offsets[a], _LETTERS)
                bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(part[_LETTERS[part]]))
                coded = words.dictionary_encode()
                size = max(len(coded.dictionary), 1)
                doc = np.repeat(np.arange(a, b), np.diff(first))
                in_doc, times = np.unique(doc * size + coded.indices.to_numpy(), return_counts=True)
                found, at = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
                total = np.zeros(len(found), np.int64)
                np.add.at(total, at, times)
                lang, source = np.divmod(groups[found // size], max(len(names[1].dictionary), 1))
                yield pa.RecordBatch.from_arrays(
                    [names[0].dictionary.take(pa.array(lang)), names[1].dictionary.take(pa.array(source)),
                     coded.dictionary.take(pa.array(found % size)).cast(pa.string()),
                     pa.array(total), pa.array(np.bincount(at, minlength=len(found)))], schema=schema)

    found = X.map_batches(docs, count, "lang string, source string, term string, n long, n_docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: str | Column, total: str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences among ``terms``; exact at any size."""
    count = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)")
    smoothed = (count + 2) * F.lit(SCALE).cast("decimal(10,0)")
    whole = (F.col(total).cast("decimal(20,0)") + 2 * F.col("terms").cast("decimal(12,0)"))
    return (F.floor(smoothed.cast("decimal(32,0)") / F.nullif(whole, F.lit(0).cast("decimal(22,0)"))) + 1).cast("long")


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The divergence of two shares: the square of their difference over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def accumulate(postings: pa.Table, groups: pa.Table) -> pa.Table:
    """What one slice of terms adds to the divergence of the groups of one block and all their peers.

    ``postings`` has term, holder (a peer) and share; ``groups`` has every peer of the
    language with its share of an absent term, and marks the block's own.
    """
    order = np.argsort(postings["term"].to_numpy(), kind="stable")
    term, peer, share = (postings[c].to_numpy()[order] for c in ("term", "holder", "share"))
    start = np.searchsorted(term, term, side="left")
    length = np.searchsorted(term, term, side="right") - start
    by_peer = np.argsort(peer, kind="stable")
    edges = np.searchsorted(peer[by_peer], np.arange(len(groups) + 1))
    absent = np.zeros(len(groups), np.int64)
    absent[groups["peer"].to_numpy()] = groups["absent"].to_numpy()
    first_slice, terms = groups["slice"][0].as_py() == 0, groups["terms"][0].as_py()
    rows = np.sort(groups["peer"].to_numpy()[groups["own"].to_numpy(zero_copy_only=False)])
    out = np.zeros((len(rows), len(groups)), np.int64)
    for into, row in zip(out, rows):
        own = by_peer[edges[row]:edges[row + 1]]
        neither = gap(absent[row], absent)
        if first_slice:
            into[row + 1:] += terms * neither[row + 1:]
        values, times = np.unique(share[own], return_counts=True)
        for value, n in zip(values, times):
            into += n * (gap(value, absent) - neither)
        lead = np.cumsum(length[own]) - length[own]
        met = np.repeat(start[own] - lead, length[own]) + np.arange(length[own].sum())
        mine = np.repeat(share[own], length[own])
        later = peer[met] > row
        met, mine = met[later], mine[later]
        to = peer[met]
        np.add.at(into, to, gap(mine, share[met]) - gap(mine, absent[to]) - gap(absent[row], share[met]) + neither[to])
    a, b = np.repeat(rows, len(groups)), np.tile(np.arange(len(groups)), len(rows))
    pairs = a != b
    low, high = np.minimum(a, b)[pairs], np.maximum(a, b)[pairs]
    lang = pa.repeat(groups["lang"][0], int(pairs.sum()))
    return pa.table({"lang": lang, "low": low, "high": high, "value": out.reshape(-1)[pairs]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare each source of a language with its peers, and list the terms it favours.

    ``docs`` needs text, lang and source; other columns are ignored, nulls
    count as '', and repeated rows each count. Terms are runs of letters, A-Z
    in lower case; a language keeps those in at least ``min_docs`` documents.
    Columns: lang, source, part, item, value, rank. Part 'pair' has a row for
    every other source of the language, with their divergence over all kept
    terms (0 if none is kept). Part 'term' has the ``top_terms`` terms whose
    share in the source exceeds that in the language by most. An empty table
    gives no rows.
    """
    docs = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    counts = stored(term_counts(docs), "divergence-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
                  .where(F.col("n_docs") >= min_docs).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_id")),
                  "divergence-terms")
    postings = stored(counts.join(kept, ["lang", "term"]).drop("n_docs"), "divergence-postings")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("postings"))
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "postings", "terms", "lang_total"]))
    lang = Window.partitionBy("lang")
    pairs = F.pow(F.count("*").over(lang), 2)
    groups = stored(
        groups.withColumn("absent", F.coalesce(_share(F.lit(0), "total"), F.lit(1)))
        .withColumn("peer", F.row_number().over(lang.orderBy("source")) - 1)
        .withColumn("slices", F.ceil(
            (F.sum("postings").over(lang) + 1) / F.greatest(pairs, F.lit(SLICE_POSTINGS))).cast("int"))
        .withColumn("blocks", F.ceil(pairs / ROW_PLACES).cast("int")), "divergence-groups")

    shares = (postings.join(groups, ["lang", "source"])
              .withColumn("share", _share("n", "total")).withColumn("lang_share", _share("lang_n", "lang_total")))
    pairs = _pairs(shares, groups)
    favoured = (shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(
        "(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(favoured.withColumn("rank", rank).where(F.col("rank") <= top_terms)))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Both directions of every pair of a language's sources, with their divergence."""
    block = F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")
    left = (shares.select("lang", F.expr("CAST(pmod(xxhash64(term_id), slices) AS INT)").alias("slice"), block,
                          F.col("term_id").alias("term"), F.col("peer").alias("holder"), "share"))
    right = (groups.select("lang", "peer", "absent", "terms", "blocks", "slices", block)
             .withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
             .withColumn("own", F.col("peer") % F.col("blocks") == F.col("block")).drop("blocks", "slices"))
    keys = ["lang", "slice", "block"]
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(accumulate, "lang string, low long, high long, value long")
    sums = parts.groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    both = sums.select("lang", "value", F.explode(F.array(
        F.struct(F.col("low").alias("peer"), F.col("high").alias("other")),
        F.struct(F.col("high").alias("peer"), F.col("low").alias("other")))).alias("pair")).select("lang", "value", "pair.*")
    names = groups.select("lang", "source", "peer")
    return (both.join(names, ["lang", "peer"])
            .join(names.select("lang", F.col("peer").alias("other"), F.col("source").alias("item")), ["lang", "other"])
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
