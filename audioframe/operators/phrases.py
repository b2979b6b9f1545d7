"""Places where the phrases of a watch list are spoken, also across the borders of chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audioframe.operators.spoken_words import WORD

#: Chunks of one source that a task orders at once (about two hours of speech).
BLOCK_CHUNKS = 256


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def number_spoken_chunks(chunk_texts: DataFrame, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """The chunks that hold words, numbered within their source.

    Columns: source, chunk_index, words, place (1, 2, ... in chunk order) and
    run, which two chunks of a source share if every chunk between them has a
    text. Chunks are counted per block first, and only these counts are summed
    over a whole source, so a source of any length is spread over many tasks.
    """
    spoken = (chunk_texts.where("source IS NOT NULL AND chunk_index IS NOT NULL AND text IS NOT NULL")
              .select("source", "chunk_index", _words("text").alias("words"),
                      # Never null, so the join below adds no filter and both of its sides share one read.
                      F.coalesce(F.floor(F.col("chunk_index") / block_chunks), F.lit(0)).alias("block")))
    has_words = (F.size("words") > 0).cast("long")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (spoken.groupBy("source", "block").agg(F.count("*").alias("texts"), F.sum(has_words).alias("worded"))
              .select("source", "block", F.coalesce(F.sum("texts").over(earlier), F.lit(0)).alias("texts_before"),
                      F.coalesce(F.sum("worded").over(earlier), F.lit(0)).alias("worded_before")))
    within = Window.partitionBy("source", "block").orderBy("chunk_index").rowsBetween(Window.unboundedPreceding, 0)
    return (spoken.join(before, ["source", "block"])
            .select("source", "chunk_index", "words",
                    (F.col("worded_before") + F.sum(has_words).over(within)).alias("place"),
                    (F.col("chunk_index") - F.col("texts_before") - F.count("*").over(within)).alias("run"))
            .where(F.size("words") > 0))


def _with_following_words(chunks: DataFrame, ahead: int, block_chunks: int) -> DataFrame:
    """``chunks`` with the ``ahead`` words spoken after each, up to the end of its run.

    Blocks overlap by the chunks that the last one of a block may have to read.
    """
    size = max(block_chunks, ahead)
    own = F.floor(F.col("place") / size)
    shared = F.when(F.col("place") % size < ahead, F.array(own, own - 1)).otherwise(F.array(own))
    nearby = Window.partitionBy("source", "block").orderBy("place").rowsBetween(1, ahead)
    later = F.collect_list(F.struct("run", F.slice("words", 1, ahead).alias("head"))).over(nearby)
    return (chunks.select("*", F.explode(shared).alias("block")).withColumn("later", later).where(F.col("block") == own)
            .select("source", "chunk_index", "words", F.slice(F.flatten(F.transform(
                F.filter("later", lambda c: c["run"] == F.col("run")), lambda c: c["head"])), 1, ahead).alias("following")))


def find_phrases(chunk_texts: DataFrame, phrases: DataFrame, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """Every place where the words of a phrase follow each other in a source's speech.

    ``chunk_texts`` has one row per chunk (source, chunk_index, text) and
    ``phrases`` a column ``phrase``. Words are those of the word index, so case,
    punctuation and white space do not matter; equal phrases count once, and null
    phrases or those without words are never found. Speech runs on from a chunk
    into the next, also through texts without words; a missing chunk or a null
    text interrupts it. Rows without a source or chunk_index are ignored.

    One row per place, overlapping ones included: phrase (its words, one space
    apart), source, chunk_index of its first word, and word_no, that word's
    position in its chunk from 0. Runs of words are looked up once for each
    phrase length in use, so the work does not grow with the number of phrases.
    """
    listed = phrases.select(_words("phrase").alias("words")).where(F.size("words") > 0)
    lengths = sorted(r[0] for r in listed.select(F.size("words")).distinct().collect())
    chunks = number_spoken_chunks(chunk_texts, block_chunks)
    if lengths and lengths[-1] > 1:
        chunks = _with_following_words(chunks, lengths[-1] - 1, block_chunks)
    else:
        chunks = chunks.withColumn("following", F.array().cast("array<string>"))
    speech = chunks.select("source", "chunk_index", F.size("words").alias("n_words"), F.concat("words", "following").alias("speech"))
    spans = [_spans(n) for n in lengths] or [F.array().cast("array<struct<word_no: int, phrase: string>>")]
    places = speech.select("source", "chunk_index", F.inline(F.concat(*spans)))
    return (places.join(listed.select(F.array_join("words", " ").alias("phrase")).distinct(), "phrase")
            .select("phrase", "source", "chunk_index", "word_no"))


def _spans(length: int) -> Column:
    """All runs of ``length`` words that begin in a chunk, with the position of their first word."""
    n = F.least(F.col("n_words"), F.size("speech") - length + 1)
    spans = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        i.alias("word_no"), F.array_join(F.slice("speech", i + 1, length), " ").alias("phrase")))
    return F.when(n > 0, spans).otherwise(F.array().cast("array<struct<word_no: int, phrase: string>>"))
