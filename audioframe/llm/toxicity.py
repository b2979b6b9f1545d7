"""Toxicity scores from gradient-boosted trees over a few dense text features."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.boosted_trees import BoostedTrees, isotonic
from audioframe.llm.training import labelled_sample

#: Labelled documents that the lexicon and the trees are fitted on.
SAMPLE_DOCS = 12000
#: Words of the learned lexicon, and how far from chance their share of toxic documents must be.
LEXICON_WORDS, LEXICON_Z = 64, 6.0
FOLDS = 4

#: Insults and second-person words known from the start.
INSULTS = """asshole bastard bitch clown coward creep crap damn disgusting dumb fool fuck garbage hate idiot
jerk liar loser moron pathetic pig scum shit stupid trash ugly vermin worthless""".split()
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre
vos ti tuyo usted ustedes vosotros""".split()

# Characters that stand for letters in disguised words.
_DISGUISE = np.arange(256, dtype=np.uint8)
for _shown, _meant in zip(b"01345789@$!|", b"oieastbgasii"):
    _DISGUISE[_shown] = _meant
_CAPITAL, _PUNCTUATION, _LETTER = (np.zeros(256, bool) for _ in range(3))
_CAPITAL[0x41:0x5B] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_NEAR = 3


def word_keys(words: list[str]) -> np.ndarray:
    """Sorted hashes of lower-case words."""
    raw, offsets = X.text_buffer(pa.array(words))
    with np.errstate(over="ignore"):
        return np.sort(X.hash_words(raw, offsets[:-1], offsets[1:]))


def _in(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which ``words`` occur in the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(words), bool)
    return keys[np.minimum(np.searchsorted(keys, words), len(keys) - 1)] == words


def features(raw: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Dense features of each text; counts are per word or per byte besides the plain hits."""
    insults, persons = word_keys(INSULTS), word_keys(SECOND_PERSON)
    lower = X.lower_ascii(raw)
    starts, ends, first = X.find_words(lower, offsets, X.ALPHANUMERIC)
    word = X.hash_words(lower, starts, ends)
    known, learned = _in(insults, word), _in(lexicon, word)

    plain = _DISGUISE[lower]
    d_starts, d_ends, d_first = X.find_words(plain, offsets, _LETTER)
    disguised = X.hash_words(plain, d_starts, d_ends)
    disguised_hits = _per_text(_in(insults, disguised) | _in(lexicon, disguised), d_first)

    hit = known | learned
    # Second-person words within a few words of each word, in its own text only.
    before, at = np.concatenate([[0], np.cumsum(_in(persons, word))]), np.arange(len(word))
    opens, closes = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    close = hit & (before[np.minimum(at + _NEAR + 1, closes)] > before[np.maximum(at - _NEAR, opens)])

    n_words, n_bytes = np.maximum(1, np.diff(first)), np.maximum(1, np.diff(offsets))
    hits = _per_text(hit, first)
    return np.stack([
        np.log1p(np.diff(first)), hits, hits / n_words, _per_text(known, first), _per_text(learned, first),
        _per_text(close, first), np.maximum(0, disguised_hits - hits),
        _per_text(_CAPITAL[raw], offsets) / n_bytes, _per_text(_PUNCTUATION[raw], offsets) / n_bytes,
        _per_text(raw == ord("!"), offsets) / n_words], axis=1).astype(np.float64)


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]


def _distinct_words(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """The hashes of each text's distinct words."""
    lower = X.lower_ascii(raw)
    starts, ends, first = X.find_words(lower, offsets, X.ALPHANUMERIC)
    word = X.hash_words(lower, starts, ends)
    own = [np.unique(word[i:j]) for i, j in zip(first[:-1], first[1:])]
    bounds = np.cumsum([0, *map(len, own)])
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(own).view(np.int64)))]


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of the words whose documents are toxic far more often than chance would have it."""
    totals = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0))).first()
    share = float(totals[1])
    if not 0 < share < 1:
        return np.zeros(0, np.uint64)
    words = X.map_texts(sample, _distinct_words, "words array<long>", ["label"]).select("label", F.explode("words").alias("word"))
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    top = (words.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
           .withColumn("z", z).where((F.col("z") >= LEXICON_Z) & (2 * F.col("toxic") > F.col("n")))
           .orderBy(F.desc("z"), "word").limit(LEXICON_WORDS))
    return np.sort(np.array([r.word for r in top.collect()], np.int64).view(np.uint64))


class ToxicityModel:
    """Lexicon, trees and the calibration from log-odds to probability."""

    def __init__(self, lexicon: np.ndarray, x: np.ndarray, y: np.ndarray):
        self.lexicon = lexicon
        self.trees = BoostedTrees().fit(x, y)
        if 0 < y.sum() < len(y):
            # Calibrated on scores from trees that did not see the row.
            fold, unseen = np.arange(len(y)) % FOLDS, np.zeros(len(y))
            for k in range(FOLDS):
                unseen[fold == k] = BoostedTrees().fit(x[fold != k], y[fold != k]).log_odds(x[fold == k])
            self.points = isotonic(unseen, y)
        else:
            self.points = np.array([0.0]), np.array([(y.sum() + 1) / (len(y) + 2)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.log_odds(x), *self.points)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model fitted on a bounded sample of ``labels`` (doc_id, label 1 for toxic).

    With one label value or none in the sample, every text gets that value's
    smoothed share. A repeated doc_id gives a row for each of its texts and labels.
    """
    sample = labelled_sample(docs, labels, sample_docs)
    lexicon = learn_lexicon(sample)
    rows = (X.map_texts(sample, lambda raw, offsets: [pa.array(list(features(raw, offsets, lexicon)))],
                        "x array<double>", ["label"]).orderBy(F.xxhash64("x"), "label").toPandas())
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, 10))
    return ToxicityModel(lexicon, x, rows["label"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Iterable[str] = ("doc_id",),
                   name: str = "score") -> DataFrame:
    """The ``keep`` columns and a score (0 to 1, higher is more toxic) of every whole text.

    A null text is scored as an empty one. Repeated rows are scored each.
    """
    return X.map_texts(
        docs, lambda raw, offsets: [pa.array(model.probability(features(raw, offsets, model.lexicon)))],
        f"`{name}` double", keep)
