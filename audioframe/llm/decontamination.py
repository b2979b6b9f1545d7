"""Verbatim benchmark passages in documents, found with suffix arrays of the documents.

Each slice of documents is a shard: the suffixes of its texts are sorted by
their words, and every benchmark suffix is looked up by binary search, one word
further at a time. That gives the places of each benchmark window and the longest
verbatim matches. Documents never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audioframe.llm import text as X
from audioframe.llm.word_suffixes import WordSuffixes, ranges

#: Text bytes of a shard, unless a single text is longer.
SHARD_BYTES = 4 << 20
#: Benchmark text that one run accepts; the index is sent to every task.
MAX_BENCHMARK_BYTES = 64 << 20
# Hash bits that rule out most unknown words before they are looked up.
_SIEVE = np.uint64((1 << 18) - 1)


class BenchmarkIndex:
    """Benchmark words, and the suffixes of items that open a window.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Codes of words start at 1; 0 is any other word.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = sorted({name for name, _ in items})
        raw, offsets = X.text_buffer(pa.array([text for _, text in items], pa.large_string()))
        raw = X.lower_ascii(raw)
        starts, ends, first = X.find_words(raw, offsets, X.ALPHANUMERIC)
        with np.errstate(over="ignore"):
            words = X.hash_words(raw, starts, ends)
        self.vocabulary, code = np.unique(words, return_inverse=True)
        self.sieve = np.zeros(int(_SIEVE) + 1, bool)
        self.sieve[self.vocabulary & _SIEVE] = True
        self.code = code + 1
        row = np.repeat(np.arange(len(items)), np.diff(first))
        at = np.arange(len(words))
        left = first[1:][row] - at
        opens = (left >= window) | (at == first[:-1][row])
        self.at, self.left = at[opens], left[opens]
        self.needs = np.minimum(self.left, window)
        names = {name: i for i, name in enumerate(self.items)}
        self.item = np.array([names[name] for name, _ in items], np.int64)[row[opens]]
        self.item_word = self.at - first[:-1][row[opens]]

    def codes(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        maybe = np.flatnonzero(self.sieve[words & _SIEVE])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
            out[maybe] = np.where(self.vocabulary[at] == words[maybe], at + 1, 0)
        return out

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words of a shard lie in a window, and the longest match of every text and item.

        A match is a row of text, item, length, word of the shard and word of the item.
        """
        hits = np.zeros(len(words) + 1, np.int64)
        found = [np.zeros((0, 5), np.int64)]
        if len(self.at):
            suffixes = WordSuffixes(self.codes(words), first, int(self.needs.min()))
            query, depth = np.arange(len(self.at)), 1
            low, high = suffixes.starting_with(self.code[self.at])
            while True:
                some = low < high
                query, low, high = query[some], low[some], high[some]
                if not len(query):
                    break
                full = self.needs[query] == depth
                begin, which = np.unique(low[full], return_index=True)
                _, slot = ranges(begin, high[full][which] - begin)
                hits[suffixes.order[slot]] += 1
                hits[suffixes.order[slot] + depth] -= 1
                # A range that does not shrink has a longer match at all of its places.
                more = self.left[query] > depth
                next_low, next_high = low.copy(), low.copy()
                next_low[more], next_high[more] = suffixes.narrowed(
                    low[more], high[more], depth, self.code[self.at[query[more]] + depth])
                last = (self.needs[query] <= depth) & (next_high - next_low < high - low)
                if last.any():
                    found.append(self._matches(suffixes, first, query[last], low[last], high[last], depth))
                low, high, depth = next_low, next_high, depth + 1
        return np.cumsum(hits)[:-1] > 0, _first_of_each_pair(np.concatenate(found))

    def _matches(self, suffixes, first, query, low, high, depth) -> np.ndarray:
        """A match for every text in each range and every item that has the range."""
        begin, at, owner = np.unique(low, return_index=True, return_inverse=True)
        which, slot = ranges(begin, high[at] - begin)
        # Words in order are also texts in order, so the first word of each text is easy to tell.
        key = np.sort(which * len(suffixes.codes) + suffixes.order[slot])
        which, place = np.divmod(key, len(suffixes.codes))
        text = np.searchsorted(first, place, side="right") - 1
        new = np.append(True, (which[1:] != which[:-1]) | (text[1:] != text[:-1]))
        which, place, text = which[new], place[new], text[new]
        by = np.lexsort((self.item_word[query], self.item[query], owner))
        owner, item, item_word = owner[by], self.item[query][by], self.item_word[query][by]
        new = np.append(True, (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]))
        owner, item, item_word = owner[new], item[new], item_word[new]
        texts = np.bincount(which, minlength=len(begin))
        pair, row = ranges((np.cumsum(texts) - texts)[owner], texts[owner])
        return np.stack([text[row], item[pair], np.full(len(row), depth), place[row], item_word[pair]], axis=1)


def _first_of_each_pair(found: np.ndarray) -> np.ndarray:
    """The longest match of each text and item; of equal ones that which comes first."""
    text, item, length, place, item_word = found.T
    found = found[np.lexsort((item_word, place, -length, item, text))]
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10,
               keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Benchmark passages in every document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Words are runs of ASCII letters and digits and
    non-ASCII characters, without regard to ASCII case. The result has one row
    per input row: the ``keep`` columns, n_words, n_hit (words inside a match),
    item_ids (sorted as strings) and matches, the longest passage that the text
    shares with each of these items (item_id, item_word, doc_word, n_words; of
    equal ones the first). A kept column that has one of these names is replaced.
    Null and empty texts have no words. An item without words never matches,
    and an item without an id is named by the empty string. More benchmark
    text than ``MAX_BENCHMARK_BYTES`` is refused: run it in parts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; run it in parts of {MAX_BENCHMARK_BYTES}")
    items = [(r[0] or "", r[1]) for r in benchmark.select(F.col("item_id").cast("string"), "text")
             .where("text IS NOT NULL").collect()]
    index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, window))
    return X.map_texts(
        docs, lambda raw, offsets: _shard(index.value, X.lower_ascii(raw), offsets),
        "n_words long, n_hit long, item_ids array<string>, "
        "matches array<struct<item_id: string, item_word: long, doc_word: long, n_words: long>>", keep, SHARD_BYTES)


def _shard(index: BenchmarkIndex, raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    starts, ends, first = X.find_words(raw, offsets, X.ALPHANUMERIC)
    inside, found = index.search(X.hash_words(raw, starts, ends), first)
    hit = np.concatenate([[0], np.cumsum(inside)])
    text, item, length, place, item_word = found.T
    names = pa.array(index.items, pa.string()).take(pa.array(item))
    bounds = pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32())
    matches = pa.StructArray.from_arrays(
        [names, pa.array(item_word), pa.array(place - first[text]), pa.array(length)],
        ["item_id", "item_word", "doc_word", "n_words"])
    return [pa.array(np.diff(first)), pa.array(hit[first[1:]] - hit[first[:-1]]),
            pa.ListArray.from_arrays(bounds, names), pa.ListArray.from_arrays(bounds, matches)]
