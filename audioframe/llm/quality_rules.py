"""Quality rules as a ledger of failure bits, with policies and ablations on top.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer in which bit k says that rule k failed. A policy is a set of
rules, so applying or changing one only masks bits, and what each rule removes
on its own is counted from the distinct bit patterns. All of it is Spark SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8

#: Rules in bit order: name and the SQL condition under which a document fails.
#: Bits keep their meaning; new rules go at the end.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("capitals", "2 * n_capitals > word_chars"),
)

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length", "repeated_lines"),
    "v2": ("few_words", "repeated_words", "symbols", "word_length", "repeated_lines", "capitals"),
}


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    bits = {name: 1 << k for k, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[version])


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also when ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _joined(step: int):
    return lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda x, y: F.xxhash64(x, y))


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text."""

    def windows(hashes):
        # Hashes of 2, 4 and 8 neighbours, each made of two halves; the last ones lack words and go.
        for step in (1, 2, 4):
            hashes = _bind(hashes, _joined(step))
        return F.slice(hashes, 1, F.size(words) - (_WINDOW - 1))

    def covered(keys):
        # Equal windows are neighbours once sorted; then each position adds what the next leaves uncovered.
        placed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        repeats = _bind(placed, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["key"] == x["key"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["key"] == x["key"], F.lit(False)))))
        places = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        steps = _bind(places, lambda p: F.transform(
            p, lambda at, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(_WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    many = _bind(windows(F.transform(words, lambda w: F.xxhash64(w))), lambda keys: F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, many).otherwise(0).cast("long")


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """Every rule's measurements and the failure bits of each document.

    ``docs`` needs doc_id and text; other columns are ignored. A null text has
    no words. Repeated rows are measured each. Columns: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals
    and fail_bits.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))

    def measured(words, lines):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(text, _SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            _count(text, "A-Z").alias("n_capitals"))

    rows = docs.select("doc_id", F.inline(_bind(words, lambda w: _bind(lines, lambda li: F.array(measured(w, li))))))
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, (_, rule) in enumerate(RULES)]
    return rows.withColumn("fail_bits", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def apply_policy(rows: DataFrame, version: str) -> DataFrame:
    """The ledger with base_failed and kept, the verdict of a policy; no text is read again."""
    fails = F.col("fail_bits").bitwiseAND(F.lit(policy_mask("base"))) != 0
    rejected = F.col("fail_bits").bitwiseAND(F.lit(policy_mask(version))) != 0
    return rows.withColumns({"base_failed": fails, "kept": ~fails & ~rejected})


def ablation(rows: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that no other rule of it fails.

    The ledger is first reduced to its distinct bit patterns, at most 2 to the
    number of rules. An empty ledger gives zero for every rule.
    """
    mask = policy_mask(version)
    patterns = (rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count("*").alias("n")))
    sums = []
    for k, (name, _) in enumerate(RULES):
        if mask >> k & 1:
            fails = F.col("bits").bitwiseAND(F.lit(1 << k)) != 0
            sums.append(F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("failed"),
                F.coalesce(F.sum(F.when(F.col("bits") == 1 << k, F.col("n"))), F.lit(0)).alias("failed_alone")))
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
