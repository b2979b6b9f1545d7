"""Small document tables, odd rows included, and plain Python versions of what operators count."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"
SPACE = "\x20\x09-\x0D"


def prose(seed: int, words: int, stems=("ka", "lo", "mi", "ter", "un", "é", "zo")) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts made up for the tests: nulls, blanks, copies, near copies, one long word, one long text."""
    base = prose(1, 120)
    near = base.replace(" ", " x ", 2)
    return [None, "", " \t\n", "one", base, base, near, base.upper(), prose(2, 60), prose(2, 60) + " " + base[:200],
            "x" * 3000, "\n".join(["same line here"] * 9), prose(3, 30_000), "a b", "b a", "😀 " * 40, "a\x00b\x85c d"]


def documents(spark, texts: list[str | None], repeat_first: bool = False):
    """One row per text, with extra columns whose names results use too; ids count from 0."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "own", "own")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] * repeat_first, DOCS)


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
