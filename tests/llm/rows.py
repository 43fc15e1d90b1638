"""Small made-up documents that hold every odd case the operators must handle."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string, _doc string"
WORDS = [a + b for a in ("ka", "to", "mi", "ru", "se", "lo", "pa", "ne") for b in ("ra", "ti", "no", "mu", "le", "so")]


def prose(seed: int, words: int, line: int = 12) -> str:
    """Invented sentences in lines of ``line`` words."""
    rng = random.Random(seed)
    out = [rng.choice(WORDS) + ("," if k % 5 == 4 else "") for k in range(words)]
    return "\n".join(" ".join(out[k : k + line]) for k in range(0, words, line))


def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    changed = base.replace(base.split()[60], "changed", 1)
    rows = [
        (1, base),
        (2, base),
        (3, changed),
        (4, None),
        (5, ""),
        (6, "  \n\t "),
        (7, "one two three"),
        (8, "One  TWO\nthree"),
        (9, prose(2, 6000)),
        (10, prose(3, 60) + "\n" + base[100:400]),
        (11, "é漢😀 " * 40 + "+49 30 1234567 <|endoftext|>"),
        (None, base),
        (None, None),
        (12, prose(4, 80)),
        (12, prose(4, 80)),
        (13, "x" * 3000),
    ]
    return rows + [(100 + k, prose(5, 60 + k % 3)) for k in range(20)]


def documents(spark, rows=None):
    """The rows as a documents table with further columns of clashing names."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", None, 0, "extra", "more") for i, t in rows], SCHEMA)
