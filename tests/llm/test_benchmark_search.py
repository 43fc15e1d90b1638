"""Benchmark items of every length and script, against a search of all windows."""

from __future__ import annotations

import random
import re

from civicstat.llm.contamination import leaked_items
from tests.llm.rows import documents, prose

SENTENCE = "市の路面電車は平日の朝に最も多くの人を運びます"


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def _leaks(text: str, item: str) -> bool:
    """Whether any window as long as the item reaches a similarity of 0.8."""
    words, wanted = (re.findall(r"\w+", x.lower()) for x in (text, item))
    target = _shingles(wanted)
    windows = (_shingles(words[k : k + len(wanted)]) for k in range(len(words)))
    return any(len(w & target) >= 0.8 * len(w | target) for w in windows)


def test_leaks_equal_those_of_all_windows(spark):
    rng = random.Random(5)
    items = [(k, prose(500 + k, rng.choice([5, 6, 9, 30, 60, 90]))) for k in range(24)]
    rows = []
    for k, item in items * 3:
        words = item.split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        rows.append((len(rows), f"{prose(600 + len(rows), rng.choice([0, 20]))} {' '.join(words)} {prose(700 + k, 10)}"))
    expected = {(doc, item) for doc, text in rows for item, wanted in items if _leaks(text, wanted)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, rows), benchmark).collect()}
    assert len(expected) > 30 and found == expected


def test_short_items_and_scripts_without_blanks(spark):
    items = [(1, "Quartz hums at dawn"), (2, SENTENCE), (3, "zinc"), (4, "電車"), (5, "..."), (6, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [
        (1, f"{prose(1, 9)}, quartz hums\nat DAWN. {prose(2, 9)}"),
        (2, f"昨日、{SENTENCE}。"),
        (3, "quartz hums at noon; zincs"),
        (4, "Zinc"),
        (5, ""),
        (6, None),
    ]
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 1), (2, 2), (2, 4), (4, 3)}
    longer = leaked_items(documents(spark, rows), benchmark, min_words=4).collect()
    assert {(r.doc_id, r.item_id) for r in longer} == {(1, 1), (2, 2)}
