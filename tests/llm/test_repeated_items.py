"""Benchmark items that are listed more than once, or share most of their words."""

from __future__ import annotations

from civicstat.llm.contamination import leaked_items
from tests.llm.rows import documents, prose


def _changed(text: str, place: int) -> str:
    words = text.split()
    return " ".join([*words[:place], "changed", *words[place + 1 :]])


def test_a_changed_word_does_not_hide_a_repeated_item(spark):
    item, shared = prose(90, 59), prose(91, 50)
    items = [(1, item), (2, item), (3, item)] + [(10 + k, f"{shared} {prose(92 + k, 9)}") for k in range(4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, f"{prose(80, 30)} {_changed(item, 30)} {prose(81, 30)}"), (2, _changed(items[3][1], 25)), (3, prose(82, 90))]
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, rows), benchmark).collect()}
    assert {(1, 1), (1, 2), (1, 3), (2, 10)} <= found
    assert all(doc != 3 for doc, _ in found)
