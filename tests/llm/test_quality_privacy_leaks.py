"""Quality verdicts, personal data and benchmark leaks on rows with known answers."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from civicstat.llm.contamination import leaked_items, remove_leaking_documents
from civicstat.llm.privacy import PATTERNS, listed, masked, personal_spans
from civicstat.llm.quality import judge, keep_good_documents
from civicstat.sources.tables import load
from tests.llm.rows import documents, prose, texts

def _english(seed: int) -> str:
    """Invented words with the small words of English between them."""
    rng = random.Random(seed)
    small = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "as"]
    return " ".join(rng.choice(small) if rng.random() < 0.45 else word for word in prose(seed, 200, 200).split())


def test_quality_keeps_prose_and_rejects_noise(spark):
    rows = [(k, _english(k)) for k in range(30)]
    noise = [(100, _english(50).upper().replace(" ", "!! ")), (101, " | ".join(prose(60, 90).split())), (102, None), (103, "few words")]
    found = {r.doc_id: r.result for r in judge(documents(spark, rows + noise), verdict="result").collect()}
    assert all(found[k].kept for k, _ in rows)
    assert not any(found[k].kept for k, _ in noise)
    assert found[102].base_failed and found[102].n_words == 0
    docs = documents(spark)
    assert keep_good_documents(spark, docs, "").columns == docs.columns
    assert judge(documents(spark, []), verdict="result").count() == 0


def test_quality_counts(spark):
    row = judge(documents(spark, [(1, "a b c\na b c\n \n a b c #&é")]), verdict="v").first().v
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 12, 2, 1, 9)


# Made-up contact data, none of it real.
PERSONAL = [
    "a@b.c_d@e.f x@y write to jo.doe+x@mail.example.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1",
    "é😀+49 (30) 1234567 4149 6017 5538 6017 4149601755386017",
    "1 " * 5000,
    "x" * 50000,
    "+" * 300 + "1" * 9,
]


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_equals_plain_patterns(spark):
    rows = list(enumerate(PERSONAL)) + [(50, None), (51, ""), (None, PERSONAL[0])]
    found = personal_spans(documents(spark, rows)).select("text", listed("spans").alias("found")).collect()
    assert len(found) == len(rows)
    for row in found:
        hits = sorted(
            (m.start(), k, m.end(), kind)
            for k, kind in enumerate(PATTERNS)
            for m in re.finditer(PLAIN[kind], row.text or "")
            if _valid(kind, m[0])
        )
        assert row.found == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in hits)


def test_a_word_that_gives_a_value_away_is_removed(spark):
    rows = [(k, f"{prose(k, 20)} Quillfeather writes from quill@mail.example now") for k in range(6)]
    rows += [(100 + k, f"{prose(k, 20)} writes from user{k}@mail.example now") for k in range(6)]
    found = personal_spans(documents(spark, rows)).select("doc_id", masked("text", "spans").alias("text")).collect()
    for row in found:
        assert "@" not in row.text and "[email]" in row.text and "writes from" in row.text
        assert "Quillfeather" not in row.text


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, prose(70, 40)), (2, prose(71, 35)), (3, None), (4, "too short"), (5, prose(71, 35))]
    return spark.createDataFrame(items, "item_id long, text string")


def test_leaks_are_found_in_any_case_and_position(spark, benchmark):
    item = prose(70, 40)
    rows = [
        (300, prose(80, 50) + " " + item.upper().replace(" ", "  ") + " " + prose(81, 9)),
        (301, " ".join(item.split()[2:])),
        (302, " ".join(item.split()[:20])),
        (303, prose(71, 35)),
    ]
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, texts() + rows), benchmark).collect()}
    assert found == {(300, 1), (301, 1), (303, 2), (303, 5)}
    assert leaked_items(documents(spark, []), benchmark).count() == 0


def test_leaking_documents_go(spark, sf_tiny):
    docs = load(spark, sf_tiny, "documents")
    kept = remove_leaking_documents(spark, docs, sf_tiny)
    leaks = leaked_items(docs, load(spark, sf_tiny, "benchmark")).select("doc_id").distinct()
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - leaks.count()
    assert kept.where(F.col("doc_id").isNull()).count() == 0
