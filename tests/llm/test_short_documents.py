"""Verdicts on documents with too few words for a histogram of each common word."""

from __future__ import annotations

import random

from civicstat.llm.quality import judge, keep_good_documents
from tests.llm.rows import documents, prose

SMALL = "the of and to in a is that for it was as with be by on not he".split()


def _english(seed: int, words: int, small: list[str]) -> str:
    """Invented words with small words of English in every other place."""
    rng = random.Random(seed)
    return " ".join(rng.choice(small) if k % 2 else word for k, word in enumerate(prose(seed, words, words).split()))


def test_short_prose_stays_and_short_menus_go(spark):
    long = [(k, _english(k, 400, SMALL)) for k in range(20)]
    short = [(100 + k, _english(k, 60, SMALL[3 * k : 3 * k + 3])) for k in range(6)]
    menus = [(200 + k, " | ".join(prose(k, 40).split())) for k in range(6)]
    kept = {r.doc_id for r in judge(documents(spark, long + short + menus), verdict="v").where("v.kept").collect()}
    assert kept == {k for k, _ in long + short}


def test_a_column_with_the_name_of_the_verdict_stays(spark):
    docs = documents(spark, [(k, _english(k, 400, SMALL)) for k in range(4)]).withColumnRenamed("verdict", "_verdict")
    kept = keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and {r["_verdict"] for r in kept.collect()} == {"extra"}
