"""Search within filters against comparing every pair in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import sqrt

import pytest

from civicstat.operators import text_search
from civicstat.operators.splitting import text_windows
from civicstat.operators.text_search import search_within_filters

WORDS = "Harbour harbour tram  tram\n museum 市電 市電の é zoo 動物園 fire　station 😀 water rates".split(" ")


def _counts(text: str) -> Counter:
    text = re.sub(r"\s+", " ", text.lower())
    return Counter(text[k : k + 3] for k in range(len(text) - 2))


def _cosine(a: Counter, b: Counter) -> float:
    return sum(n * b[g] for g, n in a.items()) / sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()) or 1)


def _expected(pieces, questions, k):
    out = []
    for number, question, lang, area in questions:
        near = [
            (-round(s, 6), doc, chunk, text)
            for doc, chunk, text, its_lang, its_area in pieces
            if doc is not None and None not in (lang, area) and (lang, area) == (its_lang, its_area)
            and (s := _cosine(_counts(question or ""), _counts(text))) > 0
        ]
        out += [(number, rank, doc, chunk, text, -s) for rank, (s, doc, chunk, text) in enumerate(sorted(near)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [5000, 7])
def test_equals_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(text_search, "BLOCK_QUESTIONS", block)
    monkeypatch.setattr(text_search, "INDEX_QUESTIONS", 3)
    rng = random.Random(block)
    langs, areas = ["en", "ja", None, "EN"], ["north", "south", None]
    pieces = [
        (rng.choice([None, *range(40)]), k, " ".join(rng.choices(WORDS, k=rng.randrange(12))), rng.choice(langs), rng.choice(areas))
        for k in range(300)
    ]
    pieces += [(90 + k, 0, "tram harbour museum", "en", "north") for k in range(9)]  # equal texts compete
    questions = [(k, " ".join(rng.choices(WORDS, k=4)), rng.choice(langs), rng.choice(areas)) for k in range(30)]
    questions += [(50, "tram harbour museum", "en", "north"), (51, None, "en", "north"), (52, "zo", "en", "north")]
    found = search_within_filters(
        spark.createDataFrame(pieces, "doc_id long, chunk_index long, chunk_text string, lang string, area string").repartition(3),
        spark.createDataFrame(questions, "question_id long, question string, lang string, area string"),
        ["lang", "area"],
    ).collect()
    assert sorted((*r[:5], round(r[5], 6)) for r in found) == _expected(pieces, questions, 5)


def test_no_questions_give_no_answers(spark):
    pieces = spark.createDataFrame([(1, 0, "tram", "en")], "doc_id long, chunk_index long, chunk_text string, lang string")
    questions = spark.createDataFrame([], "question_id long, question string, lang string")
    assert search_within_filters(pieces, questions, ["lang"]).collect() == []


def test_windows_reach_the_end_once(spark):
    texts = ["", None, "  　 " * 20, *["é😀\n" * 400][:1], *["".join(chr(97 + k % 26) for k in range(n)) for n in (30, 31, 449, 450, 451, 500, 501, 900, 950, 951, 1400)]]
    rows = text_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text").collect()
    expected = []
    for doc, text in enumerate(texts):
        for number, start in enumerate(range(0, len(text or ""), 450)):
            if (start == 0 or start + 50 < len(text)) and len(text[start : start + 500].strip()) > 30:
                expected.append((doc, number, text[start : start + 500]))
    assert sorted(tuple(r) for r in rows) == expected
