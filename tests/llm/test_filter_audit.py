"""Effects of every order of the filters, against SQL and against counting by hand."""

from __future__ import annotations

import numpy as np
import pytest

from civicstat.llm.filter_audit import (
    FILTER_INTERACTIONS_SQL,
    filter_interactions,
    mark_failures,
    order_effects,
    positional_counts,
    subset_survivors,
)
from tests.llm.rows import documents, prose
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 1000, 4097])
def test_added_words_count_every_bit(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert positional_counts(words).tolist() == [int(((words >> k) & 1).sum()) for k in range(32)]


def test_matches_the_statement(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert assert_same_rows(filter_interactions(spark, folder), folder, FILTER_INTERACTIONS_SQL) % 600 == 0


def test_odd_rows_are_judged_once_each(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (2, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    marked = mark_failures(docs, labels)
    assert marked.count() == docs.count()
    assert marked.where("good").count() == 1 and marked.where("toxic").count() == 1
    # Of the texts that occur twice, only rows with a larger id repeat; null ids and equal ids never do.
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    first = {}
    for key, text in texts:
        if key is not None:
            first[text] = min(key, first.get(text, key))
    assert marked.where("fails >= 16").count() == sum(k is not None and k > first[t] for k, t in texts)


def test_each_rule_has_its_limit(spark):
    words = prose(1, 400).split()
    rows = [
        (1, " ".join(f"w{k}" for k in range(200))),  # passes
        (2, " ".join(f"w{k}" for k in range(199))),  # A
        (3, " ".join(f"w{k}" for k in range(100)) + " w0" * 101),  # B: 100 of 201
        (4, " ".join(f"Aw{k}" for k in range(200))),  # C
        (5, " ".join(f"w{k}" for k in range(200)) + " |"),  # D
        (6, " ".join(f"w{k}" for k in range(200))),  # E
    ]
    assert len(words) == 400
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    effects = order_effects(subset_survivors(mark_failures(documents(spark, rows), labels)))
    got = {r.filter_order[r.step - 1]: r for r in effects.where("filter_order = 'ABCDE'").collect()}
    assert [got[f].kept for f in "ABCDE"] == [5, 4, 3, 2, 1]
    assert [got[f].unique_fails for f in "ABCDE"] == [1] * 5
    assert [got[f].shapley for f in "ABCDE"] == [120] * 5
    assert effects.count() == 600


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert order_effects(subset_survivors(mark_failures(documents(spark, []), labels))).collect() == []
