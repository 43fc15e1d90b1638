"""Which near copies leave the training data."""

from __future__ import annotations

from civicstat.llm.near_copies import keep_one_of_each_group, word_set
from tests.llm.rows import documents, prose


def test_copies_that_share_four_fifths_go(spark):
    words = prose(20, 200).split()
    changed = [f"other{k}" if k in (30, 70, 110, 150) else word for k, word in enumerate(words)]
    far = [f"other{k}" if k % 25 == 10 else word for k, word in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(far))]
    own, near, other = (word_set(text) for _, text in rows)
    assert 0.8 <= len(own & near) / len(own | near) < 0.85 and len(own & other) / len(own | other) < 0.8
    assert {r.doc_id for r in keep_one_of_each_group(spark, documents(spark, rows), "").collect()} == {1, 3}
