"""Answers from a stored vector index against comparing every pair."""

from __future__ import annotations

import os

import numpy as np
import pytest

from civicstat.operators import vector_index
from civicstat.operators.vector_index import search_index, write_index

VECTORS = "id long, vector array<double>"
QUESTIONS = "question_id long, vector array<double>"


def _search(spark, folder, vectors, questions, dim):
    write_index(spark.createDataFrame(vectors, VECTORS), folder, dim)
    return search_index(spark, folder, spark.createDataFrame(questions, QUESTIONS), dim).collect()


def test_clustered_vectors_are_found_in_a_part_of_the_index(spark, scratch_dir):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(1000, 32))
    vectors = (np.repeat(middles, 12, axis=0) + rng.normal(size=(12000, 32)) * 0.4).astype(np.float32).astype(float)
    asked = (middles[:300] + rng.normal(size=(300, 32)) * 0.4).astype(np.float32).astype(float)
    found = _search(spark, os.path.join(scratch_dir, "index"), [(k, v.tolist()) for k, v in enumerate(vectors)], [(k, v.tolist()) for k, v in enumerate(asked)], 32)
    near = (asked / np.linalg.norm(asked, axis=1, keepdims=True)) @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
    fifth = np.sort(near, axis=1)[:, -5]
    assert len(found) == 1500 and len({(r.question_id, r.id) for r in found}) == 1500
    assert all(abs(r.similarity - near[r.question_id, r.id]) < 1e-6 for r in found)
    assert np.mean([r.similarity >= fifth[r.question_id] - 1e-6 for r in found]) >= 0.9
    centres = spark.read.parquet(os.path.join(scratch_dir, "index", "centres")).collect()
    assert sum(r["size"] for r in centres) == 12000
    assert min(vector_index.MAX_PROBES, -(-len(centres) // 8)) / len(centres) < 0.2


@pytest.mark.parametrize("copies", [0, 3, 3000])
def test_few_equal_and_unusable_vectors(spark, scratch_dir, copies):
    bad = [(90_000, None), (90_001, [1.0]), (90_002, [0.0, 0.0]), (90_003, [float("nan"), 1.0]), (90_004, [None, 1.0]), (90_005, [float("inf"), 1.0])]
    vectors = [(k, [1.0, 2.0]) for k in range(copies)] + bad
    found = _search(spark, os.path.join(scratch_dir, "index"), vectors, [(1, [2.0, 1.0]), (2, None), (3, [-1.0, 0.0])], 2)
    assert sorted((r.question_id, r.rank, r.id) for r in found) == [(q, k + 1, k) for q in (1, 3) for k in range(min(copies, 5))]
