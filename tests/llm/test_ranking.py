"""Scores learned from labelled documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from civicstat.llm import ranking as ranking_module
from civicstat.llm.ranking import THRESHOLD, Features, fit_ranking, learn_ranking, quality_scores, score_documents
from tests.conftest import data_root
from tests.llm.rows import documents, prose


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    for quality in (0, 1):
        mine = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(mine) > 0.95 * len(mine)


def test_features_cover_whole_texts_and_ignore_neighbours():
    texts = ["", None, "a", prose(1, 300), "x" * 5_000_000 + " |", "é漢 " * 9, prose(1, 300)]
    together = Features().of(pa.array(texts))
    for text, row in zip(texts, together):
        assert np.allclose(Features().of(pa.array([text], pa.string()))[0], row)
    assert (together[:2] == 0).all() and (together[3] == together[6]).all()


def test_every_row_gets_a_score_and_keeps_its_columns(spark):
    docs = documents(spark)
    good = [(k, prose(k, 200)) for k in range(500, 540)]
    poor = [(k, " | ".join(prose(k, 200).split())) for k in range(600, 640)]
    rows = [(k, int(k < 600), 0) for k, _ in good + poor] + [(None, 1, 0), (1, None, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    ranking = learn_ranking(documents(spark, good + poor), labels)
    scored = score_documents(docs.withColumnRenamed("_doc", "Score"), ranking)
    assert scored.columns == [c for c in docs.columns if c != "_doc"] + ["score"]
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    marks = {r.doc_id: r.score >= THRESHOLD for r in score_documents(documents(spark, good + poor), ranking).collect()}
    assert marks == {k: k < 600 for k in marks}


def test_without_labels_every_score_is_the_threshold(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ranking = learn_ranking(documents(spark), labels)
    assert {round(r.score, 9) for r in score_documents(documents(spark), ranking).collect()} == {THRESHOLD}
    same = fit_ranking(np.ones((4, 3)), np.array([True, True, False, False]))
    assert np.allclose(same.scores(np.ones((2, 3))), THRESHOLD)


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    # Made-up labels: only one poor document among many is told by its signs.
    monkeypatch.setattr(ranking_module, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(ranking_module, "LEAST_OF_KIND", 5)
    texts = [(k, prose(k, 60) if k % 40 else " | ".join(prose(k, 60).split())) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 40 > 0), 0) for k, _ in texts], "doc_id long, quality int, toxic int")
    in_blocks = learn_ranking(documents(spark, texts), labels)
    features = Features().of(pa.array([t for _, t in texts])).astype(float)
    assert np.allclose(in_blocks.centre, features.mean(axis=0), atol=1e-6)
    strength = in_blocks.strength(features)
    good = np.array([k % 40 > 0 for k, _ in texts])
    assert strength[good].min() > strength[~good].max()
    order = np.sort(strength)
    weight = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())[np.argsort(strength)]
    k = int(np.searchsorted(np.cumsum(weight), 0.5 - 1e-9))
    assert np.isclose(in_blocks.cut, (order[k] + order[k + 1]) / 2, atol=1e-6)
