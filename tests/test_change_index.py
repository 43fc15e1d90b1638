"""A document index that follows made-up changes arriving in any order."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from civicstat.streaming.change_index import add_changes, compact_index, read_index, start_index, sync_index

CHANGE = "doc_id long, changed_at timestamp, change_id long, deleted boolean"
TEXT = "A text long enough to be kept as a piece, number "


def _time(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute)


def _texts(changes):
    known = changes.where("doc_id < 50")  # the others have no document
    return known.withColumn("text", F.when(F.col("doc_id") != 9, F.concat(F.lit(TEXT), F.col("change_id").cast("string"))))


def _shown(index) -> set:
    return {(r.doc_id, r.change_id, r.chunk_text) for r in index.collect()}


def _expected(changes) -> set:
    newest = {}
    for doc, when, change, deleted in changes:
        if doc is not None and when is not None:
            newest[doc] = max(newest.get(doc, (when, change, deleted)), (when, change, deleted))
    out = {(doc, None, f"{TEXT}of document {doc}") for doc in range(10) if doc not in newest}
    return out | {(d, c, f"{TEXT}{c}") for d, (_, c, deleted) in newest.items() if d < 50 and d != 9 and not deleted}


def _start(spark, index) -> None:
    documents = spark.range(10).select(F.col("id").alias("doc_id"), F.concat(F.lit(TEXT + "of document "), F.col("id").cast("string")).alias("text"))
    start_index(documents, index)
    start_index(documents, index)  # a second start changes nothing


def _changes(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(rng.choice([None, 60, *range(12)]), rng.choice([None, *map(_time, range(4))]), rng.randrange(30), rng.random() < 0.4) for _ in range(60)]
    return rows + [(3, _time(9), 7, False), (3, _time(9), 7, True), (9, _time(9), 8, False)]


def test_order_and_replays_make_no_difference(spark, scratch_dir):
    rows = _changes(1)
    for order in (rows, rows[::-1]):
        index = os.path.join(scratch_dir, f"index-{order is rows}")
        _start(spark, index)
        for batch in (0, 1, 1, 2):
            add_changes(spark.createDataFrame(order[batch * 21 : (batch + 1) * 21], CHANGE), _texts, index, batch)
        assert _shown(read_index(spark, index)) == _expected(rows)


def test_a_batch_writes_only_its_documents_and_compaction_keeps_deletions(spark, scratch_dir):
    index = os.path.join(scratch_dir, "index")
    _start(spark, index)
    before = {(f, os.path.getmtime(os.path.join(folder, f))) for folder, _, files in os.walk(index) for f in files}
    add_changes(spark.createDataFrame([(4, _time(5), 1, True)], CHANGE), _texts, index, 0)
    after = {(f, os.path.getmtime(os.path.join(folder, f))) for folder, _, files in os.walk(index) for f in files}
    assert before <= after
    assert spark.read.parquet(os.path.join(index, "batch=0")).count() == 1
    compacted = os.path.join(scratch_dir, "compacted")
    assert _shown(compact_index(spark, index, compacted)) == _shown(read_index(spark, index))
    add_changes(spark.createDataFrame([(4, _time(2), 2, False)], CHANGE), _texts, compacted, 1)  # late
    assert 4 not in {r.doc_id for r in read_index(spark, compacted).collect()}


def test_a_stopped_feed_resumes(spark, scratch_dir):
    rows, feed = _changes(2), os.path.join(scratch_dir, "feed")
    index, progress = os.path.join(scratch_dir, "index"), os.path.join(scratch_dir, "progress")
    _start(spark, index)
    taken = []

    def as_changes(batch):
        taken.append(batch.count())
        if len(taken) == 2 and len(set(taken)) < 5 and not os.path.exists(os.path.join(scratch_dir, "stopped")):
            open(os.path.join(scratch_dir, "stopped"), "w").close()
            raise RuntimeError("stopped on purpose")
        return batch

    for part in range(3):
        spark.createDataFrame(rows[part * 21 : (part + 1) * 21], CHANGE).coalesce(1).write.mode("append").parquet(feed)
    try:
        sync_index(spark, feed, "*.parquet", as_changes, _texts, index, progress, 1)
    except Exception as stopped:
        assert "stopped on purpose" in str(stopped)
    assert _shown(sync_index(spark, feed, "*.parquet", as_changes, _texts, index, progress, 1)) == _expected(rows)
    assert sum(taken) == len(rows) + taken[1]  # only the interrupted batch ran again
