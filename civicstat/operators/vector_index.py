"""A stored vector index that answers questions by reading a part of it.

The vectors are dealt into lists around centres learned from a bounded sample.
Within a list they are packed into blocks, one row per block. A question is
compared with the blocks of the lists whose centres are nearest to it; lists
that no question needs are never read. Questions are packed the same way, so
the search is one join of blocks with blocks on the list, and each joined row
is a small matrix product. A list that draws many vectors or questions has more
blocks, not larger ones, and Spark can spread them over tasks.

The index is a folder with two tables: ``centres`` (list, centre, size) and
``lists`` (blocks, one folder per list).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.session import work_dir
from civicstat.sources.tables import materialize

MAX_SAMPLE = 50_000  # vectors that the centres are learned from
MAX_LISTS = 4096
MAX_PROBES = 32  # lists a question is compared with, an eighth of all at most
ROUNDS = 8
BLOCK = 1024  # vectors in one row

HITS = "question_id long, id long, similarity double"


def usable(vector: str | Column, dim: int) -> Column:
    """Whether a vector has ``dim`` finite numbers that are not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dim) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float32).reshape(-1, dim)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _learn_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of ``lists`` groups of directions; equal vectors share one."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:lists]]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _packed(rows: DataFrame, dim: int) -> DataFrame:
    """(list, ids, vectors): the rows (list, id, vector) in blocks of at most BLOCK vectors of one list."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0).to_numpy()
            edges = np.unique([0, *(np.flatnonzero(np.diff(lists)) + 1), len(lists)])
            edges = np.unique(np.concatenate([edges, *[np.arange(a, b, BLOCK) for a, b in zip(edges, edges[1:])]]).astype(int))
            if len(lists):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lists[edges[:-1]]),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), batch.column(1)),
                        pa.ListArray.from_arrays(pa.array(edges * dim, pa.int32()), batch.column(2).flatten()),
                    ],
                    names=["list", "ids", "vectors"],
                )

    # Rebalancing keeps a list's rows together where they fit a task and splits them where they do not.
    gathered = rows.select("list", "id", "vector").hint("rebalance", "list").sortWithinPartitions("list")
    return gathered.mapInArrow(pack, "list int, ids array<long>, vectors array<float>")


def write_index(vectors: DataFrame, path: str, dim: int) -> None:
    """Store the vectors (id, vector) as an index in the new folder ``path``; unusable ones are left out."""
    good = vectors.where(usable("vector", dim)).select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>").alias("vector"))
    total = good.count()
    chosen = good.orderBy(F.xxhash64("id")).limit(MAX_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = _unit(_matrix(chosen, dim)) if total else np.zeros((0, dim))
    centres = _learn_centres(sample, min(MAX_LISTS, int(total**0.5))) if total else sample

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_unit(_matrix(batch.column(1), dim)) @ centres.T).argmax(axis=1) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), *batch.columns], names=["list", "id", "vector"])

    spark = vectors.sparkSession
    lists = os.path.join(path, "lists")
    _packed(good.mapInArrow(assign, "list int, id long, vector array<float>"), dim).write.partitionBy("list").parquet(lists)
    sizes = spark.read.schema("ids array<long>, list int").parquet(lists).groupBy("list").agg(F.sum(F.size("ids")).alias("size"))
    known = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centres)], "list int, centre array<double>")
    known.join(sizes, "list").write.parquet(os.path.join(path, "centres"))


def search_index(spark: SparkSession, path: str, questions: DataFrame, dim: int, k: int = 5) -> DataFrame:
    """The ``k`` best stored vectors of every question (question_id, vector): question_id, rank, id, similarity.

    ``similarity`` is the cosine of the two vectors; equal ones rank by id.
    Every question gets ``k`` answers if the index has as many vectors.
    """
    stored = spark.read.parquet(os.path.join(path, "centres")).orderBy("list").collect()  # MAX_LISTS at most
    numbers = np.array([r["list"] for r in stored], np.int32)
    sizes = np.array([r["size"] for r in stored], np.int64)
    centres = np.array([r["centre"] for r in stored]).reshape(-1, dim)
    probes = min(MAX_PROBES, -(-len(stored) // 8))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(numbers):
                continue
            order = np.argsort(-(_unit(_matrix(batch.column(1), dim)) @ centres.T), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            # The nearest lists, and further ones until there are enough vectors.
            question, rank = np.nonzero((np.arange(len(numbers)) < probes) | (before < k))
            asked = batch.take(pa.array(question))
            yield pa.RecordBatch.from_arrays([pa.array(numbers[order[question, rank]]), *asked.columns], names=["list", "id", "vector"])

    asked = questions.where(usable("vector", dim)).select(
        F.col("question_id").cast("long").alias("id"), F.col("vector").cast("array<float>").alias("vector")
    )
    wanted = materialize(_packed(asked.mapInArrow(choose, "list int, id long, vector array<float>"), dim), work_dir(spark, "questions"))
    needed = [r["list"] for r in wanted.select("list").distinct().collect()]  # MAX_LISTS at most
    blocks = spark.read.schema("ids array<long>, vectors array<float>, list int").parquet(os.path.join(path, "lists"))
    blocks = blocks.where(F.col("list").isin(needed))  # the folders of other lists are not opened

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                askers, asking, ids, vectors = (np.asarray(batch.column(c)[row].values) for c in range(4))
                near = _unit(asking.reshape(-1, dim)) @ _unit(vectors.reshape(-1, dim)).T
                by_id = np.argsort(ids, kind="stable")
                best = by_id[np.argsort(-near[:, by_id], axis=1, kind="stable")[:, :k]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(askers, best.shape[1])),
                        pa.array(ids[best].ravel()),
                        pa.array(np.take_along_axis(near, best, axis=1).ravel()),
                    ],
                    names=["question_id", "id", "similarity"],
                )

    met = wanted.select("list", F.col("ids").alias("askers"), F.col("vectors").alias("asking")).join(blocks, "list")
    hits = met.select("askers", "asking", "ids", "vectors").mapInArrow(compare, HITS)
    order = Window.partitionBy("question_id").orderBy(F.desc("similarity"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("question_id", "rank", "id", "similarity")
