"""Score the quality of documents with a ranking learned from preference pairs.

A labelled good document is preferred to a labelled poor one. The Bradley-Terry
model says how likely that is from the difference of their scores, so the
logistic loss on feature differences teaches one weight per feature. Only the
order counts in training; the threshold is set afterwards, at the median of the
scores when both kinds weigh the same. Every labelled document counts in both:
their features are stored in blocks, and each step of the fit is a sum over
the blocks.

Features describe how a text is written, not what it says: how often one kind
of character follows another, and how its words repeat. They need no language
and no vocabulary, and cover the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.llm.bytetext import RangeHasher, counts_by_row, lower_ascii, text_blocks, word_spans
from civicstat.session import work_dir
from civicstat.sources.tables import load, materialize

# Kinds of bytes; all that are not listed (other ASCII signs) are of kind 0.
KINDS = (
    range(97, 123),  # a-z
    range(65, 91),  # A-Z
    range(48, 58),  # digits
    b" ",
    b"\n\r",
    b"\t\x0b\x0c",
    b".?",
    b",;:",
    b"!",
    b"'\"()-",
    b"#$%&*|<>",
    range(128, 256),  # letters beyond ASCII
)
N_KINDS = len(KINDS) + 1
N_FEATURES = N_KINDS * N_KINDS + 5

BLOCK_DOCUMENTS = 4000  # labelled documents that are paired with each other
LEAST_OF_KIND = 200  # in a block; a rarer kind is paired in several blocks
PAIRS_EACH = 20  # preference pairs each labelled document takes part in, on average
BINS = 1024
PENALTY = 1e-2
THRESHOLD = 0.7  # the score at and above which a document counts as good


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for kind, members in enumerate(KINDS, 1):
        table[list(members)] = kind
    return table


class Features:
    """The features of blocks of texts."""

    def __init__(self) -> None:
        self.hasher = RangeHasher()
        self.kinds = _kind_table()

    def of(self, column: pa.Array) -> np.ndarray:
        """One row of N_FEATURES numbers per text; null and empty texts have zeros only."""
        parts = [self._block(data, offsets) for _, _, data, offsets in text_blocks(column)]
        return np.concatenate(parts) if parts else np.zeros((0, N_FEATURES), np.float32)

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        out = np.zeros((n, N_FEATURES), np.float32)
        if not len(data):
            return out
        kinds = self.kinds[data]
        steps = kinds[:-1] * N_KINDS + kinds[1:]
        for row in range(n):
            a, b = offsets[row], offsets[row + 1]
            if b - a > 1:
                out[row, : N_KINDS**2] = np.sqrt(np.bincount(steps[a : b - 1], minlength=N_KINDS**2) / (b - a - 1))
        starts, ends, rows = word_spans(data, offsets)
        words = counts_by_row(rows, n)
        some = np.maximum(words, 1)
        self.hasher.load(lower_ascii(data))
        keys = self.hasher.of(starts, ends) ^ (rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(keys, kind="stable")
        known = np.zeros(len(keys), bool)
        known[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), bool)
        twice[1:] = keys[1:] == keys[:-1]
        out[:, -5] = np.log1p(words)
        out[:, -4] = counts_by_row(rows[known], n) / some
        out[:, -3] = counts_by_row(rows[twice], n) / some
        out[:, -2] = np.log1p(np.bincount(rows, ends - starts, n) / some)
        out[:, -1] = np.bincount(rows, (ends - starts > 20), n) / some
        return out


@dataclass(frozen=True)
class Ranking:
    """A learned order of documents: centred features, weights and the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; THRESHOLD lies at the cut."""
        margin = self.strength(features) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights


# Work on a block: its features, which documents are good, and which are counted here.
Work = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def fit_ranking(features: np.ndarray, good: np.ndarray) -> Ranking:
    """Learn the Bradley-Terry weights of one block of documents."""
    return _fit(lambda work, _: work(features, good, np.ones(len(good), bool)), features.shape[1])


def _fit(over_blocks: Callable[[Work, str], np.ndarray], width: int, pairs_each: int = PAIRS_EACH, penalty: float = PENALTY) -> Ranking:
    """Learn from all blocks; ``over_blocks`` gives the "sum" or "max" of some work on each of them.

    Without documents of both kinds nothing can be preferred: every text then
    scores the threshold.
    """

    def moments(features: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
        x = features[own].astype(np.float64)
        return np.concatenate([[len(x), good[own].sum()], x.sum(axis=0), (x**2).sum(axis=0)])

    total, n_good, *sums = over_blocks(moments, "sum")
    if n_good in (0, total):
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    # Rounded, as the order in which blocks are summed may change the last digits.
    centre, squares = np.round(np.array(sums).reshape(2, width) / total, 9)
    ranking = Ranking(centre, np.sqrt(np.maximum(squares - centre**2, 0)).round(6) + 1e-3, np.zeros(width), 0.0)

    def slopes(features: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
        if good.all() or not good.any():
            return np.zeros(1 + width + width**2)
        x = ranking.standard(features)
        rng = np.random.default_rng(0)
        n = max(pairs_each * len(x) // 2, len(x))  # every document is in a pair
        better = np.resize(rng.permutation(np.flatnonzero(good)), n)
        gaps = x[better] - x[rng.permutation(np.resize(np.flatnonzero(~good), n))]
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        return np.concatenate([[n], gaps.T @ lost, ((gaps * (lost * (1 - lost))[:, None]).T @ gaps).ravel()])

    weights = np.zeros(width)
    for _ in range(30):  # Newton steps; the loss is convex
        n, *sums = over_blocks(slopes, "sum")
        slope = penalty * weights - np.array(sums[:width]) / n
        step = np.linalg.solve(np.array(sums[width:]).reshape(width, width) / n + penalty * np.eye(width), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    ranking = Ranking(ranking.centre, ranking.scale, weights.round(6), 0.0)
    return Ranking(ranking.centre, ranking.scale, ranking.weights, _cut(over_blocks, ranking, n_good, total - n_good))


def _cut(over_blocks: Callable[[Work, str], np.ndarray], ranking: Ranking, n_good: float, n_poor: float) -> float:
    """The median of the strengths, each kind weighing the same: half-way between the two documents around it."""
    high = 8 * float(np.abs(ranking.weights).sum()) + 1  # no strength is beyond
    low, below = -high, 0.0

    def histogram(features: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
        strength = ranking.strength(features)
        return np.concatenate([np.histogram(strength[own & kind], edges)[0] for kind in (good, ~good)]).astype(np.float64)

    def around(features: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
        strength = ranking.strength(features)[own]
        return np.array([strength[strength <= high].max(initial=-np.inf), -strength[strength > high].min(initial=np.inf)])

    while high - low > 1e-9:  # each pass looks into the bin that holds the median
        edges = np.linspace(low, high, BINS + 1)
        counts = over_blocks(histogram, "sum").reshape(2, BINS)
        shares = below + np.cumsum(counts[0] / n_good / 2 + counts[1] / n_poor / 2)
        at = min(int(np.searchsorted(shares, 0.5 - 1e-9)), BINS - 1)
        low, high, below = edges[at], edges[at + 1], shares[at - 1] if at else below
    last, minus_next = over_blocks(around, "max")
    return float(last - minus_next) / 2 if np.isfinite(minus_next) else float(last)


def learn_ranking(docs: DataFrame, labels: DataFrame, text: str = "text") -> Ranking:
    """Learn from all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 poor); rows without either
    value are left out. Features are a fraction of a text's size, so they are
    what is shuffled to the labels. Only sums over all blocks reach the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}  # two rows
    n_blocks = max(-(-sum(sizes.values()) // BLOCK_DOCUMENTS), 1)
    copies = [min(-(-LEAST_OF_KIND * n_blocks // sizes.get(kind, 1)), n_blocks) for kind in (0, 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Features()
        for batch in batches:
            rows = [row.tobytes() for row in found.of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["doc_id", "features"])

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("copy", "ascending")])
        features = b"".join(rows["features"].to_pylist())
        good, own = (rows["quality"].to_numpy() == 1).tobytes(), (rows["copy"].to_numpy() == 0).tobytes()
        return pa.table({"features": [features], "good": [good], "own": [own]})

    described = docs.select("doc_id", F.col(text).alias("text")).where("doc_id is not null").mapInArrow(describe, "doc_id long, features binary")
    blocks = materialize(
        described.join(known, "doc_id")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1]).otherwise(copies[0]) - 1)))
        .withColumn("block", F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)) + F.col("copy"), F.lit(n_blocks)))
        .groupBy("block").applyInArrow(pack, "features binary, good binary, own binary"),
        work_dir(docs.sparkSession, "ranking-blocks"),
    )

    def over_blocks(work: Work, how: str) -> np.ndarray:
        join = {"sum": np.add, "max": np.maximum}[how]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            result = None
            for row in (r for batch in batches for r in zip(*batch.columns)):
                features, good, own = (np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.float32, bool, bool)))
                one = work(features.reshape(-1, N_FEATURES), good, own)
                result = one if result is None else join(result, one)
            if result is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(result))), pa.array(result)], names=["place", "value"])

        totals = blocks.mapInArrow(run, "place long, value double").groupBy("place").agg(getattr(F, how)("value").alias("value"))
        return totals.toArrow().sort_by("place")["value"].to_numpy()

    if len(sizes) < 2 or blocks.isEmpty():
        return fit_ranking(np.zeros((0, N_FEATURES)), np.zeros(0, bool))
    return _fit(over_blocks, N_FEATURES)


def score_documents(docs: DataFrame, ranking: Ranking, text: str = "text", score: str = "score") -> DataFrame:
    """Every row of ``docs`` with its score; null texts count as empty.

    Other columns pass unchanged, except that one named like ``score`` is replaced.
    """
    docs = docs.drop(score)
    place = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Features()
        for batch in batches:
            scores = pa.array(ranking.scores(found.of(batch.column(place))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score])

    return docs.mapInArrow(rate, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, learned from three quarters of the labels; the rest is held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    ranking = learn_ranking(docs, load(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs, ranking).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )
