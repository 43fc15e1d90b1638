"""The best text pieces for each of many questions, each within its own filter.

Two texts are as similar as the cosine between their counts of three-character
substrings. The questions are turned into an inverted index, from substring to
the questions that hold it and how often, apart for every combination of filter
values. The pieces then stream past it: a piece is looked up only in the index
of its own attributes, so filters apply before anything is compared, and only
the best pieces of each task and question are shuffled.

Questions are taken in blocks of bounded size, so the index always fits a task;
more questions mean more passes over the pieces, not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUESTIONS = 5000  # in one pass
INDEX_QUESTIONS = 64  # in one table of the index
SLICE_PIECES = 2000  # compared at once

NO_GRAM = np.uint64(2**64 - 1)
# White space other than a single blank.
_WHITE_RUN = re.compile(r"\s{2,}|[^\S ]")

HITS = "question_id long, doc_id long, chunk_index long, chunk_text string, similarity double, score double"


def gram_counts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, substring, count) of all three-character substrings, by text and substring.

    Texts are compared in lower case, with one blank for each run of white
    space. A substring's key holds its three code points, 21 bits each, so
    different substrings never share a key.
    """
    texts = [_WHITE_RUN.sub(" ", t).lower() for t in texts]
    sizes = np.array([len(t) for t in texts])
    width = max(int(sizes.max(initial=0)), 3)
    codes = np.zeros((len(texts), width), np.uint64)
    codes[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    keys = (codes[:, :-2] << np.uint64(42)) | (codes[:, 1:-1] << np.uint64(21)) | codes[:, 2:]
    keys[np.arange(width - 2) >= (sizes - 2)[:, None]] = NO_GRAM
    keys.sort(axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, keys.size))
    grams = keys.ravel()[starts]
    real = grams != NO_GRAM
    return (starts // (width - 2))[real], grams[real], counts[real]


@dataclass(frozen=True)
class QuestionIndex:
    """Inverted index of a few questions that share their filter values."""

    ids: np.ndarray
    grams: np.ndarray
    weights: np.ndarray  # by substring and question
    squares: np.ndarray

    @classmethod
    def of(cls, ids: Sequence[int], texts: Sequence[str]) -> QuestionIndex:
        rows, grams, counts = gram_counts(texts)
        known, places = np.unique(grams, return_inverse=True)
        weights = np.zeros((len(known), len(ids)))
        weights[places, rows] = counts
        return cls(np.array(ids), known, weights, (weights**2).sum(axis=0))

    def similarities(self, rows: np.ndarray, grams: np.ndarray, counts: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Cosine of every piece (row) with every question."""
        found = np.zeros((len(squares), len(self.ids)))
        if len(self.grams) and len(grams):
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            hits = np.flatnonzero(self.grams[at] == grams)
            if len(hits):
                first = np.flatnonzero(np.diff(rows[hits], prepend=-1))
                found[rows[hits][first]] = np.add.reduceat(self.weights[at[hits]] * counts[hits, None], first)
        return found / np.sqrt(np.maximum(squares[:, None] * self.squares, 1))


class BestPieces:
    """The ``k`` best pieces of each question among those seen so far."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.kept: dict[int, list[tuple[float, int, int, float, str]]] = {}

    def offer(self, question: int, similarity: np.ndarray, docs: np.ndarray, chunks: np.ndarray, texts: list[str]) -> None:
        """Take the best pieces; equal scores go to the smaller document id, then to the earlier piece."""
        kept = self.kept.setdefault(question, [])
        score = np.round(similarity, 6)
        least = -kept[-1][0] if len(kept) == self.k else 0
        new = np.flatnonzero((similarity > 0) & (score >= least))
        if len(new):
            new = new[np.lexsort((chunks[new], docs[new], -score[new]))[: self.k]]
            kept += [(-score[i], int(docs[i]), int(chunks[i]), float(similarity[i]), texts[i]) for i in new]
            kept.sort()
            del kept[self.k :]

    def rows(self) -> pa.RecordBatch:
        found = [(q, d, c, t, s, -minus) for q, kept in self.kept.items() for minus, d, c, s, t in kept]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64())
        columns = zip(*found) if found else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, kinds)], names=[c.split()[0] for c in HITS.split(", ")]
        )


def _best_of_block(pieces: DataFrame, rows: list, attributes: Sequence[str], k: int) -> DataFrame:
    """Each task's best pieces for one block of questions."""
    groups: dict[tuple, list] = {}
    for row in rows:
        groups.setdefault(tuple(row[a] for a in attributes), []).append((row["question_id"], row["question"] or ""))
    indexes = [
        [QuestionIndex.of(*zip(*members[i : i + INDEX_QUESTIONS])) for i in range(0, len(members), INDEX_QUESTIONS)]
        for members in groups.values()
    ]
    kinds = ", ".join(f"`{a}` string" for a in attributes)
    filters = pieces.sparkSession.createDataFrame([(*key, g) for g, key in enumerate(groups)], f"{kinds}, filter_no int")
    for place, name in enumerate(attributes):
        pieces = pieces.where(F.col(name).isin(sorted({key[place] for key in groups})))  # reaches the scan
    admitted = pieces.join(F.broadcast(filters), list(attributes))  # no more rows than a block has questions

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestPieces(k)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_PIECES):
                part = batch.slice(begin, SLICE_PIECES)
                part = part.take(pa.array(np.argsort(part.column(3).to_numpy(), kind="stable")))
                docs, chunks, numbers = (part.column(c).to_numpy() for c in (0, 1, 3))
                texts = part.column(2).to_pylist()
                piece, grams, counts = gram_counts(texts)
                squares = np.bincount(piece, counts**2, len(texts))
                for number in np.unique(numbers):
                    a, b = np.searchsorted(numbers, [number, number + 1])
                    x, y = np.searchsorted(piece, [a, b])
                    for index in indexes[number]:
                        found = index.similarities(piece[x:y] - a, grams[x:y], counts[x:y], squares[a:b])
                        for question, similarity in zip(index.ids, found.T):
                            best.offer(int(question), similarity, docs[a:b], chunks[a:b], texts[a:b])
        yield best.rows()

    return admitted.select("doc_id", "chunk_index", "chunk_text", "filter_no").mapInArrow(compare, HITS)


def search_within_filters(pieces: DataFrame, questions: DataFrame, attributes: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` best pieces of every question among those with the question's own attribute values.

    ``pieces`` has doc_id, chunk_index, chunk_text and the attribute columns;
    ``questions`` has question_id, question and the same attributes, which are
    compared as text, exactly; a null matches nothing. Returns question_id,
    rank, doc_id, chunk_index, chunk_text and similarity. Pieces rank by their
    similarity to six decimals; those that share no substring with the
    question are left out. Pieces without a doc_id are not searched.
    """
    text = [F.col(a).cast("string").alias(a) for a in attributes]
    asked = questions.select(F.col("question_id").cast("long").alias("question_id"), "question", *text).dropna(subset=["question_id", *attributes])
    searched = pieces.where("doc_id is not null").select("doc_id", "chunk_index", "chunk_text", *text)
    blocks = -(-asked.count() // BLOCK_QUESTIONS)
    hits = pieces.sparkSession.createDataFrame([], HITS)
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("question_id"), F.lit(blocks)) == number).collect()  # one block
        if rows:
            hits = hits.union(_best_of_block(searched, rows, attributes, k))
    order = Window.partitionBy("question_id").orderBy(F.desc("score"), "doc_id", "chunk_index")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "question_id", "rank", "doc_id", "chunk_index", "chunk_text", "similarity"
    )
