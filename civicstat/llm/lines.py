"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

Lines are compared by their lower-cased words. Two lines are near-equal when
one word was changed, added or left out, or when they become the same after
leaving out at most one clause from each. Clauses end after a word that ends
in a punctuation mark. What differs may be at most a fifth of a line's words,
so lines of fewer than five words only match when all their words do, and lines
whose numbers differ never match.

Every line therefore has a deletion neighbourhood: itself and the variants
without one small clause or one word. Near-equal lines share a variant, so
they meet under its hash; nothing compares all lines with all others. One
changed word leaves the line's first or second half as it was, so a longer
line only gets its many word variants if another line has the same half.
Exact repeats are brought together first, which leaves no hot keys for the
wider joins.

Lines are decided in the order of (doc_id, position): a line goes only if it is
near-equal to an earlier one that stays. All lines under one variant are
near-equal to each other, so a round decides each of them from the first, and
no pairs of lines are ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.bytetext import BASE, RangeHasher, lower_ascii, mix, text_blocks, word_spans
from civicstat.llm.frames import stored, unused_name
from civicstat.sources.tables import load

MIN_WORDS = 5
MAX_CLAUSE_SHARE = 0.2
MARKS = b".,;:!?"
HALVED_WORDS = 8  # lines of at most so many words get their word variants at once

LINES = "doc_id long, line int, key long, n_words int, variants array<long>, halves array<long>"

# What a word variant stands for: a line with one place open, a line without one word, a whole line.
OPEN, SHORTENED, WHOLE = range(3)
VARIANTS = "doc_id long, line int, kind byte, variant long"


class Lines:
    """The words and lines of a block of texts, ready to be hashed."""

    def __init__(self, hasher: RangeHasher, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        self.starts, self.ends, self.rows = word_spans(data, offsets)
        breaks = np.flatnonzero(data == 10)
        passed = np.searchsorted(breaks, self.starts)
        new = np.ones(len(self.starts), bool)
        new[1:] = (passed[1:] != passed[:-1]) | (self.rows[1:] != self.rows[:-1])
        self.new = new
        self.first = np.flatnonzero(new)  # word of each line
        self.last = np.append(self.first[1:], len(self.starts))[: len(self.first)]  # and the word after it
        self.row = self.rows[self.first]
        self.number = passed[self.first] - np.searchsorted(breaks, offsets[self.row])
        hasher.load(lower_ascii(data))
        words = hasher.of(self.starts, self.ends)
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        numbers = np.where(digits[self.ends] > digits[self.starts], mix(words), np.uint64(0))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers, dtype=np.uint64)])
        self.numbers = total[self.last] - total[self.first]  # tells apart lines with different numbers
        hasher.load_values(words)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _halves(hasher: RangeHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per line, its first and second half, cut for its own length and for one word less."""
    found = []
    for less in (0, 1):
        size = ends - starts - less
        first = size // 2
        salt = size.astype(np.uint64) * np.uint64(2)
        found.append(mix(hasher.of(starts, starts + first) + salt * np.uint64(BASE)))
        found.append(mix(hasher.of(ends - size + first, ends) + (salt + np.uint64(1)) * np.uint64(BASE)))
    return np.stack(found, axis=1)


def line_keys(docs: DataFrame, min_words: int = MIN_WORDS, max_share: float = MAX_CLAUSE_SHARE) -> DataFrame:
    """Hashes of every line that has a word.

    ``line`` counts from 0; ``variants`` are the hashes of the line as it is
    and without each of its small clauses, none below ``min_words`` words.
    ``halves`` are hashes of the line's halves, as it is and as they would be
    cut with one word less. Both depend on the line's numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        ends_clause = np.zeros(256, bool)
        ends_clause[list(MARKS)] = True
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for top, _, data, offsets in text_blocks(batch.column(1)):
                lines = Lines(hasher, data, offsets)
                if not len(lines.first):
                    continue
                n_words = lines.last - lines.first
                new_clause = lines.new.copy()
                new_clause[1:] |= ends_clause[data[lines.ends[:-1] - 1]]
                begins = np.flatnonzero(new_clause)
                width = np.diff(begins, append=len(lines.starts))
                owner = np.searchsorted(lines.first, begins, side="right") - 1
                # Leaving out a line's only clause would leave nothing to compare.
                spare = (width <= max_share * n_words[owner]) & (n_words[owner] >= min_words)
                begins, width, owner = begins[spare], width[spare], owner[spare]
                whole = np.flatnonzero(n_words >= min_words)
                values = np.concatenate(
                    [
                        hasher.of(lines.first[whole], lines.last[whole]),
                        hasher.without(lines.first[owner], lines.last[owner], begins, width),
                    ]
                )
                owner = np.concatenate([whole, owner])
                order = np.argsort(owner, kind="stable")
                variants = mix(values[order] + lines.numbers[owner[order]])
                halved = n_words >= HALVED_WORDS
                halves = mix(_halves(hasher, lines.first[halved], lines.last[halved]) + lines.numbers[halved, None])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[top + lines.row], pa.int64()),
                        pa.array(lines.number, pa.int32()),
                        pa.array(hasher.of(lines.first, lines.last).view(np.int64)),
                        pa.array(n_words, pa.int32()),
                        _lists(variants, np.bincount(owner, minlength=len(n_words))),
                        _lists(halves.ravel(), halved * halves.shape[1]),
                    ],
                    names=["doc_id", "line", "key", "n_words", "variants", "halves"],
                )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(cut, LINES)


def word_variants(docs: DataFrame, wanted: DataFrame, least_words: int) -> DataFrame:
    """The lines in ``wanted`` (a doc_id and its lines), each whole, with one word open, and without one word.

    Equal variants of kind OPEN belong to lines that differ in that one word,
    and a SHORTENED line equals the WHOLE line that lacks its word. Lines of
    fewer than ``least_words`` words only come whole.
    """
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            batch = batch.select([id_at, text_at, batch.num_columns - 1])
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for top, end, data, offsets in text_blocks(batch.column(1)):
                lines = Lines(hasher, data, offsets)
                chosen = batch.column(2).slice(top, end - top)
                owner = np.repeat(np.arange(end - top), chosen.value_lengths().to_numpy(zero_copy_only=False))
                good = np.isin((lines.row << 32) + lines.number, (owner << 32) + chosen.flatten().to_numpy(zero_copy_only=False))
                first, last = lines.first[good], lines.last[good]
                size = np.where(last - first >= least_words, last - first, 0)
                line = np.repeat(np.arange(len(first)), size)
                hole = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
                shortened = hasher.without(first[line], last[line], first[line] + hole)
                opened = mix(shortened + (hole + 1).astype(np.uint64) * np.uint64(BASE))
                values = np.concatenate([opened, shortened, hasher.of(first, last)])
                kinds = np.repeat(np.array([OPEN, SHORTENED, WHOLE], np.int8), [len(line), len(line), len(first)])
                line = np.concatenate([line, line, np.arange(len(first))])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[top + lines.row[good][line]], pa.int64()),
                        pa.array(lines.number[good][line], pa.int32()),
                        pa.array(kinds),
                        pa.array(mix(values + lines.numbers[good][line]).view(np.int64)),
                    ],
                    names=["doc_id", "line", "kind", "variant"],
                )

    # All columns and rows take part, so that Spark shuffles the texts once for this join and the one that edits them.
    return docs.join(wanted, docs["doc_id"] == wanted[wanted.columns[0]], "left").mapInArrow(vary, VARIANTS)


def _shared(marks: DataFrame) -> DataFrame:
    """The rows (mark, at, ...) whose mark belongs to more than one line."""
    same = Window.partitionBy("mark")
    spans = marks.withColumns({"least": F.min("at").over(same), "most": F.max("at").over(same)})
    return spans.where("least < most").drop("least", "most")


def near_groups(docs: DataFrame, distinct: DataFrame, min_words: int, max_share: float) -> DataFrame:
    """(mark, at): groups of lines that are all near-equal to each other; each near-equal pair shares one.

    ``distinct`` has one row per different line, with ``at``, the place where
    it first stands.
    """
    least_words = max(min_words, math.ceil(1 / max_share)) if max_share > 0 else 1 << 30
    tagged = F.concat(
        F.transform("variants", lambda v: F.struct(v.alias("mark"), F.lit(True).alias("near"))),
        F.transform("halves", lambda v: F.struct(v.alias("mark"), F.lit(False).alias("near"))),
    )
    marks = stored(_shared(distinct.select("at", "n_words", F.inline(tagged))), "shared-marks")
    short = distinct.where(F.col("n_words").between(least_words - 1, HALVED_WORDS))
    wanted = (
        marks.where(~F.col("near") & (F.col("n_words") > HALVED_WORDS)).select("at")
        .union(short.select("at"))
        .groupBy(F.col("at.doc_id").alias(unused_name(docs, "_id")))
        .agg(F.collect_set("at.line").alias(unused_name(docs, "_wanted")))
    )
    varied = word_variants(docs, wanted, least_words).select(F.col("variant").alias("mark"), F.struct("doc_id", "line").alias("at"), "kind")
    alike = _shared(varied)
    # A whole line meets each line that has one word more; those are not near-equal among themselves.
    whole = F.max(F.when(F.col("kind") == WHOLE, F.col("at"))).over(Window.partitionBy("mark"))
    pairs = (
        alike.where(F.col("kind") != OPEN).withColumn("whole", whole)
        .where((F.col("kind") == SHORTENED) & F.col("whole").isNotNull())
        .select(F.xxhash64("mark", "at").alias("mark"), F.explode(F.array("at", "whole")).alias("at"))
    )
    return marks.where("near").select("mark", "at").union(alike.where(F.col("kind") == OPEN).select("mark", "at")).union(pairs)


def lines_to_drop(groups: DataFrame) -> DataFrame:
    """``at`` of the lines that are near-equal to an earlier line that stays.

    Each round keeps the lines that come first in all their groups and drops
    the other lines of these groups. The rest meets again without them, so a
    chain of lines takes as many rounds as lines of it stay in a row.
    """
    open_lines = stored(groups.distinct(), "near-lines")
    dropped = open_lines.select("at").limit(0)
    while not open_lines.isEmpty():
        first = open_lines.withColumn("first", F.min("at").over(Window.partitionBy("mark")))
        stays = first.groupBy("at").agg(F.min(F.col("at") == F.col("first")).alias("stays")).where("stays").select("at")
        stays = stored(stays, "lines-kept")
        gone = stored(
            first.join(stays.withColumnRenamed("at", "first"), "first", "left_semi").where("at <> first").select("at").distinct(),
            "lines-dropped",
        )
        dropped = dropped.union(gone)
        open_lines = stored(open_lines.join(stays.union(gone), "at", "left_anti"), "near-lines")
    return dropped


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, max_share: float = MAX_CLAUSE_SHARE) -> DataFrame:
    """Per document with any: doc_id and ``lines``, the positions of the lines to remove."""
    lines = stored(line_keys(docs, min_words, max_share), "line-keys")
    distinct = stored(
        lines.groupBy("key")
        .agg(F.min(F.struct("doc_id", "line", "n_words", "variants", "halves")).alias("first"))
        .select("key", F.struct("first.doc_id", "first.line").alias("at"), "first.n_words", "first.variants", "first.halves"),
        "distinct-lines",
    )
    near = lines_to_drop(near_groups(docs, distinct, min_words, max_share)).withColumn("near", F.lit(True))
    decided = distinct.select("key", "at").join(near, "at", "left")
    return (
        lines.select("doc_id", "line", "key")
        .join(decided, "key")
        .where("near or at.doc_id <> doc_id or at.line <> line")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame, removed: str = "n_removed", min_words: int = MIN_WORDS, max_share: float = MAX_CLAUSE_SHARE
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and their number in column ``removed``.

    Lines of fewer than ``min_words`` words only go when all their words
    repeat, and lines without a word always stay. A null text stays null. Rows without a doc_id pass through unchanged; rows that repeat a
    doc_id with the same text count as one document and lose the same lines.
    """
    key, gone = unused_name(docs, "_doc"), unused_name(docs, "_lines")
    found = repeated_lines(docs, min_words, max_share).select(F.col("doc_id").alias(key), F.col("lines").alias(gone))
    left = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(F.col(gone), i)), "\n"
    )
    joined = docs.join(found, docs["doc_id"] == found[key], "left")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(left)
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(gone), F.lit(0)).alias(removed),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier one holds, and how many went."""
    return drop_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated lines removed and ``n_chars`` brought up to date."""
    count = unused_name(docs, "_removed")
    cleaned = drop_repeated_lines(docs, removed=count)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cleaned.drop(count).select(docs.columns)
