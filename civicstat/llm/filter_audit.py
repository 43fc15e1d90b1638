"""What each filter of a cleaning pipeline removes, in every order of the filters.

Five filters can run in 120 orders, yet what survives a step depends only on
the set of filters applied so far. So each document becomes one 32-bit word:
bit S is set if the document survives the filter set S. Adding up those words
bit by bit, per part of the corpus and label, gives the survivors of all 32
sets at once, and every figure of every order is a difference of two of them.

The words are added with carry-save adders: three words of equal weight become
one of that weight and one of twice the weight, for all 32 positions together.
Tasks add up their own rows; only 32 counts per part and batch are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.frames import stored
from civicstat.sources.tables import load

# A: few words. B: few different words. C: many capitals. D: symbols. E: repeats an earlier document.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
WHITE = r"[\x20\x09-\x0D]+"

EFFECTS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)

FILTER_INTERACTIONS_SQL = r"""
WITH facts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), marks AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         (len(words) < 200)::INT
         + 2 * (100 * len(list_distinct(words)) < 50 * len(words))::INT
         + 4 * (100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 2 * length(body))::INT
         + 8 * regexp_matches(body, '[#$%&*|]')::INT
         + 16 * (doc_id > min(doc_id) OVER (PARTITION BY body))::INT AS fails
  FROM facts LEFT JOIN labels USING (doc_id)
), totals AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS n_good, count(*) FILTER (toxic) AS n_toxic
  FROM marks GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter, unnest([1, 2, 4, 8, 16]) AS bit),
orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
         unnest([1, 2, 3, 4, 5]) AS step, unnest([a.bit, b.bit, c.bit, d.bit, e.bit]) AS bit,
         unnest([0, a.bit, a.bit + b.bit, a.bit + b.bit + c.bit, 31 - e.bit]) AS before
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE a.bit | b.bit | c.bit | d.bit | e.bit = 31
), effects AS (
  SELECT part, filter_order, step, bit,
         coalesce(sum(n) FILTER (fails & (before | bit) = 0), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (fails & before = 0 AND fails & bit > 0), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (fails & before > 0 AND fails & bit > 0), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (fails = bit), 0)::BIGINT AS unique_fails,
         coalesce(sum(n_good) FILTER (fails & before = 0 AND fails & bit > 0), 0)::BIGINT AS good_lost,
         coalesce(sum(n_toxic) FILTER (fails & before = 0 AND fails & bit > 0), 0)::BIGINT AS toxic_lost
  FROM totals, orders GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, bit))::BIGINT AS shapley
FROM effects
"""


def text_failures(text: str | Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    rules = (
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    )
    bits = [F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(rules)]
    return sum(bits[1:], bits[0])


def mark_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic) of every document; ``fails`` has a bit per failed filter.

    ``part`` is the source, an empty string where it is null. A document
    repeats an earlier one if a smaller doc_id has exactly its text; a null
    doc_id is neither smaller nor larger than any. Documents without a label
    are neither good nor toxic; of several labels, one that says so is enough.
    """
    facts = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            text_failures("text").alias("fails"),
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        ),
        "filter-facts",
    )
    # The first holder of each text is found by grouping and met again by its own id,
    # so a text with a million copies is never a join key.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        facts.join(first.withColumn("is_first", F.lit(True)), ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select(
            "part",
            (F.col("fails") + F.when(repeats, SUBSETS >> 1).otherwise(0)).alias("fails"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )


def survival_words() -> np.ndarray:
    """For every combination of failed filters, the word whose bit S tells whether set S lets it pass."""
    sets = np.arange(SUBSETS, dtype=np.uint64)
    passes = (sets[:, None] & sets[None, :]) == 0
    return (passes << sets[None, :]).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition."""
    counts = np.zeros(32, np.int64)
    weight = 0
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c, rest = words[:n], words[n : 2 * n], words[2 * n : 3 * n], words[3 * n :]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, rest])
        if len(words) == 2:
            carries.append(words[:1] & words[1:])
            words = words[:1] ^ words[1:]
        counts += ((words[0] >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64) << weight
        words = np.concatenate(carries) if carries else words[:0]
        weight += 1
    return counts


def subset_survivors(marked: DataFrame) -> DataFrame:
    """(part, subset, docs, good, toxic): what survives each filter set, per part."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = survival_words()
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column(0).dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            edges = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
            words = table[batch.column(1).to_numpy()[order]]
            good, toxic = (batch.column(k).to_numpy(zero_copy_only=False)[order] for k in (2, 3))
            sums = [
                np.stack([positional_counts(w) for w in (words[a:b], words[a:b][good[a:b]], words[a:b][toxic[a:b]])])
                for a, b in zip(edges, edges[1:])
            ]
            columns = np.concatenate(sums, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    parts.dictionary.take(pa.array(np.repeat(np.arange(len(sums)), SUBSETS))),
                    pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(sums))),
                    *[pa.array(c) for c in columns],
                ],
                names=["part", "subset", "docs", "good", "toxic"],
            )

    return (
        marked.select("part", "fails", "good", "toxic")
        .mapInArrow(add_up, "part string, subset int, docs long, good long, toxic long")
        .groupBy("part", "subset")
        .agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    )


def order_effects(survivors: DataFrame) -> DataFrame:
    """The columns of EFFECTS for every part, order of the filters and step."""
    orders = list(permutations(range(len(FILTERS))))

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.array(orders)
        after = np.cumsum(1 << used, axis=1).ravel()
        used = used.ravel()
        before = after - (1 << used)
        names = np.repeat(["".join(FILTERS[k] for k in order) for order in orders], len(FILTERS))
        steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))
        for frame in frames:
            for part, counts in zip(frame["part"], frame["counts"]):
                docs, good, toxic = np.array([[r["docs"], r["good"], r["toxic"]] for r in counts]).T
                removed = docs[before] - docs[after]
                alone = SUBSETS - 1 - (1 << used)
                shares = np.zeros(len(FILTERS), np.int64)
                np.add.at(shares, used, removed)
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filter_order": names,
                        "step": steps,
                        "kept": docs[after],
                        "removed": removed,
                        "redundant": docs[0] - docs[1 << used] - removed,
                        "unique_fails": docs[alone] - docs[-1],
                        "good_lost": good[before] - good[after],
                        "toxic_lost": toxic[before] - toxic[after],
                        "shapley": shares[used],
                    }
                )

    row = F.struct("subset", "docs", "good", "toxic")
    return (
        survivors.groupBy("part")
        .agg(F.sort_array(F.collect_list(row)).alias("counts"))  # always 32 entries
        .mapInPandas(spread, EFFECTS)
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of the five filters per source, over all documents and orders."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    return order_effects(subset_survivors(mark_failures(docs, labels)))
