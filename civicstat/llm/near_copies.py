"""Group documents whose word shingles overlap almost entirely.

Each document's set of distinct five-word shingles is reduced to a similarity
sketch of fixed length by hashed bin placement: in every round each shingle
falls into one random bin, and the first round to reach a bin, by its smallest
hash, fills it. As many further rounds put one shingle into each bin in turn,
so every coordinate is filled however small the set. Two sketches agree in a
coordinate with the probability of the sets' Jaccard similarity.

Bands of eight coordinates are hashed to buckets; sets as similar as the
threshold share a bucket but for about two pairs in ten million. Equal sets
are merged beforehand. Within a bucket, documents are first compared with its
smallest one; only members that this leaves in different groups are compared
with each other, inside the join and on a 256-byte brief, so
neither a large family of copies nor a crowd of mere relatives turns into all
its pairs. Every pair that may reach the threshold is confirmed on the full
sets of words before it links two documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.bytetext import (
    BASE,
    RangeHasher,
    counts_by_row,
    lower_ascii,
    mix,
    text_blocks,
    windows,
    word_spans,
)
from civicstat.llm.components import connected_components
from civicstat.llm.frames import stored, unused_name
from civicstat.sources.tables import load

SHINGLE_WORDS = 5
MIN_SHARED, MIN_UNION = 85, 100  # a link needs 100 * shared >= 85 * union
TRAINING_SHARED = 80  # the same for training data, where looser copies go as well

BANDS, BAND_ROWS = 48, 8
BINS = BANDS * BAND_ROWS
BRIEF = 256  # coordinates kept as four bits each to estimate a similarity
PARITY_BITS = 1024  # each shingle flips one of these; sets that differ little differ in few
SPLIT = 1024  # documents compared with one other in the same task

SKETCH = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, places array<long>, parity array<long>"


def shingles(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's rows, ordered by row; few words make one shingle."""
    starts, ends, rows = word_spans(data, offsets)
    hasher.load(lower_ascii(data))
    words = hasher.of(starts, ends)
    found, first = windows(words, rows, SHINGLE_WORDS)
    owner = rows[first]
    sizes = counts_by_row(rows, len(offsets) - 1)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        begin = np.searchsorted(rows, short)
        hasher.load_values(words)
        found = np.concatenate([found, mix(hasher.of(begin, begin + sizes[short]))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], owner[fresh]


def sketch(found: np.ndarray, owner: np.ndarray, n_rows: int, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per text; texts without shingles stay at the largest value."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n_rows * bins, empty)
    done = np.zeros(n_rows * bins, bool)
    left = np.full(n_rows, bins)
    for turn in range(2 * bins):
        if not len(found):
            break
        value = mix(found ^ np.uint64((turn + 1) * BASE & 0xFFFFFFFFFFFFFFFF))
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else np.full(len(found), turn - bins)
        place += owner * bins
        free = ~done[place]
        place = place[free]
        np.minimum.at(out, place, value[free] >> np.uint64(1))
        filled = np.unique(place)
        done[filled] = True
        left -= np.bincount(filled // bins, minlength=n_rows)
        if len(filled):
            going = left[owner] > 0
            if not going.all():
                found, owner = found[going], owner[going]
    return out.reshape(n_rows, bins)


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, set fingerprint, band keys and brief of every document."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        steps = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(BASE))
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                n = last - first
                found, owner = shingles(data, offsets, hasher)
                size = counts_by_row(owner, n)
                edges = np.concatenate([[0], np.cumsum(size)])
                prints = [
                    np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(salt)))])[edges])
                    for salt in (1, 2)
                ]
                values = sketch(found, owner, n)
                banded = values.reshape(n, BANDS, BAND_ROWS)
                keys = mix((banded * steps).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                nibbles = (values[:, :BRIEF] & np.uint64(15)).reshape(n, BRIEF // 16, 16)
                brief = (nibbles << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
                bits = owner * PARITY_BITS + (found % np.uint64(PARITY_BITS)).astype(np.int64)
                flipped = np.bincount(bits, minlength=n * PARITY_BITS).astype(np.uint8) & np.uint8(1)
                parity = np.packbits(flipped).reshape(n, PARITY_BITS // 8).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(size),
                        *[pa.array(x.view(np.int64)) for x in prints],
                        *[
                            pa.ListArray.from_arrays(
                                pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]),
                                pa.array(np.ascontiguousarray(x).view(np.int64).ravel()),
                            )
                            for x in (keys, brief, parity)
                        ],
                    ],
                    names=["doc_id", "n_shingles", "print_a", "print_b", "bands", "places", "parity"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(reduce, SKETCH)


def _may_reach(a: str, b: str, min_shared: int, min_union: int) -> F.Column:
    """Whether the sets behind two briefs can be similar enough for a link.

    The parities differ in at most as many bits as the sets in shingles, which
    rules out most pairs of small sets for certain. For large sets, the sketch
    places must agree as often as those of linked sets all but surely do.
    """
    similarity = min_shared / min_union
    agree = similarity + (1 - similarity) / 16
    least = math.floor(BRIEF * agree - 5 * math.sqrt(BRIEF * agree * (1 - agree)))
    differ = []
    for k in range(BRIEF // 16):
        x = f"({a}.places[{k}] ^ {b}.places[{k}])"
        pair = f"({x} | shiftrightunsigned({x}, 1))"
        differ.append(f"bit_count(({pair} | shiftrightunsigned({pair}, 2)) & {0x1111111111111111})")
    odd = " + ".join(f"bit_count({a}.parity[{k}] ^ {b}.parity[{k}])" for k in range(PARITY_BITS // 64))
    few = f"({odd}) * {min_union + min_shared} <= ({a}.n_shingles + {b}.n_shingles) * {min_union - min_shared}"
    noisy = f"least({a}.n_shingles, {b}.n_shingles) < {BINS}"
    return F.expr(f"{few} AND ({noisy} OR {' + '.join(differ)} <= {BRIEF - least})")


def word_set(text: str | None) -> set[tuple[bytes, ...]]:
    """The distinct shingles of a text as tuples of words."""
    words = (text or "").encode().lower().split()
    if 0 < len(words) < SHINGLE_WORDS:
        return {tuple(words)}
    return set(zip(*[words[k:] for k in range(SHINGLE_WORDS)]))


def confirmed(pairs: DataFrame, docs: DataFrame, min_shared: int, min_union: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold.

    Each text travels to the documents it is compared with. A document with
    many partners is sent to several tasks, with up to ``SPLIT`` partners in each.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("n"))
    dealt = pairs.join(partners, "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / SPLIT)).cast("int").alias("part")
    )
    wanted = stored(
        dealt.select("a", "part", F.lit(0).alias("role"), F.col("a").alias("id"))
        .distinct()
        .union(dealt.select("a", "part", F.lit(1), "b")),
        "compared",
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, set()
        for batch in batches:
            links = []
            for a, role, b, text in zip(*[batch.column(k).to_pylist() for k in ("a", "role", "id", "text")]):
                if role == 0:
                    centre, own = a, word_set(text)
                elif a == centre:
                    other = word_set(text)
                    shared = len(own & other)
                    if shared and min_union * shared >= min_shared * (len(own) + len(other) - shared):
                        links.append((a, b))
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (
        texts.join(wanted.hint("shuffle_merge"), "id")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", "role")
        .mapInArrow(compare, "a long, b long")
    )


def near_copy_groups(docs: DataFrame, min_shared: int = MIN_SHARED, min_union: int = MIN_UNION) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and whether it is kept.

    Documents are linked when ``min_union * shared >= min_shared * union`` for
    their shingle sets; a component is all that links reach, and its smallest
    doc_id is kept. Texts without a word, null ones included, have no shingle
    and stand alone, and so does a row without a doc_id. Rows that repeat a
    doc_id fall into one component if their texts are alike.
    """
    marked = stored(sketches(docs), "sketches")
    alike = ["n_shingles", "print_a", "print_b"]
    classes = stored(
        marked.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*alike)
        .agg(F.min(F.struct("doc_id", "bands", "places", "parity")).alias("first"))
        .select(*alike, "first.*"),
        "classes",
    )
    by_key = Window.partitionBy("band")
    buckets = stored(
        classes.select("doc_id", F.explode("bands").alias("band"))
        .select("band", "doc_id", F.min("doc_id").over(by_key).alias("first"), F.max("doc_id").over(by_key).alias("last"))
        .where("first < last")
        .drop("last"),
        "buckets",
    )
    briefs = classes.select("doc_id", F.struct("n_shingles", "places", "parity").alias("brief"))
    stars = stored(
        buckets.where("doc_id <> first")
        .select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
        .join(briefs.toDF("a", "brief_a"), "a")
        .join(briefs.toDF("b", "brief_b"), "b")
        .where(_may_reach("brief_a", "brief_b", min_shared, min_union))
        .select("a", "b"),
        "star-pairs",
    )
    links = stored(confirmed(stars, docs, min_shared, min_union), "star-links")

    # What the stars left apart although it shares a bucket.
    groups = connected_components(links)
    placed = buckets.join(groups, buckets["doc_id"] == groups["node"], "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    apart = (
        placed.withColumn("least", F.min("component").over(by_key))
        .withColumn("most", F.max("component").over(by_key))
        .where("least < most")
        .join(briefs, "doc_id")
        .select("band", "doc_id", "component", "brief")
    )
    apart = stored(apart, "apart")
    rest = stored(
        apart.alias("a")
        .join(
            apart.alias("b"),
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.doc_id") < F.col("b.doc_id"))
            & (F.col("a.component") != F.col("b.component"))
            & _may_reach("a.brief", "b.brief", min_shared, min_union),
        )
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti"),
        "other-pairs",
    )
    all_links = links.union(confirmed(rest, docs, min_shared, min_union))
    final = connected_components(all_links)
    members = classes.join(final, classes["doc_id"] == final["node"], "left").select(
        *alike, F.coalesce("component", "doc_id").alias("group")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return marked.join(members, alike, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copy_groups(load(spark, data_dir, "documents").select("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that are near copies of one with a smaller doc_id.

    Sets that share 80 of 100 shingles count as copies here; about 1.5 in
    10,000 pairs at exactly that similarity share no bucket.
    """
    gone = unused_name(docs, "_copy")
    copies = near_copy_groups(docs, TRAINING_SHARED, MIN_UNION).where("not kept").select(F.col("doc_id").alias(gone))
    return docs.join(copies, docs["doc_id"] == copies[gone], "left_anti")
