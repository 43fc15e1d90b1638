"""Find benchmark items inside documents, word for word or nearly so.

A document leaks an item if some window of it, as long as the item, has a
weighted Jaccard similarity of at least 0.8 with the item over five-word
shingles. A shingle that items of different wording share (a common
instruction, say) weighs less than one that belongs to a single wording. A
shingle that the item lacks weighs at most as much as the item's own do on
average, so a changed word counts alike in common and in unique items. An item
of fewer than five words is one shingle and must stand in the text as it is.
In scripts without blanks between words, every character counts as a word.

Such a window shares shingles with its item, so a scan of all shingles of all
documents against the benchmark's leaves the few places to look at, each with
the window's start and length and the wordings that led there. Every window
and item gets a 128-bit SimHash of its weighted shingles. The fingerprints of
a window and of the wordings that led to it are joined by Hamming blocks: of
32 blocks of four bits, two fingerprints that differ in at most 31 bits have
at least one in common. What the blocks bring together is then measured
exactly. All of it is built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.frames import stored, unused_name
from civicstat.sources.tables import load

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 31
SEEDS = (17, 71)  # one per 64 bits of a fingerprint
BLOCK_BITS = 4
STAGE_WORDS = 4  # shorter items stand in clean texts by chance
UNSPACED = r"([\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}])"


def _words(text: str) -> str:
    spaced = f"regexp_replace(lower({text}), '{UNSPACED}', ' $1 ')"
    return f"filter(split({spaced}, '[^\\\\p{{L}}\\\\p{{N}}]+', -1), w -> w <> '')"


def _runs(words: str, k: int) -> str:
    """One hash for every run of ``k`` words, in order; none for fewer words."""
    return (
        f"CASE WHEN size({words}) >= {k} THEN "
        f"transform(sequence(1, size({words}) - {k - 1}), i -> xxhash64(slice({words}, i, {k}))) "
        "ELSE cast(array() as array<bigint>) END"
    )


def _shingles(words: str) -> str:
    """The runs of five words; fewer words are one shingle together."""
    return (
        f"CASE WHEN size({words}) BETWEEN 1 AND {SHINGLE_WORDS - 1} THEN array(xxhash64({words})) "
        f"ELSE {_runs(words, SHINGLE_WORDS)} END"
    )


def _fingerprint(shingles: str, weights: str, seed: int) -> str:
    """SimHash over weighted shingles: each bit is the sign of a weighted vote."""
    votes = (
        f"aggregate(zip_with({shingles}, {weights}, (s, w) -> "
        f"IF((shiftright(xxhash64(s, {seed}), b) & 1) = 1, w, -w)), 0D, (total, v) -> total + v)"
    )
    return (
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | IF({votes} > 0, shiftleft(1L, b), 0L))"
    )


def _blocks() -> str:
    """(number, bits) of every Hamming block of the fingerprint columns f0 and f1."""
    return (
        "flatten(array("
        + ", ".join(
            f"transform(sequence(0, {64 // BLOCK_BITS - 1}), k -> struct(k + {half * 64 // BLOCK_BITS} AS number, "
            f"shiftrightunsigned(f{half}, k * {BLOCK_BITS}) & {2**BLOCK_BITS - 1} AS bits))"
            for half in range(2)
        )
        + "))"
    )


def _mean(weights: str) -> str:
    """The mean of the weights that are not null."""
    known = f"filter({weights}, w -> w IS NOT NULL)"
    return f"aggregate({known}, 0D, (a, w) -> a + w) / size({known})"


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Shingles of no item vote with the mean weight of the others."""
    votes = df.withColumn("mean", F.expr(_mean("weights"))).withColumn(
        "votes", F.expr("transform(weights, w -> coalesce(w, mean))")
    )
    return votes.withColumns(
        {f"f{k}": F.expr(_fingerprint("shingles", "votes", seed)) for k, seed in enumerate(SEEDS)}
    ).drop("mean", "votes").withColumn("block", F.explode(F.expr(_blocks())))


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, min_words: int = 1
) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) of every leak, its best window only.

    Words are runs of letters and digits in lower case, so punctuation, case
    and white space do not hide a leak. Null and empty texts leak nothing, and
    items of fewer than ``min_words`` words are not looked for. Rows without an
    id take no part. Equal items are all reported.
    """
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text")).where("doc_id is not null and text is not null")
    items = (
        benchmark.where("item_id is not null and text is not null")
        .select(F.col("item_id").alias("item"), F.expr(_words("text")).alias("words"))
        .where(F.size("words") >= max(min_words, 1))
        .select("item", F.size("words").alias("length"), F.expr(_shingles("words")).alias("shingles"))
        .withColumn("wording", F.xxhash64("shingles"))
        .distinct()
    )
    places = items.select("wording", "length", F.posexplode("shingles").alias("place", "shingle"))
    weight = places.groupBy("shingle").agg((1 / F.countDistinct("wording")).alias("weight"))

    # Where a window of an item's length could hold the item. Runs of fewer than
    # five words matter only in the lengths, four at most, that short items have.
    spots = places.distinct()
    short = items.where(F.col("length") < SHINGLE_WORDS).select("length").distinct().collect()
    words = texts.select("doc", F.expr(_words("text")).alias("words"))
    runs = [
        words.select("doc", F.posexplode(F.expr(_runs("words", k))).alias("at", "shingle"))
        for k in (SHINGLE_WORDS, *(row.length for row in short))
    ]
    found = (
        reduce(DataFrame.union, runs)
        .join(spots, "shingle")
        .groupBy("doc", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "length")
        .agg(F.collect_set("wording").alias("wordings"))
    )
    wanted = stored(
        found.groupBy("doc").agg(F.collect_list(F.struct("start", "length", "wordings")).alias("spots")), "spots"
    )

    cut = (
        texts.join(wanted, "doc")
        .select("doc", F.expr(_words("text")).alias("words"), "spots")
        .select(
            "doc",
            F.explode(
                F.expr(
                    "transform(spots, s -> struct(s.start AS start, s.length AS length, s.wordings AS wordings, "
                    "slice(words, s.start + 1, s.length) AS words))"
                )
            ).alias("window"),
        )
        .select("doc", "window.*")
        .withColumn("shingles", F.expr(_shingles("words")))
    )
    windows = stored(_weighted(cut, ["doc", "start", "length", "wordings"], weight), "windows")
    known = _weighted(items, ["item", "wording"], weight)

    left = _with_fingerprint(windows).select(
        "doc", "start", "length", "block", "f0", "f1", F.explode("wordings").alias("wording")
    )
    right = _with_fingerprint(known).select(
        "item", "wording", "block", F.col("f0").alias("g0"), F.col("f1").alias("g1")
    )
    near = (
        left.join(right, ["wording", "block"])
        .where(f"bit_count(f0 ^ g0) + bit_count(f1 ^ g1) <= {RADIUS}")
        .select("doc", "start", "length", "item")
        .distinct()
    )
    total = "aggregate(map_values(b), 0D, (t, w) -> t + w)"
    # least() passes over the null weight of a shingle that no item has.
    foreign = "aggregate(map_entries(a), 0D, (t, s) -> t + IF(b[s.key] IS NULL, least(s.value, mean), 0D))"
    shared = "aggregate(map_keys(a), 0D, (t, s) -> t + coalesce(b[s], 0D))"
    measured = (
        near.join(windows.withColumn("a", F.map_from_arrays("shingles", "weights")), ["doc", "start", "length"])
        .join(known.select("item", F.map_from_arrays("shingles", "weights").alias("b")), "item")
        .withColumn("mean", F.expr(_mean("map_values(b)")))
        .withColumn("similarity", F.expr(f"{shared} / ({total} + {foreign})"))
        .where(F.col("similarity") >= min_similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return (
        measured.groupBy("doc", "item")
        .agg(best)
        .select(
            F.col("doc").alias("doc_id"),
            F.col("item").alias("item_id"),
            (-F.col("best.back")).alias("first_word"),
            "best.similarity",
        )
    )


def _weighted(df: DataFrame, keys: list[str], weight: DataFrame) -> DataFrame:
    """Distinct shingles of each row beside their weights; null for shingles of no item."""
    return (
        df.select(*keys, F.explode(F.array_distinct("shingles")).alias("shingle"))
        .join(weight, "shingle", "left")
        .groupBy(*keys)
        .agg(F.collect_set(F.struct("shingle", "weight")).alias("pairs"))
        .select(*keys, F.col("pairs.shingle").alias("shingles"), F.col("pairs.weight").alias("weights"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return leaked_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def remove_leaking_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in which no benchmark item of four or more words was found."""
    gone = unused_name(docs, "_leak")
    leaks = leaked_items(docs, load(spark, data_dir, "benchmark"), min_words=STAGE_WORDS)
    leaking = stored(leaks.select(F.col("doc_id").alias(gone)).distinct(), "leaking")
    return docs.join(leaking, docs["doc_id"] == leaking[gone], "left_anti")
