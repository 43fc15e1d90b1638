"""The tree of a table against one built in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from civicstat.llm.manifest import FIELDS, merkle_manifest
from tests.llm.rows import documents


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def _climb(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], k: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        found += [level[j] for j in {k & ~1, k | 1} - {k} if j < len(level)]
        k >>= 1
    return found


def expected(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) of every row."""
    trees = {}
    for lang in sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)) for r in rows if r["lang"] == lang)
        trees[lang] = ([i if known else None for known, i, _ in mine], _climb([leaf for *_, leaf in mine]))
    top = _climb([levels[-1][0] for _, levels in trees.values()])
    out = []
    for place, (ids, levels) in enumerate(trees.values()):
        for k, doc_id in enumerate(ids):
            proof = _hash(*_siblings(levels, k), *_siblings(top, place))
            out.append((doc_id, levels[0][k], levels[-1][0], top[-1][0], proof))
    return sorted(out, key=str)


def _found(manifest) -> list[tuple]:
    return sorted((tuple(r)[:5] for r in manifest.collect()), key=str)


def test_odd_rows_and_one_language(spark):
    docs = documents(spark)
    assert _found(merkle_manifest(docs)) == expected(docs.collect())


def test_trees_of_several_superblocks_beside_small_ones(spark):
    docs = spark.range(5200).select(
        F.col("id").alias("doc_id"),
        F.format_string("text %d", "id").alias("text"),
        # One language fills several superblocks, the last in part; another has a single row.
        F.expr("case when id < 3 then 'é' when id = 3 then 'z' when id % 40 = 7 then null when id % 40 = 8 then '' else 'en' end").alias("lang"),
        F.lit("s").alias("source"),
        F.when(F.col("id") % 5 > 0, F.col("id")).alias("n_chars"),
        F.lit(0).alias("place"),
    )
    received = docs.withColumn("claimed", F.when(F.col("doc_id") % 50 == 1, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    manifest = merkle_manifest(received, received={"n_chars": "claimed"})
    assert _found(manifest) == expected(docs.collect())
    false = {r.doc_id for r in manifest.where("not verified").collect()}
    assert false == {k for k in range(5200) if k % 50 == 1}
    assert manifest.where("verified <> (folded_root = root)").count() == 0


def test_single_row_and_empty_table(spark):
    one = documents(spark, [(1, "only")])
    row = merkle_manifest(one).collect()[0]
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _hash()
    assert merkle_manifest(documents(spark, [])).collect() == []
