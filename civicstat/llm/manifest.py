"""A Merkle tree over a table: one root digest, and a proof for every row.

Each row is a leaf. The leaves of a group (a language) stand in the order of
their id and are hashed in pairs, level by level, to the group's root; the
groups' roots are hashed the same way to the root of the table. Whoever holds
a row, its siblings on the way up and the root can tell whether the row was
changed.

The tree is never in one place. It is cut into superblocks of 1,024 neighbours:

* upwards, each superblock is reduced to one node, and these nodes form the
  next layer, until one node per tree is left;
* downwards, the nodes of a superblock are cogrouped with the outer nodes that
  its own top needs on the way to the root. One function finishes the local
  levels, joins both parts of each proof and folds the leaf up to the root.

A layer has a thousandth of the nodes below it, so the shuffles are those of
the leaves' digests, twice, however large the texts are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.llm.frames import stored
from civicstat.operators.ordering import with_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10  # of one superblock

PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
PATHS = "tree string, place long, path array<string>, subroot string, root string"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, so that no two rows read alike."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], tree_size: int) -> list[list[str]]:
    """The nodes of a superblock and all levels above them, up to its single top node.

    A superblock of a larger tree always rises by LEVELS, even if few nodes are left.
    """
    levels = [nodes]
    for _ in range(min(LEVELS, (tree_size - 1).bit_length())):
        last = levels[-1]
        levels.append([_digest("".join(last[k : k + 2])) for k in range(0, len(last), 2)])
    return levels


def _siblings(levels: list[list[str]], k: int) -> list[str]:
    """On each level, the sibling of node ``k``'s ancestor behind a mark of its side; '' if it has none."""
    path = []
    for level in levels[:-1]:
        other = k ^ 1
        path.append(("<" if other < k else ">") + level[other] if other < len(level) else "")
        k >>= 1
    return path


def _fold(node: str, path: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for step in path:
        node = _digest(step[1:] + node if step[:1] == "<" else node + step[1:])
    return node


def _top_of_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    size = int(block["size"].iloc[0])
    top = _levels(block["node"].tolist(), size)[-1][0]
    place = int(block["place"].iloc[0]) >> LEVELS
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": place, "node": top, "size": -(-size >> LEVELS)})


def _paths_of_block(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The way to the root of every node of an inner superblock."""
    block = block.sort_values("place")
    levels = _levels(block["node"].tolist(), int(block["size"].iloc[0]))
    above = outer.iloc[0]
    return pd.DataFrame(
        {
            "tree": block["tree"],
            "place": block["place"],
            "path": [_siblings(levels, k) + list(above["path"]) for k in range(len(block))],
            "subroot": block["node"] if pd.isna(above["subroot"]) else above["subroot"],
            "root": above["root"],
        }
    )


def _proofs_of_block(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of every leaf of a superblock."""
    block = block.sort_values("place")
    levels = _levels(block["node"].tolist(), int(block["size"].iloc[0]))
    above = outer.iloc[0]
    proofs, folded = [], []
    for k, received in enumerate(block["received"]):
        path = _siblings(levels, k) + list(above["path"])
        proofs.append(_digest("".join(step[1:] for step in path)))
        folded.append(_fold(received, path))
    return pd.DataFrame(
        {
            "doc_id": block["doc_id"],
            "leaf": block["node"],
            "subroot": above["subroot"],
            "root": above["root"],
            "proof_sha256": proofs,
            "folded_root": folded,
            "verified": [root == above["root"] for root in folded],
        }
    )


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("place", LEVELS)).groupBy("tree", "block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The layers of all trees, from their nodes up to the layer of one node each."""
    layers = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(layers) == 1:
        tops = _blocks(layers[-1].select("tree", "place", "node", "size")).applyInPandas(
            _top_of_block, "tree string, place long, node string, size long"
        )
        layers.append(stored(tops, "tree-layer"))
        largest = -(-largest >> LEVELS)
    return layers


def _descend(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Cogroup each superblock with the way from its top to the root."""
    return _blocks(nodes).cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(finish, schema)


def merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    order: str = "doc_id",
    group: str = "lang",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """Leaf, roots and proof of every row, and the verdict on the row as it was received.

    ``received`` names, for a field, the column that holds its value as
    received; all other fields count as unchanged. A changed value gives a
    ``folded_root`` other than ``root``.

    Nulls are values of their own: a null group is a tree of its own before all
    others, and a null id comes first in its tree. Rows with equal ids follow
    each other by their digest. An empty table gives no rows.
    """
    received = received or {}
    leaves = stored(
        docs.select(
            F.col(order).cast("long").alias("doc_id"),
            # '' for a null group, so that it comes first and can be grouped and joined.
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            leaf_digest([F.col(f) for f in fields]).alias("node"),
            leaf_digest([F.col(received.get(f, f)) for f in fields]).alias("received"),
        ),
        "leaves",
    )
    placed = with_position(leaves, ["tree", "doc_id", "node"])
    sizes = stored(placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size")), "tree-sizes")
    placed = placed.join(sizes, "tree").withColumn("place", F.col("position") - F.col("first")).drop("position", "first")
    layers = _climb(placed)

    roots = with_position(layers[-1].select(F.col("tree").alias("group"), "node"), ["group"], "place")
    top_tree = stored(roots.select(F.lit("").alias("tree"), "place", "node", "group", F.lit(sizes.count()).cast("long").alias("size")), "roots")
    top_layers = _climb(top_tree)

    nothing = F.array().cast("array<string>")
    outer = top_layers[-1].select("tree", "place", nothing.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for layer in reversed(top_layers[1:-1]):
        outer = _descend(layer, outer, _paths_of_block, PATHS).withColumn("subroot", F.lit(None).cast("string"))
    outer = _descend(top_tree, outer, _paths_of_block, PATHS)
    outer = outer.join(top_tree.select("place", "group"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "subroot", "root"
    )
    for layer in reversed(layers[1:-1]):
        outer = _descend(layer, outer, _paths_of_block, PATHS)
    return _descend(placed, stored(outer, "outer-nodes"), _proofs_of_block, PROOFS)
