"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to it.

Every row becomes a leaf, and ``FAN`` consecutive nodes become the node above
them, first within each group of rows, then over the groups. The tree is built
in superblocks of a few levels. A first pass reduces each superblock to its
top node, and the tops form a much smaller tree. On the way back, the
nodes of a superblock meet the outer nodes on its path to the root in one
cogroup, which reduces them again, joins their proofs to the outer ones and
folds the rows as found. A task never holds more than one superblock.

A proof is a list of steps from the leaf up. In each step, ``_`` marks the
place of the digest so far among its siblings: put it there and hash the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared_tables import stored

FAN = 8
#: Levels of the tree in one superblock, of ``FAN ** LEVELS`` nodes.
LEVELS = 4
OWN = "_"

_NODE = "tree string, position long, total long, digest string"
_PROOF = "steps array<string>, subroot string, root string, folded string"


def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(steps: Column, leaf: Column) -> Column:
    """The root that a proof gives for a leaf."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _reduce(digests: list[str], total: int, height: int) -> tuple[str, list[list[str]]]:
    """The top node of a superblock in a tree of ``total`` nodes, and the steps of each of its levels, at most ``height``."""
    levels = []
    while total > 1 and len(levels) < height:
        steps, above = [], []
        for first in range(0, len(digests), FAN):
            run = digests[first:first + FAN]
            steps += ["".join(run[:k]) + OWN + "".join(run[k + 1:]) for k in range(len(run))]
            above.append(_hash("".join(run)))
        levels.append(steps)
        digests, total = above, -(-total // FAN)
    return digests[0], levels


def _top_of(height: int):
    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        first = nodes.iloc[0]
        digest, _ = _reduce(nodes["digest"].tolist(), first["total"], height)
        size = FAN ** height
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // size],
                             "total": [-(-first["total"] // size)], "digest": [digest]})
    return top


def _proofs_of(height: int):
    def prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        """Proofs of the nodes of one superblock, continued by the outer steps from its top to the root."""
        nodes = nodes.sort_values("position")
        _, levels = _reduce(nodes["digest"].tolist(), nodes["total"].iloc[0], height)
        top = outer.iloc[0]
        steps = [[level[k // FAN ** up] for up, level in enumerate(levels)] + list(top["steps"])
                 for k in range(len(nodes))]
        folded = nodes["found"].tolist()
        for k, path in enumerate(steps):
            for step in path:
                folded[k] = _hash(step.replace(OWN, folded[k]))
        return nodes.drop(columns=["total", "found"]).assign(
            steps=steps, subroot=top["subroot"], root=top["root"], folded=folded)
    return prove


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``position`` in their ``tree``, from 0, and its ``total``.

    Rows are sorted over all tasks; each task's first position follows from the counts of those before.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.withColumns({"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sorted")
    tree = Window.partitionBy("tree")
    counts = (placed.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
              .select("tree", "task", F.sum("n").over(tree).alias("total"),
                      (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift")))
    return (placed.join(counts, ["tree", "task"]).withColumn("position", F.col("place") + F.col("shift"))
            .drop("task", "place", "shift"))


def _by_superblock(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.floor(F.col("position") / FAN ** height))


def _proofs(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("total", "found"))
    return (_by_superblock(nodes, height).cogroup(outer.groupBy("tree", "position"))
            .applyInPandas(_proofs_of(height), f"{kept}, {_PROOF}"))


def _outer_paths(nodes: DataFrame, height: int) -> DataFrame:
    """For each superblock of the nodes: the steps from its top node to the root of its tree, and that root."""
    blocks = _by_superblock(nodes.select("tree", "position", "total", "digest"), height)
    tops = stored(blocks.applyInPandas(_top_of(height), _NODE), "tops")
    if (tops.agg(F.max("total")).first()[0] or 0) <= 1:
        return tops.select("tree", "position", F.array().cast("array<string>").alias("steps"),
                           F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    proofs = _proofs(tops.withColumn("found", F.col("digest")), _outer_paths(tops, height), height)
    return stored(proofs.select("tree", "position", "steps", "subroot", "root"), "paths")


def build_manifest(rows: DataFrame, key: str, group: str, columns: list[str],
                   found: Mapping[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """The digest, proof and root of every row: the key, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    A leaf covers ``columns`` in their order. Leaves ascend by ``key`` in each
    group (nulls first, rows with one key by leaf), and the groups' subroots
    ascend by ``group``, null first. ``found`` gives columns as they are now;
    ``folded_root`` is what the row then leads to, and equals ``root`` only if nothing changed.
    A null key or group is a value of its own. An empty table gives no rows.
    """
    now = [(found or {}).get(c, F.col(c)) for c in columns]
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        row_digest(*(F.col(c) for c in columns)).alias("digest"), row_digest(*now).alias("found")), "leaves")
    # As text, keys pass through pandas unchanged.
    leaves = stored(_numbered(leaves, "key", "digest").withColumn("key", F.col("key").cast("string")), "leaves")
    inner = _outer_paths(leaves, levels)
    subroots = inner.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                  F.col("subroot").alias("digest"), F.col("subroot").alias("found"))
    subroots = stored(_numbered(stored(subroots, "subroots"), "name"), "subroots")
    upper = _proofs(subroots, _outer_paths(subroots, levels), levels).select(F.col("name").alias("tree"), F.col("steps").alias("upper"), "root")
    outer = inner.drop("root").join(stored(upper, "upper"), "tree").withColumn("steps", F.concat("steps", "upper")).drop("upper")
    return _proofs(leaves, outer, levels).select(
        F.col("key").cast(rows.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "subroot", "root",
        F.col("steps").alias("proof"), F.col("folded").alias("folded_root"))
