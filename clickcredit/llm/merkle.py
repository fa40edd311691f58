"""A manifest of hash trees over a dataset, with a proof of inclusion for every row.

Rows of one source are the leaves of a tree; the trees' roots are the leaves of
one more.  A tree is cut into blocks of consecutive leaves that fit in a task.
Only the top node of each block travels up; what a block needs from outside,
the siblings along its way to the root, comes back to it, and reduction,
proofs and their check are finished there.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.staging import saved

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
#: Steps from here on lead from the root of a source to that of the dataset.
TOP_STEP = 1000


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over values that no other row of values can imitate: each with its length, a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(size: int) -> int:
    """Levels above `size` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def reduce_nodes(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from the given ones up."""
    out = [nodes]
    for _ in range(levels):
        nodes = [digest(*nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        out.append(nodes)
    return out


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's `place` in its `tree`, and the tree's `size`; large trees are spread over tasks."""
    keys = ["tree", *order]
    rows = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    shares = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("size"))
    placed = rows.join(shares, ["tree", "_part"]).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
    return placed.drop("_row", "_part", "_first", "_before")


def _climb(nodes: DataFrame, first_step: int) -> tuple[DataFrame, DataFrame]:
    """Reduce nodes (`tree`, `place`, `node`, `size`) to one per tree.

    Returns the roots, and for each starting node the run it belongs to on
    every level (`tree`, `place`, `step`, `slot`, `run`).
    """
    start, runs = nodes.select("tree", "place"), []
    roots = nodes.where("size = 1").select("tree", "node")
    levels = height(nodes.agg(F.max("size")).first()[0] or 0)
    for level in range(levels):
        members = F.array_sort(F.collect_list(F.struct("place", "node")))["node"]
        above = nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size")
        )
        nodes = saved(above.agg(members.alias("run")).withColumn("node", F.sha2(F.concat_ws("", "run"), 256)))
        roots = roots.union(nodes.where("size = 1").select("tree", "node"))
        slot = F.floor(F.col("place") / FANOUT**level)
        below = start.select("tree", "place", F.floor(slot / FANOUT).alias("above"), (slot % FANOUT).cast("int").alias("slot"))
        found = below.join(nodes.select("tree", F.col("place").alias("above"), "run"), ["tree", "above"])
        runs.append(found.select("tree", "place", F.lit(first_step + level).alias("step"), "slot", "run"))
    siblings = start.select("tree", "place", F.lit(0).alias("step"), F.lit(0).alias("slot"), F.array(F.lit("")).alias("run")).where("false")
    for run in runs:
        siblings = siblings.union(run)
    return roots, siblings


def _top(leaves: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("place")
    first = leaves.iloc[0]
    node = reduce_nodes(leaves["leaf"].tolist(), min(BLOCK_LEVELS, height(first["size"])))[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // BLOCK], "node": [node], "size": [-(-first["size"] // BLOCK)]})


def _finish(leaves: pd.DataFrame, outer: pd.DataFrame, with_proofs: bool) -> pd.DataFrame:
    """Proofs of one block's leaves, and the roots that these give for the digests received."""
    leaves, outer = leaves.sort_values("place"), outer.sort_values("step")
    levels = reduce_nodes(leaves["leaf"].tolist(), min(BLOCK_LEVELS, height(leaves["size"].iloc[0]))) if len(leaves) else [[]]
    node = subroot = levels[-1][0] if len(leaves) else None
    above = []
    for step, slot, run in zip(outer["step"], outer["slot"], outer["run"]):
        run = list(run)
        above.append((run[:slot], run[slot + 1 :]))
        node = digest(*run)
        subroot = node if step < TOP_STEP else subroot
    rows = []
    for i, received in enumerate(leaves["received"]):
        around, at = [], i
        for nodes in levels[:-1]:
            first = at - at % FANOUT
            around.append((nodes[first:at], nodes[at + 1 : first + FANOUT]))
            at //= FANOUT
        around += above
        proof = [sibling for left, right in around for sibling in (*left, *right)]
        for left, right in around:
            received = digest(*left, received, *right)
        rows.append((subroot, node, digest(*proof), received, received == node, proof if with_proofs else None))
    found = pd.DataFrame(rows, columns=["subroot", "root", "proof_sha256", "folded_root", "verified", "proof"], index=leaves.index)
    return pd.concat([leaves[["id", "leaf"]], found], axis=1)


def manifest(
    rows: DataFrame, row_id: str = "doc_id", source: str = "source", leaf: str = "leaf", received: str | None = None, with_proofs: bool = False
) -> DataFrame:
    """Hash trees over the digests in column `leaf`, and what each row's proof makes of the digest in `received`.

    The leaves of a source follow each other by id, null first.  Sixteen
    consecutive nodes, or what is left at the end, become one until a single
    node remains; the roots of all sources, ordered by name with null first, are
    joined likewise.  Returns one row per row: its id, `leaf`, `subroot`, `root`,
    `proof_sha256` (of all siblings on the way up, level by level),
    `folded_root` (what the received digest and the siblings give), `verified`
    (whether that is the root) and, if asked for, `proof`, the siblings
    themselves.  Without `received`, each leaf is checked as it is.

    Rows with equal or null ids are leaves of their own, in the order of their
    digests; other columns are not carried along; an empty table has no rows.
    """
    kind = rows.schema[row_id].dataType
    tree = F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0")).alias("tree")
    source_rows = rows.select(tree, F.col(row_id).alias("id"), F.col(leaf).alias("leaf"), F.col(received or leaf).alias("received"))
    leaves = _numbered(saved(source_rows), ["id", "leaf"]).withColumn("id", F.col("id").cast("string"))
    leaves = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))

    blocks = leaves.select("tree", "block", "place", "leaf", "size").groupBy("tree", "block")
    tops = saved(blocks.applyInPandas(_top, "tree string, place long, node string, size long"))
    subroots, inner = _climb(tops, 0)
    named = saved(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"]))
    _, outer = _climb(named, TOP_STEP)
    outer = outer.join(named.select("place", "name"), "place").select(F.col("name").alias("tree"), "step", "slot", "run")
    outer = tops.select("tree", "place").join(outer, "tree").select("tree", "place", "step", "slot", "run")
    needed = inner.union(outer).withColumnRenamed("place", "block")

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, proof array<string>"
    joined = leaves.groupBy("tree", "block").cogroup(needed.groupBy("tree", "block"))
    found = joined.applyInPandas(lambda own, others: _finish(own, others, with_proofs), schema)
    found = found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", row_id)
    return found if with_proofs else found.drop("proof")
