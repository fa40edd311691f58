"""Hash trees and proofs against a literal construction over small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import merkle


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf from bottom to top."""
    members, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for first in runs:
            for at in range(first, min(first + 16, len(nodes))):
                for leaf in members[at]:
                    siblings[leaf] += nodes[first:at] + nodes[at + 1 : first + 16]
        members = [sum(members[i : i + 16], []) for i in runs]
        nodes = [h(*nodes[i : i + 16]) for i in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4500, None: 17, "é": 16, "b": 1, "": 2}, {str(i): i % 3 + 1 for i in range(40)}])
def test_manifest_equals_a_literal_tree(spark, sizes):
    draw = random.Random(2)
    rows = [(i, source, h(str(i)), draw.random() < 0.2) for source, n in sizes.items() for i in draw.sample(range(10**6), n)]
    if None in sizes:
        rows += [(None, None, h("x"), False), (5, "é", h("y"), False), (5, "é", h("y"), False), (5, "é", h("z"), True)]
    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    by_source = {s: sorted((r for r in rows if r[1] == s), key=order) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {s: tree([r[2] for r in group]) for s, group in by_source.items()}
    root, above = tree([t[0] for t in trees.values()])
    wanted = []
    for (source, group), outer in zip(by_source.items(), above):
        for row, inner in zip(group, trees[source][1]):
            wanted.append((row[0], row[2], trees[source][0], root, h(*inner, *outer), not row[3], inner + outer))
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, leaf string, changed boolean, root string")
    table = table.withColumn("received", F.when(F.col("changed"), F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = merkle.manifest(table, received="received", with_proofs=True).collect()
    assert sorted(((r[0], *r[1:5], r["verified"], r["proof"]) for r in found), key=str) == sorted(wanted, key=str)
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_empty_table_and_leaves(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(empty).count() == 0
    leaf = spark.createDataFrame([(1, "é", None)], "a int, b string, c string").select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c")))
    assert leaf.first()[0] == h("1:12:é-")
