"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.staging import saved, splittable


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex that has a link.

    `links` has the columns `a` and `b` of one orderable type.  Direction,
    repeats and loops do not matter; links with a null end are ignored.
    Returns `id` and `component_id`; vertices without links do not appear.

    Alternates two rewrites until nothing changes: every vertex passes its
    larger neighbours to its smallest one, then its smaller ones.  Each leaves
    the components as they are and turns them into stars around the smallest
    vertex in a logarithmic number of steps.  A vertex with many neighbours is
    a join key that Spark may split, never a group in one task.
    """
    stars = saved(
        links.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))
        .where("a is not null and b is not null and a != b")
        .distinct()
    )
    before = _fingerprint(stars)
    while True:
        both = stars.union(stars.select("small", "big")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(splittable(lowest), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(splittable(lowest), "u").select(F.explode(F.array("u", "v")).alias("big"), F.col("m").alias("small"))
        stars = saved(small.where("big != small").distinct())
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("small").alias("id"), F.col("small").alias("component_id")).distinct()
    return stars.select(F.col("big").alias("id"), F.col("small").alias("component_id")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """One row to the driver: whether two sets of links are equal."""
    hashed = F.xxhash64("big", "small")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_000_007)).first())
