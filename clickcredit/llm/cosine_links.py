"""Near-duplicate vectors by cosine: random-hyperplane hashing, exact checks, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.components import connected_components
from clickcredit.llm.staging import saved, splittable


def signatures(vectors: np.ndarray, tables: int, bits: int, seed: int = 7) -> np.ndarray:
    """For each vector and table, the sides of `bits` random hyperplanes it lies on, as one integer."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision, without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.995,
    bucket: int = 256,
) -> DataFrame:
    """Link vectors whose cosine reaches the threshold and group what links connect.

    Returns one row per row: `vec_id`, `n_links` (other vectors linked
    directly), `component_id` (smallest id reachable) and `kept` (whether that
    is its own id).  A pair right at the threshold is found with probability
    `recall`, a closer one almost surely; no pair below it is ever linked.
    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing, and neither do vectors of different length or rows with
    a null id.  Other columns are not carried along.

    Equal vectors are compared once.  The number of hash bits follows the
    number of vectors, so buckets keep their size as the table grows, and the
    number of tables follows the bits and the recall.  A bucket that is larger
    all the same is compared in pairs of blocks by several tasks, which return
    counts and a few links that connect what belongs together, never all pairs.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col(vec_id).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64(vector, F.size(vector)).alias("h1"),
        F.xxhash64(F.lit(1), F.size(vector), vector).alias("h2"),
        F.col(vector).alias("vector"),
    )
    once = rows.where("usable").groupBy("h1", "h2").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("vector").alias("vector"))
    once = saved(once.withColumn("key", F.monotonically_increasing_id()))

    bits = max(1, math.ceil(math.log2(max(1, once.count()) / bucket)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree))
    found = saved(_found(once, threshold, tables, bits, 2 * bucket))

    counts = found.groupBy("key").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "key")
    joined = once.select("h1", "h2", "key", "copies", "least").join(counts, "key", "left").join(groups, "key", "left")
    joined = joined.withColumn("component", F.coalesce("component_id", "key")).drop("component_id")
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    known = joined.join(splittable(smallest), "component").select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    known = known.withColumn("usable", F.lit(True))
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("vector").join(known, ["h1", "h2", "usable"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _found(once: DataFrame, threshold: float, tables: int, bits: int, block: int) -> DataFrame:
    """Per vector and comparison with links: `key`, `n` vectors linked, and the `root` of what they connect.

    A pair that shares several buckets is counted in the first of them only.
    """

    @F.pandas_udf("array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.zeros((len(batch), tables), np.int64)
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes):
                out[sizes == size] = signatures(unit(np.stack(batch[sizes == size])), tables, bits)
            yield pd.Series(list(out))

    place = ["size", "table", "side"]
    hashed = once.select("key", "copies", "vector", F.size("vector").alias("size"), F.posexplode(sign("vector")).alias("table", "side"))
    hashed = saved(hashed)
    parts = hashed.groupBy(*place).count().select(*place, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    spread = hashed.join(splittable(parts), place).withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = spread.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})

    def compare(group: pa.Table) -> pa.Table:
        keys, copies, mine = (group.column(c).to_numpy() for c in ("key", "copies", "mine"))
        low, high, table = (group.column(c)[0].as_py() for c in ("low", "high", "table"))
        vectors = unit(group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(keys), -1))
        near = vectors @ vectors.T >= threshold
        np.fill_diagonal(near, False)
        if low != high:
            near &= mine[:, None] != mine[None, :]
        left, right = np.nonzero(near)
        seen = signatures(vectors, tables, bits)[:, :table]
        fresh = ~(seen[left] == seen[right]).any(axis=1)
        left, right = left[fresh], right[fresh]
        linked = np.bincount(left, copies[right], len(keys)).astype(np.int64)
        roots = np.arange(len(keys))
        while True:
            lower = roots.copy()
            np.minimum.at(lower, left, roots[right])
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
        some = np.flatnonzero(linked)
        return pa.table({"key": keys[some], "n": linked[some], "root": keys[roots[some]]})

    return spread.drop("other").groupBy(*place, "low", "high").applyInArrow(compare, "key long, n long, root long")
