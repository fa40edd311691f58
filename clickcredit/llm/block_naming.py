"""Exact deduplication by naming blocks: equal texts get one integer name, without hashing them.

The texts are cut into blocks of fixed size.  The sorted distinct blocks are
numbered, so a block's number is its name.  Then neighbouring names are paired,
and the distinct pairs numbered in turn, until one name is left for each text.
Two texts of equal length have the same name exactly if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.staging import saved, splittable

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without its blanks; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), BLANKS, "")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 4096) -> DataFrame:
    """Find documents whose texts are equal apart from blanks, and which of each group stays.

    The document with the most characters in its original text stays, then the
    one with the smallest id.  Returns one row per row of `docs`: `doc_id`,
    `keep_id`, `group_size`, `kept` and `text_sha256` (of the text without
    blanks).  A null text equals an empty one.  Rows that repeat the id to keep
    with an equal text all count as kept.  A null id comes last among equals.
    Other columns are not carried along.

    A block that occurs once settles that its document has no twin, so only
    documents made of repeated blocks go on to be named.  Blocks are counted
    before they are shuffled, and joins on a frequent block or name can be
    split, so a text with any number of copies is no hot spot.
    """
    original = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.char_length(original).alias("n_chars"), normalised(original).cast("binary").alias("body"))
    # Two hashes of id and text tell rows apart in joins; equality of texts never rests on them.
    labels = {"r1": F.xxhash64("doc_id", "body"), "r2": F.xxhash64(F.lit(1), "body", "doc_id")}
    texts = source.withColumns(labels)

    counted = _blocks(texts, block_bytes).groupBy("n_bytes", "place", "block").agg(F.count("*").alias("n"), F.min("r1").alias("r1"), F.min("r2").alias("r2"))
    alone = counted.where("n = 1").select("r1", "r2").distinct().withColumn("alone", F.lit(True))
    slim = texts.select("doc_id", "n_chars", F.sha2("body", 256).alias("text_sha256"), "r1", "r2")
    rows = saved(slim.join(alone, ["r1", "r2"], "left"))
    twins = rows.where("alone is null").select("r1", "r2").distinct()
    names = _names(_blocks(texts.join(twins, ["r1", "r2"], "left_semi"), block_bytes))

    # A text without a twin is told apart by its row's label, the others by length and name.
    named = rows.join(names, ["r1", "r2"], "left").select(
        "doc_id",
        "n_chars",
        "text_sha256",
        F.coalesce("n_bytes", F.lit(-1)).alias("k1"),
        F.coalesce("name", "r1").alias("k2"),
        F.when(F.col("name").isNull(), F.col("r2")).otherwise(0).alias("k3"),
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("unknown"), "doc_id"))
    groups = named.groupBy("k1", "k2", "k3").agg(best.alias("best"), F.count("*").alias("group_size"))
    keep = F.col("best.doc_id")
    return named.join(splittable(groups), ["k1", "k2", "k3"]).select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """One row per block with its place in the text; an empty text has one empty block."""
    places = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / size)).cast("int")
    cut = texts.select("r1", "r2", "body", places.alias("places"), F.explode(F.sequence(F.lit(0), places - 1)).alias("place"))
    block = F.substring("body", F.col("place") * size + 1, F.lit(size))
    return cut.select("r1", "r2", F.octet_length("body").alias("n_bytes"), "places", "place", block.alias("block"))


def _names(parts: DataFrame) -> DataFrame:
    """`r1`, `r2`, `n_bytes` and the one integer `name` of each text."""
    key, done, most = ["n_bytes", "place", "block"], None, None
    while True:
        # Spark samples what it deals rows out by; for a block that is its hash, and only tasks sort the blocks themselves.
        order = [F.xxhash64(c) if c == "block" else F.col(c) for c in key]
        numbers = parts.select(key).distinct().repartitionByRange(*order).sortWithinPartitions(*order, *key)
        numbers = numbers.withColumn("name", F.monotonically_increasing_id())
        named = saved(parts.join(numbers, key).select("r1", "r2", "n_bytes", "places", "place", "name"))
        ended = named.where("places = 1").select("r1", "r2", "n_bytes", "name").distinct()
        done = ended if done is None else done.union(ended)
        most = most or named.agg(F.max("places")).first()[0] or 1
        if most == 1:
            return done
        half = [F.ceil(F.col("places") / 2).cast("int").alias("places"), F.expr("place div 2").alias("place")]
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = named.where("places > 1").groupBy("r1", "r2", "n_bytes", *half)
        parts = pairs.agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        key, most = ["n_bytes", "left", "right"], (most + 1) // 2
