"""Jaccard self-join of documents on word shingles, as a sparse matrix product cut down by bounds.

Documents are rows and shingles columns of a sparse matrix; the product with
its transpose counts the shingles that two documents share.  Only what can
reach the similarity is computed:

* equal shingle sets are one row of the matrix;
* a row goes as soon as more of its columns have no other entry than a partner
  may lack, first judged by a part of its columns, then by all;
* the product runs over each row's rarest columns, of which a similar row must
  have one, at a place that leaves enough columns to share;
* rows are first multiplied with the most typical row of a column, and then
  only with rows that are still in another component.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.components import connected_components
from clickcredit.llm.staging import freeing, saved, sent_if_few, splittable
from clickcredit.llm.text_runs import by_text

#: Bound of the list of frequent shingles that every task gets.
MAX_FREQUENT = 1_000_000


@functools.cache
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """For each byte, its lower-case form, and whether it separates words."""
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return lower, np.isin(np.arange(256), [0x20, *range(9, 14)])


def _word_hashes(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lower, blank = _bytes()
    encoded = [p.encode("utf-8", "replace") for p in parts]
    data = lower[np.frombuffer(b"".join(encoded), np.uint8)]
    starts = np.concatenate([[0], np.cumsum([len(e) for e in encoded])])
    gaps = blank[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    first[1:-1] |= gaps[1:] != gaps[:-1]
    edges = np.flatnonzero(first)
    values = pa.Array.from_buffers(
        pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]
    ).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, values.dictionary.to_pylist()), np.uint64, len(values.dictionary))
    words = ~gaps[edges[:-1]]
    return hashes[values.indices.to_numpy()[words]], np.searchsorted(edges[:-1][words], starts)


def shingles(texts: Iterable[str], size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles; a shorter text is one shingle."""
    weights = np.random.default_rng(size).integers(1, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    for words in by_text(texts, _word_hashes):
        if not len(words):
            yield words
            continue
        width = min(size, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed += words[i : len(words) - width + 1 + i] * weights[i]
            mixed ^= mixed >> np.uint64(29)
        yield np.unique(mixed * weights[0])


def spare(n, percent: int):
    """Most of a row's `n` columns that a similar row can lack."""
    return n * (100 - percent) // 100


def similar_documents(
    docs: DataFrame, percent: int = 80, words: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents connected by pairs whose shingle sets have a Jaccard similarity of at least `percent`.

    Words are what blanks separate, with A-Z in lower case; a document's set
    are its distinct runs of `words` words, or the whole text if it is shorter.
    Returns one row per row: `doc_id`, `n_shingles`, and `component_id`, the
    smallest id reachable.  Null, empty and blank texts have no shingles and
    stay alone; so do rows with a null id, unless another row has an equal or
    similar text.  Other columns are not carried along.

    All pairs are found: bounds leave out only what cannot reach the
    similarity.  Shingles and sets are told apart by 64-bit hashes.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows(batches, words, lambda grams: grams[: spare(len(grams), percent) + 1 + len(grams) // 16])

    def wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows(batches, words, lambda grams: grams)

    schema = f"doc_id {id_type}, n long, key long, grams array<long>"
    headed = source.mapInArrow(heads, schema)
    sets = saved(headed.select("doc_id", "n", "key"))
    distinct = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
    rich = saved(_sharing(distinct, headed, percent).select("key", "doc_id"))
    wanted = sent_if_few(rich.select(F.col("doc_id").alias("wanted")))
    texts = source.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    rows = saved(texts.mapInArrow(wholes, schema).join(sent_if_few(rich), "key", "left_semi").select("key", "n", "grams"))
    matrix = saved(rows.join(sent_if_few(saved(_sharing(rows.select("key", "n"), rows, percent))), "key", "left_semi"))

    columns = saved(_rare_columns(matrix, percent))
    links = saved(_linked(_first_products(columns), matrix, percent))
    groups = connected_components(links)
    more = saved(_linked(_other_products(columns, groups, percent), matrix, percent))
    groups = connected_components(links.union(more)).withColumnRenamed("id", "key")

    grouped = saved(sets.where("n > 0").join(groups, "key", "left").select("doc_id", "n", F.coalesce("component_id", "key").alias("group")))
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(splittable(least), "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.union(sets.where("n = 0").select("doc_id", "n", "doc_id"))


def _rows(batches: Iterator[pa.RecordBatch], words: int, part) -> Iterator[pa.RecordBatch]:
    """Per document: its id, the size of its set, the set's hash and the chosen part of the set."""
    for whole in freeing(batches):
        for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
            sizes, keys, grams = [], [], []
            for found in shingles(batch.column("text").to_pylist(), words):
                sizes.append(len(found))
                keys.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                grams.append(part(found).view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(grams)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key", "grams"])


def _sharing(rows: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Rows without too many columns that no other row has an entry in, as far as `entries` tell."""
    columns = entries.select("key", F.explode("grams").alias("gram")).groupBy("gram")
    alone = columns.agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other")
    counts = alone.groupBy("key").agg(F.count("*").alias("alone"))
    few = F.coalesce("alone", F.lit(0)) <= F.floor(F.col("n") * (100 - percent) / 100)
    return rows.join(counts, "key", "left").where(few).drop("alone")


def _rare_columns(matrix: DataFrame, percent: int) -> DataFrame:
    """Entries in each row's rarest columns: `gram`, `key`, `n`, `place` among the row's columns, `common`.

    Columns with few entries come first.  The others are ordered by their
    entries; as no more than MAX_FREQUENT columns can be that full, every task
    gets the list of them.  `common` is the share of such columns in the row.
    """
    total = matrix.agg(F.sum("n")).first()[0] or 0
    full = max(3, -(-total // MAX_FREQUENT))
    counted = matrix.select(F.explode("grams").alias("gram")).groupBy("gram").count().where(F.col("count") >= full).toArrow()
    order = np.argsort(counted.column("gram").to_numpy())
    lists = [counted.column(name).to_numpy()[order] for name in ("gram", "count")]
    known = matrix.sparkSession.sparkContext.broadcast(lists)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, entries = known.value
        for batch in freeing(batches):
            found = []
            for row, key in enumerate(batch.column("key").to_pylist()):
                grams = batch.column("grams")[row].values.to_numpy()
                weight = np.zeros(len(grams), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    weight = np.where(frequent[at] == grams, entries[at], 0)
                chosen = grams[np.lexsort((grams, weight))[: spare(len(grams), percent) + 1]]
                same = [np.full(len(chosen), x) for x in (key, len(grams), np.mean(weight > 0))]
                found.append([chosen, *same[:2], np.arange(len(chosen)), same[2]])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["gram", "key", "n", "place", "common"])

    return matrix.select("key", "grams").mapInArrow(rarest, "gram long, key long, n long, place long, common double")


def _first_products(columns: DataFrame) -> DataFrame:
    """Each row beside the one it shares most columns with, among the columns' most typical rows."""
    typical = columns.groupBy("gram").agg(F.max(F.struct("common", "key")).alias("typical")).select("gram", F.col("typical.key").alias("b"))
    shared = columns.join(splittable(typical), "gram").where("key != b").groupBy(F.col("key").alias("a"), "b").count()
    return shared.groupBy("a").agg(F.max(F.struct("count", "b")).alias("most")).select("a", "most.b")


def _other_products(columns: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows in different components that may still be similar.

    A row's place in a column limits how large a similar row can be: `most`.
    Rows of a column meet by size class, each class pair in a place of its own
    where only rows of the one class face rows of the other.  Components meet
    first, by the least size and the highest limit of their rows there, and
    then the rows of those that can still hold a similar pair.
    """
    grouped = columns.join(groups.withColumnRenamed("id", "key"), "key", "left")
    grouped = saved(_mixed(grouped.select("gram", F.coalesce("component_id", "key").alias("group"), "key", "n", "place")))

    step, band = 1.05, lambda n: F.floor(F.log(n) / F.log(F.lit(1.05))).cast("int")
    reach = F.lit(percent / 100)
    sized = grouped.withColumn("most", F.expr(f"(n - place) * {100 + percent} div {percent} - n"))
    sized = sized.withColumn("own", band(F.col("n"))).withColumn(
        "other", F.explode(F.sequence(band(F.greatest(F.lit(1.0), F.col("n") * reach)), band(F.col("n") / reach)))
    )
    sized = sized.where(F.col("most") >= F.greatest(F.pow(F.lit(step), F.col("other")), F.col("n") * reach) - 0.001)
    place = ["gram", "low", "high"]
    sized = saved(sized.select("gram", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "group", "key", "n", "most"))

    present = sized.groupBy(*place, "own", "group").agg(F.min("n").alias("n"), F.max("most").alias("most"))
    side = lambda rows, own, i: rows.where(F.col("own") == F.col(own)).select(
        *place, *(F.col(c).alias(f"{c}{i}") for c in rows.columns if c not in (*place, "own"))
    )
    fit = lambda i, j: (F.col(f"n{i}") <= F.col(f"most{j}")) & (F.col(f"n{j}") <= F.col(f"most{i}"))
    apart = F.expr("group1 < group2 or low < high and group1 != group2")
    meeting = side(present, "low", 1).join(side(present, "high", 2), place).where(apart & fit(1, 2))
    ones = meeting.drop("n1", "most1").join(side(sized, "low", 1), [*place, "group1"]).where(fit(1, 2))
    pairs = ones.drop("n2", "most2").join(side(sized, "high", 2), [*place, "group2"]).where(fit(1, 2))
    return pairs.select(F.col("key1").alias("a"), F.col("key2").alias("b")).distinct()


def _mixed(entries: DataFrame) -> DataFrame:
    """Entries in columns where several components meet."""
    groups = entries.groupBy("gram").agg(F.min("group").alias("g1"), F.max("group").alias("g2"))
    return entries.join(splittable(groups.where("g1 != g2").select("gram")), "gram", "left_semi")


def _linked(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose whole rows are similar enough."""
    rows = lambda key, grams: matrix.select(F.col("key").alias(key), F.col("grams").alias(grams))
    both = pairs.join(rows("a", "x"), "a").join(rows("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")
