"""Prepares the `documents` of a folder for training: filter, deduplicate, redact, pack.

Each stage gets what the one before has kept, and all but the last return
documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm import packing, personal_data, toxicity
from clickcredit.llm.block_naming import exact_duplicates
from clickcredit.llm.queries import tokenizer_file
from clickcredit.llm.shingle_join import similar_documents
from clickcredit.llm.staging import saved, sent_if_few, small_batches
from clickcredit.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not reject."""
    small_batches(spark)
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = max(docs.columns, key=len) + "_score"
    return toxicity.score_column(docs, model, into=score).where(F.col(score) < toxicity.REJECT).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that are equal apart from blanks."""
    return _without_dropped(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group connected by similar texts."""
    small_batches(spark)
    return _without_dropped(docs, similar_documents(docs).withColumn("kept", F.expr("doc_id <=> component_id")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    small_batches(spark)
    redacted = personal_data.redact_column(docs, personal_data.train_span_judge(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two length, with their tokens."""
    small_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


def _without_dropped(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents none of whose rows was kept go; ids tell documents apart, and rows without one stay."""
    dropped = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(sent_if_few(saved(dropped)), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]
#: Stages whose result is stored in one folder for each value of a column.
BUCKETS = {"packing": ["length"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each result is stored before the next stage reads it.

    Sequences are stored by length, so that a training batch can be read from one bucket.
    """
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.partitionBy(*BUCKETS.get(name, [])).parquet(f"{root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{root}/{name}").select(result.columns)
    return docs
