"""Jobs of the corpus operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm import bpe, language_id, merkle, packing, personal_data, secret_scan, toxicity, web_archive
from clickcredit.llm.alignment import align_tokens
from clickcredit.llm.block_naming import exact_duplicates
from clickcredit.llm.cosine_links import cosine_duplicates
from clickcredit.llm.decontamination import benchmark_passages
from clickcredit.llm.shingle_join import similar_documents
from clickcredit.llm.spans import base_only, listed
from clickcredit.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(parts: int) -> Column:
    """A fixed share of documents by id, to keep some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language_id.train_language_filter(docs.where(~held_out))
    found = language_id.language_column(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """Which documents equal each other apart from blanks, and which one of them stays."""
    return exact_duplicates(_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, places, and a digest of what fixed rules find."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.personal_spans(docs, personal_data.train_span_judge(docs))
    spans = F.col("spans")
    counts = [F.size(base_only(spans, kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base_only(spans)), 256).alias("base_sha256"), listed(spans).alias("spans"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive and account for each from what the archive holds."""
    pages, path = _table(spark, root, "pages"), run_dir(spark, "web-archive")
    web_archive.write_archive(pages, path)
    back = web_archive.archived_pages(web_archive.read_archive(spark, path))
    kind = pages.schema["page_id"].dataType
    return back.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs, labels = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels")
    held_out = F.coalesce(_part(3) == 1, F.lit(False))
    scored = toxicity.score_column(docs, toxicity.train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, places, and a digest of what the basic rules find."""
    found = secret_scan.secret_spans(_table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    counts = [F.size(base_only(spans, kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base_only(spans)), 256).alias("base_sha256"), listed(spans).alias("spans"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its byte-level BPE tokens and of their decoding."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.fingerprint_column(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "encoding.*")


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.9, and the groups they form."""
    return cosine_duplicates(_table(spark, root, "embeddings"))


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return similar_documents(_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into training sequences of power-of-two length, 2048 tokens at most."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), with_tokens=False)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which ones."""
    found = benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    listed_items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed_items, (F.col("n_hit") > 0).alias("contaminated"))


def verify_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of inclusion for every document; a fifth of the texts arrive in lower case, to be told from the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf, changed = (merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text) for text in (F.col("text"), lower))
    digests = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(_part(5) == 0, changed).alias("changed"))
    return merkle.manifest(digests.withColumn("received", F.coalesce("changed", "leaf")), received="received")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = _table(spark, root, "documents")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))[0]
