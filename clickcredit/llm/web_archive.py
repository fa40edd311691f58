"""Web archives (WARC 1.1) written and read as tables of record chunks.

A payload is never held as one archive record: it is a row for each chunk,
known by record and chunk number, and each row becomes a WARC record segment of
its own.  Spark's text files hold the segments, so archives can lie in any
store that Spark reaches, and a reader sees one segment at a time.  Digests are
carried on from chunk to chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.staging import splittable

END = "\r\n\r\n"
START = "WARC/1.1\r\n"
#: Stands at the start of each record and nowhere else: a payload or url that ends in WARC/1.1 has START too, but other text behind it.
MARK = START + "WARC-Type: "
#: Payloads below this many bytes are stored each time; a revisit record would hardly be smaller.
LEAST_SHARED = 100

FIELDS = {
    "record": "(?m)^WARC-Segment-Origin-ID: <urn:page:([0-9]+)>",
    "chunk": "(?m)^WARC-Segment-Number: ([0-9]+)",
    "record_type": "(?m)^X-Record-Type: ([a-z]+)",
    "page_id": "(?m)^X-Page-ID: ([^\r]+)",
    "refers_to": "(?m)^WARC-Refers-To: <([^>\r]+)>",
    "payload_digest": "(?m)^WARC-Payload-Digest: sha256:([0-9a-f]+)",
    "payload_bytes": "(?m)^WARC-Segment-Total-Length: ([0-9]+)",
    "length": "(?m)^Content-Length: ([0-9]+)",
}


def find_revisits(pages: DataFrame) -> DataFrame:
    """Add to `page_id`, `url` and `html` the payload, its size and digest, and which page it repeats.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with
    the smallest id is stored; `refers_to` names it in the others.  Null html is
    an empty payload.  Pages that repeat that id are stored as well, and so are
    equal pages that all lack an id.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    sized = pages.select("page_id", "url", body.alias("html")).withColumns(
        {"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha2(F.col("html").cast("binary"), 256)}
    )
    shared = sized.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
    shared = shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = sized.join(splittable(shared), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def _cuts(size: int) -> Column:
    """Where the chunks of `html` begin, in bytes.

    Besides every `size` bytes, a payload is cut inside each text that would
    look like the start of a record.
    """
    parts = F.split("html", r"(?<=WARC/)(?=1\.1\r\n)")
    lengths = F.transform(F.slice(parts, 1, F.size(parts) - 1), F.octet_length)
    inside = F.aggregate(
        lengths, F.array().cast("array<int>"), lambda done, n: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + n))
    )
    even = F.sequence(F.lit(0), F.greatest(F.octet_length("html") - 1, F.lit(0)), F.lit(size))
    return F.when(F.contains(F.col("html"), F.lit(START)), F.array_sort(F.array_union(even, inside))).otherwise(even)


def chunk_table(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of each stored payload; a revisit is one row without content."""
    revisit = F.col("refers_to").isNotNull()
    cuts = F.when(revisit, F.array(F.lit(0))).otherwise(_cuts(chunk_bytes))
    rows = pages.withColumn("record", F.monotonically_increasing_id()).withColumn("cuts", cuts)
    rows = rows.select("*", F.posexplode("cuts").alias("place", "start"))
    end = F.coalesce(F.try_element_at("cuts", F.col("place") + 2), F.octet_length("html"))
    content = F.substring(F.col("html").cast("binary"), F.col("start") + 1, end - F.col("start"))
    return rows.select(
        "page_id", "url", "record", (F.col("place") + 1).alias("chunk"), "refers_to", "payload_bytes", "payload_digest",
        F.when(revisit, F.lit(b"")).otherwise(content).alias("content"),
    )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = 1 << 20) -> None:
    """Write `page_id`, `url` and `html` as gzipped WARC files in the new folder `path`.

    `date` is given to all records as the time of capture.  Line breaks in a url
    become blanks; other columns are not stored.  The archive is read once to
    count its records; any that cannot be told apart stop the job.
    """
    chunks = chunk_table(find_revisits(pages), chunk_bytes)
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    some = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    urn = F.concat(F.lit("<urn:page:"), F.col("record"), F.lit(">"))
    header = F.concat(
        F.lit(MARK), F.when(F.col("chunk") > 1, "continuation").otherwise(kind), F.lit("\r\n"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("record"), F.lit(":"), F.col("chunk"), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        some("WARC-Target-URI", F.translate("url", "\r\n", "  ")),
        line("WARC-Segment-Origin-ID", urn),
        line("WARC-Segment-Number", F.col("chunk")),
        line("WARC-Segment-Total-Length", F.col("payload_bytes")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        some("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        some("X-Page-ID", F.col("page_id")),
        line("X-Record-Type", kind),
        line("Content-Length", F.octet_length("content")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), F.col("content")).cast("string")
    written = Observation()
    records = chunks.select(record.alias("value")).observe(written, F.count(F.lit(1)).alias("records"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)
    expected, found = written.get["records"], _records(pages.sparkSession, path).count()
    if found != expected:
        raise RuntimeError(f"{path} holds {found} records, but {expected} were written")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record segment behind its MARK; the empty text before a file's first one is left out."""
    return spark.read.option("lineSep", MARK).text(path).where("value != ''")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of an archive: one row per record segment, with its header fields and `content`."""
    found = _records(spark, path).withColumn("header", F.substring_index("value", END, 1))
    fields = {name: F.nullif(F.regexp_extract("header", pattern, 1), F.lit("")) for name, pattern in FIELDS.items()}
    begin = F.octet_length("header") + len(END) + 1
    table = found.select("value", begin.alias("begin"), *[c.alias(name) for name, c in fields.items()])
    whole = {name: F.col(name).cast("long") for name in ("record", "chunk", "payload_bytes", "length")}
    content = F.substring(F.col("value").cast("binary"), F.col("begin"), F.col("length").cast("int"))
    return table.withColumns(whole).withColumn("content", content).drop("value", "begin", "length")


def payload_digests(chunks: DataFrame) -> DataFrame:
    """Size and SHA-256 of every payload stored in a chunk table: `record`, `read_bytes`, `read_digest`.

    Payloads of several chunks are hashed chunk after chunk, so no task holds
    more of a payload than the chunks of one Arrow batch.
    """
    stored = chunks.where("record_type = 'response'")
    several = F.col("payload_bytes") > F.octet_length("content")
    single = stored.where(~several).select("record", F.octet_length("content").cast("long"), F.sha2("content", 256))
    ordered = stored.where(several).select("record", "chunk", "content").repartition("record").sortWithinPartitions("record", "chunk")

    def carry_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, size, digest = None, 0, hashlib.sha256()
        row = lambda: pa.RecordBatch.from_pydict({"record": [current], "read_bytes": [size], "read_digest": [digest.hexdigest()]})
        for batch in batches:
            for record, content in zip(batch.column("record").to_pylist(), batch.column("content")):
                if record != current:
                    if current is not None:
                        yield row()
                    current, size, digest = record, 0, hashlib.sha256()
                data = content.as_buffer()
                digest.update(data)
                size += len(data)
        if current is not None:
            yield row()

    schema = "record long, read_bytes long, read_digest string"
    return single.toDF("record", "read_bytes", "read_digest").union(ordered.mapInArrow(carry_on, schema))


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row per archived page, its size and digest worked out from what the archive really holds.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and
    `refers_to`; ids come back as text.  A revisit has the size and digest of
    the payload it refers to, as its own record states them.  A payload that
    does not match its record's digest stops the job.
    """
    first = chunks.where("chunk = 1").drop("content")
    read = first.join(payload_digests(chunks), "record", "left")
    sound = (F.col("record_type") == "revisit") | (F.col("read_digest") == F.col("payload_digest"))
    checked = F.when(F.coalesce(sound, F.lit(False)), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest: record "), F.col("record")))
    )
    size = F.coalesce("read_bytes", "payload_bytes")
    return read.select("page_id", size.alias("payload_bytes"), checked.alias("payload_digest"), "record_type", "refers_to")
