"""Aligns the tokens of two tokenizers and counts how often they are linked.

Documents are tokenised in runs of bounded size.  A run's links become records
of a token pair and the documents that hold it, dealt out by the first token and
stored as compressed blocks in the order of the first tokenizer's ids.  Merging
the blocks of a part with a heap counts each pair over all documents; as the
pairs of a token follow each other, its highest count is known when they end.
The counts then go back to the blocks, which add up what each document gets.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.staging import saved
from clickcredit.llm.text_runs import pieces

#: Bits of a token id and of a document's number in its run; a pair and a document fit in 64.
ID_BITS, DOC_BITS = 24, 14
#: Most documents of a run, however short they are.
RUN_DOCS = 10_000
#: Parts that the pairs are dealt to by their first token.
PARTS = 16
#: Most blocks that one merge reads, and most that one copy of the counts is sent to.
FAN_IN, FAN_OUT = 64, 512
#: Pairs that a merge takes from a block at a time.
CHUNK = 4096


class ByteBpe:
    """Byte-level BPE from a `tokenizers` file whose ids are in the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        split = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.encode = tiktoken.Encoding("byte-level", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceBpe:
    """A `sentencepiece` model with byte fallback; it puts a blank before each text."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(model.id_to_piece, range(model.get_piece_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.model = model

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text[1:], num_threads=1)


def tokenised(a: ByteBpe, b: PieceBpe, text: str, piece_chars: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids of both tokenizers for each piece of a text; none at all if either side does not spell it."""
    out = []
    for piece in pieces(" " + text, piece_chars) if text else []:
        both = [side.encode(piece) for side in (a, b)]
        if any(b"".join(map(side.bytes.__getitem__, ids)) != piece.encode() for side, ids in zip((a, b), both)):
            return []
        out.append(tuple(np.array(ids, np.int64) for ids in both))
    return out


@functools.cache
def _labels(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id as decimal text with room for a separator, and the length of each with it."""
    texts = np.arange(size).astype(f"S{len(str(size))}")
    width = texts.dtype.itemsize
    table = np.zeros((size, width + 1), np.uint8)
    table[:, :-1] = texts.view(np.uint8).reshape(size, width)
    return table, np.char.str_len(texts) + 1


class Aligned:
    """Token streams of several texts, end to end, and how they line up."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], a_bytes: np.ndarray, b_bytes: np.ndarray):
        self.a, self.b = (np.concatenate(side) for side in zip(*texts))
        self.stops = np.cumsum([[len(a), len(b)] for a, b in texts], axis=0)
        in_a, in_b = (np.zeros(a_bytes[self.a].sum() + 1, bool) for _ in range(2))
        in_a[np.cumsum(a_bytes[self.a])] = in_b[np.cumsum(b_bytes[self.b])] = True
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        # Each stretch between two token ends lies in one token of either side, and is one link.
        links, groups = np.flatnonzero(in_a | in_b), np.flatnonzero(in_a & in_b)
        self.link_a, self.link_b = before_a[links], before_b[links]
        self.group_a, self.group_b = before_a[groups], before_b[groups]
        self.link_owner, self.group_owner = (np.searchsorted(self.stops[:, 0], at, "right") for at in (self.link_a, self.group_a))

    def group_texts(self) -> list[bytes]:
        """The groups of each text, as in `a1,a2|b1;a3|b2,b3;`."""
        a_at, b_at = np.arange(len(self.a)), np.arange(len(self.b))
        # A group's tokens of the first side come before those of the second.
        order = np.argsort(np.concatenate([2 * np.searchsorted(self.group_a, a_at), 2 * np.searchsorted(self.group_b, b_at) + 1]), kind="stable")
        separators = np.full(len(order), ord(","), np.uint8)
        separators[self.group_a] = ord("|")
        separators[len(self.a) + self.group_b] = ord(";")
        ids = np.concatenate([self.a, self.b])[order]
        table, lengths = _labels(1 << int(ids.max()).bit_length())
        text, lengths = table[ids], lengths[ids]
        text[np.arange(len(ids)), lengths - 1] = separators[order]
        joined = text[text != 0].tobytes()
        stops = np.cumsum(lengths)[self.stops.sum(1) - 1]
        return [joined[i:j] for i, j in zip([0, *stops], stops)]


def _summed(keys: np.ndarray, links: np.ndarray | None = None) -> np.ndarray:
    """Distinct keys in order, and how often each occurs or the sum of its links."""
    order = None if links is None else np.argsort(keys, kind="stable")
    keys = np.sort(keys) if order is None else keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return np.stack([keys[new], np.diff([*new, len(keys)]) if order is None else np.add.reduceat(links[order], new)])


class Run:
    """Documents that are aligned together: what each holds, and the records of their linked pairs."""

    def __init__(self, a_bytes: np.ndarray, b_bytes: np.ndarray, limit: int):
        self.widths, self.limit = (a_bytes, b_bytes), limit
        self.ids: list = []
        self.totals: list[np.ndarray] = []
        self.hashes: list = []
        #: Pair and document as one number, and the number of links.
        self.records = np.zeros((2, 0), np.int64)
        self.waiting: list[tuple[int, tuple[np.ndarray, np.ndarray]]] = []
        self.tokens = self.held = 0

    def add(self, doc_id: object, texts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.ids.append(doc_id)
        self.totals.append(np.zeros(4, np.int64))
        self.hashes.append(hashlib.sha256() if texts else None)
        for text in texts:
            self.waiting.append((len(self.ids) - 1, text))
            self.tokens += len(text[0])
            self.held += len(text[0])
            if self.held >= self.limit:
                self.align()

    def align(self) -> None:
        """Line up the texts that wait; a very long document goes through here piece by piece."""
        if not self.waiting:
            return
        owners, texts = zip(*self.waiting)
        found, owners = Aligned(texts, *self.widths), np.array(owners)
        n = len(texts)
        counts = np.bincount(found.group_owner, minlength=n), np.bincount(found.link_owner, minlength=n)
        for owner, text, groups, n_groups, n_links in zip(owners, texts, found.group_texts(), *counts):
            first = not self.totals[owner].any()
            self.totals[owner] += (len(text[0]), len(text[1]), n_groups, n_links)
            self.hashes[owner].update((b"" if first else b";") + groups[:-1])
        pairs = found.a[found.link_a] << ID_BITS | found.b[found.link_b]
        new = _summed(pairs << DOC_BITS | owners[found.link_owner])
        self.records = _summed(*np.concatenate([self.records, new], axis=1)) if self.records.size else new
        self.waiting, self.held = [], 0


def _counted(block: bytes) -> Iterator[tuple[int, int]]:
    """Pairs of a compressed block in order, with their counts, read a little at a time."""
    with zstandard.ZstdDecompressor().stream_reader(block) as reader:
        while chunk := reader.read(CHUNK * 16):
            yield from map(tuple, np.frombuffer(chunk, np.int64).reshape(-1, 2).tolist())


def merged(blocks: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs of all blocks in order, each with the sum of its counts."""
    for pair, found in groupby(heapq.merge(*map(_counted, blocks)), itemgetter(0)):
        yield pair, sum(map(itemgetter(1), found))


def with_highest(counts: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Add to each pair's count the highest one among the pairs of its first token."""
    for _, pairs in groupby(counts, lambda found: found[0] >> ID_BITS):
        pairs = list(pairs)
        highest = max(map(itemgetter(1), pairs))
        yield from ((pair, count, highest) for pair, count in pairs)


def _pack(rows: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(rows, np.int64).tobytes(), 1)


def _pack_all(rows: Iterable[tuple[int, ...]]) -> bytes:
    packer, out = zstandard.ZstdCompressor(1).compressobj(), []
    while chunk := list(islice(rows, CHUNK)):
        out.append(packer.compress(np.array(chunk, np.int64).tobytes()))
    return b"".join([*out, packer.flush()])


def _unpack(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompressobj().decompress(block), np.int64).reshape(-1, width).T


@functools.cache
def _tokenizers(a: str, b: str) -> tuple[ByteBpe, PieceBpe]:
    return ByteBpe(SparkFiles.get(a)), PieceBpe(SparkFiles.get(b))


def align_tokens(
    docs: DataFrame, a: str, b: str, doc_id: str = "doc_id", text: str = "text", run_tokens: int = 1_000_000, piece_chars: int = 500_000
) -> tuple[DataFrame, DataFrame]:
    """Links between the tokens that two tokenizers give the same bytes.

    `a` is the path of a byte-level BPE file of the `tokenizers` library, `b` that
    of a `sentencepiece` model with byte fallback; Spark sends both to every
    executor.  Special tokens are plain text.  A text is read with a blank before
    it, `piece_chars` characters at a time; `run_tokens` bounds a worker's memory.  Two tokens are linked where their bytes overlap, and a group ends where
    tokens of both sides end.

    Returns two tables.  The first has one row per document: its id, `n_a`, `n_b`,
    `n_groups`, `n_links`, `n_best` (links whose pair is the most frequent one of
    its token of `a`, ties included), `count_sum` (the counts of all links' pairs)
    and `groups_sha256`.  The second has one row per pair: `a_id`, `b_id`, `n_docs`
    (documents that hold it linked) and `best`.

    A text that is null, empty or not spelt by the tokens of either side has no
    tokens: its numbers are 0 and its digest is empty.  Rows with equal or null
    ids are documents of their own; other columns are not carried along.
    """
    context = docs.sparkSession.sparkContext
    for path in (a, b):
        context.addFile(path)
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in (a, b)]
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id: {kind}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
    schema = f"run long, part int, docs array<struct<{columns}>>, records binary, counts binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _tokenizers(*names)
        widths = [np.array(list(map(len, side.bytes)), np.int64) for side in sides]
        first, run = TaskContext.get().partitionId() << 32, Run(*widths, run_tokens)
        for number, batch in enumerate(_single_rows(batches)):
            run.add(batch.column("doc_id"), tokenised(*sides, batch.column("text")[0].as_py(), piece_chars))
            if run.tokens >= run_tokens or len(run.ids) >= RUN_DOCS:
                yield _stored(run, first + number)
                run = Run(*widths, run_tokens)
        if run.ids:
            yield _stored(run, first + (1 << 32) - 1)

    runs = saved(source.mapInArrow(encode, schema))
    blocks, held = runs.where("part >= 0"), runs.where("part < 0").select("run", "docs")
    n = held.count()
    counts, left = blocks.select("part", "run", "counts"), n
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        counts = counts.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(left)))
        counts = saved(counts.groupBy("part", "run").applyInArrow(_merge, "part int, run long, counts binary"))
    totals = saved(counts.groupBy("part").applyInArrow(_finish, "part int, totals binary"))

    # Every few hundred blocks of a part get a copy of its counts, which come first.
    copies = max(1, -(-n // FAN_OUT))
    copied = totals.select("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(-1).cast("long").alias("run"), "totals")
    spread = blocks.select("part", F.pmod(F.xxhash64("run"), F.lit(copies)).cast("int").alias("copy"), "run", F.col("records").alias("totals"))
    meeting = copied.union(spread).repartition("part", "copy").sortWithinPartitions("part", "copy", "run")
    shares = meeting.mapInArrow(_contributions, "run long, sums binary")
    joined = held.groupBy("run").cogroup(shares.groupBy("run"))
    result = joined.applyInArrow(_added, columns.replace(":", "").replace("groups_sha256", "n_best long, count_sum long, groups_sha256"))
    return result, totals.mapInArrow(_pairs, "a_id long, b_id long, n_docs long, best boolean")


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, 1) for i in range(batch.num_rows))


_COLUMNS = ["run", "part", "docs", "records", "counts"]


def _stored(run: Run, number: int) -> pa.RecordBatch:
    """One row with the run's documents, and one for each part of its records."""
    run.align()
    totals = np.array(run.totals).T
    hashes = [h.hexdigest() if h else "" for h in run.hashes]
    ids = pa.concat_arrays(run.ids)
    docs = pa.StructArray.from_arrays([ids, *map(pa.array, totals), pa.array(hashes)], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    parts, records, counts = [], [], []
    keys, links = run.records
    all_records = np.stack([keys >> DOC_BITS, keys & (1 << DOC_BITS) - 1, links])
    dealt = (all_records[0] >> ID_BITS) % PARTS
    for part in np.flatnonzero(np.bincount(dealt)):
        found = all_records[:, dealt == part]
        parts.append(part)
        records.append(_pack(found.T))
        counts.append(_pack(_summed(found[0]).T))
    lists = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * (len(parts) + 1), pa.int32()), docs)
    values = [pa.array([number] * (len(parts) + 1), pa.int64()), pa.array([-1, *parts], pa.int32()), lists]
    return pa.RecordBatch.from_arrays([*values, pa.array([None, *records], pa.binary()), pa.array([None, *counts], pa.binary())], _COLUMNS)


def _merge(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
    counts = _pack_all(merged(blocks.column("counts").to_pylist()))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()), "counts": [counts]})


def _finish(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
    totals = _pack_all(with_highest(merged(blocks.column("counts").to_pylist())))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "totals": [totals]})


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs of a block add to each document of its run."""
    for row in _single_rows(batches):
        run, block = row.column("run")[0].as_py(), row.column("totals")[0].as_py()
        if run < 0:
            pairs, counts, highest = _unpack(block, 3)
            continue
        found, owner, links = _unpack(block, 3)
        at = np.searchsorted(pairs, found)
        weights = links * (counts[at] == highest[at]), links * counts[at]
        sums = np.stack([np.bincount(owner, w) for w in weights], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([run], pa.int64()), pa.array([_pack(np.rint(sums))], pa.binary())], ["run", "sums"])


def _added(held: pa.Table, shares: pa.Table) -> pa.Table:
    docs = held.column("docs").combine_chunks().flatten()
    sums = np.zeros((2, len(docs)), np.int64)
    for block in shares.column("sums").to_pylist():
        found = _unpack(block, 2)
        sums[:, : found.shape[1]] += found
    *first, digest = docs.flatten()
    return pa.table([*first, *map(pa.array, sums), digest], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _single_rows(batches):
        pairs, counts, highest = _unpack(row.column("totals")[0].as_py(), 3)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (pairs >> ID_BITS, pairs & (1 << ID_BITS) - 1, counts, counts == highest))], ["a_id", "b_id", "n_docs", "best"])
