"""Packs tokenised documents into training sequences that never mix documents.

A document's tokens are cut into pieces whose lengths are the powers of two of
its token count (whole sequences first), and every piece is a sequence of its
own.  Batches are then formed from sequences of equal length, so nothing is
padded and attention never crosses from one document to another.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcredit.llm.staging import freeing
from clickcredit.llm.text_runs import DIGIT, OTHER, Runs, by_text, unfold

#: Memory bound of the remembered words in one Python worker; beyond it they are learnt anew.
MAX_WORDS = 400_000


def cut(total: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then the binary digits of the rest.

    `longest` is a power of two.
    """
    rest = total % longest
    return [longest] * (total // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


@functools.cache
def _unassigned() -> np.ndarray:
    return np.array([unicodedata.category(chr(i)) == "Cn" for i in range(0x110000)])


class WordTokenizer:
    """Runs a word-level BPE tokenizer once per distinct word instead of once per text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.known: dict[bytes, np.ndarray] = {}

    def normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if "Σ" in text:
            return self.model.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) + len(words) > MAX_WORDS:
            self.known.clear()
        texts = [w.decode() for w in words]
        for word, found in zip(words, self.model.encode_batch(texts, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _block(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        runs = _split(parts)
        begins, words = runs.words()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new if len(self.known) + len(new) <= MAX_WORDS else distinct)
        ids, edges = unfold([self.known[w] for w in distinct], begins, words.indices.to_numpy(), runs.part_starts)
        new = np.flatnonzero(_unassigned()[runs.codes])
        return self._whole(parts, ids, edges, np.unique(np.searchsorted(runs.part_starts, new, "right") - 1)) if len(new) else (ids, edges)

    def _whole(self, parts: list[str], ids: np.ndarray, edges: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leave some texts to the tokenizer itself: those with characters newer than Python's tables."""
        found = np.split(ids, edges[1:-1])
        for part in chosen:
            found[part] = np.array(self.model.encode(parts[part], add_special_tokens=False).ids, "<u4")
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        return by_text(map(self.normal, texts), self._block)


def _split(parts: list[str]) -> Runs:
    """Words as the tokenizer cuts them: runs of letters, single digits, runs of other characters."""
    runs = Runs(parts)
    if len(runs.codes):
        runs.starts[:-1] |= runs.kinds == DIGIT
        quote = runs.starts[:-1] & (runs.codes == ord("'")) & (runs.kinds == OTHER)
        runs.contractions(np.flatnonzero(quote))
    return runs


@functools.cache
def _tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


def pack(
    docs: DataFrame,
    tokenizer: str,
    longest: int = 2048,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    with_tokens: bool = True,
) -> DataFrame:
    """Tokenise, end each document with `end_id` and cut it into sequences of power-of-two length.

    `tokenizer` is the path of a tokenizer file, which Spark sends to every
    executor.  The names of its special tokens are plain text in a document.
    Returns one row per piece: the document's id, `start` (tokens of
    the document before it), `length`, `ids_crc32` (of its ids as little-endian
    32-bit integers), `doc_tokens`, `sequence_id`, `offset` (always 0, as a
    sequence is one piece) and, if asked for, `tokens`.  Write the result with
    `partitionBy("length")` to get one bucket per length.

    A null or empty text is a document of the end token alone; rows with equal
    or null ids are packed separately; other columns are not carried along.
    Every document is handled where it is read, without a shuffle.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rsplit("/", 1)[-1]
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    fields = ["start", "length", "ids_crc32", "doc_tokens"]
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{f} long" for f in fields)
    schema += ", tokens array<int>" if with_tokens else ""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(name)
        for whole in freeing(batches):
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                owner, rows, tokens = [], [], []
                for row, ids in enumerate(model.encode(batch.column("text").to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    start = 0
                    for length in cut(len(ids), longest):
                        piece = ids[start : start + length]
                        owner.append(row)
                        rows.append((start, length, zlib.crc32(piece.tobytes()), len(ids)))
                        if with_tokens:
                            tokens.append(piece.astype(np.int32))
                        start += length
                columns = [batch.column("doc_id").take(pa.array(owner)), *map(pa.array, np.array(rows, np.int64).T)]
                names = ["doc_id", *fields]
                if with_tokens:
                    columns, names = [*columns, pa.array(tokens, pa.list_(pa.int32()))], [*names, "tokens"]
                yield pa.RecordBatch.from_arrays(columns, names)

    packed = source.mapInArrow(pieces, schema)
    packed = packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.select("doc_id", *fields, "sequence_id", "offset", *(["tokens"] if with_tokens else []))
