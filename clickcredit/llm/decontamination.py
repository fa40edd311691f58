"""Finds passages of benchmarks in documents with an Aho-Corasick automaton over words.

Every run of `window` words of a benchmark item is a pattern.  Words become
single characters first, so a pattern is a path of `window` states, and a
document is scanned once, whatever the number of patterns.  Places are then
mapped back to the document as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.staging import saved

#: Most patterns of one automaton; it takes about half a kilobyte for each.
MAX_PATTERNS = 250_000
#: Bytes of a text that are cut into words at a time.
PIECE = 1 << 20

_SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Letters of ASCII in lower case, digits and all other scripts stay; the rest separates words.
_PLAIN = bytes(ord(chr(i).lower()) if i < 0x80 and chr(i).isalnum() else i if i >= 0x80 else 0x20 for i in range(256))
#: Stands for every word that no pattern has.
_UNKNOWN = "\0"


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.translate(lower, _SEPARATORS, " " * len(_SEPARATORS)), " "), lambda w: w != "")


def _patterns(items: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """Every run of `window` words of each item; a shorter item is one pattern."""
    words = items.select(F.col(item_id).cast("string").alias("item"), _words(F.col(text).cast("string")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    runs = words.where("size(words) > 0").select("item", "words", F.explode(starts).alias("at"))
    return runs.select("item", F.array_join(F.slice("words", F.col("at"), window), " ").alias("pattern")).distinct()


class Matcher:
    """One automaton over patterns, given as pairs of a pattern and the item it comes from."""

    def __init__(self, pairs: Iterable[tuple[str, str | None]]):
        self.marks: dict[bytes, str] = {}
        owners: dict[str, tuple[int, set[str]]] = {}
        for pattern, item in pairs:
            words = pattern.encode().split()
            key = "".join(map(self._mark, words))
            owners.setdefault(key, (len(words), set()))[1].update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for key, owner in owners.items():
            self.automaton.add_word(key, owner)
        self.automaton.make_automaton()

    def _mark(self, word: bytes) -> str:
        number = len(self.marks) + 1
        return self.marks.setdefault(word, chr(number if number < 0xD800 else number + 0x800))

    def scan(self, plain: bytes) -> tuple[int, list[list[int]], set[str]]:
        """Number of words, the runs of words inside patterns (first, last) in order, and the items found."""
        parts, start = [], 0
        while start < len(plain):
            end = plain.find(b" ", start + PIECE)
            end = len(plain) if end < 0 else end
            parts.append("".join(map(self.marks.get, plain[start:end].split(), repeat(_UNKNOWN))))
            start = end
        text, runs, items = "".join(parts), [], set()
        if text and self.marks:
            for last, (length, owners) in self.automaton.iter(text):
                runs = _joined(runs, last - length + 1, last)
                items |= owners
        return len(text), runs, items


def _joined(runs: list[list[int]], first: int, last: int) -> list[list[int]]:
    """Add a run that ends at or behind all others; runs that touch become one."""
    while runs and runs[-1][1] >= first - 1:
        first, last = min(first, runs[-1][0]), max(last, runs.pop()[1])
    runs.append([first, last])
    return runs


def plain_bytes(text: bytes) -> bytes:
    """The text in lower case with a blank in place of each separator, byte for byte."""
    return text.translate(_PLAIN)


def places(text: bytes, plain: bytes, runs: list[list[int]]) -> list[tuple[int, int]]:
    """Where runs of words begin and end in the original text, in code points, ends exclusive."""
    inside = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 0x20, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    bytes_at = edges.reshape(-1, 2)[np.array(runs), [0, 1]].ravel()
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    between = [np.count_nonzero(begins[a:b]) for a, b in zip([0, *bytes_at], bytes_at)]
    return [tuple(pair) for pair in np.cumsum(between).reshape(-1, 2).tolist()]


_kept: dict[str, Matcher] = {}


def _matcher(name: str, part: Broadcast) -> Matcher:
    """The automaton of a part; a Python worker holds one at a time."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = Matcher(part.value)
    return _kept[name]


def benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Passages that documents share with benchmark items, found by `window` consecutive words.

    Words are runs of letters and digits; case does not matter for A to Z.  An
    item of fewer words counts where all of them follow each other.  Returns one
    row per document: its id, `n_words`, `n_hit` (words inside a shared
    passage), `items` (ids of the items found, sorted as strings) and `passages`
    (`start` and `end` in the original text, in code points, end exclusive).

    Null and empty texts have no words; rows with equal or null ids are handled
    separately; other columns are not carried along.  An item without an id
    marks passages but is not listed.  The patterns are dealt out to as many
    automata of bounded size as they need, and each batch of documents is
    scanned with one after the other.
    """
    context = docs.sparkSession.sparkContext
    patterns = saved(_patterns(items, window, item_id, item_text))
    count = max(1, -(-patterns.count() // MAX_PATTERNS))
    dealt = patterns.withColumn("part", F.pmod(F.xxhash64("pattern"), F.lit(count)))
    parts = [context.broadcast([(r["pattern"], r["item"]) for r in dealt.where(F.col("part") == i).collect()]) for i in range(count)]
    name = uuid.uuid4().hex
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, items array<string>, passages array<struct<start: int, end: int>>"
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[0, [], set()] for _ in range(batch.num_rows)]
            for number, part in enumerate(parts):
                matcher = _matcher(f"{name}/{number}", part)
                for row, value in zip(found, batch.column("text")):
                    row[0], runs, names = matcher.scan(plain_bytes(value.as_py()))
                    row[1] += runs
                    row[2] |= names
            n_hit, spans = [], []
            for value, (_, runs, _) in zip(batch.column("text"), found):
                merged: list[list[int]] = []
                for first, last in sorted(runs, key=lambda run: run[1]):
                    merged = _joined(merged, first, last)
                n_hit.append(sum(last - first + 1 for first, last in merged))
                content = value.as_py() if merged else b""
                spans.append([{"start": a, "end": b} for a, b in places(content, plain_bytes(content), merged)] if merged else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([row[0] for row in found], pa.int64()),
                    pa.array(n_hit, pa.int64()),
                    pa.array([sorted(row[2]) for row in found], pa.list_(pa.string())),
                    pa.array(spans, passage),
                ],
                ["doc_id", "n_words", "n_hit", "items", "passages"],
            )

    return source.mapInArrow(scan, schema)
