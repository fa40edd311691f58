"""Finds secrets with many patterns by looking first at which texts can match at all.

From each pattern follows a Boolean query over the trigrams that every match
must contain.  Each block of texts gets an inverted index of these trigrams;
the query's postings are intersected and united, and only the texts that remain
are searched with the pattern.  A pattern without such trigrams searches all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.spans import SPANS

MOST_STRINGS = 64
#: Bytes that are looked up at a time; each needs about 20 bytes of memory.
PART = 1 << 20


@dataclass(frozen=True)
class Rule:
    """`accept` gets a match and drops those that are no secret."""

    kind: str
    pattern: str
    accept: Callable[[re.Match], bool] = bool
    base: bool = True
    flags: re.RegexFlag = re.ASCII

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)

    @cached_property
    def query(self) -> tuple | None:
        return trigram_query(self.pattern)


#: A run of hexadecimal digits is always matched whole, so a match starts where a run does.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", base=False),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}", base=False),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", base=False),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", base=False),
)


def trigram_query(pattern: str) -> tuple | None:
    """What every match contains, in lower case: ("and", ...), ("or", ...) and trigrams; None if nothing is certain."""
    strings, query = _needs(_parser.parse(pattern))
    return _all(query, _holds(strings))


def _all(*queries: tuple | None) -> tuple | None:
    some = [q for q in queries if q]
    return ("and", *some) if len(some) > 1 else some[0] if some else None


def _holds(strings: set[str] | None) -> tuple | None:
    """One of the strings occurs."""
    if not strings or min(map(len, strings)) < 3:
        return None
    return ("or", *(("and", *sorted({s[i : i + 3] for i in range(len(s) - 2)})) for s in sorted(strings)))


def _needs(items) -> tuple[set[str] | None, tuple | None]:
    """The strings that a part of a pattern matches, if they are few, and what else its matches contain."""
    strings, query, whole = {""}, None, True
    for kind, value in items:
        found, inner = _one(kind, value)
        query = _all(query, inner)
        if found is not None and len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
        else:
            query, whole = _all(query, _holds(strings)), False
            strings = found if found is not None else {""}
    return (strings, query) if whole else (None, _all(query, _holds(strings)))


def _one(kind, value) -> tuple[set[str] | None, tuple | None]:
    if kind is op.LITERAL and value < 128:
        return {chr(value).lower()}, None
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL and v < 128 for k, v in value):
        return {chr(v).lower() for _, v in value}, None
    if kind is op.SUBPATTERN:
        return _needs(value[-1])
    if kind is op.BRANCH:
        parts = [_needs(branch) for branch in value[1]]
        if all(s is not None and q is None for s, q in parts):
            return set().union(*(s for s, _ in parts)), None
        queries = [_all(q, _holds(s)) for s, q in parts]
        return None, ("or", *queries) if all(queries) else None
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _needs(inner)
        if (least, most) == (0, 1) and strings is not None and query is None:
            return strings | {""}, None
        return None, _all(query, _holds(strings)) if least else None
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, None
    return None, None


def _leaves(query: tuple | str | None) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_leaves, query[1:]))


class TrigramIndex:
    """Which texts of a block contain which of the given trigrams."""

    def __init__(self, trigrams: list[str]):
        self.trigrams = trigrams
        self.numbers = np.zeros(1 << 24, np.uint16)
        for i, t in enumerate(trigrams):
            self.numbers[int.from_bytes(t.encode(), "big")] = i + 1

    def read(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Postings: sorted text numbers of each trigram."""
        encoded = [t.encode("utf-8", "replace").lower() for t in texts]
        data = np.frombuffer(b"\0\0".join(encoded) + b"\0\0", np.uint8)
        found = []
        for start in range(0, len(data) - 2, PART):
            part = data[start : start + PART + 2].astype(np.uint32)
            hits = self.numbers[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            places = np.flatnonzero(hits)
            found.append((places + start, hits[places]))
        places, number = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        starts = np.concatenate([[0], np.cumsum([len(e) + 2 for e in encoded])])
        owner = np.searchsorted(starts, places, "right") - 1
        return {t: np.unique(owner[number == i + 1]) for i, t in enumerate(self.trigrams)}


def matching(query: tuple | str | None, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """Numbers of the texts that satisfy a query."""
    if query is None:
        return np.arange(n)
    if isinstance(query, str):
        return postings[query]
    combine = np.intersect1d if query[0] == "and" else np.union1d
    return reduce(combine, (matching(q, postings, n) for q in query[1:]))


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.index = TrigramIndex(sorted(set().union(*(_leaves(r.query) for r in rules))))

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """Spans of each text by start, then in the order of the rules."""
        found: list[list[tuple]] = [[] for _ in texts]
        postings = self.index.read(texts)
        for place, rule in enumerate(self.rules):
            for i in matching(rule.query, postings, len(texts)):
                found[i] += [(m.start(), place, m.end()) for m in rule.regex.finditer(texts[i]) if rule.accept(m)]
        named = lambda s: (self.rules[s[1]].kind, s[0], s[2], self.rules[s[1]].base)
        return [list(map(named, sorted(spans))) for spans in found]


def _blocks(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Runs of texts with at most so many characters in all; a longer text is alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def secret_spans(docs: DataFrame, text: str = "text", into: str = "spans", block_chars: int = 1 << 21) -> DataFrame:
    """Add the secrets of every whole text as an array of spans; null counts as empty."""

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner()
        for batch in batches:
            out = [spans for block in _blocks(batch.tolist(), block_chars) for spans in scanner.scan(block)]
            yield pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans] for spans in out], dtype=object)

    return docs.withColumn(into, scan(F.coalesce(F.col(text).cast("string"), F.lit(""))))
