"""Byte-level BPE encoding by a lazily built finite-state transducer, and streaming decoding.

For every prefix of a word exactly one last token is possible: one that ends
the prefix and forms a stable pair with the last token of what precedes it.
The transducer reads bytes and keeps only what is still undecided: the token
before it and the pending bytes.  As soon as all continuations agree on a token
boundary, the tokens up to there are emitted.  States and transitions are
compiled when first reached and kept for later words.
"""

from __future__ import annotations

import base64
import codecs
import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.text_runs import OTHER, SPACE, Runs, by_text, unfold

START = -1
#: Memory bounds of the transducer in one Python worker; beyond them it starts anew.
MAX_STATES, MAX_WORDS = 300_000, 400_000


class State:
    """What is undecided after some bytes.

    `lasts` holds the last token for each end in `pending` (where it starts, and
    its id), `live` the places from which a token may go on behind it.  A step is
    the token that all of `pending` and the next byte would form, what is emitted
    and the next state.  Whether that token can follow the one emitted last is
    looked up on the way, so states do not multiply with what came before them;
    where it cannot, `apart` has the step to take.
    """

    __slots__ = ("apart", "final", "lasts", "live", "next", "pending")

    def __init__(self, pending: bytes, lasts: tuple, live: tuple):
        self.pending, self.lasts, self.live = pending, lasts, live
        self.next: dict[int, tuple[int | None, tuple[int, ...], State]] = {}
        self.apart: dict[int, tuple[int | None, tuple[int, ...], State]] = {}
        self.final: tuple[int, ...] | None = None


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self.stable: dict[tuple[int, int], bool] = {}
        #: Remembered words, newer and older ones; those of use move back to the newer.
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple[bytes, tuple], State] = {}
        self.root = self._state(b"", (), ())

    def _state(self, pending: bytes, lasts: tuple, live: tuple) -> State:
        key = (pending, lasts)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State(pending, lasts, live)
        return state

    def merge(self, word: bytes) -> list[int]:
        """The defining rule: join the neighbours of lowest rank, leftmost first, while any can be joined."""
        get, none = self.ranks.get, len(self.tokens)
        parts = [word[i : i + 1] for i in range(len(word))]
        joined = [get(word[i : i + 2], none) for i in range(len(word) - 1)]
        while joined and (rank := min(joined)) < none:
            i = joined.index(rank)
            parts[i] += parts.pop(i + 1)
            del joined[i]
            if i < len(joined):
                joined[i] = get(parts[i] + parts[i + 1], none)
            if i:
                joined[i - 1] = get(parts[i - 1] + parts[i], none)
        return [self.ranks[p] for p in parts]

    def _is_stable(self, left: int, right: int) -> bool:
        """Whether the merge rules leave two tokens in a row, or the first of a word, as they are."""
        known = self.stable.get((left, right))
        if known is None:
            word = self.tokens[right] if left == START else self.tokens[left] + self.tokens[right]
            known = self.merge(word) == ([right] if left == START else [left, right])
            if len(self.stable) >= 4 * MAX_STATES:
                self.stable.clear()
            self.stable[left, right] = known
        return known

    def _compile(self, state: State, byte: int, whole: bool) -> tuple[int | None, tuple[int, ...], State]:
        """The step for a byte; `whole` allows a token that spans all that is pending."""
        pending, end, lasts = state.pending + bytes((byte,)), len(state.pending), state.lasts
        token = self.ranks.get(pending) if whole else None
        last, live = None if token is None else (0, token), []
        for start in (*state.live, end) if end else (0,):
            found = pending[start:]
            if last is None and start and (right := self.ranks.get(found)) is not None:
                if self._is_stable(lasts[start - 1][1], right):
                    last = (start, right)
            if found in self.prefixes:
                live.append(start)
        lasts = (*lasts, last)
        # Tokens are decided up to the last boundary that all ways to go on have in common.
        ways = {end + 1, *live}
        while len(ways) > 1:
            furthest = max(ways)
            ways.remove(furthest)
            ways.add(lasts[furthest - 1][0])
        cut = ways.pop()
        if not cut:
            return token, (), self._state(pending, lasts, tuple(live))
        moved = tuple((start - cut, right) for start, right in lasts[cut:])
        return token, self._path(lasts, cut), self._state(pending[cut:], moved, tuple(start - cut for start in live if start >= cut))

    def _path(self, lasts: tuple, end: int) -> tuple[int, ...]:
        out = []
        while end:
            end, token = lasts[end - 1]
            out.append(token)
        return tuple(reversed(out))

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(self.states) > MAX_STATES:
            self._restart()
        state, before, out = self.root, START, []
        for byte in word:
            step = state.next.get(byte)
            if step is None:
                step = state.next[byte] = self._compile(state, byte, True)
            if step[0] is not None and not self._is_stable(before, step[0]):
                step = state.apart.get(byte)
                if step is None:
                    step = state.apart[byte] = self._compile(state, byte, False)
            if step[1]:
                out += step[1]
                before = out[-1]
            state = step[2]
        if state.final is None:
            state.final = self._path(state.lasts, len(state.pending))
        out += state.final
        return out

    def packed(self, word: bytes) -> bytes:
        """Token ids as little-endian 32-bit integers, remembered for frequent words."""
        known = self.words.get(word)
        if known is None:
            known = self.older.pop(word, None) or np.array(self.encode(word), "<u4").tobytes()
            if len(self.words) >= MAX_WORDS // 2:
                self.older, self.words = self.words, {}
            if len(word) <= 64:
                self.words[word] = known
        return known


def split(parts: list[str]) -> Runs:
    """Words as the split pattern of the vocabulary cuts them.

    A run of letters, digits or other characters takes one blank before it;
    white space before that stands alone; English contractions are words.
    """
    runs = Runs(parts)
    codes, kinds, starts = runs.codes, runs.kinds, runs.starts
    if not len(codes):
        return runs
    begin = np.flatnonzero(starts[:-1] & (kinds != SPACE))
    spaced = begin[(begin > 0) & ~runs.first[begin]]
    spaced = spaced[kinds[spaced - 1] == SPACE]
    starts[spaced - 1] = True
    blank = spaced[codes[spaced - 1] == 0x20]
    starts[blank] = False
    quote = begin[(codes[begin] == ord("'")) & (kinds[begin] == OTHER)]
    runs.contractions(quote[starts[quote]])
    return runs


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@functools.cache
def _transducer(name: str) -> Transducer:
    with open(SparkFiles.get(name), "rb") as file:
        return Transducer(read_ranks(file))


def encode_texts(transducer: Transducer, texts: list[str]) -> Iterator[np.ndarray]:
    """Token ids of each text."""

    def encode(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        runs = split(parts)
        begins, words = runs.words()
        packed = [transducer.packed(w) for w in words.dictionary.to_pylist()]
        return unfold(packed, begins, words.indices.to_numpy(), runs.part_starts)

    return by_text(texts, encode)


def decode_stream(tokens: list[bytes], ids: Iterable[int], every: int = 65_536) -> Iterator[str]:
    """Text of token ids, piece by piece; a character split between tokens waits for its last byte."""
    machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), np.asarray(ids)
    for i in range(0, len(ids), every):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[i : i + every].tolist())))
    yield machine.decode(b"", final=True)


def encode_column(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the token ids of a text column as an array of integers; null counts as empty.

    `vocabulary` is the path of a rank file, which Spark sends to every executor.
    """
    name = _share(docs, vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(name)
        for batch in batches:
            yield pd.Series(list(encode_texts(transducer, batch.tolist())), dtype=object)

    return docs.withColumn(into, encode(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def decode_column(docs: DataFrame, vocabulary: str, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the text that an array column of token ids stands for; a null array gives null."""
    name = _share(docs, vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _transducer(name).tokens
        for batch in batches:
            yield pd.Series([None if ids is None else "".join(decode_stream(known, ids)) for ids in batch], dtype=object)

    return docs.withColumn(into, decode(F.col(tokens)))


def _share(docs: DataFrame, path: str) -> str:
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def fingerprint_column(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "encoding") -> DataFrame:
    """Add `n_tokens`, the SHA-256 of the token ids and that of the bytes they decode to, as one struct.

    The ids never leave the task, so a corpus can be checked against another
    encoder, and its round trip proven, without storing a tokenised copy.
    Ids are hashed as little-endian unsigned 32-bit integers.
    """
    name = _share(docs, vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(name)
        for batch in batches:
            rows = []
            for ids in encode_texts(transducer, batch.tolist()):
                decoded = hashlib.sha256()
                for piece in decode_stream(transducer.tokens, ids):
                    decoded.update(piece.encode())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(into, fingerprint(F.coalesce(F.col(text).cast("string"), F.lit(""))))
