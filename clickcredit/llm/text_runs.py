"""Array-at-a-time word splitting shared by the text operators.

Texts are joined into blocks of bounded size and classified character by
character with numpy; the words of a block then become one Arrow array, so the
costly work on a word is done once for each distinct word of a block.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACE, LETTER, DIGIT, OTHER = range(4)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

BLOCK_CHARS = 2_000_000


@functools.cache
def _kinds() -> np.ndarray:
    major = "".join(unicodedata.category(chr(i))[0] for i in range(0x110000)).encode()
    table = np.full(256, OTHER, np.uint8)
    table[ord("L")], table[ord("N")] = LETTER, DIGIT
    kinds = table[np.frombuffer(major, np.uint8)]
    kinds[WHITE_SPACE] = SPACE
    return kinds


def pieces(text: str, limit: int = BLOCK_CHARS) -> list[str]:
    """Cut a very long text in front of blanks, where no word or token crosses.

    A piece exceeds the limit only if the text has no blank to cut at.
    """
    if len(text) <= limit:
        return [text]
    out, start = [], 0
    while len(text) - start > limit:
        cut = text.rfind(" ", start + 1, start + limit)
        while cut > start and text[cut - 1].isspace():
            cut -= 1
        if cut <= start:
            cut = start + limit
            while cut < len(text) and not (text[cut] == " " and not text[cut - 1].isspace()):
                cut += 1
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]] if start < len(text) else out


def blocks(texts: Iterable[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts, long ones cut into pieces, into blocks; gives each piece's text number."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for piece in pieces(text, limit):
            if parts and size + len(piece) > limit:
                yield numbers, parts
                numbers, parts, size = [], [], 0
            numbers.append(number)
            parts.append(piece)
            size += len(piece)
    if parts:
        yield numbers, parts


def by_text(
    texts: Iterable[str], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    """One array of values per text, worked out block by block.

    `encode` gets the texts of a block and gives their values, end to end, and
    where those of each text begin (and the last end).
    """
    current, kept = 0, []
    for numbers, parts in blocks(texts):
        values, edges = encode(parts)
        for i, number in enumerate(numbers):
            if number != current:
                yield np.concatenate(kept)
                current, kept = number, []
            kept.append(values[edges[i] : edges[i + 1]])
    if kept:
        yield np.concatenate(kept)


class Runs:
    """Texts of one block as code points, with the kind of each and the places where runs start."""

    def __init__(self, parts: list[str]):
        joined = "".join(parts)
        self.data = joined.encode("utf-8", "replace")
        self.codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
        self.kinds = _kinds()[self.codes]
        self.part_starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        self.first = np.zeros(len(self.codes) + 1, bool)
        self.first[self.part_starts] = True
        self.starts = self.first.copy()
        self.starts[1:-1] |= self.kinds[1:] != self.kinds[:-1]

    def contractions(self, at: np.ndarray) -> None:
        """Join an apostrophe at the given places with a following s, t, m, d, re, ve or ll."""
        codes, n = self.codes, len(self.codes)
        at = at[at + 1 < n]
        at = at[~self.first[at + 1]]
        one = codes[at + 1]
        after = np.where(at + 2 < n, codes[np.minimum(at + 2, n - 1)], 0)
        after = np.where(self.first[np.minimum(at + 2, n)], 0, after)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (after == ord("e")) | (one == ord("l")) & (after == ord("l"))
        for length, hits in ((2, at[short]), (3, at[long])):
            self.starts[hits + 1] = False
            self.starts[hits + length] = True

    def words(self) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Start of each run, and the runs' texts as binary values encoded by a dictionary."""
        edges = np.flatnonzero(self.starts)
        if len(self.data) == len(self.codes):
            offsets = edges
        else:
            width = 1 + (self.codes >= 0x80).astype(np.int8) + (self.codes >= 0x800) + (self.codes >= 0x10000)
            offsets = np.concatenate([[0], np.cumsum(width)])[edges]
        values = pa.Array.from_buffers(
            pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data)]
        )
        return edges[:-1], values.dictionary_encode()


def unfold(packed: list[bytes], begins: np.ndarray, codes: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a block from the packed ids of its distinct words, and where each text's ids begin."""
    lengths = np.array([len(p) // 4 for p in packed], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    each = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    places = np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])
    return np.frombuffer(b"".join(packed), "<u4")[places], ends[np.searchsorted(begins, parts)]
