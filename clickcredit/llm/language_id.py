"""Language identification with Bloom filters that answer for all languages at once.

Each slot of the filter holds one bit per language.  The slots of an n-gram,
combined with AND, give every language that contains it.  A text's n-grams are
counted per language, the counts corrected for hits that a filter gives by
chance, and the language that knows most of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.sampling import sample_evenly
from clickcredit.llm.text_runs import LETTER, Runs, by_text

UNKNOWN = "und"
SIZE = 3
HASHES = 2


def _ngrams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of letters, where a blank stands for whatever lies between words."""
    runs = Runs(parts)
    letters = runs.kinds == LETTER
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    keep[:-1] |= letters[1:]
    places = np.flatnonzero(keep)
    codes = np.where(letters[places], runs.codes[places], 0x20).astype(np.uint64)
    edges = np.searchsorted(places, runs.part_starts)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    mixed = codes[: max(0, len(codes) - SIZE + 1)]
    for i in range(1, SIZE):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[i : i + len(mixed)]
    mixed = mixed * np.uint64(0x9E3779B97F4A7C15)
    inside = text[: len(mixed)] == text[SIZE - 1 :]
    return (mixed ^ (mixed >> np.uint64(32)))[inside], np.searchsorted(text[: len(mixed)][inside], np.arange(len(edges)))


def ngrams(texts: Iterable[str]) -> Iterator[np.ndarray]:
    return by_text((f" {t.lower()} " for t in texts), _ngrams)


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (grams >> np.uint64(i * 24)) % np.uint64(size)


@dataclass
class LanguageFilter:
    """`slots` holds the bits; language i is bit i.  `chance` is each filter's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def known(self, grams: np.ndarray) -> np.ndarray:
        """The languages that contain each n-gram, as bits."""
        first, *others = _slots(grams, len(self.slots))
        bits = self.slots[first]
        for slot in others:
            bits = bits & self.slots[slot]
        return bits

    def predict(self, grams: np.ndarray) -> tuple[str, float]:
        """Most likely language, and its share of what the two likeliest ones know alone."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        bits, times = np.unique(self.known(grams), return_counts=True)
        counts = np.array([times[(bits >> bits.dtype.type(i)) & bits.dtype.type(1) > 0].sum() for i in range(len(self.languages))])
        share = np.clip((counts / len(grams) - self.chance) / (1 - self.chance), 0, 1)
        best, second = [*np.argsort(-share, kind="stable"), None][:2]
        if second is None:
            return self.languages[best], float(share[best])
        left = 1 - share[second]
        return self.languages[best], float(np.clip(0.5 + 0.5 * (share[best] - share[second]) / max(left, 1e-9), 0, 1))


def fit(texts: list[str], languages: list[str], least_share: float = 0.2, slots: int = 1 << 20) -> LanguageFilter:
    """Build the filters from texts of known language.

    A language contains an n-gram that at least two of its texts have, unless it is much rarer
    there than elsewhere: quotations in other languages do not count.
    """
    names = sorted(set(languages))
    language = np.array([names.index(x) for x in languages], np.int64)
    found = [np.unique(g) for g in ngrams(texts)]
    grams, code = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
    owner = np.repeat(language, [len(g) for g in found]) if names else np.zeros(0, int)
    docs = np.maximum(np.bincount(language, minlength=len(names)), 1)
    rates = np.stack([np.bincount(code[owner == i], minlength=len(grams)) for i in range(len(names))]) if names else np.zeros((0, 0))
    enough = rates >= np.minimum(2, docs)[:, None] if names else rates > 0
    rates = rates / docs[:, None] if names else rates
    contains = enough & (rates >= least_share * rates.max(axis=0, initial=0))
    table = np.zeros(slots, np.min_scalar_type((1 << max(1, len(names))) - 1))
    filled = np.zeros(len(names))
    for i in range(len(names)):
        own = grams[contains[i]]
        for slot in _slots(own, slots):
            table[slot] |= table.dtype.type(1 << i)
        filled[i] = np.count_nonzero(table & table.dtype.type(1 << i)) / slots
    return LanguageFilter(names, table, filled**HASHES)


def train_language_filter(docs: DataFrame, sample: int = 1000) -> LanguageFilter:
    """Learn from the columns `text` and `lang`, from about `sample` texts of each of up to 64 languages.

    Rows without text or language are left out.
    """
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    rows = sample_evenly(rows, "lang", "text", sample).toPandas().sort_values(["lang", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def language_column(docs: DataFrame, model: LanguageFilter, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of `lang_pred` and `score`, 0 to 1, from the whole text.

    A null text, or one without letters, is `und` with score 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [known.value.predict(grams) for grams in ngrams(batch)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.withColumn(into, identify(F.coalesce(F.col(text).cast("string"), F.lit(""))))
