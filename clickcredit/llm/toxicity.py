"""Scores texts for toxicity with a small recurrent network that reads every overlapping window.

A word enters the network as evidence: how much more often the word itself,
its beginnings and its endings occur in toxic training texts than in others.  A
bidirectional gated recurrent network reads a window of words, attention pools
its states, and the window that looks worst gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.sampling import sample_evenly
from clickcredit.llm.staging import freeing
from clickcredit.llm.text_runs import LETTER, Runs, by_text

WINDOW, STEP, HIDDEN = 32, 16, 8
#: Characters at a word's beginning and end that are looked up, next to the whole word.
HEADS, TAILS = (3, 4, 5, 6), (3, 4, 5)
INPUTS = 1 + len(HEADS) + len(TAILS)
SLOTS = 1 << 20
#: Letters of scripts written without blanks, first and last: Thai and Lao, Burmese, Khmer, then kana and Chinese characters.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Longer runs, and those of such scripts, are cut into pieces of PIECE letters; Chinese and Japanese ones into pairs.
LONGEST, PIECE = max(HEADS) + max(TAILS) + 8, 6
#: Score from which a text counts as toxic.
REJECT = 0.7


def _cut_runs(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and in place of runs that hold several words a piece from each of their letters on."""
    within = lambda ranges: np.concatenate([[0], np.cumsum(sum((codes >= a) & (codes <= b) for a, b in ranges))])
    unspaced, pairs = within(UNSPACED), within(UNSPACED[3:])
    cut = (end - begin > LONGEST) | (unspaced[end] > unspaced[begin])
    if not cut.any():
        return begin, end
    size = np.where(pairs[end] > pairs[begin], 2, PIECE)
    each = np.where(cut, np.maximum(1, end - begin - size + 1), 1)
    start = np.arange(each.sum()) + np.repeat(begin - (np.cumsum(each) - each), each)
    return start, np.minimum(start + np.repeat(np.where(cut, size, end - begin), each), np.repeat(end, each))


def _word_slots(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the table slots of the word, its beginnings and its endings."""
    runs = Runs(parts)
    edges = np.flatnonzero(runs.starts)
    words = runs.kinds[edges[:-1]] == LETTER if len(runs.codes) else np.zeros(0, bool)
    begin, end = _cut_runs(runs.codes, edges[:-1][words], edges[1:][words])
    out = np.zeros((len(begin), INPUTS), np.int32)
    codes = runs.codes.astype(np.uint64)
    column = 1
    whole = (end - begin).astype(np.uint64)
    for lengths, at in ((HEADS, lambda i: begin + i), (TAILS, lambda i: end - 1 - i)):
        mixed = np.full(len(begin), column, np.uint64)
        for i in range(max(lengths) + 4):
            inside = begin + i < end
            step = (mixed ^ codes[np.where(inside, at(i), 0)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = np.where(inside, step ^ (step >> np.uint64(31)), mixed)
            if i + 1 in lengths:
                out[:, column] = (mixed + np.uint64(column)) % np.uint64(SLOTS)
                column += 1
        whole = (whole ^ mixed) * np.uint64(0xC2B2AE3D27D4EB4F)
    out[:, 0] = (whole ^ (whole >> np.uint64(33))) % np.uint64(SLOTS)
    return out, np.searchsorted(begin, runs.part_starts)


def word_slots(texts: Iterable[str]) -> Iterator[np.ndarray]:
    return by_text((t.lower() for t in texts), _word_slots)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of so many words, laid end to end.

    Gives each window's first word and size, and the first window of each text;
    a text without words has one empty window.
    """
    each = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    first = np.concatenate([[0], np.cumsum(each)])
    begins = np.concatenate([[0], np.cumsum(counts)])[:-1]
    within = (np.arange(first[-1]) - np.repeat(first[:-1], each)) * STEP
    return np.repeat(begins, each) + within, np.minimum(np.repeat(counts, each) - within, WINDOW), first[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedReader:
    """Bidirectional gated recurrent units, attention pooling and a logistic output."""

    def __init__(self, inputs: int = INPUTS, hidden: int = HIDDEN, seed: int = 3):
        draw = np.random.default_rng(seed)
        weights = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"attend": weights(2 * hidden), "out": weights(2 * hidden), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.w |= {f"x{side}": weights(inputs, 3 * hidden), f"h{side}": weights(hidden, 3 * hidden), f"c{side}": np.zeros(3 * hidden, np.float32)}
        self.hidden = hidden

    def _read(self, side: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction, [time, window, unit]; `keep` collects what training needs."""
        n, order = self.hidden, range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
        h, states = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32)
        for t in order:
            given = x[t] @ self.w[f"x{side}"] + self.w[f"c{side}"]
            past = h @ self.w[f"h{side}"]
            gates = _sigmoid(given[:, : 2 * n] + past[:, : 2 * n])
            new = np.tanh(given[:, 2 * n :] + gates[:, n:] * past[:, 2 * n :])
            after = h + mask[t] * (1 - gates[:, :n]) * (new - h)
            if keep is not None:
                keep.append((t, h, past[:, 2 * n :], gates, new))
            h = states[t] = after
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        focus = np.where(mask[:, :, 0] > 0, states @ self.w["attend"], -30)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return focus, np.einsum("tn,tnh->nh", focus, states)

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(side, x, mask, None) for side in "fb"], axis=2)
        return self._pool(states, mask)[1] @ self.w["out"] + self.w["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        n, kept = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._read(side, x, mask, kept[side]) for side in "fb"], axis=2)
        focus, pooled = self._pool(states, mask)
        error = ((_sigmoid(pooled @ self.w["out"] + self.w["bias"]) - label) / len(label)).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * self.w["out"]
        pull = np.einsum("tnh,nh->tn", states, back)
        pull = focus * (pull - (focus * pull).sum(axis=0)) * (mask[:, :, 0] > 0)
        g["attend"] = np.einsum("tn,tnh->h", pull, states)
        onto = focus[:, :, None] * back + pull[:, :, None] * self.w["attend"]
        for k, side in enumerate("fb"):
            wx, wh, wc = (np.zeros_like(self.w[f"{name}{side}"]) for name in "xhc")
            later = np.zeros((x.shape[1], n), np.float32)
            for t, h, past, gates, new in reversed(kept[side]):
                total = later + onto[t][:, k * n : (k + 1) * n]
                moved = total * mask[t]
                z, r = gates[:, :n], gates[:, n:]
                d_new = moved * (1 - z) * (1 - new**2)
                d_z = -moved * (new - h) * z * (1 - z)
                d_r = d_new * past * r * (1 - r)
                d_given = np.concatenate([d_z, d_r, d_new], axis=1)
                d_past = np.concatenate([d_z, d_r, d_new * r], axis=1)
                wx += x[t].T @ d_given
                wc += d_given.sum(axis=0)
                wh += h.T @ d_past
                later = total - moved * (1 - z) + d_past @ self.w[f"h{side}"].T
            g |= {f"x{side}": wx, f"h{side}": wh, f"c{side}": wc}
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int, rate: float = 0.01, batch: int = 128) -> None:
        """Adam over shuffled batches, whole rounds until at least so many steps are done."""
        draw, step = np.random.default_rng(5), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        while step < steps:
            order = draw.permutation(len(label))
            for i in range(0, len(order), batch):
                rows, step = order[i : i + batch], step + 1
                for k, g in self.gradients(x[:, rows], mask[:, rows], label[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)


@dataclass
class ToxicityModel:
    evidence: np.ndarray
    reader: GatedReader
    scale: float
    shift: float

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        found = []
        texts = iter(texts)
        while group := [t for _, t in zip(range(200), texts)]:
            slots = list(word_slots(group))
            counts = np.array([len(s) for s in slots])
            found.append(_worst(self.reader, self.evidence[np.concatenate(slots)], counts)[0])
        logits = np.concatenate(found) if found else np.zeros(0)
        return _sigmoid(logits.astype(np.float64) * self.scale + self.shift)


def _gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows and their mask, [time, window, ...]."""
    time = np.arange(WINDOW)[:, None]
    mask = time < size
    padded = values if len(values) else np.zeros((1, values.shape[1]), values.dtype)
    x = padded[np.where(mask, begin + time, 0)]
    return x * mask[:, :, None], mask[:, :, None].astype(np.float32)


def _worst(reader: GatedReader, values: np.ndarray, counts: np.ndarray, chunk: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Highest window logit of each text, and all windows' logits."""
    begin, size, first = windows(counts)
    logits = [reader.logits(*_gather(values, begin[i : i + chunk], size[i : i + chunk])) for i in range(0, len(begin), chunk)]
    logits = np.concatenate(logits)
    return np.maximum.reduceat(logits, first), logits


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log odds of toxicity given occurrences in toxic and clean texts, 0 where nothing is known."""
    odds = (toxic + 2 * share) / (clean + 2 * (1 - share))
    return (0.5 * (np.log(odds) - np.log(share / (1 - share)))).astype(np.float32)


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0.

    While training, a text's own occurrences are taken out of its evidence, so
    that the network learns what evidence from other texts is worth.  It learns
    from the windows that look worst, chosen anew once it has learnt something.
    """
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    slots = list(word_slots(texts))
    seen = np.zeros((2, SLOTS), np.int32)
    for found, label in zip(slots, labels):
        seen[int(label)][np.unique(found)] += 1
    own = lambda found, label: _evidence(seen[1][found] - label, seen[0][found] - (1 - label), share)
    values = [own(found, int(label)) for found, label in zip(slots, labels)]
    reader, model = GatedReader(), ToxicityModel(_evidence(seen[1], seen[0], share), None, 1.0, 0.0)
    model.reader = reader
    if len(set(labels.tolist())) < 2:
        model.shift = 5.0 if len(labels) and labels[0] else -5.0
        model.scale = 0.0
        return model
    counts, values = np.array([len(v) for v in values]), np.concatenate(values)
    begin, size, first = windows(counts)
    owner = np.repeat(np.arange(len(counts)), np.diff(np.append(first, len(begin))))
    sums = np.concatenate([[0], np.cumsum(np.maximum(values, 0).max(axis=1) ** 2)])
    rating = sums[begin + size] - sums[begin]
    for steps in (200, 200):
        ranked = np.lexsort((-rating, owner))
        place = np.arange(len(ranked)) - first[owner[ranked]]
        chosen = ranked[place < np.where(labels[owner[ranked]] > 0, 1, 2)]
        reader.train(*_gather(values, begin[chosen], size[chosen]), labels[owner[chosen]], steps)
        worst, rating = _worst(reader, values, counts)
    model.scale, model.shift = _calibrate(worst.astype(np.float64), labels)
    return model


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn texts' worst logits into probabilities."""
    inputs, fitted = np.stack([logits, np.ones_like(logits)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(inputs @ fitted)
        slope = inputs.T @ (p - labels) + 0.01 * (fitted - [1, 0])
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        fitted = fitted - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(fitted[0]), 0.05), float(fitted[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Train on about `sample` toxic and as many other documents, whatever the corpus holds.

    `labels` has `doc_id` and `toxic` (0 or 1; null is ignored), `docs` has
    `doc_id` and `text`.
    """
    few = sample_evenly(labels.select("doc_id", "toxic").where("toxic in (0, 1)").dropDuplicates(["doc_id"]), "toxic", "doc_id", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"], kind="stable")
    return fit(rows["text"].fillna("").tolist(), rows["toxic"].to_numpy())


def score_column(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity, 0 to 1, of every whole text; null counts as empty."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in freeing(batches):
            yield pd.Series(known.value.scores(batch))

    return docs.withColumn(into, score(F.coalesce(F.col(text).cast("string"), F.lit(""))))
