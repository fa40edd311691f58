"""Finds and redacts personal data: e-mail and IP addresses, card and phone numbers.

Fixed rules find what is written by the book.  Loose generators propose more
spans, which may overlap; boosted trees judge them by their format and what
stands around them, and those above a calibrated threshold are added.

The trees need no labelled corpus: the finds of the fixed rules are rewritten
the way people disguise or shorten such data and left in their surroundings, and
invented ones are put into the texts.  Against them stand invented lookalikes,
such as dates and order numbers, and those proposals that cannot be real, such as
card numbers with a wrong check digit.  What could be real is never taught as wrong.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.boosting import BoostedTrees
from clickcredit.llm.sampling import sample_evenly
from clickcredit.llm.spans import SPANS
from clickcredit.llm.staging import freeing

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Digits are matched in whole runs, so these start only where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_EMAIL = re.compile(r"[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,8}")
LOOSE_NUMBER = re.compile(r"(?<![\w.])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,24}(?!\w)")

CUES = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|payment|credit", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
}
AROUND = 24

#: Ways to write invented data and lookalikes: # is a digit, N one from 2 to 9, w a word.
PHONES = (
    "(N##) N##-####", "N##-N##-####", "N##.N##.####", "N## N## ####", "1-N##-N##-####", "N##-####", "0N# #######", "0N## ######",
    "0N## ### ####", "0N#/#######", "(0N#) ########", "00N# N## #######", "0N ## ## ## ##", "+N# (0)N# #######", "+1 (N##) N##-####",
)
CARDS = ("################", "####.####.####.####", "####/####/####/####", "####  ####  ####  ####", "#### ###### #####", "###############")
EMAILS = ("w@w.com", "w.w@w.org", "w##@w.net", "w@w.w.de", "w_w@w.io", "w@w-w.fr")
NUMBERS = (
    "20##-0N-1#", "1#.0N.20##", "0N/1#/20##", "20##-0N-1# 1#", "19##-20##", "20##0N1#", "#######", "########", "##########", "17########",
    "17###########", "N.#######", "N,###.####", "N## ### ###", "N.###.###", "978-#-##-######-#", "N.##.#.####", "############",
)
HANDLES = ("w @ w. w", "w @w. w", "w (at) w. w", "w @ N.##", "w @w.w. w", "w@N.#.#")
CALLS = ("phone ", "call ", "Tel.: ", "mobile: ", "fax ")
DATE = re.compile(r"(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2}")
#: Places in the texts that get invented data and lookalikes.
PLACES = 2000


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Finds of the fixed rules, by kind and then by place."""
    found = [("email", *s) for s in emails(text)]
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """High-recall proposals; one place can be proposed as several kinds."""
    found = [("email", *m.span()) for m in LOOSE_EMAIL.finditer(text)] if "@" in text or "at)" in text or "at]" in text else []
    for m in LOOSE_NUMBER.finditer(text):
        size = len(digits_of(m[0]))
        found += [(kind, *m.span()) for kind, least, most in (("card", 13, 19), ("phone", 7, 15)) if least <= size <= most]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span = text[start:end]
    digits, groups = digits_of(span), [len(g) for g in re.findall("[0-9]+", span)] or [0]
    before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
    edge = lambda c: 0 if not c else 1 if c.isspace() else 2 if c.isalpha() else 3 if c.isdigit() else 4
    return [
        KINDS.index(kind), len(span), len(digits), len(groups), max(groups), min(groups), groups[-1],
        len(set(re.sub("[0-9]", "", span))), span.startswith("+"), span.startswith(("0", "(0")), "(" in span, "/" in span,
        bool(digits) and passes_luhn(digits), "@" in span, span.count(" "), span.count("."), span.count("-"),
        edge(before[-1:]), edge(after[:1]), bool(CUES[kind].search(before)), bool(CUES[kind].search(after)),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
        int(digits[:1] or 0), groups[0], bool(DATE.match(span)), ". " in span, span[-1:].isalpha(),
    ]


def disguised(kind: str, span: str) -> list[str]:
    """How people also write an address or number that the fixed rules know."""
    if kind == "email":
        name, _, domain = span.partition("@")
        return [f"{name} (at) {domain}", f"{name}[at]{domain.replace('.', '[dot]')}", f"{name} @ {domain}"]
    if kind == "phone":
        plain = span.lstrip("+")
        return ["00" + plain, f"({plain[:2]}) {plain[2:]}", plain.replace(" ", "/")]
    digits = digits_of(span)
    return [".".join(re.findall(".{1,4}", digits)), "/".join(re.findall(".{1,4}", digits))] if kind == "card" else []


def could_be_real(kind: str, span: str) -> bool:
    """Whether nothing in a candidate itself rules out that it is personal data."""
    if kind == "email":
        return span[-1:].isalpha() and ". " not in span
    return passes_luhn(digits_of(span)) if kind == "card" else not DATE.match(span)


def invented(draw: random.Random) -> Iterator[tuple[str, str, int]]:
    """Made-up data (1) and lookalikes (0) with their kinds, written in ways that the fixed rules may miss."""
    chars = {"#": lambda: draw.choice("0123456789"), "N": lambda: draw.choice("23456789")}
    chars["w"] = lambda: "".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(2, 9)))
    fill = lambda forms: re.sub("[#N]|(?<![a-z])w(?![a-z])", lambda m: chars[m[0]](), draw.choice(forms))
    yield "phone", draw.choice(("", draw.choice(CALLS))) + fill(PHONES), 1
    yield "phone", draw.choice(CALLS) + fill(("N##N######", "0N#########")), 1
    yield "email", draw.choice(disguised("email", fill(EMAILS))), 1
    yield "email", fill(HANDLES), 0
    card = draw.choice("3456") + fill(CARDS)[1:]
    right = next(c for c in (card[:-1] + d for d in "0123456789") if passes_luhn(digits_of(c)))
    yield "card", right, 1
    yield "card", right[:-1] + str((int(right[-1]) + draw.randint(1, 9)) % 10), 0
    yield "phone", fill(NUMBERS), 0
    yield "phone", fill(NUMBERS), 0
    yield "phone", draw.choice(" .-/").join(fill(("#" * draw.randint(1, 5),)) for _ in range(draw.randint(3, 7))), 0


def _examples(before: str, span: str, after: str, kind: str, label: int) -> list[tuple[str, list[float], int]]:
    """What the trees see of a span put between two texts; a lookalike that runs into a number beside it teaches nothing."""
    before, after = before[-AROUND:], after[:AROUND]
    text, end = before + span + after, len(before) + len(span)
    touches = lambda c: c[1] < end and c[2] > len(before) if label else len(before) <= c[1] and c[2] <= end
    return [(kind, features(text, *c), label) for c in candidates(text) if c[0] == kind and touches(c)]


@dataclass
class SpanJudge:
    """Trees and, for each kind, the probability from which a candidate is added."""

    trees: BoostedTrees = field(default_factory=lambda: BoostedTrees(trees=100, depth=4))
    least: dict[str, float] = field(default_factory=dict)

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """All spans by kind, then place; the last item tells those of the fixed rules."""
        sure = base_spans(text)
        more = _new(candidates(text), sure) if self.least else []
        if more:
            odds = self.trees.probability(np.array([features(text, *c) for c in more], float))
            more = [c for c, p in zip(more, odds) if p >= self.least.get(c[0], 2)]
        found = [(*s, True) for s in sure] + [(*s, False) for s in more]
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _new(proposed: list, sure: list) -> list:
    """Candidates that touch no find of the fixed rules."""
    taken: list[list[int]] = []
    for start, end in sorted(s[1:3] for s in sure):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    ends = [end for _, end in taken]

    def free(start: int, end: int) -> bool:
        after = bisect_right(ends, start)
        return after == len(taken) or taken[after][0] >= end

    return [c for c in proposed if free(*c[1:3])]


def fit(texts: list[str], precision: float = 0.99) -> SpanJudge:
    """Train on texts without labels; half of them serve to calibrate.

    A kind's threshold is the lowest at which the share of true finds among the
    calibration candidates reaches `precision`, and 0.5 at least; a kind without
    one adds nothing.
    """
    rows: list[list] = [[], []]
    for number, text in enumerate(texts):
        sure = base_spans(text)
        for c in _new(candidates(text), sure):
            if not could_be_real(c[0], text[c[1] : c[2]]):
                rows[number % 2].append((c[0], features(text, *c), 0))
        for kind, start, end in sure:
            for other in disguised(kind, text[start:end]):
                rows[number % 2] += _examples(text[max(0, start - AROUND) : start], other, text[end : end + AROUND], kind, 1)
    draw = random.Random(11)
    for number in range(PLACES if texts else 0):
        text = draw.choice(texts)
        place = text.find(" ", draw.randint(0, len(text))) + 1
        for kind, span, label in invented(draw):
            rows[number % 2] += _examples(text[max(0, place - AROUND) : place], span, " " + text[place : place + AROUND], kind, label)
    judge = SpanJudge()
    if any(len({r[2] for r in half}) < 2 for half in rows):
        return judge
    (_, x, y), (kinds, others, labels) = ([np.array(column) for column in zip(*half)] for half in rows)
    judge.trees.fit(x.astype(float), y)
    judge.trees.calibrate(others.astype(float), labels)
    odds = judge.trees.probability(others.astype(float))
    for kind in KINDS:
        mine = np.flatnonzero(kinds == kind)
        mine = mine[np.argsort(-odds[mine], kind="stable")]
        good = np.flatnonzero(np.cumsum(labels[mine]) >= precision * np.arange(1, len(mine) + 1))
        if len(good) and labels[mine].any():
            judge.least[kind] = 0.5 if good[-1] == len(mine) - 1 else float(max(odds[mine[good[-1]]], 0.5))
    return judge


def train_span_judge(docs: DataFrame, text: str = "text", sample: int = 3000) -> SpanJudge:
    """Train on about `sample` texts that may hold personal data, however rare they are in the corpus."""
    value = F.col(text).cast("string")
    holds = F.when(value.rlike(r"@|[(\[]at[)\]]"), "address").when(value.rlike(r"\+[0-9]"), "phone")
    holds = holds.when(value.rlike(r"[0-9](?:[ ()./-]{0,2}[0-9]){6}"), "number")
    rows = docs.select(value.alias("text"), holds.alias("holds"))
    return fit(sorted(sample_evenly(rows, "holds", "text", sample // 3).toPandas()["text"]))


def personal_spans(docs: DataFrame, judge: SpanJudge, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the personal data of every whole text as an array of spans; null counts as empty."""
    known = docs.sparkSession.sparkContext.broadcast(judge)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "base")
        for batch in freeing(batches):
            yield pd.Series([[dict(zip(names, s)) for s in known.value.spans(t)] for t in batch], dtype=object)

    return docs.withColumn(into, find(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with a mark such as [EMAIL] for each span; overlapping spans become one mark."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_column(docs: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column by marks; null stays null."""
    known = docs.sparkSession.sparkContext.broadcast(judge)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in freeing(batches):
            yield pd.Series([None if t is None else redacted(t, known.value.spans(t)) for t in batch], dtype=object)

    return docs.withColumn(text, redact(F.col(text).cast("string")))
