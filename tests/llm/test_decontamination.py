"""Benchmark passages against a plain search for every run of words."""

import random
import re

from clickcredit.llm import decontamination
from clickcredit.llm.decontamination import benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_search(text: str | None, items: list[tuple], window: int) -> tuple:
    words = list(WORD.finditer(lower(text or "")))
    seen, hit, names = [w[0] for w in words], set(), set()
    for name, item in items:
        wanted = WORD.findall(lower(item or ""))
        for i in range(max(1, len(wanted) - window + 1) if wanted else 0):
            run = wanted[i : i + window]
            for at in range(len(seen) - len(run) + 1):
                if seen[at : at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    names |= {str(name)} if name is not None else set()
    inside = [n in hit for n in range(-1, len(words) + 1)]
    firsts = [words[n].start() for n in range(len(words)) if inside[n + 1] and not inside[n]]
    lasts = [words[n].end() for n in range(len(words)) if inside[n + 1] and not inside[n + 2]]
    return len(words), len(hit), sorted(names), list(zip(firsts, lasts))


def test_passages_equal_a_plain_search(spark, monkeypatch):
    draw = random.Random(8)
    words = lambda n: [draw.choice(["a", "B", "é", "Ü1", "x9", "日本"]) for _ in range(n)]
    text = lambda n: "".join(w + draw.choice([" ", ", ", "\n", "--", "\0"]) for w in words(n))
    items = [(i, text(draw.randint(1, 9))) for i in range(25)] + [(30, None), (31, ""), (32, " .,"), (None, "b B b"), (3, "a a a a a"), (10, "É ü1")]
    docs = [(i, text(draw.randint(0, 40))) for i in range(80)] + [(80, None), (81, ""), (None, "b b b b"), (5, items[0][1] * 3), (5, items[0][1] * 3)]
    frames = [
        spark.createDataFrame([(*d, "other") for d in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ]
    wanted = sorted(((i, *plain_search(t, items, 4)) for i, t in docs), key=str)
    for limit in (1000, 7):
        monkeypatch.setattr(decontamination, "MAX_PATTERNS", limit)
        found = [(r[0], r[1], r[2], r[3], [tuple(p) for p in r[4]]) for r in benchmark_passages(*frames, window=4).collect()]
        assert sorted(found, key=str) == wanted
    assert benchmark_passages(frames[0].limit(0), frames[1]).count() == 0
    assert not any(r["n_hit"] for r in benchmark_passages(frames[0], frames[1].limit(0)).collect())


def test_long_texts_are_cut_between_words(monkeypatch):
    matcher = decontamination.Matcher([("one two three", "q")])
    text = b"zero one two three four " * 50
    whole = matcher.scan(text)
    monkeypatch.setattr(decontamination, "PIECE", 7)
    assert matcher.scan(text) == whole and whole[0] == 250 and len(whole[1]) == 50
