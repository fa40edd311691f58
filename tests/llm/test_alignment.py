"""Token alignment against the tokenizer libraries and a literal comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from clickcredit.llm import alignment


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ranges(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for token, spelt in tokens:
        out.append((token, at, at + len(spelt)))
        at += len(spelt)
    return out


def literal(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> tuple[list, list, str]:
    """Tokens of both sides and the groups, all empty where a side does not spell the text."""
    spelt = (" " + text).encode() if text else b""
    encoded = first.encode(" " + text, add_special_tokens=False) if text else None
    b = []
    for i in second.encode(text or ""):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or b"".join(x for _, x in b) != spelt:
        return [], [], ""
    visible = {**{chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    visible |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if chr(c) not in visible)}
    a = [(i, bytes(visible[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    a, b, groups, left = ranges(a), ranges(b), [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if left <= s and e <= end) for side in (a, b)))
        left = end
    return a, b, ";".join(groups)


def test_alignment_equals_a_literal_comparison(spark, monkeypatch):
    draw = random.Random(12)
    words = ["hello", "wörld", "isn't", "2024", "  ", "\n", "日本語", "\U0001f600", "tokenisation", "<|endoftext|>", "x"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "a ▁ b", "\x00", "<s> </s>", "<0x41>", texts[0], "long word " * 300]
    first, second = Tokenizer.from_file(path("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    found, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        a, b, groups = literal(text, first, second)
        links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
        found.append((a, b, groups, links))
        for pair in links:
            holders[pair].add(n)
    counts = {pair: len(docs) for pair, docs in holders.items()}
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    ids = [None if n == 5 else n // 2 for n in range(len(texts))]
    wanted = []
    for doc_id, (a, b, groups, links) in zip(ids, found):
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        wanted.append((doc_id, len(a), len(b), groups.count(";") + bool(groups), sum(links.values()), best, sum(n * counts[p] for p, n in links.items()), digest))
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, run long").repartition(3)
    for sizes in ({}, {"run_tokens": 300, "piece_chars": 40}):
        rows, pairs = alignment.align_tokens(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), **sizes)
        assert sorted(map(tuple, rows.collect()), key=str) == sorted(wanted, key=str)
        assert {(r[0], r[1]): (r[2], r[3]) for r in pairs.collect()} == {p: (n, n == highest[p[0]]) for p, n in counts.items()}
        monkeypatch.setattr(alignment, "FAN_IN", 2)
        monkeypatch.setattr(alignment, "FAN_OUT", 3)
    assert alignment.align_tokens(docs.limit(0), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))[0].count() == 0
