"""Operators that read each text on its own, against plain versions of what they compute."""

import hashlib
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from clickcredit.llm import bpe, language_id, packing, personal_data, secret_scan, toxicity
from clickcredit.llm.text_runs import pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up(alphabet: str, n: int = 800, longest: int = 60) -> list[str]:
    """Random texts, made up for the tests, with an empty and a very long one."""
    draw = random.Random(alphabet)
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, longest))) for _ in range(n)]
    return [*texts, "", alphabet * 20_000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_long_texts_are_cut_without_loss():
    text = "ab cd  e\n f" * 1000
    assert "".join(pieces(text, 100)) == text and max(map(len, pieces(text, 100))) <= 100


def test_transducer_gives_the_tokens_of_the_merge_rules_and_back():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file)
    model, other = bpe.Transducer(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up(" \n'strevmld01é.,!😀\t  ")
    for text, ids in zip(texts, bpe.encode_texts(model, texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert "".join(bpe.decode_stream(model.tokens, ids, every=3)) == text


def test_words_are_tokenised_as_in_their_text():
    model = packing.WordTokenizer(vocabulary("word_bpe_49k.json"))
    texts = [*made_up(" \n'strevmldSTR01é.,!😀\tΣσİÅ½Ⅷ²"), "<|endoftext|> x"]
    # Letters that came with recent versions of Unicode.
    texts += [*made_up("a1 \u1c89\ua7cb\ua7da.", 50), "plain"]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert ids.tolist() == model.model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("total", [1, 2, 2047, 2048, 2049, 5000])
def test_pieces_are_powers_of_two(total):
    lengths = packing.cut(total, 2048)
    assert sum(lengths) == total and all(n & (n - 1) == 0 and n <= 2048 for n in lengths)


def test_packing_covers_every_document(spark):
    rows = [(1, "one two three", 5), (1, "one two three", 5), (None, None, 6), (3, "x " * 5000, 7)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), vocabulary("word_bpe_49k.json"))
    found = packed.collect()
    assert len({r["sequence_id"] for r in found}) == len(found)
    assert sum(r["length"] for r in found) == 4 + 4 + 1 + 5001 and all(len(r["tokens"]) == r["length"] for r in found)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary("word_bpe_49k.json")).count() == 0


def test_pipeline_stores_sequences_by_length(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "one two three"), (2, "x " * 3000)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    packed = corpus_pipeline.run(spark, folder)
    assert dict(packed.dtypes)["length"] == "bigint" and packed.agg({"length": "sum"}).first()[0] == 4 + 3001
    assert all(f"/length={r['length']}/" in r["file"] for r in packed.selectExpr("length", "input_file_name() AS file").collect())


def test_secrets_are_those_of_the_plain_patterns():
    # All of these are made up: no real credentials.
    texts = ["API_KEY = 'abcd/efgh12'", "AKIA" + "Z" * 12, "AKIAKIA", 'token:short tokEN:"longenough" é', "a" * 40 + "g" + "0" * 31]
    texts += made_up("pasword:=tken_api AKI0123456789abcdef\"'")
    for text, spans in zip(texts, secret_scan.Scanner().scan(texts), strict=True):
        wanted = [
            (m.start(), place, m.end())
            for place, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, text, rule.flags)
            if rule.accept(m)
        ]
        assert [(s, e) for _, s, e, _ in spans] == [(s, e) for s, _, e in sorted(wanted)]


def test_a_pattern_without_trigrams_asks_for_nothing():
    assert secret_scan.trigram_query("[0-9]+") is None
    assert secret_scan.trigram_query("(abcd|x)y") is None
    assert secret_scan.trigram_query("abcd?") == ("or", ("and", "abc"), ("and", "abc", "bcd"))


def test_personal_data_rules_equal_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in made_up("a@b.c_-+1 ")[:-1] + ["a@b.c_x@d.e", "@" * 1000]:
        assert list(personal_data.emails(text)) == [m.span() for m in email.finditer(text)]
    # Test numbers, not real ones.
    found = personal_data.base_spans("card 4111 1111 1111 1111, +49 (30) 123456, 10.0.0.255, 10.0.0.256, 4111111111111112")
    assert [k for k, *_ in found] == ["ip", "card", "phone"]


def test_candidates_beside_finds_equal_a_comparison_of_all():
    draw = random.Random(5)
    for _ in range(200):
        spans = [("", a, a + draw.randint(1, 9)) for a in (draw.randint(0, 60) for _ in range(draw.randint(0, 12)))]
        found, sure = spans[::2], spans[1::2]
        assert personal_data._new(found, sure) == [c for c in found if not any(s[1] < c[2] and c[1] < s[2] for s in sure)]


def test_a_text_full_of_addresses_takes_seconds():
    text = "ask ann (at) example.com or bob@example.com today " * 20_000
    began = time.process_time()
    assert len(personal_data._new(personal_data.candidates(text), personal_data.base_spans(text))) == 20_000
    assert time.process_time() - began < 10


def test_secrets_are_found_across_the_parts_of_the_index(monkeypatch):
    """Made-up credentials at every place around the end of a part."""
    texts = ["x" * n + " password: hunter2hunter2 " + "gh" + "p_" + "z" * 300 for n in range(40)]
    whole = secret_scan.Scanner().scan(texts)
    monkeypatch.setattr(secret_scan, "PART", 7)
    assert secret_scan.Scanner().scan(texts) == whole and all(len(s) == 2 and s[1][2] == len(t) for s, t in zip(whole, texts))


def test_disguised_personal_data_is_learnt_and_redacted():
    # Names, addresses and numbers are made up.
    draw = random.Random(4)
    texts = [
        f"write to {''.join(draw.choices('abcdef', k=6))}@example.com or +49 30 {draw.randint(10**6, 10**7)}, order {draw.randint(10**9, 10**10)} "
        for _ in range(300)
    ]
    judge = personal_data.fit(texts)
    text = "write to joe (at) example.com or call"
    assert personal_data.redacted(text, judge.spans(text)) == "write to [EMAIL] or call"
    assert personal_data.fit([]).spans("x@y.z 1") == [("email", 0, 5, True)]


def test_numbers_that_no_fixed_rule_knows_are_redacted_where_they_are_common_or_rare(spark):
    # All numbers are made up.
    draw = random.Random(6)
    common = [f"please ring ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} about order {draw.randint(10**9, 10**10)}" for _ in range(600)]
    rare = spark.createDataFrame([("nothing to see here",)] * 5000 + [(t,) for t in common[:3]], "text string")
    dashed = [re.sub(r"\((...)\) ", r"\1-", t) for t in common]
    found = personal_data.fit(dashed)
    assert all("[PHONE] about order" in personal_data.redacted(t, found.spans(t)) for t in dashed)
    for judge in (personal_data.fit(common), personal_data.train_span_judge(rare)):
        text = "please call (415) 555-0100 about order 4839201945 of 2024-03-15"
        assert personal_data.redacted(text, judge.spans(text)) == "please call [PHONE] about order 4839201945 of 2024-03-15"


def test_languages_of_unseen_texts():
    draw = random.Random(1)
    words = {"aa": ["alo", "balu", "kamo"], "bb": ["strik", "wend", "holt"]}
    text = lambda lang: " ".join(draw.choices(words[lang], k=12))
    known = [lang for lang in words for _ in range(20)]
    model = language_id.fit([text(lang) for lang in known], known)
    predict = lambda t: model.predict(next(language_id.ngrams([t])))[0]
    assert [predict(text(lang)) for lang in known] == known
    assert predict("") == predict("12 !") == "und" and predict("x") in words
    assert language_id.fit([], []).predict(np.ones(3, np.uint64)) == ("und", 0.0)


def test_toxicity_of_unseen_texts():
    draw = random.Random(2)
    clean = lambda: " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(draw.randint(5, 150)))
    # "grumbl..." stands for an insult.
    toxic = lambda: f"{clean()} grumbl{draw.choice(['er', 'ing', 'ed'])} {clean()}"
    labels = np.array([i % 3 == 0 for i in range(400)], int)
    model = toxicity.fit([toxic() if y else clean() for y in labels], labels)
    found = model.scores([toxic() if y else clean() for y in labels])
    assert ((found >= toxicity.REJECT) == labels).mean() > 0.97
    assert 0 <= model.scores([""])[0] < 0.7 and len(model.scores([])) == 0
    assert toxicity.fit(["a b"], np.array([0])).scores(["a"])[0] < 0.1


@pytest.mark.parametrize("first, size, insult", [(0x4E00, 300, "\u9f98\u9f99"), (0xE01, 40, "\u0e2e\u0e2d\u0e2c\u0e2b\u0e2a\u0e29"), (0x61, 8, "grumbl")])
def test_toxicity_inside_long_runs_of_letters(first, size, insult):
    # Random letters, made up for the test; `insult` stands for an insult.
    draw = random.Random(3)
    clean = lambda: "".join(chr(first + draw.randrange(size)) for _ in range(draw.randint(20, 40)))
    text = lambda toxic: f"{clean()} {clean()}{insult if toxic else ''}{clean()}"
    labels = np.array([i % 3 == 0 for i in range(400)], int)
    found = toxicity.fit([text(y) for y in labels], labels).scores([text(y) for y in labels])
    assert ((found >= toxicity.REJECT) == labels).mean() > 0.97


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    net = toxicity.GatedReader(3, 4)
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    x, y = draw.standard_normal((6, 5, 3)), np.array([1, 0, 1, 0, 1.0])
    mask = (np.arange(6)[:, None] < np.array([6, 3, 1, 5, 2])).astype(float)[:, :, None]
    loss = lambda: np.mean(np.logaddexp(0, -(2 * y - 1) * net.logits(x, mask)))
    for name, gradient in net.gradients(x, mask, y).items():
        place = tuple(draw.integers(0, s) for s in net.w[name].shape)
        kept, step = net.w[name][place], 1e-3
        net.w[name][place] = kept + step
        above = loss()
        net.w[name][place] = kept - step
        below = loss()
        net.w[name][place] = kept
        assert (above - below) / (2 * step) == pytest.approx(gradient[place], abs=1e-4)


def test_columns_take_nulls_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "x@y.z", "b"), (None, "", None)], "doc_id long, text string, score string")
    judge = personal_data.SpanJudge()
    assert [len(r["spans"]) for r in personal_data.personal_spans(docs, judge).collect()] == [0, 1, 0]
    assert [r["text"] for r in personal_data.redact_column(docs, judge).collect()] == [None, "[EMAIL]", ""]
    assert secret_scan.secret_spans(docs).count() == 3
    digest = bpe.fingerprint_column(docs, vocabulary("byte_bpe_50k.tiktoken")).first()["encoding"]
    assert digest["n_tokens"] == 0 and digest["ids_sha256"] == hashlib.sha256(b"").hexdigest()
