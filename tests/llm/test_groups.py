"""Operators that compare rows with each other, against brute force on small made-up tables."""

import hashlib
import random
import re
import tempfile

import numpy as np
import pytest

from clickcredit.llm import web_archive
from clickcredit.llm.block_naming import exact_duplicates
from clickcredit.llm.components import connected_components
from clickcredit.llm.cosine_links import cosine_duplicates
from clickcredit.llm.shingle_join import similar_documents


def roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    """Smallest member of each component."""
    found = list(range(n))
    for _ in range(n):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Near and exact copies, a crowd that shares a passage, odd rows."""
    draw = random.Random(3)
    words = lambda n: [draw.choice("abcdefghijklmnop") + str(draw.randint(0, 50)) for _ in range(n)]
    base, passage, out = words(60), words(30), []
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = "new" + str(draw.randint(0, 99))
        out.append(" ".join(copy))
    out += [" ".join(words(draw.randint(5, 60)) + passage) for _ in range(40)]
    out += [None, "", " \n", "a b", "A  b", "ab", "x" * 9000, "x" * 8999 + "y", " ".join(words(3000))] + out[:15]
    return [(i if i != 7 else None, t) for i, t in enumerate(out)] + [(3, out[3]), (3, "another text")]


def test_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(80), draw.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(90, 119)] + [(99, 99)]
    found = dict(rows(connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long"))))
    wanted = roots(120, links)
    assert found == {i: wanted[i] for a, b in links if a != b for i in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates(spark, texts):
    groups: dict[str, list] = {}
    for doc_id, text in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    wanted = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: m[:3])[3]
        wanted += [(m[3], keep, len(members), m[3] == keep, hashlib.sha256(text.encode()).hexdigest()) for m in members]
    docs = spark.createDataFrame([(*t, "z") for t in texts], "doc_id long, text string, name string")
    assert rows(exact_duplicates(docs, block_bytes=64)) == sorted(wanted, key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_similar_documents(spark, texts):
    sets = []
    for _, text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    found = roots(len(sets), [(i, j) for i in range(len(sets)) for j in range(i) if near(sets[i], sets[j])])
    least = {r: min((t[0] for t, x in zip(texts, found) if x == r and t[0] is not None), default=None) for r in found}
    wanted = sorted(((t[0], len(s), least[r]) for t, s, r in zip(texts, sets, found)), key=str)
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, n int")
    assert rows(similar_documents(docs)) == wanted
    assert similar_documents(docs.limit(0)).count() == 0


def test_cosine_duplicates(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((20, 16))
    vectors = [(centres[i % 20] + draw.standard_normal(16) * 0.15).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [[0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(usable[a], usable[b]) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9)) if a != b]
    links += [(len(vectors) - 1, len(vectors) - 2), (len(vectors) - 2, len(vectors) - 1)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in cosine_duplicates(table, recall=0.999999, bucket=32).collect()}
    wanted = roots(len(vectors), links)
    assert [found[i]["component_id"] for i in range(len(vectors))] == wanted
    assert [found[i]["n_links"] for i in range(len(vectors))] == [sum(a == i for a, _ in links) for i in range(len(vectors))]
    assert cosine_duplicates(table.limit(0)).count() == 0


def test_archive_round_trip(spark):
    trap = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabc é\r\n\r\n"
    pages = [(1, "u\r\n", trap * 9), (2, None, "WARC/1.1\r\n"), (3, "a", "é" * 1000), (4, "a", "é" * 1000), (4, "b", "é" * 1000)]
    pages += [(None, "b", "é" * 1000), (5, "X-Page-ID: 9", None), (6, "c", ""), (7, "d", "\r\n" * 60), (8, "d", "\r\n" * 60), (9, "e", "short"), (10, "e", "short"), (11, "http://ü.example/日本😀", "short")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, chunk_bytes=97)
    refers = {4: "3", None: "3", 8: "7"}
    wanted = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        other = refers.get(page_id)
        wanted.append((None if page_id is None else str(page_id), len(body), hashlib.sha256(body).hexdigest(), "revisit" if other else "response", other))
    chunks = web_archive.read_archive(spark, path)
    assert rows(web_archive.archived_pages(chunks)) == sorted(wanted, key=str)
    assert max(len(r["content"]) for r in chunks.collect()) <= 97


def test_archive_records_are_told_apart_wherever_the_read_buffer_ends(spark):
    pages = [(i, "http://a/WARC/1.1", ["", "\r\n" * 60, "x\r\n", "WARC/1.1"][i % 4]) for i in range(400)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    spark.conf.set("io.file.buffer.size", "61")
    try:
        web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
        found = web_archive.archived_pages(web_archive.read_archive(spark, path)).collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert sorted((int(r["page_id"]), r["payload_bytes"]) for r in found) == [(i, len(html)) for i, _, html in pages]
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert web_archive.read_archive(spark, empty).count() == 0
