"""Near duplicates, repeated passages and boilerplate lines against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.rows import ODD, documents, text, words
from tidemark.llm import components, lines, repeats, simhash, vectors


def smallest_reachable(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        before = root[:]
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return root


def test_connected_finds_smallest_reachable(spark):
    r = random.Random(3)
    chain, star = [(i, i + 1) for i in range(100, 140)], [(7, i) for i in range(200, 260)]
    pairs = chain + star + [(r.randint(300, 400), r.randint(300, 400)) for _ in range(60)] + [(5, 5), (9, None)]
    got = {r["node"]: r["component"] for r in
           components.connected(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    near = {(a, b) for a, b in pairs if b is not None} | {(b, a) for a, b in pairs if b is not None}
    root = smallest_reachable(401, lambda i, j: (i, j) in near)
    assert got == {i: x for i, x in enumerate(root) if i != x}


def plain_fingerprint(t: str | None) -> int:
    ws = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    for c in "\t\n\x0b\x0c\r":
        ws = ws.replace(c, " ")
    ws = [w for w in ws.split(" ") if w]
    shingles = [" ".join(ws[i:i + 4]) for i in range(max(1, len(ws) - 3))] if ws else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_masks_cover_every_distance():
    masks = simhash.covering_masks(4)
    r = random.Random(1)
    for _ in range(3000):
        flipped = sum(1 << b for b in r.sample(range(64), 4))
        assert any(not m & flipped for m in masks)


@pytest.mark.parametrize("most", [4, 4096])
def test_fingerprint_links_equal_brute_force(spark, most):
    r = random.Random(4)
    prints = [r.getrandbits(64) for _ in range(30)]
    for _ in range(170):  # chains of near copies, and one dense group
        base = prints[0] if r.random() < 0.4 else r.choice(prints)
        prints.append(base ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"), 4, most)
    got = {r["node"]: r["component"] for r in components.connected(links, "a", "b").collect()}
    root = smallest_reachable(len(prints), lambda i, j: ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4)
    assert [got.get(p, p) for p in prints] == [prints[i] for i in root]


def test_near_duplicate_texts(spark):
    base = words(400, 8)
    texts = ODD + [" ".join(base), " ".join(base[:200] + ["edit"] + base[200:]), " ".join(base).upper(), text(50, 5), text(50, 5)]
    got = sorted(simhash.near_duplicates(documents(spark, texts, "fingerprint"), "doc_id", "text").collect())
    prints = [plain_fingerprint(t) for t in texts]
    root = smallest_reachable(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert [tuple(r) for r in got] == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, root))]
    assert simhash.near_duplicates(documents(spark, []), "doc_id", "text").count() == 0


@pytest.mark.parametrize("recall", [0.995, 1])
def test_vector_links_equal_brute_force(spark, recall):
    r = np.random.default_rng(2)
    centres = r.standard_normal((40, 16))
    rows = [c + 0.12 * k * r.standard_normal(16) for c in centres for k in range(4)]
    rows += [centres[0] + 0.05 * r.standard_normal(16) for _ in range(80)] + [rows[3]] * 5 + [3 * rows[3]]
    values = [list(map(float, v)) for v in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], "vec_id long, embedding array<double>, n_links int")

    def linked(i, j):
        a, b = values[i], values[j]
        if i == j or not a or not b or len(a) != len(b) or None in a + b:
            return False
        a, b = np.array(a), np.array(b)
        return bool(a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)) and a.any() and b.any()

    got = sorted(vectors.near_duplicates(table, "vec_id", "embedding", window=24, recall=recall).collect())
    near = np.array([[linked(i, j) for j in range(len(values))] for i in range(len(values))])
    root = smallest_reachable(len(values), lambda i, j: near[i, j])
    assert [tuple(r) for r in got] == [(i, int(near[i].sum()), c, i == c) for i, c in enumerate(root)]
    assert vectors.near_duplicates(table.limit(0), "vec_id", "embedding").count() == 0


def test_vector_links_in_a_dense_topic(spark):
    r = np.random.default_rng(3)
    topic, rows = r.standard_normal(64), r.standard_normal((6000, 64))
    rows[:3000] = 2 * topic + rows[:3000]  # cosine 0.8 within the topic
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = r.standard_normal((300, 64))
    aside -= (aside * rows[:300]).sum(axis=1, keepdims=True) * rows[:300]
    rows[300:600] = 0.91 * rows[:300] + np.sqrt(1 - 0.91 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.9
    np.fill_diagonal(near, False)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = sorted(vectors.near_duplicates(table, "vec_id", "embedding", window=24).collect())
    assert near.sum() >= 600 and sum(r["n_links"] for r in got) >= 0.99 * near.sum()


@pytest.mark.parametrize("most", [2, 4096])
def test_repeated_windows_equal_brute_force(spark, most):
    shared, texts = words(50, 11), list(ODD)
    for i in range(12):  # a passage in many texts, at changing places
        texts.append(" ".join(words(20 + i, 50 + i) + shared + words(30, 80 + i)))
    texts += [" ".join(words(90, 7)), " ".join(words(90, 7)), " ".join(words(34, 9)), " ".join(words(34, 9))]
    got = sorted(repeats.drop_repeats(documents(spark, texts), "text", 35, most)
                 .select("doc_id", "n_words", "n_removed", "text").collect())
    split = [(t or "").encode().split() for t in texts]
    held = Counter(tuple(ws[i:i + 35]) for ws in split for i in range(len(ws) - 34))
    for (i, n, removed, kept), ws in zip(got, split):
        gone = {k for j in range(len(ws) - 34) if held[tuple(ws[j:j + 35])] > 1 for k in range(j, j + 35)}
        want = b" ".join(w for k, w in enumerate(ws) if k not in gone)
        assert (n, removed) == (len(ws), len(gone))
        assert hashlib.sha256(kept.encode()).digest() == hashlib.sha256(want).digest()
    assert repeats.drop_repeats(documents(spark, []), "text").count() == 0


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_site_lines(spark, most_broadcast):
    rows = [(i, "a.example", f"menu\n{text(9, i)}\n\n menu \nfoot {i % 2}") for i in range(8)]
    rows += [(20 + i, "small.example", "menu\nown") for i in range(3)] + [(30, None, "menu"), (31, "a.example", None), (32, "a.example", "")]
    table = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, host string, text string, site_lines int")
    got = {r["page_id"]: r for r in lines.drop_site_lines(table, "text", "host", 0.5, most_broadcast=most_broadcast).collect()}
    assert got[3]["text"] == f"{text(9, 3)}\n\nfoot 1" and got[3]["lines_dropped"] == 2 and got[3]["lines"] == 5
    assert got[20]["text"] == "menu\nown" and got[30]["text"] == "menu" and got[31]["text"] is None and got[32]["text"] == ""
    assert len(got) == len(rows) and lines.drop_site_lines(table.limit(0), "text", "host").count() == 0


def test_page_text(spark):
    # A made-up page.
    html = "<html><style>p{}</style><p>One <b>two</b>&amp;<br/>three</p><!-- no --><script>x()</script><div> four </div></html>"
    df = spark.createDataFrame([(html, "HTTP://u@A.Example:80/x"), (None, "no url")], "html string, url string")
    from pyspark.sql import functions as F
    assert [tuple(r) for r in df.select(lines.page_text(F.col("html")), lines.page_host(F.col("url"))).collect()] == \
        [("One two&\nthree\nfour", "a.example"), (None, None)]
