"""Classifiers by held-out accuracy on made-up texts, and benchmark leaks."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import ODD, documents, text, words
from tidemark.llm import contamination, language, toxicity


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(6)
    rows = []
    for i in range(600):  # invented insults stand for toxic language
        ws, toxic = words(r.randint(20, 200), i), int(i % 6 == 0)
        for _ in range(4 * toxic):
            ws.insert(r.randrange(len(ws)), r.choice(["grobbel", "snarkop", "flutwick"]) + r.choice(["", "s", "ish"]))
        rows.append((i, " ".join(ws), toxic, "x"))
    rows += [(1000, None, 1, "x"), (1001, "", 0, "x"), (1002, "word", None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.filter("doc_id % 3 <> 1"), "doc_id", "text", "toxic")
    got = toxicity.score_toxicity(table, "text", model).filter("doc_id % 3 = 1 and doc_id < 1000").collect()
    assert sum(r["predicted"] == r["toxic"] for r in got) >= 0.97 * len(got)
    odd = toxicity.score_toxicity(documents(spark, ODD, "score"), "text", model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in odd)
    assert toxicity.fit_toxicity(table, table.filter("toxic = 0"), "doc_id", "text", "toxic") is None
    assert toxicity.score_toxicity(table, "text", None).filter("score <> 0").count() == 0


def test_language_on_held_out_texts(spark):
    # Invented languages that differ in their syllables.
    syllables = {"xa": ["ka", "ko", "ru", "mi"], "xb": ["schen", "lich", "ter", "ung"], "xc": ["éau", "oi", "tion", "le"]}
    r = random.Random(2)
    rows = [(i, " ".join("".join(r.choices(syllables[lang], k=2)) for _ in range(r.randint(3, 60))), lang)
            for i in range(450) for lang in [r.choice(list(syllables))]] + [(900, None, "xa"), (901, "text", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(table.filter("doc_id % 4 <> 2"), "text", "lang")
    got = language.identify_language(table, "text", model).filter("doc_id % 4 = 2 and text is not null").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in got) >= 0.98 * len(got)
    odd = language.identify_language(documents(spark, ODD + ["12 34 !?", "7"], "score"), "text", model).collect()
    for r in odd:
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") != has_letter and 0 <= r["score"] <= 1
    assert language.fit_language(table.limit(0), "text", "lang") is None


def test_language_learns_from_each_text_once(spark, monkeypatch):
    learn, seen = language.follow_regularized_leader, []
    monkeypatch.setattr(language, "follow_regularized_leader", lambda texts, *rest: seen.append(len(texts)) or learn(texts, *rest))
    rows = [(text(20, i), "xa" if i % 2 else "xb") for i in range(50)] + [(text(20, 1), "xa")] * 200
    language.fit_language(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    assert seen == [40]


def test_leaks_verbatim_and_edited(spark):
    items = [words(30, 500 + i) for i in range(8)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(items[1])]
    texts = ODD + [text(80, 1) + " " + " ".join(items[0]) + ". " + text(500, 2), text(60, 3) + " " + " ".join(edited),
                   " ".join(w.upper() + "," for w in items[2]), " ".join(items[3][:10]) + " " + text(90, 4), text(800, 5),
                   " ".join(items[4] + items[5])] + [text(40 + i, 60 + i) + " " + " ".join(items[6]) for i in range(30)]
    table, first = documents(spark, texts, "item_id"), len(ODD)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(20, None), (21, ""), (22, "two words")],
                                      "item_id int, text string")
    want = {(first, 0), (first + 1, 1), (first + 2, 2), (first + 5, 4), (first + 5, 5)} | {(first + 6 + i, 6) for i in range(30)}
    for block_words in (50, 10_000):
        got = contamination.find_leaks(table, "doc_id", "text", benchmark, "item_id", "text", block_words=block_words).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)
    assert {r["first_word"]: r["last_word"] for r in got if r["doc_id"] == first} == {80: 110}
    assert contamination.find_leaks(table, "doc_id", "text", benchmark.limit(0), "item_id", "text").count() == 0
    assert contamination.find_leaks(table.limit(0), "doc_id", "text", benchmark, "item_id", "text").count() == 0


def test_leaks_in_scripts_without_spaces(spark):
    r = random.Random(8)
    # Made-up strings of Han, kana and Thai letters.
    letters = {"han": range(0x4E00, 0x5200), "kana": range(0x3042, 0x3090), "thai": range(0x0E01, 0x0E2F)}
    made = {k: ["".join(chr(r.choice(v)) for _ in range(n)) for n in (24, 90, 90)] for k, v in letters.items()}
    items = [(i, item) for i, (item, _, _) in enumerate(made.values())]
    texts = [f"{before}{item[:12]}、{item[13:]}{after}" for item, before, after in made.values()] + [b for _, b, _ in made.values()]
    got = contamination.find_leaks(documents(spark, texts), "doc_id", "text", spark.createDataFrame(items, "item_id int, text string"),
                                   "item_id", "text").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 1), (2, 2)]


def test_edited_leaks_equal_an_alignment_of_all_pairs(spark):
    """Copies with every n-th word changed, left out or doubled, with a verbatim copy in another text or none."""
    common = words(6, 1)
    items = [common[:3] + words(12 + 5 * i, 100 + i) + common[3:] for i in range(12)]
    texts = [words(80, 900 + i) + common for i in range(6)]
    for i, item in enumerate(items):
        for n in (3, 4, 5, 7):
            changed = [w for k, w in enumerate(item) for w in ([w] if k % n != n - 1 else (["other"], [], [w, w])[i % 3])]
            texts.append(words(i * 9, i) + changed + words(30, n))
        if i % 2:
            texts.append(words(5, i) + item)
    pairs = [(t, i) for t in range(len(texts)) for i in range(len(items))]
    known = {w: n for n, w in enumerate({w for row in texts + items for w in row})}
    number = [[np.array([known[w] for w in row]) for row in rows] for rows in (texts, items)]
    scores, _ = contamination.alignment_scores([number[1][i] for _, i in pairs], [number[0][t] for t, _ in pairs])

    def share(t, i):
        return {tuple(texts[t][k:k + 3]) for k in range(len(texts[t]))} & {tuple(items[i][k:k + 3]) for k in range(len(items[i]) - 2)}

    expected = {p for p, score in zip(pairs, scores) if score >= 0.6 and share(*p)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    got = contamination.find_leaks(documents(spark, [" ".join(t) for t in texts]), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected and len(got) == len(expected) > 40


def test_alignments_are_split_by_size():
    pairs = [(np.arange(n) + 1, np.arange(m) + 1) for n, m in ((3, 900), (50, 60), (4, 4), (70, 5), (1, 1))]
    assert list(contamination.aligned(pairs, cells=1000)) == [next(contamination.aligned([p])) for p in pairs]
