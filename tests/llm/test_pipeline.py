"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import text


def test_copies_of_a_clean_document_are_not_boilerplate(spark):
    clean = f"{text(20, 1)}\n{text(20, 2)}"
    rows = [(i, "a", clean) for i in range(8)] + [(10 + i, "a", f"menu\n{text(20, 10 + i)}") for i in range(12)]
    docs = spark.createDataFrame([(*r, len(r[2])) for r in rows], "doc_id long, source string, text string, n_chars int")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert got == {i: t.removeprefix("menu\n") for i, _, t in rows}


def test_near_copies_count_once_too(spark):
    """Copies with a word changed fill 40 % of a source; what they share stays, the menu goes."""
    body = [text(60, i) for i in range(8)]
    copies = ["\n".join([*body, f"{text(40, 50)} edit{i}"]) for i in range(16)]
    rows = [(i, "a", c) for i, c in enumerate(copies)] + [(50 + i, "a", f"menu\n{text(30, 70 + i)}") for i in range(24)]
    docs = spark.createDataFrame([(*r, len(r[2])) for r in rows], "doc_id long, source string, text string, n_chars int")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert got == {i: t.removeprefix("menu\n") for i, _, t in rows}


def test_documents_without_or_with_repeated_ids_stay(spark, scratch):
    item, clean = text(30, 90), [text(60, 20 + i) for i in range(6)]
    rows = [(None, clean[0]), (None, clean[1]), (None, clean[1]), (5, clean[2]), (5, clean[3]), (7, clean[4]), (6, clean[4]),
            (None, clean[4]), (5, f"{clean[5]} {item}"), (None, f"{text(60, 30)} {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    clean_rows = {(None, clean[0]), (None, clean[1]), (5, clean[2]), (5, clean[3]), (6, clean[4])}
    got = [tuple(r) for r in kept.collect()]
    assert set(got) == clean_rows | set(rows[-2:]) and len(got) == 7
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = [tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch).collect()]
    assert set(got) == clean_rows and len(got) == 5
