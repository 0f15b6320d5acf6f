"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import negatives


def brute_force(rows: list[tuple], positives: int = 5, most: int = 5) -> set[tuple]:
    fine = [(i, label, [math.floor(256 * c) for c in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    found = set()
    for anchor, own, x in fine:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, label) for i, label, y in fine if i != anchor and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            near = [(s, i) for s, i, label in scored if label != own and 80 * -p <= 100 * -s <= 100 * -p][:most]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("scale, parts, block", [(1.0, 3, 20_000), (0.02, 1, 20_000), (1e6, 2, 7)])
def test_equals_a_search_through_all_pairs(spark, scale, parts, block):
    r = np.random.default_rng(3)
    centre = r.standard_normal((4, 6)) * scale
    rows = [(i, i % 4, (centre[i % 5 % 4] + r.standard_normal(6) * scale * 0.7).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[10][2]) for i in range(30)]                  # ties
    rows += [(500 + i, i % 2, r.standard_normal(3).tolist()) for i in range(25)]  # another length
    rows += [(600, 1, [0.0] * 6), (610, 9, rows[3][2]), (620, None, rows[3][2]), (630, 1, None), (640, 1, []), (650, 2, [None] * 6),
             (660, 2, [math.nan] * 6), (670, 3, [math.inf] * 6), (None, 3, rows[3][2]), (680, 1, [-c for c in rows[1][2]])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5)
    got = negatives.hard_negatives(vectors, "vec_id", "label", "embedding", F.col("vec_id") % 10 == 0, parts=parts, block=block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows)


def test_stops_before_reading_every_vector():
    r = np.random.default_rng(4)
    x = (r.standard_normal((4000, 4)) * 100).astype(np.int64)
    lists, read = negatives.SortedLists(np.arange(4000), np.zeros(4000, dtype=int), x), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read.append(len(at))
            return super().__getitem__(at)

    lists.ids = lists.ids.view(Counted)
    query = np.array([[300, 10, 0, -5]])
    anchors = negatives.Anchors(np.array([0]), np.array([-1]), np.array([0]), query, np.array([[[negatives.NO_SCORE + 1, 2 ** 62]]]), True)
    scores, ids = anchors.none_found(5)
    lists.search(anchors, scores, ids)
    score = x @ query[0]
    assert ids[0, 0].tolist() == sorted(range(4000), key=lambda i: (-score[i], i))[:5]
    assert 0 < sum(read) < 1500


@pytest.mark.parametrize("query", [[300, 10, 0, -5], [0, 0, 0, 0]])
def test_does_not_read_the_lists_to_their_ends_for_what_is_left(query):
    r = np.random.default_rng(5)
    x, read = (r.standard_normal((4000, 4)) * 100).astype(np.int64), []
    lists = negatives.SortedLists(np.arange(4000), np.zeros(4000, dtype=int), x)

    class Counted(np.ndarray):
        def __getitem__(self, at):
            found = super().__getitem__(at)
            read.append(found.size)
            return found

    lists.lists = lists.lists.view(Counted)
    # More vectors are wanted than there are, so that no threshold ends the search.
    anchors = negatives.Anchors(np.array([0]), np.array([-1]), np.array([0]), np.array([query]), np.array([[[negatives.NO_SCORE + 1, 2 ** 62]]]), True)
    scores, ids = anchors.none_found(4001)
    lists.search(anchors, scores, ids)
    score = x @ query
    assert ids[0, 0].tolist() == [*sorted(range(4000), key=lambda i: (-score[i], i)), negatives.NO_ID]
    assert sum(read) < 4000


def test_without_anchors_there_are_no_negatives(spark):
    vectors = spark.createDataFrame([(1, 0, [1.0]), (2, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    for some in (vectors, vectors.limit(0)):
        assert negatives.hard_negatives(some, "vec_id", "label", "embedding", F.col("vec_id") % 10 == 0).collect() == []
