"""Hard negatives: vectors of another label that score almost as high as a positive one.

Scores are integer inner products. The best vectors for an anchor are found by
Fagin's threshold algorithm: read the vectors in falling order of each single
dimension's contribution, score whatever comes up, and stop once no vector that
is yet to come can score high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.whitening import by_length

NO_SCORE, NO_ID = -2 ** 62, 2 ** 63 - 1


@dataclass
class Anchors:
    """Anchors with equally long vectors, and for each the ``windows`` of scores, ``(least, most)``, to find the best in."""
    number: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    windows: np.ndarray
    same_label: bool

    def none_found(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Room for the scores and ids of the best ``k`` vectors in each window."""
        shape = (*self.windows.shape[:2], k)
        return np.full(shape, NO_SCORE), np.full(shape, NO_ID)


class SortedLists:
    """Vectors in one list per dimension and sign, the largest contributions first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")  # of equal scores, the smaller id comes first
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        rising = np.argsort(self.x, axis=0).T
        self.lists = np.concatenate([rising[:, ::-1], rising])
        self.depths = [0, *(d for d in (len(ids) >> s for s in (8, 6, 4, 2)) if d), len(ids)]

    def search(self, anchors: Anchors, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put these vectors among the best found in each anchor's windows."""
        size, reach = anchors.x.shape[1], float(np.abs(anchors.x).max(initial=0)) * float(np.abs(self.x).max(initial=0))
        exact = size * reach < 2 ** 53  # doubles then hold every score exactly, and multiply faster
        own, queries = (self.x.astype(float), anchors.x.astype(float)) if exact else (self.x, anchors.x)
        at, axis = self.lists[:, self.depths[:-1]], np.arange(size)[:, None]
        # The most that vectors not yet read can score, for each depth to which the lists were read.
        threshold = np.maximum(queries, 0) @ own[at[:size], axis] + np.minimum(queries, 0) @ own[at[size:], axis] \
            if exact else np.full((len(queries), at.shape[1]), np.inf)
        for a, x in enumerate(queries):
            least, most = anchors.windows[a].T
            lists = np.flatnonzero(np.concatenate([x > 0, x < 0])) if x.any() else [0]
            seen = np.zeros(len(own), dtype=bool)
            for i, (start, end) in enumerate(zip(self.depths, self.depths[1:])):
                # A window not yet full takes any score in it; a full one must beat its last.
                needed = np.maximum(scores[a, :, -1], least).min()
                if threshold[a, i] < needed:
                    break
                if end < len(own):
                    up = seen.copy()
                    up[self.lists[lists, start:end]] = True
                else:  # every list ends with the last of all vectors
                    up = np.ones_like(seen)
                new = np.flatnonzero(up ^ seen)
                # Picking out most of the rows takes longer than multiplying all where they lie.
                seen, score = up, (own @ x)[new] if 2 * len(new) > len(own) else own[new] @ x
                fits = (score >= needed) & (score <= most.max()) & (self.ids[new] != anchors.ids[a]) \
                    & ((self.labels[new] == anchors.labels[a]) == anchors.same_label)
                if fits.any():
                    merge(scores[a], ids[a], score[fits].astype(np.int64), self.ids[new[fits]], least, most)


def merge(scores: np.ndarray, ids: np.ndarray, new: np.ndarray, new_ids: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
    """Merge scored vectors, given in order of their ids, into the best of each window."""
    k, order = scores.shape[1], np.argsort(-new, kind="stable")
    new, new_ids = new[order], new_ids[order]
    place = np.searchsorted(-new, -most)[:, None] + np.arange(k)
    there = place < len(new)
    place[~there] = 0
    there &= new[place] >= least[:, None]
    both = np.concatenate([scores, np.where(there, new[place], NO_SCORE)], axis=1)
    both_ids = np.concatenate([ids, np.where(there, new_ids[place], NO_ID)], axis=1)
    order = np.lexsort((both_ids, -both), axis=1)[:, :k]
    scores[:], ids[:] = np.take_along_axis(both, order, axis=1), np.take_along_axis(both_ids, order, axis=1)


def joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` or somewhat more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def best_in_windows(vectors: DataFrame, anchors: dict[int, Anchors], k: int, parts: int) -> DataFrame:
    """``(anchor, window, score, id, rank)``: the best ``k`` of all ``vectors`` in each anchor's windows.

    Each of ``parts`` tasks finds its own best ones; the best of these are kept.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {length: some.none_found(k) for length, some in anchors.items()}
        for batch in joined(batches, 8192):
            for length, rows, x in by_length(batch, 2):
                if length in anchors:
                    SortedLists(rows.column(0).to_numpy(), rows.column(1).to_numpy(), x).search(anchors[length], *found[length])
        for length, (scores, ids) in found.items():
            anchor, window, place = np.nonzero(scores > NO_SCORE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[length].number[anchor]), pa.array(window), pa.array(scores[anchor, window, place]),
                 pa.array(ids[anchor, window, place])], ["anchor", "window", "score", "id"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (vectors.coalesce(parts).mapInArrow(search, "anchor long, window long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, vec_id: str, label: str, embedding: str, anchors: Column, positives: int = 5,
                   negatives: int = 5, percent: int = 80, steps: int = 256, block: int = 20_000, parts: int = 16) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors made integers, floor(``steps`` * c) for each entry c; the higher
    comes first, then the smaller id. The rows for which ``anchors`` is true are the anchors. An anchor's
    positives are its best ``positives`` other rows of the same label. For each of them, the best ``negatives``
    rows of another label are found that score at least ``percent`` % of the positive and no more than it.

    Ids and labels are integers. Rows without one of them take no part, nor do null and empty vectors, those with
    null or non-finite entries, and those so long that a score might not fit a long. Vectors of different length
    have no score. Rows under the anchor's own id are not its partners; other rows repeated under one id count
    each. Anchors that are equal in id, label and vector count once. A positive that scores below zero has no
    negatives.

    Anchors meet all vectors in blocks of about ``block``, each of which reads the vectors twice: for the
    positives, then for the negatives. Only a block's anchors and positives reach the driver.
    """
    usable = (F.size(embedding) > 0) & F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) \
        & (F.aggregate(embedding, F.lit(0.0), lambda s, c: s + c.cast("double") * c * steps * steps) < 2.0 ** 61)
    rows = (vectors.filter(F.coalesce(usable, F.lit(False)) & F.col(vec_id).isNotNull() & F.col(label).isNotNull())
            .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(embedding, lambda c: F.floor(c.cast("double") * steps)).alias("x"), anchors.alias("anchor")))
    queries, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")
    blocks = 1 + queries.count() // block
    found = [_negatives_of(rows, queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).distinct().toArrow(),
                           positives, negatives, percent, parts) for i in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _negatives_of(rows: DataFrame, queries: pa.Table, positives: int, negatives: int, percent: int, parts: int) -> DataFrame:
    queries = queries.append_column("number", pa.array(np.arange(len(queries)))).combine_chunks()
    wide = np.array([[NO_SCORE + 1, -NO_SCORE]])
    anchors = {}
    for batch in queries.to_batches():
        for length, some, x in by_length(batch, 2):
            anchors[length] = Anchors(some["number"].to_numpy(), some["id"].to_numpy(), some["label"].to_numpy(), x,
                                      np.broadcast_to(wide, (len(some), 1, 2)), same_label=True)
    score, positive = np.full((len(queries), positives), -1), np.zeros((len(queries), positives), dtype=np.int64)
    for r in best_in_windows(rows, anchors, positives, parts).collect():
        score[r["anchor"], r["rank"] - 1], positive[r["anchor"], r["rank"] - 1] = r["score"], r["id"]
    # A positive below zero, or none at all, has a window that no score is in.
    least = np.where(score < 0, -NO_SCORE, score - score // 100 * (100 - percent) - score % 100 * (100 - percent) // 100)
    for some in anchors.values():
        some.windows, some.same_label = np.stack([least, np.maximum(score, NO_SCORE)], axis=2)[some.number], False
    ids = queries["id"].to_numpy()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            anchor, window = b["anchor"].to_numpy(), b["window"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[anchor]), pa.array(positive[anchor, window]), b["rank"], b["id"], pa.array(score[anchor, window]), b["score"]],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return best_in_windows(rows, anchors, negatives, parts).mapInArrow(
        name, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
