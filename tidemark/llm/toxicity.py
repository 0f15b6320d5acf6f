"""Toxic texts, learned from confirmed examples and unlabelled text.

Unlabelled text holds toxic texts too, so it can't serve as the clean class.
With the share of toxic texts (the class prior) the loss of clean texts follows
from the loss over unlabelled text less the confirmed examples' part of it; a
part that turns negative is overfitting and is trained back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 5
BUCKETS = 1 << 18
# A gram counts anew at these numbers of repeats: chance brings one, a toxic text many.
LEVELS = (1, 2, 4, 8)


def grams(text: str | None) -> np.ndarray:
    """Hashed byte sequences of the text in lower case, words marked by spaces; repeats included."""
    b = np.frombuffer((" " + " ".join((text or "").lower().split()) + " ").encode(), dtype=np.uint8).astype(np.uint32)
    if len(b) < GRAM:
        return np.zeros(0, dtype=np.uint32)
    h = np.zeros(len(b) - GRAM + 1, dtype=np.uint32)
    for i in range(GRAM):
        h = h * np.uint32(0x01000193) + b[i:len(b) - GRAM + 1 + i]
    return (h * np.uint32(2654435761)) >> np.uint32(14)


def marks_held(slot: np.ndarray, text: str | None) -> np.ndarray:
    """The places of the weights that a text switches on: chosen grams, by how often they occur."""
    chosen, times = np.unique(slot[grams(text)], return_counts=True)
    return np.concatenate([chosen[(chosen > 0) & (times >= n)] * len(LEVELS) + i for i, n in enumerate(LEVELS)])


@dataclass
class ToxicityModel:
    """Weights of the chosen grams. ``slot`` numbers them from 1 and is 0 for all others."""
    slot: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.weights[marks_held(self.slot, text)].sum() + self.bias))))


def train(held: list[np.ndarray], toxic: np.ndarray, prior: float, size: int, steps: int = 600,
          rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Fit weights by the non-negative risk of confirmed examples and unlabelled texts.

    ``held`` lists the marks of each text, ``toxic`` marks the confirmed
    examples; all others count as unlabelled.
    """
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.concatenate(held) if held else np.zeros(0, dtype=np.int64)
    w, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[size] = np.log(prior / (1 - prior))
    share = np.where(toxic, 1 / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    for step in range(1, steps + 1):
        f = np.bincount(row, weights=w[column], minlength=len(held)) + w[size]
        p = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        clean_loss = np.logaddexp(0, f) * share
        negative = clean_loss[~toxic].sum() - prior * clean_loss[toxic].sum()
        of_clean = np.where(toxic, -prior, 1.0) * share * p
        slope = of_clean + np.where(toxic, -prior * share * (1 - p), 0) if negative >= 0 else -of_clean
        g = np.r_[np.bincount(column, weights=slope[row], minlength=size)[:size] + decay * w[:size], slope.sum()]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:size], float(w[size])


def fit_toxicity(texts: DataFrame, labels: DataFrame, doc_id: str, text: str, toxic: str, most_texts: int = 20_000,
                 most_grams: int = 4096) -> ToxicityModel | None:
    """Learn from texts whose ``toxic`` label is 1; all labelled texts, labels unseen, are the unlabelled text.

    ``labels`` has ``doc_id`` and ``toxic``. The class prior is the share of
    ones. At most about ``most_texts`` labelled texts are used, drawn by a hash
    of their id before anything is joined, each text once. The grams kept are
    those in clearly more toxic than other texts, ``most_grams`` at most. Null
    texts, ids and labels are left out. Without toxic examples there is nothing
    to learn: the result is None.
    """
    labels = labels.select(F.col(doc_id).alias("id"), (F.col(toxic) == 1).alias("toxic")).dropna()
    count, ones = labels.agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    if not ones or ones == count:
        return None
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, most_texts / count) * 1_000_000)
    rows = texts.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna()
    sample = (rows.filter(drawn).join(labels.filter(drawn), "id")
              .groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
              .repartition(16, "key").select("text", "toxic").persist())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((2, BUCKETS), dtype=np.int32), np.zeros(2, dtype=np.int64)
        for batch in batches:
            for value, mark in zip(batch.column(0), batch.column(1)):
                kinds = [0, 1] if mark.as_py() else [0]
                held = np.unique(grams(value.as_py()))
                for k in kinds:
                    seen[k, held] += 1
                    texts[k] += 1
        if texts[0]:
            yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([texts.tobytes()])], ["seen", "texts"])

    seen, texts = np.zeros((2, BUCKETS)), np.zeros(2)
    for r in sample.mapInArrow(frequencies, "seen binary, texts binary").toLocalIterator():
        seen += np.frombuffer(r["seen"], dtype=np.int32).reshape(2, BUCKETS)
        texts += np.frombuffer(r["texts"], dtype=np.int64)
    if not texts[1]:
        sample.unpersist()
        return None
    rate, base = seen[1] / texts[1], (seen[0] + 1) / (texts[0] + 2)
    contrast = (rate - base) / np.sqrt(base * (1 - base) * (1 / texts[1] + 1 / texts[0]))
    best = np.argsort(-contrast)[:most_grams]
    best = best[(contrast[best] > 4) & (rate[best] > 2 * base[best])]
    slot = np.zeros(BUCKETS, dtype=np.int32)
    slot[best] = np.arange(1, len(best) + 1)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [marks_held(slot, t.as_py()).astype(np.int32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), batch.column(1)], ["held", "toxic"])

    found = sample.mapInArrow(chosen, "held binary, toxic boolean").collect()
    sample.unpersist()
    held = [np.frombuffer(r["held"], dtype=np.int32) for r in found]
    marks = np.array([r["toxic"] for r in found])
    # Confirmed examples are in the unlabelled text as well, labels unseen.
    weights, bias = train([h for h, m in zip(held, marks) if m] + held, np.r_[marks[marks], np.zeros(len(held), dtype=bool)],
                          float(marks.mean()), (len(best) + 1) * len(LEVELS))
    return ToxicityModel(slot, weights, bias)


def score_toxicity(texts: DataFrame, text: str, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; a null text scores as an empty one. Without a model
    every score is 0. All rows stay; columns of these names are replaced.
    """
    def scores(column: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in column], pa.float64())

    score = F.arrow_udf(scores, "double")(F.col(text)) if model else F.lit(0.0)
    return texts.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
