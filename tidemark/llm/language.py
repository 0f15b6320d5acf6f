"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name

BUCKETS = 1 << 15
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed sequences of one to three characters of the whole text, and how often each occurs."""
    c = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    one = c * np.uint32(2654435761)
    two = (one[:-1] ^ c[1:]) * np.uint32(2246822519)
    three = (two[:-1] ^ c[2:]) * np.uint32(3266489917)
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=BUCKETS)
    held = np.flatnonzero(counts)
    return held, counts[held]


@dataclass
class LanguageModel:
    """Weights (n-gram by language) of ``languages``, sharpened by ``temperature``."""
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's n-grams by TF-IDF, at length one."""
        held, counts = gram_counts(text)
        value = (1 + np.log(counts)) * self.rarity[held]
        return held, value / (np.linalg.norm(value) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        held, value = self.features(text)
        p = softmax(value @ self.weights[held] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_regularized_leader(texts: list[tuple[np.ndarray, np.ndarray]], language: np.ndarray, languages: int,
                              passes: int = 5, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02,
                              l2: float = 0.01) -> np.ndarray:
    """Multinomial weights by the follow-the-regularized-leader rule, one text at a time.

    Per weight, the sum of slopes so far and of their squares give the weight;
    ``l1`` keeps it at exactly zero until the slopes agree, ``l2`` holds it small.
    """
    z, n = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            held, value = texts[i]
            w = weights(held)
            error = softmax(value @ w)
            error[language[i]] -= 1
            slope = value[:, None] * error[None, :]
            more = n[held] + slope ** 2
            z[held] += slope - (np.sqrt(more) - np.sqrt(n[held])) / alpha * w
            n[held] = more
    return weights(slice(None))


def fit_language(labelled: DataFrame, text: str, lang: str, per_language: int = 1000) -> LanguageModel | None:
    """Learn to tell the languages that ``lang`` names.

    N-gram rarity comes from all rows. Weights are learned from about
    ``per_language`` different texts of each language, drawn by a hash of the
    text; a fifth of them sets the temperature. Null labels and texts without letters
    are left out; without any row the result is None.
    """
    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
            .filter(F.col("text").rlike(r"\p{L}")))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                seen[gram_counts(t.as_py())[0]] += 1
            texts += len(batch)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, held]), pa.array(np.r_[texts, seen[held]])], ["gram", "texts"])

    seen = {r["gram"]: r["texts"] for r in rows.select("text").mapInArrow(frequencies, "gram long, texts long")
            .groupBy("gram").agg(F.sum("texts").alias("texts")).collect()}
    total = seen.pop(-1, 0)
    if not total:
        return None
    rarity = np.full(BUCKETS, np.log(1 + total))
    rarity[list(seen)] = np.log((1 + total) / (1 + np.array(list(seen.values())))) + 0.1

    # One entry per language.
    key = F.xxhash64("text")
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(key).alias("texts")).collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1_000_000 * per_language / n)])
    sample = (rows.filter(F.pmod(key, F.lit(1_000_000)) < share[F.col("lang")])
              .groupBy("lang", key.alias("key")).agg(F.first("text").alias("text"))
              .repartition(16, "key").select("lang", "text"))
    model = LanguageModel([], rarity, np.zeros((BUCKETS, 0)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.astype(np.uint16).tobytes() for h, _ in found], pa.binary()),
                 pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())], ["lang", "held", "value"])

    found = sample.mapInArrow(features, "lang string, held binary, value binary").collect()
    found.sort(key=lambda r: (r["lang"], r["held"], r["value"]))
    languages = sorted({r["lang"] for r in found})
    texts = [(np.frombuffer(r["held"], np.uint16).astype(np.int64), np.frombuffer(r["value"], np.float32).astype(float)) for r in found]
    language = np.array([languages.index(r["lang"]) for r in found])
    test = np.arange(len(texts)) % 5 == 4
    learn = np.flatnonzero(~test)
    weights = follow_regularized_leader([texts[i] for i in learn], language[learn], len(languages))
    return LanguageModel(languages, rarity, weights, best_temperature(
        np.array([texts[i][1] @ weights[texts[i][0]] for i in np.flatnonzero(test)]), language[test]))


def best_temperature(scores: np.ndarray, language: np.ndarray) -> float:
    """The divisor of scores under which held-back texts are likeliest; 1 if there are none."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(scores)), language] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def identify_language(texts: DataFrame, text: str, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, judged on the whole text.

    Null texts, texts without a letter and, without a model, all texts are
    ``und`` with score 0. All rows stay; columns of these names are replaced.
    """
    if model is None:
        return texts.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))

    def predict(batches: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in batches]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    found = free_name(texts, "found_language")
    return (texts.withColumn(found, F.arrow_udf(predict, "lang string, score double")(F.col(text)))
            .withColumns({"lang_pred": F.col(f"{found}.lang"), "score": F.col(f"{found}.score")}).drop(found))
