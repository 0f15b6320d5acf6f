"""Benchmark items that leaked into training texts, verbatim or edited."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.session import new_run_dir

MARKS = re.compile(r"[\W_]+")
# Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana, Han and their extensions.
UNSPACED = "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in (
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x30FF),
    (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFD))) + "]"
UNSPACED_LETTER = re.compile(UNSPACED)
MATCH, MISS = 2, -1


def split_words(text: str | None) -> list[str]:
    """Runs without white space; each letter of a script without spaces is a word."""
    text = text or ""
    return (text if text.isascii() else UNSPACED_LETTER.sub(r" \g<0> ", text)).split()


class Vocabulary(dict):
    """Numbers of the items' words; a text's word is looked up in its plain form, without
    marks and in lower case. Unknown words are 0, words of marks alone -1."""

    def __init__(self, known: dict[str, int], keep: int = 500_000):
        super().__init__()
        self.known, self.keep = known, keep

    def __missing__(self, word: str) -> int:
        if len(self) >= self.keep:
            self.clear()
        plain = MARKS.sub("", word).lower()
        self[word] = found = self.known.get(plain, 0) if plain else -1
        return found

    def numbers(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        found = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return found[found >= 0]


@dataclass
class Items:
    """A block of benchmark items as word numbers, with their n-grams.

    ``gram`` (sorted), ``item`` and ``place`` say where each n-gram stands.
    """
    ids: list
    words: list[np.ndarray]
    known: dict[str, int]
    n: int
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple], n: int) -> Items:
        plain = [[p for p in (MARKS.sub("", w).lower() for w in split_words(text)) if p] for _, text in rows]
        known = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words in plain for w in words))}
        words = [np.array([known[w] for w in ws], dtype=np.int64) for ws in plain]
        found = [grams(w, n) for w in words]
        gram = np.concatenate([np.zeros(0, dtype=np.uint64), *found])
        item = np.repeat(np.arange(len(words)), [len(g) for g in found])
        place = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(len(g)) for g in found]])
        order = np.argsort(gram, kind="stable")
        return cls([r[0] for r in rows], words, known, n, gram[order], item[order], place[order])


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` words; 0 where one of them is unknown."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    size, code, known = len(words) - n + 1, np.zeros(len(words) - n + 1, dtype=np.uint64), True
    for i in range(n):
        part = words[i:i + size]
        code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        known = known & (part > 0)
    return np.where(known, np.maximum(code, 1), 0)


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment (Smith-Waterman) of each item with its passage, all pairs at once.

    A matching word counts 2, a different, missing or added one -1. Returns the
    score as a share of a verbatim copy's, and the word of the passage at which
    the alignment ends.
    """
    rows, width = max(map(len, items)), max(map(len, passages))
    a = np.full((len(items), rows), -1, dtype=np.int64)
    b = np.full((len(items), width), -2, dtype=np.int64)
    for i, (x, y) in enumerate(zip(items, passages)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    above = np.zeros((len(items), width + 1), dtype=np.int64)
    best, end, step = np.zeros(len(items), dtype=np.int64), np.zeros(len(items), dtype=np.int64), np.arange(width + 1)
    for i in range(rows):
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(above[:, :-1] + np.where(b == a[:, i:i + 1], MATCH, MISS), above[:, 1:] + MISS)
        # Words added in the passage: the best score to the left, less one for each word since.
        here = np.maximum(np.maximum.accumulate(here + step, axis=1) - step, 0)
        top = here.argmax(axis=1)
        score = here[np.arange(len(items)), top]
        end, best = np.where(score > best, top, end), np.maximum(best, score)
        above = here
    return best / (MATCH * np.array([len(x) for x in items])), end


def find_leaks(texts: DataFrame, doc_id: str, text: str, benchmark: DataFrame, item_id: str, item_text: str,
               n: int = 3, least: float = 0.6, block_words: int = 500_000) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for each text and item it holds.

    Words are compared in lower case without marks; in scripts without spaces,
    such as Chinese, Japanese and Thai, each letter is a word. Of an item's ``n``-word
    sequences that a text holds, the one in fewest texts is the first seed: the passage
    around it is aligned with the item. If that doesn't reach ``least`` of a verbatim
    copy's score, the next rarest follows, until one does or none is left. So a copy is found
    if any ``n`` words in a row are unchanged. Items under ``n`` words, null items and null texts match nothing.
    Repeated rows of texts or items give repeated rows.

    Items travel to the texts in blocks of about ``block_words`` words, each of
    which reads the texts once more. What a text shares with the items is written
    below the session's checkpoint folder; only that is aligned.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).filter(F.col("text").isNotNull())
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")) + F.regexp_count("text", F.lit(UNSPACED)))).first()[0] or 0
    blocks = 1 + words // block_words
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        part = _leaks_of(texts.select(doc_id, text), Items.of(sorted(rows, key=str), n), least,
                         texts.schema[doc_id].dataType, items.schema["item_id"].dataType)
        found = part if found is None else found.unionAll(part)
    return found


def _leaks_of(texts: DataFrame, items: Items, least: float, doc_type: T.DataType, item_type: T.DataType) -> DataFrame:
    every, gram_of = np.unique(items.gram, return_inverse=True)
    doc, path = doc_type.simpleString(), new_run_dir(texts.sparkSession, "leaks")
    kinds = {"doc_id": to_arrow_type(doc_type), "item": pa.int64(), "starts": pa.list_(pa.int64()), "seeds": pa.list_(pa.list_(pa.int64())),
             "words": pa.list_(pa.list_(pa.int64())), "gram": pa.int64(), "texts": pa.int64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages of each text that an item may be in, then how many texts hold each sequence."""
        vocabulary, seen = Vocabulary(items.known), np.zeros(len(every), dtype=np.int64)
        for batch in batches:
            found = []
            for row, t in enumerate(batch.column(1)):
                words = vocabulary.numbers(t.as_py())
                seed, at = shared_grams(words, items)
                if len(seed):
                    seen[np.unique(gram_of[seed])] += 1
                    found += [(row, *p) for p in passages(words, seed, at, gram_of, items, least)]
            if found:
                rows, *columns = zip(*found)
                none = pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns, list(kinds.values())[1:5]),
                                                  none, none], list(kinds))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(len(held), kind) for kind in list(kinds.values())[:5]), pa.array(held), pa.array(seen[held])],
                                         list(kinds))

    texts.mapInArrow(scan, f"doc_id {doc}, item long, starts array<long>, seeds array<array<long>>, words array<array<long>>, gram long, texts long"
                     ).write.parquet(path)
    scanned = texts.sparkSession.read.parquet(path)
    texts_with = np.zeros(len(every), dtype=np.int64)
    for r in scanned.filter("gram IS NOT NULL").groupBy("gram").agg(F.sum("texts").alias("texts")).collect():
        texts_with[r["gram"]] = r["texts"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, out = [], []
            for row, (i, starts, seeds, words) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(1, 5)))):
                rarest = sorted(range(len(starts)), key=lambda k: texts_with[seeds[k]].min())
                waiting.append((row, i, [(starts[k], np.array(words[k], dtype=np.int64)) for k in rarest]))
            while waiting:
                again = []
                scored = aligned([(items.words[i], places[0][1]) for _, i, places in waiting])
                for (row, i, places), (score, end) in zip(waiting, scored):
                    if score >= least:
                        end += places[0][0]
                        out.append((row, items.ids[i], score, max(0, end - len(items.words[i])), end))
                    elif len(places) > 1:
                        again.append((row, i, places[1:]))
                waiting = again
            if out:
                rows, ids, scores, first, last = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(ids, to_arrow_type(item_type)), pa.array(scores), pa.array(first, pa.int64()),
                     pa.array(last, pa.int64())], ["doc_id", "item_id", "score", "first_word", "last_word"])

    return (scanned.filter("item IS NOT NULL").select("doc_id", "item", "starts", "seeds", "words")
            .mapInArrow(align, f"doc_id {doc}, item_id {item_type.simpleString()}, score double, first_word long, last_word long"))


def slack(size: int) -> int:
    """How far an edited copy of an item of ``size`` words may shift its sequences."""
    return 2 + size // 4


def shared_grams(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences of the items stand in a text: places in ``items.gram`` and word places."""
    code = grams(words, items.n)
    known = np.flatnonzero(code)
    low = np.searchsorted(items.gram, code[known], "left")
    shared = np.searchsorted(items.gram, code[known], "right") - low
    at = np.repeat(known, shared)
    return np.arange(len(at)) - np.repeat(np.cumsum(shared) - shared - low, shared), at


def passages(words: np.ndarray, seed: np.ndarray, at: np.ndarray, gram_of: np.ndarray, items: Items,
             least: float) -> Iterator[tuple[int, list[int], list[list[int]], list[np.ndarray]]]:
    """``(item, starts, sequences, words)``: the passages that an item may be in, with the sequences that tell.

    A passage that holds too few of an item's words to reach the score ``least`` is left out.
    """
    item, start = items.item[seed], at - items.place[seed]
    order = np.argsort(item, kind="stable")
    item, start, gram = item[order], start[order], gram_of[seed][order].tolist()
    of_item, ends = np.zeros(len(items.known) + 1, dtype=bool), np.r_[np.flatnonzero(np.diff(item)) + 1, len(item)]
    for first, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
        i = int(item[first])
        size = len(items.words[i])
        around, places = slack(size), {}
        for s, g in zip(start[first:end].tolist(), gram[first:end]):  # sequences that agree on a place stand for one passage
            places.setdefault(s // (around // 2 + 1) * (around // 2 + 1), []).append(g)
        of_item[items.words[i]] = True
        found = [(begin, grams_there, passage) for s, grams_there in places.items()
                 if of_item[passage := words[(begin := max(0, s - around)):max(0, s) + size + 2 * around]].sum() >= least * size]
        of_item[items.words[i]] = False
        if found:
            yield i, *map(list, zip(*found))


def aligned(pairs: list[tuple[np.ndarray, np.ndarray]], cells: int = 1_000_000) -> Iterator[tuple[float, int]]:
    """Score and end of each pair's best alignment; as many pairs at once as ``cells`` allow, padding included."""
    order, done, k = sorted(range(len(pairs)), key=lambda i: len(pairs[i][0])), {}, 0
    while k < len(order):
        width = max(len(pairs[order[k]][1]), 1)
        some = order[k:k + max(1, cells // (2 * width))]
        while len(some) > 1 and len(some) * max(len(pairs[i][1]) for i in some) > cells:
            some = some[:len(some) // 2]
        scores, ends = alignment_scores([pairs[i][0] for i in some], [pairs[i][1] for i in some])
        done |= dict(zip(some, zip(scores.tolist(), ends.tolist())))
        k += len(some)
    return (done[i] for i in range(len(pairs)))
