"""Passages that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive words. Equal windows hold the same
word sequence of smallest hash, their minimiser, so they only need comparing
with windows of the same minimiser. Consecutive windows mostly share theirs and
travel to its bucket as one packed string; there, sorting brings equal windows
together.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name
from tidemark.llm.components import by_group

# Words of a minimiser: long enough to be rare, short against a window.
SEED_WORDS = 6


def shared_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: it, the first window, their number, the places that hold it."""
    size = min(SEED_WORDS, window)
    if len(words) < window:
        return (np.zeros(0, dtype=np.int64),) * 4
    word = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    code = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        code = (code ^ word[i:i + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(31)
    view = np.lib.stride_tricks.sliding_window_view(code, window - size + 1)
    place = view.argmin(axis=1) + np.arange(len(view))
    least = code[place].view(np.int64)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    moved = np.r_[True, place[1:] != place[:-1]].astype(np.int64)
    return least[start], start, np.diff(np.r_[start, len(view)]), np.add.reduceat(moved, start)


def drop_repeats(texts: DataFrame, text: str, window: int = 35, most: int = 4096) -> DataFrame:
    """Remove each word that lies in a window found more than once.

    Words are runs without ASCII white space, compared as they are. A window of
    ``window`` words is judged by all texts as given, its own included. Returns
    ``texts`` with the words kept, one space between them, and adds ``n_words``
    (before) and ``n_removed``; columns of these names are replaced. A null text
    has no words and becomes empty. Repeated rows repeat each other's windows,
    so both lose them; texts shorter than a window never change.

    Texts are known by a 128-bit hash. Of equal texts, which lose all their
    windows, one travels to the buckets. Buckets of over ``most`` runs are dealt
    over tasks, which then compare digests of the windows each holds once.
    """
    row = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    plain = texts.select(row.alias("row"), F.col(text).alias("text")).filter(F.length("text") >= 2 * window - 1)
    row_type = plain.schema["row"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared_runs(t.as_py().encode().split(), window) for t in batch.column(1)]
            of_row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of_row), *columns],
                                             ["row", "minimiser", "first", "windows", "places"])

    held = plain.mapInArrow(runs, f"row {row_type}, minimiser long, first long, windows long, places long")
    shared = held.groupBy("minimiser").agg(F.sum("places").alias("held")).filter("held > 1")
    wanted = (held.join(shared, "minimiser").groupBy("row")
              .agg(F.collect_set(F.struct("minimiser", "first", "windows", "held")).alias("runs")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple] = set()
        for batch in batches:
            for i in range(0, len(batch), 200):
                some, rows, out = batch.slice(i, 200), [], []
                for j, (key, t, wants) in enumerate(zip(*(c.to_pylist() for c in some.columns))):
                    if (key["a"], key["b"]) in seen:
                        continue
                    seen.add((key["a"], key["b"]))
                    words = t.encode().split()
                    for r in wants:
                        rows.append(j)
                        packed = b" ".join(words[r["first"]:r["first"] + r["windows"] + window - 1])
                        parts = -(-r["held"] // most)
                        out.append((r["minimiser"], key["b"] % parts, parts, r["first"], packed))
                if not out:
                    continue
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(rows)), *columns],
                                                 ["row", "minimiser", "part", "parts", "first", "packed"])

    def repeated(table: pa.Table, starts: np.ndarray) -> pa.Table:
        first, packed, parts = (table[c].to_pylist() for c in ("first", "packed", "parts"))
        rows, begin, end, digest = [], [], [], []
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(table)]):
            windows = []
            for r in range(start, stop):
                ends = np.flatnonzero(np.frombuffer(packed[r] + b" ", dtype=np.uint8) == 32).tolist()
                begins = [0, *[e + 1 for e in ends]]
                windows += [(packed[r][b:e], r, i) for i, (b, e) in enumerate(zip(begins, ends[window - 1:]))]
            windows.sort()
            again: dict[int, list[int]] = {}
            before = None
            for k, (words, r, i) in enumerate(windows):
                same_next = k + 1 < len(windows) and windows[k + 1][0] == words
                if words == before or same_next:
                    again.setdefault(r, []).append(i)
                if parts[start] > 1 and words != before:
                    rows.append(r)
                    begin.append(first[r] + i)
                    end.append(first[r] + i + window)
                    digest.append(hashlib.blake2b(words, digest_size=16).digest())
                before = words
            for r, places in again.items():
                places = np.sort(places)
                cuts = np.flatnonzero(np.diff(places) > window) + 1
                for run in np.split(places, cuts):
                    rows.append(r)
                    begin.append(first[r] + int(run[0]))
                    end.append(first[r] + int(run[-1]) + window)
                    digest.append(None)
        return pa.table({"row": table["row"].take(pa.array(rows, pa.int64())), "begin": pa.array(begin, pa.int64()),
                         "end": pa.array(end, pa.int64()), "digest": pa.array(digest, pa.binary())})

    packed = plain.join(wanted, "row").mapInArrow(
        pack, f"row {row_type}, minimiser long, part int, parts int, first long, packed binary")
    found = by_group(packed, ["minimiser", "part"], repeated, f"row {row_type}, begin long, end long, digest binary").checkpoint()
    once = found.filter("digest is not null")
    elsewhere = once.groupBy("digest").agg(F.count("*").alias("parts")).filter("parts > 1")
    copied = plain.groupBy("row").agg(F.count("*").alias("copies")).filter("copies > 1")
    spans = (found.filter("digest is null").select("row", "begin", "end")
             .unionAll(once.join(elsewhere, "digest").select("row", "begin", "end"))
             .unionAll(copied.select("row", F.lit(0).cast("long").alias("begin"), F.lit(None).cast("long").alias("end")))
             .groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))

    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for t, own in zip(column, spans):
            words = (t.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            for s in own.as_py() or ():
                if len(words) >= window:
                    gone[s["begin"]] += 1
                    gone[len(words) if s["end"] is None else s["end"]] -= 1
            stays = np.cumsum(gone[:-1]) == 0
            kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)] if own.is_valid else words).decode())
            total.append(len(words))
            removed.append(len(words) - int(stays.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                          ["text", "n_words", "n_removed"])

    result = F.arrow_udf(cut, "text string, n_words long, n_removed long")
    key, own, done = (free_name(texts, n) for n in ("row_of_spans", "spans", "cut_text"))
    spans = spans.select(F.col("row").alias(key), F.col("spans").alias(own))
    return (texts.withColumn(key, row).join(spans, key, "left").withColumn(done, result(text, own))
            .withColumns({text: F.col(f"{done}.text"), "n_words": F.col(f"{done}.n_words"),
                          "n_removed": F.col(f"{done}.n_removed")})
            .drop(key, own, done))
