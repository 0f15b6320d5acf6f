"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the text's word shingles,
so texts that share most shingles differ in few bits. All fingerprints within
a distance are found by covering masks: each table keeps the bits of one mask,
and for any few differing bits some mask leaves them all out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import by_group, connected, merge_labels, split_large

BITS = 64


def covering_masks(distance: int, seed: int = 7) -> list[int]:
    """Masks of which at least one is zero at any ``distance`` bit places.

    Every bit place gets a random vector of ``distance + 1`` bits. For each
    non-zero vector v there is a mask, set where a place's vector has an odd
    overlap with v. Any ``distance`` vectors leave some v that overlaps all of
    them evenly, so that v's mask ignores those places.
    """
    vectors = np.random.default_rng(seed).integers(1, 2 ** (distance + 1), BITS)
    return [sum(1 << place for place, x in enumerate(vectors) if int(x & v).bit_count() % 2)
            for v in range(1, 2 ** (distance + 1))]


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 if it has no words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]].tolist()
    votes = [hashed(joined[s:e], 42) for s, e in zip(starts, (ends[shingle - 1:] - 1).tolist())] \
        or [hashed(joined, 42)]
    bits = np.unpackbits(np.array(votes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(votes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def near_duplicates(texts: DataFrame, doc_id: str, text: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``texts``.

    Words are runs without white space, A-Z in lower case; shingles are
    ``shingle`` words, or the whole text if it has fewer. Fingerprints that
    differ in ``distance`` bits or fewer are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Null and empty texts have
    fingerprint 0 and link like any other. Repeated rows keep one row each; a
    row without ``doc_id`` belongs to its fingerprint's component but never
    names one. An empty table gives an empty result.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "bits"])

    id_type = texts.schema[doc_id].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("bits", T.LongType())])
    prints = texts.select(F.col(doc_id), F.col(text)).mapInArrow(fingerprints, schema).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = linked_fingerprints(distinct.select("bits"), distance)
    parts = connected(links, "a", "b").withColumnRenamed("node", "bits")
    named = distinct.join(parts, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(smallest, "component").select("bits", "component_id")
    return (prints.join(of_print, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def linked_fingerprints(distinct: DataFrame, distance: int, most: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    Groups with equal bits under a mask are compared whole, large ones in
    blocks of ``most``; each group gives a link per member, not per pair.
    """
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(_signed(m)).bitwiseAND(F.col("bits")).alias("key"))
                                 for i, m in enumerate(covering_masks(distance))]))
    rows = distinct.select("bits", tables.alias("t")).select("bits", "t.mask", "t.key")
    rows = split_large(rows, ["mask", "key"], "bits", most).drop("side")

    def compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
        bits = table["bits"].to_numpy().view(np.uint64)
        ends = np.repeat(np.r_[starts[1:], len(bits)], np.diff(np.r_[starts, len(bits)]))
        place = label = np.arange(len(bits))
        step = 1
        while len(place := place[place + step < ends[place]]):
            near = np.bitwise_count(bits[place] ^ bits[place + step]) <= distance
            label = merge_labels(label, place[near], place[near] + step)
            step += 1
        hung = np.flatnonzero(label != np.arange(len(bits)))
        return pa.table({"a": bits[hung].view(np.int64), "b": bits[label[hung]].view(np.int64)})

    return by_group(rows, ["mask", "key", "low", "high"], compare, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
