"""Token ids in Parquet files from which ids or counts can be read alone."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokens import word_encoder

SCHEMA = "doc_id {}, part int, part_start long, n_tokens long, ids array<int>"

# Row groups of 32 MB and pages of 2,000 rows, each with its bounds in the page
# index: a read of some documents touches their pages only. Ids repeat, so they
# are stored as places in a dictionary; where one outgrows its page, and in the
# counting columns, version 2 pages store differences.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}


def write_token_files(texts: DataFrame, doc_id: str, text: str, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every text and write its ids to the new folder ``path``, in ascending ``doc_id`` order.

    A row holds ``doc_id``, ``part`` (files in order), ``part_start`` (ids before
    it in its part), ``n_tokens`` and ``ids``, ``end_id`` last. A null text
    counts as empty. Rows with equal ids stand together, those without an id
    come first. An empty table gives files without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                ids = [np.frombuffer(encoder.encode(t.as_py()) + end, dtype="<i4") for t in some.column(1)]
                size = np.array([len(x) for x in ids])
                ends = np.cumsum(size)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(some), part, dtype=np.int32)),
                     pa.array(start + ends - size), pa.array(size), lists],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    schema = SCHEMA.format(texts.schema[doc_id].dataType.simpleString())
    (texts.select(doc_id, text).repartitionByRange(F.col(doc_id)).sortWithinPartitions(doc_id)
     .mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token folder with ``start``, the ids of all documents before each.

    Where each part starts follows from its counts alone, one row per part.
    """
    schema = spark.read.parquet(path).schema
    rows = spark.read.schema(schema).parquet(path)
    sizes = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, starts = 0, []
    for part in sorted(sizes):
        starts.append((part, before))
        before += sizes[part]
    offsets = spark.createDataFrame(starts, "part int, before long")
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit numbers."""
    values, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return pa.array([zlib.crc32(values[s:e]) for s, e in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())
