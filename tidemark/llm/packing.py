"""Packing documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.tokens import word_encoder
from tidemark.session import new_run_dir

PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, full boolean"


@dataclass
class Sequence:
    """An open sequence: its pieces so far and the tokens they take."""
    pieces: list[tuple] = field(default_factory=list)
    used: int = 0


class Packer:
    """Bounded-space best fit: at most ``open_sequences`` are open at a time.

    A piece goes to the open sequence it fills best. Where none has room, the
    fullest is filled to the brim with the head of the piece and sent out, and
    the rest of the piece is placed next. What stays open at the end is poured
    together, so that at most one sequence is left short.
    """

    def __init__(self, length: int, open_sequences: int):
        self.length, self.most = length, open_sequences
        self.open: list[Sequence] = []

    def place(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> Iterator[Sequence]:
        """Place ``ids``, which begin at ``start`` of their document; yield the sequences this fills."""
        while ids:
            size = len(ids) // 4
            fits = [s for s in self.open if self.length - s.used >= size]
            if fits:
                target = max(fits, key=lambda s: s.used)
            elif size >= self.length or len(self.open) < self.most:
                target = Sequence()
                self.open.append(target)
            else:
                target = max(self.open, key=lambda s: s.used)
            room = 4 * (self.length - target.used)
            head, ids = ids[:room], ids[room:]
            target.pieces.append((doc_id, start, head, doc_tokens, target.used))
            target.used += len(head) // 4
            start += len(head) // 4
            if target.used == self.length:
                self.open.remove(target)
                yield target

    def finish(self) -> Iterator[Sequence]:
        """Pour the open sequences together; the last one may stay short."""
        rest, self.open, self.most = sorted(self.open, key=lambda s: -s.used), [], 1
        for sequence in rest:
            for doc_id, start, ids, doc_tokens, _ in sequence.pieces:
                yield from self.place(doc_id, start, ids, doc_tokens)
        yield from self.open


def pack_texts(texts: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int = 0, length: int = 1024,
               open_sequences: int = 64) -> DataFrame:
    """Cut and pack the token ids of all texts into sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian 32-bit token ids), ``doc_tokens`` (of the
    whole document, with ``end_id`` behind it), ``sequence_id`` and ``offset``
    (its place there). Every token lies in one piece. All sequences are full but
    for one in a thousand partitions or so. Null and empty texts have their end
    token only. Repeated rows are packed as separate documents, those without an
    id too; an empty table gives no sequence.

    The tokens are written below the session's checkpoint folder once, so that
    leftovers of partitions can be packed together.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, end = word_encoder(tokenizer), Packer(length, open_sequences), np.array([end_id], "<u4").tobytes()
        out = Output(TaskContext.get().partitionId(), length, id_type)
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(value.as_py()) + end
                for sequence in packer.place(key.as_py(), 0, ids, len(ids) // 4):
                    yield from out.add(sequence)
        for sequence in packer.finish():
            yield from out.add(sequence)
        yield from out.flush()

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, out = Packer(length, 1), Output(-1 - key[0].as_py(), length, id_type)
        for batch in batches:
            for r in batch.to_pylist():
                for sequence in packer.place(r["doc_id"], r["start"], r["ids"], r["doc_tokens"]):
                    yield from out.add(sequence)
        for sequence in packer.finish():
            yield from out.add(sequence)
        yield from out.flush()

    spark, id_type = texts.sparkSession, texts.schema[doc_id].dataType
    schema = PIECES.format(id_type.simpleString())
    path = new_run_dir(spark, "packing")
    texts.select(doc_id, text).mapInArrow(pack, schema).write.parquet(path)
    packed = spark.read.schema(schema).parquet(path)
    # A partition leaves one short sequence at most; those of 1024 partitions meet in a task.
    group = F.shiftright("sequence_id", 42).alias("leftovers")
    leftovers = packed.filter("not full").groupBy(group).applyInArrow(merge, schema)
    return packed.filter("full").unionAll(leftovers).drop("full")


class Output:
    """Numbers sequences within ``part`` and turns their pieces into rows."""

    def __init__(self, part: int, length: int, id_type: T.DataType):
        self.next_id, self.length, self.rows = part << 32, length, []
        self.id_type = to_arrow_type(id_type)

    def add(self, sequence: Sequence) -> Iterator[pa.RecordBatch]:
        full = sequence.used == self.length
        self.rows += [(doc, start, len(ids) // 4, ids, tokens, self.next_id, offset, full)
                      for doc, start, ids, tokens, offset in sequence.pieces]
        self.next_id += 1
        if len(self.rows) >= 4000:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            names = [c.split(" ")[0] for c in PIECES.split(", ")]
            types = [self.id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), types)]
            self.rows = []
            yield pa.RecordBatch.from_arrays(columns, names)
