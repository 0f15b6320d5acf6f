"""Near-duplicate vectors by sorted random projections.

Vectors that point the same way fall on the same side of most random planes.
Each pass sorts all vectors by their sides of its planes, taken one after the
other, and compares those that stand near each other in that order; pairs parted
in one pass meet in another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import by_group, connected, group_starts, merge_labels, split_large


def plan_passes(sample: list[np.ndarray], rows: int, window: int, cosine: float, recall: float) -> tuple[int, int]:
    """``(planes, passes)``: planes to sort by, and passes after which a pair at ``cosine`` has met with probability ``recall``.

    Two vectors agree on a plane with probability 1 - angle / pi. A pair that agrees
    on the first ``n`` planes stands within the window if few enough others do. How
    many do is taken from ``sample``, directions of each length, where it is densest.
    Vectors within ``cosine`` of each other link anyway and need not be parted.
    """
    planes, drawn, densest = np.arange(48), max(1, sum(map(len, sample))), np.zeros(48)
    for x in sample:
        near = np.clip(x @ x.T, -1, 1)
        agree = np.where(near < cosine, 1 - np.arccos(near) / np.pi, 0)
        densest = np.maximum(densest, [rows / drawn * (agree ** k * (agree > 0)).sum(axis=1).max(initial=0) for k in planes])
    enough = int(np.argmax(densest <= window / 2)) if (densest <= window / 2).any() else len(planes) - 1
    met = (1 - math.acos(cosine) / math.pi) ** enough
    return min(enough + 12, 62), 1 if met >= recall else math.ceil(math.log(1 - recall) / math.log(1 - met))


def near_duplicates(vectors: DataFrame, vec_id: str, embedding: str, cosine: float = 0.9,
                    window: int = 1024, recall: float = 0.995) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link if their cosine, in double precision, is ``cosine`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks the row that bears it. Equal
    vectors are compared once. Each pass compares a vector with the next ``window``
    in order; there are enough passes to find a link with probability ``recall``
    also where vectors lie dense. With a ``recall`` of 1 every two vectors are
    compared instead, which takes work that grows with the square of the rows. Within each component found, every
    link is then counted exactly, in blocks. Vectors that are null, empty,
    zero or hold null or non-finite numbers link with nothing, nor do vectors of
    different length. Rows repeated under one id link like any others.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    distinct = (rows.filter(F.coalesce(usable, F.lit(False))).groupBy("vector")
                .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                .filter(F.col("first_id").isNotNull())
                .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    links = every_link(distinct, cosine) if recall >= 1 else neighbour_links(distinct, window, cosine, recall)
    parts = connected(links, "a", "b").withColumnRenamed("node", "row")
    # The first member bears a component's name but hangs on nothing itself.
    parts = parts.unionAll(parts.select(F.col("component").alias("row"), "component").distinct())
    smallest = parts.join(distinct.select("row", "first_id"), "row").groupBy("component").agg(F.min("first_id").alias("smallest"))
    others = linked_copies(distinct.join(parts, "row"), cosine)
    known = (distinct.join(parts.join(smallest, "component"), "row", "left").join(others, "row", "left")
             .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("smallest", "first_id").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def directions(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def every_link(distinct: DataFrame, cosine: float, most: int = 2048) -> DataFrame:
    """Links ``(a, b)`` between rows that connect all vectors within ``cosine``, by comparing every two in blocks."""
    def compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, label = table["row"].to_numpy(), np.arange(len(table))
        for start, end in zip(starts, np.r_[starts[1:], len(table)]):
            x, own = directions(table["vector"].slice(start, end - start)), np.arange(end - start)
            for i in range(0, len(x), 256):
                a, b = np.nonzero(x[i:i + 256] @ x[i:].T >= cosine)
                own = merge_labels(own, i + a, i + b)
            label[start:end] = start + own
        hung = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids[hung], "b": ids[label[hung]]})

    rows = split_large(distinct.select("row", "vector", F.size("vector").alias("size")), ["size"], "row", most)
    return by_group(rows, ["size", "low", "high"], compare, "a long, b long")


def neighbour_links(distinct: DataFrame, window: int, cosine: float, recall: float) -> DataFrame:
    """Links ``(a, b)`` between rows that connect all vectors within ``cosine`` and ``window`` places in some pass.

    Vectors travel rounded to a byte a component. Pairs that the rounding leaves
    in doubt, and that no sure links connect nearby, are compared in full.
    """
    count = distinct.count()
    drawn = distinct.filter(F.pmod(F.xxhash64("row"), F.lit(max(count, 1))) < 1000).select("vector").toArrow()["vector"]
    lengths = pc.list_value_length(drawn)
    sample = [directions(drawn.filter(pc.equal(lengths, n))) for n in lengths.unique()]
    planes, passes = plan_passes(sample, count, window, cosine, recall)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's rounded vector and, for each pass, its sides of the planes as one number."""
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            size = pc.list_value_length(batch.column(1)).to_numpy()
            for n in np.unique(size):
                some = batch.take(pa.array(np.flatnonzero(size == n)))
                if n not in normals:
                    normals[n] = np.random.default_rng(11).standard_normal((passes, n, planes))
                x = directions(some.column(1))
                keys = np.stack([(x @ normal > 0) @ (1 << np.arange(planes, dtype=np.int64)[::-1]) for normal in normals[n]], axis=1)
                code = np.rint(x * (127 / np.abs(x).max(axis=1, keepdims=True))).astype(np.int8)
                at = np.arange(len(some) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(at * n, code.ravel()), pa.ListArray.from_arrays(at * passes, keys.ravel())],
                    ["row", "code", "keys"])

    def compare(table: pa.Table) -> pa.Table:
        """Links between rows of one pass that stand within the window."""
        found, doubt, ids = [], [], table["row"].to_numpy()
        starts = group_starts(table, ["pass", "size"])
        for start, end in zip(starts, np.r_[starts[1:], len(table)]):
            x = table["code"].slice(start, end - start).combine_chunks().flatten().to_numpy().reshape(end - start, -1).astype(np.float32)
            norm = np.linalg.norm(x, axis=1, keepdims=True)
            # Rounding turns a vector by no more than this angle.
            turn = math.asin(min(1.0, 0.5 * math.sqrt(x.shape[1]) / float(norm.min()))) * 2 + 1e-4
            sure = math.cos(max(0.0, math.acos(cosine) - turn)) if math.acos(cosine) > turn else 2.0
            x, maybe = x / norm, math.cos(min(math.pi, math.acos(cosine) + turn))
            label, hung = np.arange(len(x)), []
            for i in range(0, len(x), 256):
                near = x[i:i + 256] @ x[i:i + 256 + window].T
                a, b = np.nonzero(near >= maybe)
                a, b = a[a < b], b[a < b]
                certain = near[a, b] >= sure
                own = merge_labels(np.arange(near.shape[1]), a[certain], b[certain])
                moved = np.flatnonzero(own != np.arange(len(own)))
                hung.append((i + moved, i + own[moved]))
                open_ = own[a] != own[b]
                doubt.append((ids[start + i + a[open_]], ids[start + i + b[open_]]))
            label = merge_labels(label, *map(np.concatenate, zip(*hung)))
            moved = np.flatnonzero(label != np.arange(len(label)))
            found.append((ids[start + moved], ids[start + label[moved]]))
        (a, b), (c, d) = (map(np.concatenate, zip(*pairs)) for pairs in (found, doubt))
        return pa.table({"a": np.r_[a, c], "b": np.r_[b, d], "sure": np.arange(len(a) + len(c)) < len(a)})

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the rows of a part, then its first and last rows, to compare with the parts beside it."""
        part, rest, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            first = rest if first is None else first if len(first) >= window else pa.concat_tables([first, table])
            yield from with_columns(compare(rest.combine_chunks())).to_batches()
            rest = rest.slice(max(0, len(rest) - window))
        if rest is not None:
            for edge, rows in ((part - 1, first.slice(0, window)), (part, rest)):
                yield from with_columns(rows.append_column("edge", pa.array(np.full(len(rows), edge, dtype=np.int32)))).to_batches()

    def with_columns(table: pa.Table) -> pa.Table:
        return pa.table({f.name: table[f.name] if f.name in table.column_names else pa.nulls(len(table), f.type) for f in layout})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch.column(2)).to_numpy()
            for n in np.unique(size):
                some = batch.take(pa.array(np.flatnonzero(size == n)))
                near = np.einsum("ij,ij->i", directions(some.column(2)), directions(some.column(3))) >= cosine
                yield some.select(["a", "b"]).filter(pa.array(near))

    layout = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("sure", pa.bool_()), ("edge", pa.int32()), ("pass", pa.int32()),
                        ("size", pa.int32()), ("key", pa.int64()), ("row", pa.int64()), ("code", pa.list_(pa.int8()))])
    order = ["pass", "size", "key", "row"]
    rows = (distinct.select("row", "vector").mapInArrow(sides, "row long, code array<byte>, keys array<long>")
            .select("row", "code", F.size("code").alias("size"), F.posexplode("keys").alias("pass", "key")).select(*order, "code"))
    parts = max(1, math.ceil(count * passes / max(100_000, 16 * window)))
    sorted_rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = sorted_rows.mapInArrow(along, "a long, b long, sure boolean, edge int, pass int, size int, key long, row long, code array<byte>").checkpoint()
    edges = by_group(found.filter("edge IS NOT NULL").select("edge", *order, "code"), ["edge"], compare_edges(compare),
                     "a long, b long, sure boolean", then=order)
    links = found.filter("edge IS NULL").select("a", "b", "sure").unionAll(edges).distinct().checkpoint()
    full = distinct.select("row", "vector")
    doubtful = (links.filter("NOT sure").select("a", "b").join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
                .select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"))
    return links.filter("sure").select("a", "b").unionAll(doubtful)


def compare_edges(compare: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table, np.ndarray], pa.Table]:
    """``compare`` for a table of several edges, each on its own."""
    def each(table: pa.Table, starts: np.ndarray) -> pa.Table:
        return pa.concat_tables([compare(table.slice(s, e - s)) for s, e in zip(starts, np.r_[starts[1:], len(table)])])
    return each


def linked_copies(members: DataFrame, cosine: float, most: int = 2048) -> DataFrame:
    """``(row, linked)``: the rows that other vectors of its component within ``cosine`` stand for."""
    rows = split_large(members, ["component"], "row", most)

    def count(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, copies, side, low, high = (table[c].to_numpy() for c in ("row", "copies", "side", "low", "high"))
        linked = np.zeros(len(table), dtype=np.int64)
        for start, end in zip(starts, np.r_[starts[1:], len(table)]):
            x, own, n = directions(table["vector"].slice(start, end - start)), side[start:end], copies[start:end]
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if low[start] != high[start]:
                near &= own[:, None] != own[None, :]
            linked[start:end] = near @ n
        return pa.table({"row": ids, "linked": linked})

    group = ["component", "low", "high"]
    counted = by_group(rows, group, count, "row long, linked long")
    return counted.groupBy("row").agg(F.sum("linked").alias("linked"))
