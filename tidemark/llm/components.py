"""Links between rows: comparing the members of groups, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked node: the smallest node it reaches.

    Each step hangs a node's larger neighbours on its smallest one, then that
    node's own smaller neighbours too, until all nodes of a component hang on
    its smallest. A node's neighbours are never gathered: steps are minima per
    node joined back to the links, which a node with very many links survives.
    Links with a null end are left out.
    """
    links = (links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")))
    links = links.filter("node <> component").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionAll(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("low"))
        hung = (both.join(lowest, "node").filter("component > node")
                .select(F.col("component").alias("node"), F.col("low").alias("component")))
        lowest = hung.groupBy("node").agg(F.min("component").alias("low"))
        links = (hung.join(lowest, "node")
                 .select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
                 .filter("node <> component").distinct().checkpoint())


def split_large(rows: DataFrame, group: list[str], member: str, most: int) -> DataFrame:
    """Deal the members of each group of two or more into blocks that meet pairwise.

    Adds ``side`` (a member's own block), ``low`` and ``high``: the rows of one
    ``(group, low, high)`` are at most about ``2 * most``, and any two members
    of a group share one. Members of single groups are left out.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / most).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (rows.join(sizes, group)
            .withColumn("side", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", other)
            .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
            .drop("members", "other"))


def by_group(rows: DataFrame, group: list[str], work: Callable[[pa.Table, np.ndarray], pa.Table | None],
             schema: str, then: list[str] | None = None) -> DataFrame:
    """Run ``work`` over the rows, sorted so that each group's rows stand together.

    ``work`` gets a table of whole groups, many small ones at once, and the
    place where each group starts. ``then`` orders the rows of a group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            starts = group_starts(rest, group)
            if len(starts) > 1 and len(rest) >= 20_000:
                yield from done(rest.slice(0, starts[-1]), starts[:-1])
                rest = rest.slice(starts[-1])
        if rest is not None and len(rest):
            yield from done(rest, group_starts(rest, group))

    def done(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        out = work(table.combine_chunks(), starts)
        if out is not None and len(out):
            yield from out.combine_chunks().to_batches(max_chunksize=10_000)

    return (rows.repartition(*group).sortWithinPartitions(*group, *(then or []))
            .mapInArrow(run, schema))


def group_starts(table: pa.Table, group: list[str]) -> np.ndarray:
    """Where a new group begins in sorted rows; group columns are numbers without nulls."""
    new = np.zeros(len(table), dtype=bool)
    new[:1] = True
    for g in group:
        values = table[g].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give every place the smallest label among the places it is linked with."""
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        # A label is itself a place: lower the old roots as well as the places.
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label
