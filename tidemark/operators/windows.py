"""Ordered per-key window computations that survive a hot key.

``Window.partitionBy(user)`` sends every event of a user to one task; when
one user holds a large share of all events that task holds it all. These
operators sort all rows into parts of about equal size, so that the number of
rows and not the calendar decides where a key is cut, and work on ``(key, part)``.
What a row needs from earlier parts (counts, the last row, the group's first
row) comes from a small summary with one row for each key and part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_chunk(t: Column, seconds: int) -> Column:
    """Chunk number of a timestamp: whole ``seconds``-long spans since the epoch."""
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("long")


def even_parts(df: DataFrame, order: Sequence[str], parts: int | None = None) -> DataFrame:
    """Sort ``df`` into parts of about equal size; ``_at`` is a row's place in the order and ``_c`` its part.

    The ranges are drawn from a sample, so the result is written once for all its readers to agree.
    """
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    return (ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
            .withColumn("_c", F.shiftright("_at", 33)).checkpoint())


def running_count(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: str,
                  out: str = "running", parts: int | None = None) -> DataFrame:
    """Number of the key's rows up to and including each row, by (time, tiebreak).

    A row's place less that of its key's first row in the part, plus the key's rows in earlier parts.
    """
    c = even_parts(df, [*keys, time_col, tiebreak], parts)
    per_part = c.groupBy(*keys, "_c").agg(F.count("*").alias("_n"), F.min("_at").alias("_start"))
    earlier = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (c.join(before, [*keys, "_c"])
            .withColumn(out, F.col("_before") + F.col("_at") - F.col("_start") + 1).select(*df.columns, out))


def count_in_lookback(df: DataFrame, keys: Sequence[str], time_col: str, lookback_seconds: int,
                      out: str = "in_lookback") -> DataFrame:
    """Number of the key's rows with time in ``[t - lookback, t]`` (ties included).

    With chunks as long as the lookback, a row's frame lies in its own chunk
    and the one before. Each row is placed in its chunk and, as a helper
    copy, in the next one; a range frame over ``(key, chunk)`` then counts
    own and helper rows, and only own rows are kept. Data doubles once; no
    partition spans more than two chunks of one key.
    """
    micros = lookback_seconds * 1_000_000
    base = df.withColumn("_us", F.unix_micros(F.col(time_col))).withColumn(
        "_c", time_chunk(F.col(time_col), lookback_seconds))
    spread = base.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_c", F.col("_c") + F.col("_copy"))
    w = Window.partitionBy(*keys, "_c").orderBy("_us").rangeBetween(-micros, 0)
    counted = spread.withColumn(out, F.count(F.lit(1)).over(w)).filter(F.col("_copy") == 0)
    return counted.drop("_us", "_c", "_copy")


def previous_and_first(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: str,
                       carry: Sequence[str], parts: int | None = None) -> DataFrame:
    """For each row, the previous row's ``carry`` columns and time, and the group's first row.

    Adds ``prev_<c>`` for each carried column, ``prev_time`` and ``first_<c>``.
    """
    c = even_parts(df, [*keys, time_col, tiebreak], parts)
    row = F.struct(F.col(time_col).alias("t"), F.col(tiebreak).alias("k"), *[F.col(x) for x in carry])
    per_part = c.groupBy(*keys, "_c").agg(F.max(row).alias("_last"), F.min(row).alias("_first"))
    wk = Window.partitionBy(*keys).orderBy("_c")
    summary = per_part.select(
        *keys, "_c", F.lag("_last").over(wk).alias("_prev_part_last"),
        F.first("_first").over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_g_first"))
    w_in = Window.partitionBy(*keys, "_c").orderBy(time_col, tiebreak)
    within = c.withColumn("_lag", F.lag(row).over(w_in))
    j = within.join(summary, [*keys, "_c"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_prev_part_last"))
    return (j.withColumn("_prev", prev)
            .select(*df.columns,
                    *[F.col("_prev")[x].alias(f"prev_{x}") for x in carry],
                    F.col("_prev.t").alias("prev_time"),
                    *[F.col("_g_first")[x].alias(f"first_{x}") for x in carry]))


def interval_pairs(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                   left_time: str, right_time: str, within_seconds: int) -> DataFrame:
    """Pairs with equal keys and ``left_time <= right_time <= left_time + within``.

    ``keys`` pairs a left column with a right column; column names of the two
    sides must differ.

    An equi-join on the keys alone would pair every left row of a key with
    every right row of it before filtering. Joining on the keys plus a time
    bucket as wide as the interval keeps each pair test local: a right row
    at bucket b can only match left rows of bucket b or b - 1.
    """
    lb = left.withColumn("_b", time_chunk(F.col(left_time), within_seconds))
    rb = (right.withColumn("_b0", time_chunk(F.col(right_time), within_seconds))
          .withColumn("_b", F.explode(F.array(F.col("_b0"), F.col("_b0") - 1))).drop("_b0"))
    rb = rb.withColumnRenamed("_b", "_rb")
    cond = [lb[a] == rb[b] for a, b in keys] + [lb["_b"] == rb["_rb"]]
    j = lb.join(rb, cond, "inner")
    j = j.filter((F.col(right_time) >= F.col(left_time))
                 & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    return j.drop("_b", "_rb")


def sessionize(df: DataFrame, key: str, time_col: str, gap_seconds: int, count_distinct: str,
               parts: int | None = None) -> DataFrame:
    """Sessions per key: rows whose next row comes less than ``gap`` later.

    Output per session: ``key``, ``session_start`` (first time),
    ``session_end`` (last time + gap), ``events`` and ``distinct`` (distinct
    non-NULL values of ``count_distinct``).

    Sessions are first built inside (key, part). Only the first and last
    session of a part can continue into a neighbouring part, so the merge
    across parts looks at two rows per part; a key with a large share of
    all rows is never gathered into one task.
    """
    gap_us = gap_seconds * 1_000_000
    c = even_parts(df.select(F.col(key).alias("_k"), F.unix_micros(time_col).alias("_us"), F.col(count_distinct).alias("_v")),
                   ["_k", "_us", "_v"], parts)
    w = Window.partitionBy("_k", "_c").orderBy("_us")
    local = (c.withColumn("_new", F.coalesce((F.col("_us") - F.lag("_us").over(w)) >= gap_us, F.lit(True)))
             .withColumn("_ls", F.sum(F.col("_new").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = local.groupBy("_k", "_c", "_ls").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.collect_set("_v").alias("_vals"))
    # Merge across parts: only a part's first and last local session can join a neighbour.
    edge = Window.partitionBy("_k", "_c")
    pieces = (pieces.withColumn("_maxls", F.max("_ls").over(edge))
              .withColumn("_edge", (F.col("_ls") == 1) | (F.col("_ls") == F.col("_maxls"))))
    edges = pieces.filter("_edge").select("_k", "_c", "_ls", "_first", "_last")
    we = Window.partitionBy("_k").orderBy("_first", "_c", "_ls")
    chained = (edges.withColumn("_start_new", F.coalesce(
                   (F.col("_first") - F.lag("_last").over(we)) >= gap_us, F.lit(True)))
               .withColumn("_g", F.sum(F.col("_start_new").cast("long")).over(
                   we.rowsBetween(Window.unboundedPreceding, 0)))
               .select("_k", "_c", "_ls", F.concat(F.lit("g"), F.col("_g").cast("string")).alias("_sid")))
    labelled = (pieces.join(chained, ["_k", "_c", "_ls"], "left")
                .withColumn("_sid", F.coalesce("_sid", F.concat_ws(
                    ":", F.lit("l"), F.col("_c").cast("string"), F.col("_ls").cast("string")))))
    out = labelled.groupBy("_k", "_sid").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_vals")))).cast("long").alias("distinct"))
    return out.select(F.col("_k").alias(key), F.timestamp_micros("_first").alias("session_start"),
                      F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"), "events", "distinct")
