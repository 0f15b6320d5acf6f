"""Applying changes to keyed tables, and keeping results current under deletes.

Structured Streaming treats every input row as an insert, so results over a
changelog are maintained with explicit patterns:

* ROW   - a row-wise transform of each image, then upsert/delete by key
          (:func:`apply_changes`).
* SUM   - signed totals (+1 add, -1 withdrawal) added to stored totals.
* GROUP - recompute only the groups a batch touches.
* FULL  - rerun the query on the snapshot and diff it (``retract``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changelog import POSITION


def last_change(events: DataFrame, fields: Sequence[str], key: str = "id",
                extra: Sequence[str] = ()) -> DataFrame:
    """Per key, its event of greatest position: ``key, _add``, the image and ``extra`` columns.

    One shuffle on ``key`` with map-side partial aggregation.
    """
    carried = [f for f in fields if f != key] + list(extra)
    best = F.max(F.struct(*[F.col(c) for c in POSITION], F.col("_add"),
                          *[F.col(c) for c in carried])).alias("_last")
    return (events.groupBy(key).agg(best)
            .select(F.col(key), F.col("_last._add").alias("_add"),
                    *[F.col("_last")[c].alias(c) for c in carried],
                    *[F.col("_last")[c].alias(c) for c in POSITION]))


def apply_changes(base: DataFrame, events: DataFrame, fields: Sequence[str],
                  key: str = "id") -> DataFrame:
    """Keyed upsert and delete: the last change per key replaces or removes its row.

    Keys without changes keep their ``base`` row. An anti join drops every
    touched key from ``base`` (a delete of an absent key is a no-op), and the
    adds are unioned back. Both sides are keyed on ``key``, so the join
    shuffles each side once by key; a small change set is broadcast by AQE.
    """
    last = last_change(events, fields, key)
    kept = base.select(*fields).join(last.select(key), on=key, how="left_anti")
    adds = last.filter(F.col("_add")).select(*fields)
    return kept.unionByName(adds)


def sign(add: Column) -> Column:
    """+1 for an added image, -1 for a withdrawn one."""
    return F.when(add, F.lit(1)).otherwise(F.lit(-1))


def retract(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows withdrawn (``_add`` false) and added (``_add`` true) from ``before`` to ``after``.

    Both sides are keyed on ``key``, so one full outer join on the key lines
    them up; keys and rows are compared with NULL equal to NULL. An
    unchanged row gives nothing, a changed row a withdrawal and an add.
    """
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_before"))
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_after"))
    cond = None
    for k in key:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    has_b = F.col("_before").isNotNull()
    has_a = F.col("_after").isNotNull()
    same = None
    for c in cols:
        e = F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
        same = e if same is None else same & e
    changed = j.filter(~(has_b & has_a & same))
    old = changed.filter(has_b).select(*[F.col(f"_b_{c}").alias(c) for c in cols], F.lit(False).alias("_add"))
    new = changed.filter(has_a).select(*[F.col(f"_a_{c}").alias(c) for c in cols], F.lit(True).alias("_add"))
    return old.unionByName(new)
