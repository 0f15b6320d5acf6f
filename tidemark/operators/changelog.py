"""Changelogs and snapshots derived from a decoded change log.

* :func:`changelog` - one row per event (image) of each valid message.
* :func:`current_rows` - the last event per row id; kept when it is an add.
* :func:`daily_states` - rows as they stood at the end of each day.
* :func:`version_history` - every version of every row with its validity span.

Exact repeated rows of a message (equal ``partition, offset``) carry equal
content, so operators that take a maximum per key need no de-duplication
first; only operators that count events drop the copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_messages, event_images, is_add

POSITION = ("_partition", "_offset", "_sub")


def valid_changes(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decoded valid change messages (copies not yet removed)."""
    return decode_messages(log, fields).filter(F.col("is_valid"))


def changelog_from_decoded(msgs: DataFrame, fields: Sequence[str],
                           keep: Sequence[str] = ()) -> DataFrame:
    """Events of already decoded valid messages (see :func:`changelog`)."""
    ev = msgs.select(
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("log_time").alias("_log_time"),
        F.col("commit_time").alias("_commit_time"),
        *[F.col(k) for k in keep],
        F.inline(event_images()),
    )
    return ev.select(
        *[F.col("image")[f].alias(f) for f in fields],
        "_kind", "_partition", "_offset", "_sub",
        is_add(F.col("_kind")).alias("_add"),
        "_log_time", "_commit_time", *keep,
    )


def changelog(log: DataFrame, fields: Sequence[str], dedupe: bool = True,
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per event of the valid messages of ``log``.

    Columns: the image ``fields``, ``_kind``, ``_partition``, ``_offset``,
    ``_sub``, ``_add``, ``_log_time``, ``_commit_time`` and any ``keep``
    columns of the message. With ``dedupe`` the copies of a message yield one
    set of events (one shuffle on the position); without it, downstream
    operators must be insensitive to copies (maxima, distinct sets).
    """
    out = changelog_from_decoded(valid_changes(log, fields), fields, keep)
    if dedupe:
        out = out.dropDuplicates(list(POSITION))
    return out


def current_rows(events: DataFrame, fields: Sequence[str], key: str = "id",
                 extra: Sequence[str] = ()) -> DataFrame:
    """For each ``key``, its event with the greatest position; kept if an add.

    One shuffle on ``key`` with map-side partial aggregation: each task first
    reduces its events to one candidate per key, so a key with many changes
    (or copies) sends one row per task across the network. The result has
    ``fields`` plus any ``extra`` event columns (e.g. ``_log_time``).
    """
    carried = [f for f in fields if f != key] + list(extra)
    best = F.max(F.struct(*[F.col(c) for c in POSITION], F.col("_add"),
                          *[F.col(c) for c in carried])).alias("_last")
    last = events.groupBy(key).agg(best)
    return (last.filter(F.col("_last._add"))
            .select(*[F.col(key) if f == key else F.col("_last")[f].alias(f) for f in fields],
                    *[F.col("_last")[c].alias(c) for c in extra]))


def version_history(events: DataFrame, fields: Sequence[str], key: str = "id") -> DataFrame:
    """Every version of every row: each add opens one, the key's next event closes it.

    ``valid_from`` is the add's log time, ``valid_to`` the log time of the next
    event of the same key (NULL while current); ``version`` numbers the adds
    of a key 1, 2, ... by position. Events must already be de-duplicated.

    The window is partitioned by row id, which the data spreads evenly (one
    id is one database row), so no partition grows with the table.
    """
    order = [F.col(c) for c in POSITION]
    w = Window.partitionBy(key).orderBy(*order)
    with_next = (events
                 .withColumn("valid_to", F.lead("_log_time").over(w))
                 .withColumn("_adds", F.sum(F.col("_add").cast("int")).over(
                     w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (with_next.filter(F.col("_add"))
            .select(F.col(key), F.col("_adds").cast("int").alias("version"),
                    *[F.col(f) for f in fields if f != key],
                    F.col("_log_time").alias("valid_from"), "valid_to"))


def daily_states(events: DataFrame, fields: Sequence[str], key: str = "id") -> DataFrame:
    """Each row as it stood at the end of the UTC days on which it had events.

    Columns: ``fields``, ``_add`` (false where the row was gone), ``day`` and
    ``until``, the row's next such day (NULL for the last). Between the two days the row stood
    unchanged. Of all events up to a day's end the one of greatest position
    counts, even if an event of lesser position was logged later.
    """
    carried = [f for f in fields if f != key]
    last = F.max(F.struct(*[F.col(c) for c in POSITION], F.col("_add"), *[F.col(c) for c in carried])).alias("_last")
    days = Window.partitionBy(key).orderBy("day")
    state = F.col("_state")
    return (events.groupBy(key, F.to_date("_log_time").alias("day")).agg(last)
            .withColumn("until", F.lead("day").over(days))
            .withColumn("_state", F.max("_last").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select(*[F.col(key) if f == key else state[f].alias(f) for f in fields], state["_add"].alias("_add"), "day", "until"))
