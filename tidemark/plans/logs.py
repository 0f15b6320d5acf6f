"""Queries over the raw answer change log: decoding, changelogs, audits.

All per-message work (JSON decoding, reasons, timestamps) is narrow and runs
in whole-stage code generation; the shuffles are the de-duplication of
copies (on the message id) and the report's own grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import ANSWER_FIELDS, decode_messages
from tidemark.operators.changelog import changelog_from_decoded, version_history
from tidemark.plans.common import AS_OF_DEFAULT, answer_events, answer_log, current_answers
from tidemark.plans.sql_views import (ANSWER_FIELDS_SQL, ANSWER_VIEWS, current_cte,
                                      decoded_cte, with_views)
from tidemark.sinks.quarantine import rejected

_CA = with_views(ANSWER_VIEWS)


def _decoded(spark: SparkSession, table_dir: str) -> DataFrame:
    return decode_messages(answer_log(spark, table_dir), ANSWER_FIELDS)


def first_deliveries(msgs: DataFrame) -> DataFrame:
    """Drop redeliveries: keep the least offset of each (partition, key, value).

    Copies of a message share its offset, so they collapse too. One shuffle
    on (partition, key, value); the message key is the row id, which spreads
    evenly.
    """
    w = Window.partitionBy("partition", "key", "value").orderBy("offset")
    return msgs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def decoded_envelopes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct JSON-object message as typed before/after images, op and commit time."""
    d = _decoded(spark, table_dir).filter(
        F.col("value").isNotNull() & (F.col("reason").isNull() | (F.col("reason") != "malformed_json")))
    return (d.select("partition", "offset", "log_time", "op", "commit_time", "before", "after")
            .dropDuplicates(["partition", "offset"]))


DECODED_ENVELOPES_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + f"""
SELECT partition, "offset", log_time, op, commit_time,
  CASE WHEN tb = 'OBJECT' THEN {{{', '.join(f"'{f}': j->>'$.before.{f}'" for f in ANSWER_FIELDS)}}} END AS before,
  CASE WHEN ta = 'OBJECT' THEN {{{', '.join(f"'{f}': j->>'$.after.{f}'" for f in ANSWER_FIELDS)}}} END AS after
FROM answer_msgs WHERE value IS NOT NULL AND (reason IS NULL OR reason <> 'malformed_json')"""


def answer_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per image of each valid change: inserts, update pairs and deletes."""
    ev = answer_events(spark, table_dir, dedupe=True)
    return ev.select(*ANSWER_FIELDS, "_kind", "_partition", "_offset", "_sub")


ANSWER_CHANGELOG_SQL = _CA + f"""
SELECT {ANSWER_FIELDS_SQL}, _kind, _partition, _offset, _sub FROM answer_events"""


def projected_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The enrichment query's columns of each change, with kind and position."""
    ev = answer_events(spark, table_dir, dedupe=True)
    return ev.select("id", "user_id", "type", "question_id", "_kind", "_partition", "_offset", "_sub")


PROJECTED_CHANGELOG_SQL = _CA + """
SELECT id, user_id, type, question_id, _kind, _partition, _offset, _sub FROM answer_events"""


def rejected_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages that cannot be applied, with the first reason that applies."""
    return rejected(_decoded(spark, table_dir))


REJECTED_MESSAGES_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + """
SELECT partition, "offset", key, value, reason FROM answer_msgs
WHERE value IS NOT NULL AND reason IS NOT NULL"""


def partition_offset_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Offset range, message count, gaps and last log time per topic partition."""
    log = answer_log(spark, table_dir)
    g = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("messages"), F.max("log_time").alias("last_log_time"))
    return g.select("topic", "partition", "first_offset", "last_offset", "messages",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                    "last_log_time")


PARTITION_OFFSET_PROGRESS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       max(log_time) AS last_log_time
FROM answer_log GROUP BY topic, partition"""


def duplicate_delivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per partition: rows, messages, repeated rows, redeliveries and tombstones.

    Three small aggregations, each with map-side partial aggregation: rows per
    partition, one row per message, and one row per (partition, key, value).
    """
    log = answer_log(spark, table_dir).select("partition", "offset", "key", "value")
    rows = log.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    msgs = log.dropDuplicates(["partition", "offset"])
    per_msg = msgs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("value").isNull().cast("long")).alias("tombstones"))
    groups = (msgs.filter(F.col("value").isNotNull())
              .groupBy("partition", "key", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("partition").agg(F.sum(F.col("n") - 1).alias("redeliveries")))
    out = rows.join(per_msg, "partition").join(groups, "partition", "left")
    return out.select("partition", "rows", "messages",
                      (F.col("rows") - F.col("messages")).alias("repeated_rows"),
                      F.coalesce("redeliveries", F.lit(0)).cast("long").alias("redeliveries"),
                      "tombstones")


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH msgs AS (SELECT DISTINCT partition, "offset", key, value FROM answer_log),
r AS (SELECT partition, count(*) AS rows FROM answer_log GROUP BY 1),
m AS (SELECT partition, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones
      FROM msgs GROUP BY 1),
g AS (SELECT partition, sum(n - 1) AS redeliveries FROM (
        SELECT partition, key, value, count(*) AS n FROM msgs WHERE value IS NOT NULL GROUP BY 1, 2, 3)
      GROUP BY 1)
SELECT r.partition, rows, messages, rows - messages AS repeated_rows,
       CAST(coalesce(redeliveries, 0) AS BIGINT) AS redeliveries, tombstones
FROM r JOIN m USING (partition) LEFT JOIN g USING (partition)"""


def late_changes(spark: SparkSession, table_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Valid changes that reached the log more than ``threshold_seconds`` after commit."""
    d = _decoded(spark, table_dir).filter(F.col("is_valid") & F.col("commit_time").isNotNull())
    delay_us = F.unix_micros("log_time") - F.unix_micros("commit_time")
    out = d.filter(delay_us > F.lit(threshold_seconds * 1_000_000)).select(
        "partition", "offset",
        F.when(F.col("after").isNotNull(), F.col("after.id")).otherwise(F.col("before.id")).alias("id"),
        "op", "commit_time", "log_time",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"))
    return out.dropDuplicates(["partition", "offset"])


LATE_CHANGES_SQL = _CA + """
SELECT partition, "offset", CASE WHEN ta = 'OBJECT' THEN j->>'$.after.id' ELSE j->>'$.before.id' END AS id,
       op, commit_time, log_time,
       CAST(floor((epoch_us(log_time) - epoch_us(commit_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM answer_valid
WHERE commit_time IS NOT NULL AND epoch_us(log_time) - epoch_us(commit_time) > CAST(3600000000 AS BIGINT)"""


def changes_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages per UTC hour of broker time and kind (op, tombstone or invalid)."""
    d = _decoded(spark, table_dir).dropDuplicates(["partition", "offset"])
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(F.col("is_valid"), F.col("op")).otherwise(F.lit("invalid")))
    return (d.select(F.date_trunc("hour", "log_time").alias("hour"), kind.alias("kind"))
            .groupBy("hour", "kind").agg(F.count(F.lit(1)).alias("messages")))


CHANGES_PER_HOUR_SQL = _CA + """
SELECT date_trunc('hour', log_time) AS hour,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN reason IS NULL THEN op ELSE 'invalid' END AS kind,
       count(*) AS messages
FROM answer_msgs GROUP BY 1, 2"""


def hot_users(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most change messages (redeliveries ignored) and their share.

    Counting per user is a partial aggregation, so a user holding a large
    share of all messages costs one row per task before the shuffle.
    """
    d = first_deliveries(_decoded(spark, table_dir).filter(F.col("is_valid")))
    user = F.when(F.col("after").isNotNull(), F.col("after.user_id")).otherwise(F.col("before.user_id"))
    counts = d.select(user.alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    order = [F.desc("messages"), F.asc_nulls_last("user_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "messages",
                      (F.col("messages") / total).alias("share"))


HOT_USERS_SQL = _CA + """
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS rn
                            FROM answer_valid) WHERE rn = 1)
, c AS (SELECT CASE WHEN ta = 'OBJECT' THEN j->>'$.after.user_id' ELSE j->>'$.before.user_id' END AS user_id,
               count(*) AS messages FROM firsts GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, messages, messages / (SELECT sum(messages) FROM c) AS share
FROM c ORDER BY messages DESC, user_id ASC NULLS LAST LIMIT 10"""


def answer_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version of every answer with the log times between which it was current."""
    d = first_deliveries(_decoded(spark, table_dir).filter(F.col("is_valid")))
    ev = changelog_from_decoded(d, ANSWER_FIELDS)
    h = version_history(ev, ANSWER_FIELDS)
    return h.select("id", "version", "user_id", "question_id", "value", "valid_from", "valid_to")


ANSWER_HISTORY_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + """
, firsts AS (SELECT partition, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS rn
    FROM answer_valid) WHERE rn = 1)
, ev AS (SELECT e.* FROM answer_events e JOIN firsts f ON e._partition = f.partition AND e._offset = f."offset")
, h AS (SELECT *, lead(_log_time) OVER w AS valid_to,
               sum(CASE WHEN _add THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
        FROM ev WINDOW w AS (PARTITION BY id ORDER BY _partition, _offset, _sub))
SELECT id, CAST(v AS INTEGER) AS version, user_id, question_id, value, _log_time AS valid_from, valid_to
FROM h WHERE _add"""


def answers_as_of(spark: SparkSession, table_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Answers as they stood at log time ``as_of`` (UTC); later messages have no effect."""
    return current_answers(spark, table_dir, as_of=as_of)


ANSWERS_AS_OF_SQL = with_views(
    decoded_cte("answer", "(SELECT * FROM answer_log WHERE log_time <= TIMESTAMPTZ '2026-03-15 00:00:00+00')",
                ANSWER_FIELDS),
    current_cte("answer", ANSWER_FIELDS, "current_answers")) + "SELECT * FROM current_answers"
