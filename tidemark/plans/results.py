"""Keyed result tables fed by the answer change log.

These queries run real jobs: the streaming enrichment job, keyed upserts and
deletes, column-mapped writes, taps and publishing. Each call works in a
fresh folder below the session's checkpoint folder (``spark.checkpoint.dir``)
and returns the resulting table read back with Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import ANSWER_FIELDS, QUESTION_FIELDS
from tidemark.operators.maintain import last_change, retract
from tidemark.plans.common import (AS_OF_DEFAULT, LOG_END_DEFAULT, answer_events,
                                   current_answers, questions)
from tidemark.plans.dimensions import ANSWERS_WITH_QUESTION_AS_LOGGED_SQL
from tidemark.plans.forms import FORM_EVENTS_VIEW
from tidemark.plans.sql_views import ANSWER_VIEWS, QUESTION_VIEWS, current_cte, decoded_cte, with_views
from tidemark.session import new_run_dir
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sinks.publish import publish
from tidemark.sinks.writes import clone_schema_table, insert_select, write_by_position
from tidemark.sources.tables import table_path
from tidemark.sources.topics import stream_log
from tidemark.streaming.cdc_job import (EnrichmentJob, answer_detail_as_logged_job, answer_detail_job,
                                        string_schema)
from tidemark.streaming.landing import FormEventLanding
from tidemark.streaming.select_job import FollowedTable, SelectJob, SelectToKeyedTable

ENRICHED_COLUMNS = ("id", "user_id", "type", "title")


def _job(spark: SparkSession, table_dir: str, name: str, with_options: bool = False, **kw) -> EnrichmentJob:
    return answer_detail_job(
        spark, table_path(table_dir, "answer_log"), table_path(table_dir, "questions"),
        new_run_dir(spark, name),
        options_path=table_path(table_dir, "options") if with_options else None, **kw)


def answer_detail(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship: stream the answer log into the keyed, bucketed answer_detail table."""
    return _job(spark, table_dir, "answer_detail").run().read()


QUARANTINED_MESSAGES_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + """
SELECT partition, "offset", key, value, reason FROM answer_msgs
WHERE value IS NOT NULL AND reason IS NOT NULL"""

ANSWER_DETAIL_SQL = with_views(ANSWER_VIEWS) + """
SELECT a.id, a.user_id, a.type, q.title FROM current_answers a LEFT JOIN questions q ON a.question_id = q.id"""


def quarantined_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the answer_detail job and return the messages it quarantined, with reasons.

    Rejected messages go to the quarantine table while the valid changes are
    applied to the result table in the same batches.
    """
    job = _job(spark, table_dir, "answer_detail_quarantine")
    job.run()
    return job.read_quarantine()


def answer_detail_with_option(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagship job with a second lookup: the chosen option's label."""
    return _job(spark, table_dir, "answer_detail_option", with_options=True).run().read()


ANSWER_DETAIL_WITH_OPTION_SQL = with_views(ANSWER_VIEWS) + """
SELECT a.id, a.user_id, a.type, q.title, o.require FROM current_answers a
LEFT JOIN questions q ON a.question_id = q.id LEFT JOIN options o ON a.option_id = o.id"""


def answer_detail_as_logged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the answer log into a keyed table, looking each change up in the
    question dimension as it stood when the change was logged."""
    job = answer_detail_as_logged_job(
        spark, table_path(table_dir, "answer_log"), table_path(table_dir, "questions"),
        table_path(table_dir, "question_log"), new_run_dir(spark, "answer_detail_as_logged"))
    return job.run().read()


ANSWER_DETAIL_AS_LOGGED_SQL = ANSWERS_WITH_QUESTION_AS_LOGGED_SQL


def enriched_answers(spark: SparkSession, table_dir: str, as_of: str | None = None) -> DataFrame:
    """Batch form of the enrichment: current answers (as of a log time) with titles."""
    ca = current_answers(spark, table_dir, as_of=as_of).select("id", "user_id", "type", "question_id")
    q = questions(spark, table_dir).select(F.col("id").alias("_qid"), "title")
    return ca.join(q, ca.question_id == q._qid, "left").select(*ENRICHED_COLUMNS)


def rebuilt_answer_detail(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drop the answer_detail table and refill it from the earliest offset.

    The table first holds an older state (the answers as of mid-month), which
    the rebuild discards; the refill uses a new checkpoint.
    """
    job = _job(spark, table_dir, "answer_detail_rebuild")
    job.create_table(if_exists="ignore")
    job.table.overwrite(enriched_answers(spark, table_dir, as_of=AS_OF_DEFAULT))
    return job.rebuild().read()


def bucketed_answer_detail(spark: SparkSession, table_dir: str) -> DataFrame:
    """The answer_detail table with each row's hash bucket (16 buckets of id)."""
    return _job(spark, table_dir, "answer_detail_buckets").run().read_with_bucket()


def stamped_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current answers stamped with the processing time of the batch that wrote them."""
    job = EnrichmentJob(spark, table_path(table_dir, "answer_log"), new_run_dir(spark, "proctime"),
                        lookups=[], select=["id", "user_id", "type"], stamps=["proctime"])
    return job.run().read()


def mapped_answer_detail(spark: SparkSession, table_dir: str,
                         columns: str = "id,user_id,type,title") -> DataFrame:
    """Write the enriched answers into a target table by a comma-separated column list."""
    target = clone_schema_table(spark, string_schema(ENRICHED_COLUMNS), [], f"{new_run_dir(spark, 'mapped')}/table")
    write_by_position(enriched_answers(spark, table_dir), target, columns)
    return spark.read.schema(target.schema).parquet(target.path)


def inserted_answer_detail(spark: SparkSession, table_dir: str) -> DataFrame:
    """INSERT INTO an existing, empty table from the enrichment query; the table is new for each run."""
    name = f"answer_detail_{uuid.uuid4().hex}"
    location = f"{new_run_dir(spark, 'insert_select')}/{name}"
    spark.sql(f"CREATE TABLE {name} (id STRING, user_id STRING, type STRING, title STRING) "
              f"USING parquet LOCATION '{location}'")
    insert_select(spark, name, enriched_answers(spark, table_dir))
    return spark.table(name)


def _state_at(spark: SparkSession, table_dir: str, t: str, run: str) -> KeyedTable:
    """A keyed answers table holding the state as of log time ``t`` (batch 0)."""
    table = KeyedTable(spark, f"{new_run_dir(spark, run)}/table", string_schema(ANSWER_FIELDS))
    table.create()
    ev = answer_events(spark, table_dir, dedupe=False, as_of=t)
    table.commit(last_change(ev, ANSWER_FIELDS), batch_id=0)
    return table


def upserted_answers(spark: SparkSession, table_dir: str, t1: str = AS_OF_DEFAULT) -> DataFrame:
    """Start from the answers as of ``t1`` and apply every later change as upserts and deletes."""
    table = _state_at(spark, table_dir, t1, "keyed_upsert")
    later = answer_events(spark, table_dir, dedupe=False).filter(F.col("_log_time") > F.to_timestamp(F.lit(t1)))
    table.commit(last_change(later, ANSWER_FIELDS), batch_id=1)
    return table.read()


UPSERTED_ANSWERS_SQL = with_views(ANSWER_VIEWS) + "SELECT * FROM current_answers"


def answers_after_deletes(spark: SparkSession, table_dir: str, t1: str = AS_OF_DEFAULT) -> DataFrame:
    """The answers as of ``t1`` with the keys deleted (op d) after ``t1`` removed."""
    table = _state_at(spark, table_dir, t1, "keyed_delete")
    ev = answer_events(spark, table_dir, dedupe=False)
    deletes = ev.filter((F.col("_kind") == "-D") & (F.col("_log_time") > F.to_timestamp(F.lit(t1))))
    table.commit(deletes.select(*ANSWER_FIELDS, "_add", "_partition", "_offset", "_sub"),
                 batch_id=1, force=True)
    return table.read()


def _answers_until_sql(prefix: str, t: str) -> str:
    """CTEs for the current answers from messages with log_time at most ``t``."""
    src = f"(SELECT * FROM answer_log WHERE log_time <= TIMESTAMPTZ '{t}+00')"
    return (decoded_cte(prefix, src, ANSWER_FIELDS) + ","
            + current_cte(prefix, ANSWER_FIELDS, f"{prefix}_answers"))


ANSWERS_AFTER_DELETES_SQL = with_views(_answers_until_sql("t1", AS_OF_DEFAULT), ANSWER_VIEWS) + """
SELECT * FROM t1_answers WHERE id NOT IN (
  SELECT id FROM answer_events WHERE _kind = '-D' AND _log_time > TIMESTAMPTZ '2026-03-15 00:00:00+00')"""


def answer_detail_changes(spark: SparkSession, table_dir: str, t1: str = AS_OF_DEFAULT,
                          t2: str = LOG_END_DEFAULT) -> DataFrame:
    """Rows withdrawn and added in the enriched answers between log times ``t1`` and ``t2``."""
    return retract(enriched_answers(spark, table_dir, as_of=t1),
                   enriched_answers(spark, table_dir, as_of=t2), ["id"])


def _enriched_sql(prefix: str, t: str) -> str:
    return (_answers_until_sql(prefix, t) + f""",
{prefix}_r AS (SELECT a.id, a.user_id, a.type, q.title FROM {prefix}_answers a
               LEFT JOIN questions q ON a.question_id = q.id)""")


ANSWER_DETAIL_CHANGES_SQL = with_views(_enriched_sql("r1", AS_OF_DEFAULT), _enriched_sql("r2", LOG_END_DEFAULT)) + """
SELECT *, FALSE AS _add FROM (SELECT * FROM r1_r EXCEPT SELECT * FROM r2_r)
UNION ALL
SELECT *, TRUE AS _add FROM (SELECT * FROM r2_r EXCEPT SELECT * FROM r1_r)"""


def published_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The enriched answer changes as JSON messages keyed by id, written to a folder."""
    rows = answer_detail_changes(spark, table_dir)
    msgs = rows.select(
        F.to_json(F.struct("id")).alias("key"),
        F.to_json(F.struct(*ENRICHED_COLUMNS, "_add"), {"ignoreNullFields": "false"}).alias("value"))
    out = f"{new_run_dir(spark, 'publish')}/messages"
    publish(msgs, out)
    return spark.read.schema("key string, value string").parquet(out)


def tapped_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the decoded changelog into a debug table cloned from the answers schema."""
    tap = clone_schema_table(spark, string_schema(ANSWER_FIELDS),
                             [("kind", T.StringType()), ("partition", T.IntegerType()),
                              ("offset", T.LongType()), ("sub", T.IntegerType())],
                             f"{new_run_dir(spark, 'tap')}/tap")
    ev = answer_events(spark, table_dir, dedupe=True).select(
        *ANSWER_FIELDS, F.col("_kind").alias("kind"), F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"), F.col("_sub").alias("sub"))
    ev.select(*[f.name for f in tap.fields]).write.mode("append").parquet(tap.path)
    return spark.read.schema(tap.schema).parquet(tap.path)


TAPPED_CHANGELOG_SQL = with_views(ANSWER_VIEWS) + """
SELECT id, user_id, questionnaire_id, type, question_id, option_id, value, created_at, updated_at, schedule_id,
       _kind AS kind, _partition AS partition, _offset AS "offset", _sub AS sub FROM answer_events"""


def replayed_topic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replay the answer topic as a stream from its first message; copies collapse."""
    from tidemark.streaming.replay import replay_topic
    return replay_topic(spark, table_path(table_dir, "answer_log"), new_run_dir(spark, "replay"))


REPLAYED_TOPIC_SQL = 'SELECT DISTINCT topic, partition, "offset", log_time, key, value FROM answer_log'


def landed_form_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land the form event stream: one row per event id, partitioned by day."""
    return FormEventLanding(spark, table_path(table_dir, "form_events"), new_run_dir(spark, "landing")).run()


LANDED_FORM_EVENTS_SQL = (with_views(FORM_EVENTS_VIEW) + "SELECT event_id, user_id, questionnaire_id, schedule_id, "
                          'event, event_time, os, app, page, duration_ms, partition, "offset", log_time, '
                          "CAST(log_time AS DATE) AS day FROM fe")


def streamed_form_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the form event topic as a stream of typed events (first arrival per id)."""
    return landed_form_events(spark, table_dir).drop("day")


FLAGSHIP_SELECT = ("SELECT a.id, a.user_id, a.type, q.title FROM answers a "
                   "LEFT JOIN questions q ON a.question_id = q.id")
STATUS_SELECT = ("SELECT a.questionnaire_id, q.status, count(*) AS answers, count(DISTINCT a.user_id) AS users "
                 "FROM answers a LEFT JOIN questions q ON a.question_id = q.id GROUP BY a.questionnaire_id, q.status")


def select_job(spark: SparkSession, table_dir: str, root: str, select: SelectToKeyedTable, **kw) -> SelectJob:
    """Follow the answer and question logs and keep ``select`` over ``answers`` and ``questions`` current."""
    return SelectJob(spark, root, select, {
        "answers": FollowedTable(table_path(table_dir, "answer_log"), ANSWER_FIELDS),
        "questions": FollowedTable(table_path(table_dir, "question_log"), QUESTION_FIELDS, questions(spark, table_dir))}, **kw)


def maintained_select(spark: SparkSession, table_dir: str, select_sql: str = FLAGSHIP_SELECT,
                      columns: str = "id,user_id,type,title") -> DataFrame:
    """Keep the result of a caller's SELECT current in an existing keyed table.

    The answer and question logs are streamed. After each batch the SELECT runs over both tables as
    they stand (``answers``, ``questions``); only withdrawn and added rows are committed.
    """
    root = new_run_dir(spark, "select")
    target = KeyedTable(spark, f"{root}/table", string_schema(parse_list(columns))).create()
    return select_job(spark, table_dir, f"{root}/job", SelectToKeyedTable(spark, select_sql, target, columns)).run().read()


def select_changes_per_day(spark: SparkSession, table_dir: str, select_sql: str = STATUS_SELECT,
                           schema: str = "questionnaire_id string, status string, answers long, users long",
                           key: tuple[str, ...] = ("questionnaire_id", "status")) -> DataFrame:
    """What each day's changes withdrew from and added to a SELECT over answers and questions.

    By default: answers and users by questionnaire and status of the question.
    """
    root, types = new_run_dir(spark, "select-feed"), T.StructType.fromDDL(schema)
    target = KeyedTable(spark, f"{root}/table", types, key=key).create()
    job = select_job(spark, table_dir, f"{root}/job", SelectToKeyedTable(spark, select_sql, target, ",".join(types.names)), feed=True)
    job.run()
    return job.feed.read().withColumnRenamed("added", "_add")


SELECT_CHANGES_PER_DAY_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS),
                                        decoded_cte("question", "question_log", QUESTION_FIELDS)) + """
, days AS (SELECT DISTINCT CAST(log_time AS DATE) AS day FROM (SELECT log_time FROM answer_log UNION ALL SELECT log_time FROM question_log)),
a AS (SELECT * FROM (
  SELECT d.day, e.*, row_number() OVER (PARTITION BY d.day, id ORDER BY _partition DESC, _offset DESC, _sub DESC) AS rn
  FROM days d JOIN answer_events e ON CAST(e._log_time AS DATE) <= d.day) WHERE rn = 1 AND _add),
ql AS (SELECT * FROM (
  SELECT d.day, e.*, row_number() OVER (PARTITION BY d.day, id ORDER BY _partition DESC, _offset DESC, _sub DESC) AS rn
  FROM days d JOIN question_events e ON CAST(e._log_time AS DATE) <= d.day) WHERE rn = 1),
q AS (SELECT day, id, status FROM ql WHERE _add
      UNION ALL SELECT d.day, q.id, q.status FROM days d, questions q WHERE (d.day, q.id) NOT IN (SELECT (day, id) FROM ql)),
r AS (SELECT a.day, a.questionnaire_id, q.status, count(*) AS answers, count(DISTINCT a.user_id) AS users
      FROM a LEFT JOIN q ON q.day = a.day AND q.id = a.question_id GROUP BY ALL),
nxt AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day, lag(day) OVER (ORDER BY day) AS last_day FROM days)
SELECT n.next_day AS day, r.questionnaire_id, r.status, r.answers, r.users, FALSE AS _add FROM r JOIN nxt n ON n.day = r.day
WHERE n.next_day IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r s WHERE s.day = n.next_day AND s.questionnaire_id IS NOT DISTINCT FROM r.questionnaire_id
  AND s.status IS NOT DISTINCT FROM r.status AND s.answers = r.answers AND s.users = r.users)
UNION ALL
SELECT r.day, r.questionnaire_id, r.status, r.answers, r.users, TRUE FROM r JOIN nxt n ON n.day = r.day
WHERE NOT EXISTS (SELECT 1 FROM r s WHERE s.day = n.last_day AND s.questionnaire_id IS NOT DISTINCT FROM r.questionnaire_id
  AND s.status IS NOT DISTINCT FROM r.status AND s.answers = r.answers AND s.users = r.users)"""


def parse_list(columns: str) -> list[str]:
    return [c.strip() for c in columns.split(",")]

# The rebuilt, column-mapped and inserted tables all hold the enriched current answers.
REBUILT_ANSWER_DETAIL_SQL = ANSWER_DETAIL_SQL
MAPPED_ANSWER_DETAIL_SQL = ANSWER_DETAIL_SQL
INSERTED_ANSWER_DETAIL_SQL = ANSWER_DETAIL_SQL
MAINTAINED_SELECT_SQL = with_views(ANSWER_VIEWS, QUESTION_VIEWS) + """
SELECT a.id, a.user_id, a.type, q.title FROM current_answers a LEFT JOIN current_questions q ON a.question_id = q.id"""


# -- the table's state at several cuts of the log ------------------------------------------

WEEKLY_CUTS = ("2026-03-08 00:00:00", "2026-03-15 00:00:00", "2026-03-22 00:00:00", "2026-03-29 00:00:00")


def answer_detail_at_cuts(spark: SparkSession, table_dir: str, cuts: Sequence[str] = WEEKLY_CUTS) -> DataFrame:
    """The answer_detail table after each of several batches, cut at log times (UTC text, ascending).

    The log is streamed once; each part of it is applied to the table that the
    part before left, and the whole table is written out under the batch's number.
    """
    states = new_run_dir(spark, "answer-states")
    job = _job(spark, table_dir, "answer_detail_at_cuts")
    number = F.lit(len(cuts) + 1)
    for i, cut in reversed(list(enumerate(cuts, 1))):
        number = F.when(F.col("log_time") <= F.to_timestamp(F.lit(cut)), i).otherwise(number)

    def apply_parts(log: DataFrame, _: int) -> None:
        for i in range(1, len(cuts) + 2):
            job.process_batch(log.filter(number == i), i)
            job.table.read().write.mode("overwrite").parquet(f"{states}/batch={i}")

    job.create_table()
    # Without a limit on files, the stream delivers the whole log at once.
    (stream_log(spark, job.log_path).writeStream.foreachBatch(apply_parts).option("checkpointLocation", job.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.schema(T.StructType([*job.table.schema.fields, T.StructField("batch", T.IntegerType())])).parquet(states)
            .select("batch", *ENRICHED_COLUMNS))


ANSWER_DETAIL_AT_CUTS_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + f"""
, cuts AS (SELECT unnest(range(1, {len(WEEKLY_CUTS) + 2})) AS batch, unnest([{", ".join(f"TIMESTAMP '{c}'" for c in WEEKLY_CUTS)}, NULL]) AS t),
last AS (
  SELECT c.batch, e.* FROM cuts c JOIN answer_events e ON c.t IS NULL OR e._log_time <= c.t
  QUALIFY row_number() OVER (PARTITION BY c.batch, e.id ORDER BY _partition DESC, _offset DESC, _sub DESC) = 1)
SELECT CAST(l.batch AS INTEGER) AS batch, l.id, l.user_id, l.type, q.title FROM last l LEFT JOIN questions q ON q.id = l.question_id WHERE _add"""
