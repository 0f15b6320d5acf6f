"""Queries over the insert-only form event stream, alone and with answers.

Form events are plain JSON messages; an event is identified by
``event_id`` and may be delivered more than once. :func:`form_events`
decodes them and keeps the first arrival of each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import ANSWER_FIELDS, decode_messages, with_object
from tidemark.operators.windows import (count_in_lookback, interval_pairs, previous_and_first,
                                        running_count, sessionize)
from tidemark.plans.common import answer_log, current_answers, form_event_log
from tidemark.plans.logs import first_deliveries
from tidemark.plans.sql_views import ANSWER_VIEWS, with_views

# Scalars are declared as text so that an odd value never spoils the record;
# ``device`` is kept as raw JSON text and decoded separately for the same reason.
FORM_EVENT_SCHEMA = T.StructType([
    T.StructField(n, T.StringType()) for n in
    ("event_id", "user_id", "questionnaire_id", "schedule_id", "event", "event_time",
     "device", "page", "duration_ms")])
DEVICE_SCHEMA = T.StructType([T.StructField("os", T.StringType()), T.StructField("app", T.StringType())])

FORM_EVENT_COLUMNS = ("event_id", "user_id", "questionnaire_id", "schedule_id", "event", "event_time",
                      "os", "app", "page", "duration_ms", "partition", "offset", "log_time")


def event_time(text: Column) -> Column:
    """ISO-8601 text with a date, or a number of epoch milliseconds, as a UTC timestamp; else NULL."""
    return (F.when(text.rlike(r"^-?[0-9]+$"), F.timestamp_millis(text.try_cast("bigint")))
            .when(text.rlike(r"^\s*[0-9]{4}-[0-9]"), F.try_to_timestamp(text)))


def decode_form_messages(log: DataFrame) -> DataFrame:
    """Per message: typed event fields, ``is_event`` (JSON object with event_id)."""
    d = with_object(log, FORM_EVENT_SCHEMA, "_j")
    eid = F.col("_j.event_id").try_cast("bigint")
    dev = F.from_json(F.col("_j.device"), DEVICE_SCHEMA)
    return d.select(
        eid.alias("event_id"), F.col("_j.user_id").alias("user_id"),
        F.col("_j.questionnaire_id").alias("questionnaire_id"),
        F.col("_j.schedule_id").alias("schedule_id"), F.col("_j.event").alias("event"),
        event_time(F.col("_j.event_time")).alias("event_time"),
        dev["os"].alias("os"), dev["app"].alias("app"),
        F.col("_j.page").try_cast("int").alias("page"),
        F.col("_j.duration_ms").try_cast("bigint").alias("duration_ms"),
        "partition", "offset", "log_time", "value",
        eid.isNotNull().alias("is_event"))


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """One row per event id: the message with the least (log_time, partition, offset).

    ``min`` of a struct led by the arrival order, with map-side partial
    aggregation, so repeated deliveries collapse before the shuffle.
    """
    carried = [c for c in decoded.columns if c not in ("event_id", "log_time", "partition", "offset")]
    best = F.min(F.struct("log_time", "partition", "offset", *carried)).alias("_f")
    g = decoded.filter("is_event").groupBy("event_id").agg(best)
    return g.select("event_id", *[F.col("_f")[c].alias(c) for c in decoded.columns if c != "event_id"])


def form_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The form events: first arrival of each event id, typed."""
    return first_arrivals(decode_form_messages(form_event_log(spark, table_dir))).select(*FORM_EVENT_COLUMNS)


def _lower_event(df: DataFrame) -> DataFrame:
    return df.withColumn("event", F.lower("event"))


FORM_EVENTS_VIEW = """
fe_raw AS (SELECT DISTINCT partition, "offset", log_time, key, value FROM form_events),
fe_j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM fe_raw),
fe_p AS (SELECT *, TRY_CAST(j->>'$.event_id' AS BIGINT) AS event_id FROM fe_j),
fe_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
             ORDER BY log_time, partition, "offset") AS rn FROM fe_p WHERE event_id IS NOT NULL) WHERE rn = 1),
fe AS (SELECT event_id, j->>'$.user_id' AS user_id, j->>'$.questionnaire_id' AS questionnaire_id,
              j->>'$.schedule_id' AS schedule_id, j->>'$.event' AS event,
              CASE WHEN regexp_matches(j->>'$.event_time', '^-?[0-9]+$')
                   THEN make_timestamp(CAST(j->>'$.event_time' AS BIGINT) * 1000)
                   ELSE TRY_CAST(TRY_CAST(j->>'$.event_time' AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_time,
              j->>'$.device.os' AS os, j->>'$.device.app' AS app,
              TRY_CAST(j->>'$.page' AS INTEGER) AS page, TRY_CAST(j->>'$.duration_ms' AS BIGINT) AS duration_ms,
              partition, "offset", log_time, value
       FROM fe_first)"""

FORM_EVENTS_SQL = with_views(FORM_EVENTS_VIEW) + "SELECT " + ", ".join(
    '"offset"' if c == "offset" else c for c in FORM_EVENT_COLUMNS) + " FROM fe"


def first_deliveries_by_event(spark: SparkSession, table_dir: str) -> DataFrame:
    """First arrival of each event id as the raw message (value unchanged)."""
    d = first_arrivals(decode_form_messages(form_event_log(spark, table_dir)))
    return d.select("event_id", "partition", "offset", "log_time", "value")


FIRST_DELIVERIES_BY_EVENT_SQL = with_views(FORM_EVENTS_VIEW) + 'SELECT event_id, partition, "offset", log_time, value FROM fe'


def hourly_event_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events and distinct users per one-hour event-time window and event type."""
    fe = _lower_event(form_events(spark, table_dir)).filter(F.col("event_time").isNotNull())
    g = fe.groupBy(F.window("event_time", "1 hour").alias("w"), "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event", "events", "users")


HOURLY_EVENT_COUNTS_SQL = with_views(FORM_EVENTS_VIEW) + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       lower(event) AS event, count(*) AS events, count(DISTINCT user_id) AS users
FROM fe WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""


def _creations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid create messages (redeliveries ignored) with commit time."""
    d = decode_messages(answer_log(spark, table_dir), ANSWER_FIELDS).filter(
        F.col("is_valid") & (F.col("op") == "c"))
    return first_deliveries(d)


def sliding_creations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer creations per questionnaire in 1-hour windows sliding every 15 minutes."""
    c = _creations(spark, table_dir).filter(F.col("commit_time").isNotNull()).select(
        "commit_time", F.col("after.questionnaire_id").alias("questionnaire_id"))
    g = c.groupBy(F.window("commit_time", "1 hour", "15 minutes").alias("w"), "questionnaire_id").agg(
        F.count(F.lit(1)).alias("creations"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "questionnaire_id", "creations")


SLIDING_CREATIONS_SQL = with_views(ANSWER_VIEWS) + """
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS rn
             FROM answer_valid WHERE op = 'c') WHERE rn = 1 AND commit_time IS NOT NULL)
, c AS (SELECT commit_time, j->>'$.after.questionnaire_id' AS questionnaire_id,
               time_bucket(INTERVAL 15 MINUTE, commit_time) AS b FROM firsts)
, w AS (SELECT b - (k * INTERVAL 15 MINUTE) AS window_start, questionnaire_id FROM c, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, questionnaire_id, count(*) AS creations
FROM w GROUP BY 1, 2, 3"""


def user_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's sessions: events separated by at least 30 minutes of inactivity.

    Sessions are built in parts of equal size and stitched across their edges
    (see :func:`tidemark.operators.windows.sessionize`), so a very active
    user is spread over many tasks.
    """
    fe = form_events(spark, table_dir).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    s = sessionize(fe, "user_id", "event_time", 1800, "questionnaire_id")
    return s.withColumnRenamed("distinct", "questionnaires")


USER_SESSIONS_SQL = with_views(FORM_EVENTS_VIEW) + """
, e AS (SELECT user_id, event_time, questionnaire_id FROM fe WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
, g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                         OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= INTERVAL 30 MINUTE
                       THEN 1 ELSE 0 END AS brk FROM e)
, s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT questionnaire_id) AS questionnaires
FROM s GROUP BY user_id, sid"""


def questionnaire_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct users who opened, started, submitted and who hold a current answer.

    Both sides are reduced to per-questionnaire counts first; the union and
    one aggregation then line them up (NULL questionnaire is a group).
    """
    fe = _lower_event(form_events(spark, table_dir))

    def users_with(ev: str) -> Column:
        return F.count_distinct(F.when(F.col("event") == ev, F.col("user_id")))

    e = fe.groupBy("questionnaire_id").agg(
        users_with("open").alias("opened"), users_with("start").alias("started"),
        users_with("submit").alias("submitted")).withColumn("answered", F.lit(None).cast("long"))
    a = (current_answers(spark, table_dir).groupBy("questionnaire_id")
         .agg(F.count_distinct("user_id").alias("answered"))
         .select("questionnaire_id", *[F.lit(None).cast("long").alias(c) for c in ("opened", "started", "submitted")],
                 "answered"))
    u = e.unionByName(a).groupBy("questionnaire_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("opened", "started", "submitted", "answered")])
    return u


QUESTIONNAIRE_FUNNEL_SQL = with_views(FORM_EVENTS_VIEW, ANSWER_VIEWS) + """
, e AS (SELECT questionnaire_id,
          count(DISTINCT CASE WHEN lower(event) = 'open' THEN user_id END) AS opened,
          count(DISTINCT CASE WHEN lower(event) = 'start' THEN user_id END) AS started,
          count(DISTINCT CASE WHEN lower(event) = 'submit' THEN user_id END) AS submitted
        FROM fe GROUP BY 1)
, a AS (SELECT questionnaire_id, count(DISTINCT user_id) AS answered FROM current_answers GROUP BY 1)
, k AS (SELECT questionnaire_id FROM e UNION SELECT questionnaire_id FROM a)
SELECT k.questionnaire_id, coalesce(e.opened, 0) AS opened, coalesce(e.started, 0) AS started,
       coalesce(e.submitted, 0) AS submitted, coalesce(a.answered, 0) AS answered
FROM k LEFT JOIN e ON k.questionnaire_id IS NOT DISTINCT FROM e.questionnaire_id
LEFT JOIN a ON k.questionnaire_id IS NOT DISTINCT FROM a.questionnaire_id"""


def approx_daily_reach(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per questionnaire and UTC day (HyperLogLog++).

    A sketch takes kilobytes even for a few users, so the users are brought
    together by questionnaire and day first and no sketch is ever shuffled.
    """
    fe = form_events(spark, table_dir).filter(
        F.col("user_id").isNotNull() & F.col("questionnaire_id").isNotNull() & F.col("event_time").isNotNull())
    users = fe.select("questionnaire_id", F.to_date("event_time").alias("day"), "user_id").distinct()
    # With a text among its aggregates Spark sorts the rows and holds one sketch at a time;
    # its hash aggregate would hold those of all groups.
    return (users.repartition("questionnaire_id", "day").groupBy(F.col("questionnaire_id").alias("_group"), "day")
            .agg(F.first("questionnaire_id").alias("questionnaire_id"),
                 F.approx_count_distinct("user_id", rsd).alias("users_est"))
            .select("questionnaire_id", "day", "users_est"))


def _pairs(df: DataFrame) -> DataFrame:
    return df.select("user_id", "questionnaire_id").distinct()


def answer_and_event_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """(user, questionnaire) pairs seen in current answers or form events, with where.

    A union with source flags and one aggregation, rather than a full outer
    join: NULL ids group together and nothing is joined on a hot user.
    """
    a = current_answers(spark, table_dir).select("user_id", "questionnaire_id",
                                                 F.lit(True).alias("in_answers"), F.lit(False).alias("in_events"))
    e = form_events(spark, table_dir).select("user_id", "questionnaire_id",
                                             F.lit(False).alias("in_answers"), F.lit(True).alias("in_events"))
    return a.unionByName(e).groupBy("user_id", "questionnaire_id").agg(
        F.max("in_answers").alias("in_answers"), F.max("in_events").alias("in_events"))


ANSWER_AND_EVENT_PAIRS_SQL = with_views(FORM_EVENTS_VIEW, ANSWER_VIEWS) + """
SELECT user_id, questionnaire_id, bool_or(a) AS in_answers, bool_or(e) AS in_events FROM (
  SELECT user_id, questionnaire_id, TRUE AS a, FALSE AS e FROM current_answers
  UNION ALL SELECT user_id, questionnaire_id, FALSE, TRUE FROM fe) GROUP BY 1, 2"""


def submitted_and_answered(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs with a submit event and at least one current answer (null-safe INTERSECT)."""
    subs = _pairs(_lower_event(form_events(spark, table_dir)).filter(F.col("event") == "submit"))
    return subs.intersect(_pairs(current_answers(spark, table_dir)))


SUBMITTED_AND_ANSWERED_SQL = with_views(FORM_EVENTS_VIEW, ANSWER_VIEWS) + """
SELECT user_id, questionnaire_id FROM fe WHERE lower(event) = 'submit'
INTERSECT SELECT user_id, questionnaire_id FROM current_answers"""


def abandoned_forms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs that opened a questionnaire but hold no current answer in it (null-safe EXCEPT)."""
    opens = _pairs(_lower_event(form_events(spark, table_dir)).filter(F.col("event") == "open"))
    return opens.subtract(_pairs(current_answers(spark, table_dir)))


ABANDONED_FORMS_SQL = with_views(FORM_EVENTS_VIEW, ANSWER_VIEWS) + """
SELECT user_id, questionnaire_id FROM fe WHERE lower(event) = 'open'
EXCEPT SELECT user_id, questionnaire_id FROM current_answers"""


def starts_to_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each start event paired with the same user's creations in the same
    questionnaire within two hours after it (time-bucketed interval join)."""
    starts = (_lower_event(form_events(spark, table_dir))
              .filter((F.col("event") == "start") & F.col("user_id").isNotNull()
                      & F.col("questionnaire_id").isNotNull() & F.col("event_time").isNotNull())
              .select("event_id", "user_id", "questionnaire_id", F.col("event_time").alias("start_time")))
    made = _creations(spark, table_dir).filter(F.col("commit_time").isNotNull()).select(
        F.col("after.id").alias("answer_id"), F.col("after.user_id").alias("_u"),
        F.col("after.questionnaire_id").alias("_q"), F.col("commit_time").alias("answered_time"))
    j = interval_pairs(starts, made, [("user_id", "_u"), ("questionnaire_id", "_q")],
                       "start_time", "answered_time", 7200)
    return j.select("event_id", "answer_id", "user_id", "questionnaire_id", "start_time", "answered_time")


STARTS_TO_ANSWERS_SQL = with_views(FORM_EVENTS_VIEW, ANSWER_VIEWS) + """
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS rn
             FROM answer_valid WHERE op = 'c') WHERE rn = 1 AND commit_time IS NOT NULL)
, c AS (SELECT j->>'$.after.id' AS answer_id, j->>'$.after.user_id' AS u,
               j->>'$.after.questionnaire_id' AS q, commit_time FROM firsts)
SELECT s.event_id, c.answer_id, s.user_id, s.questionnaire_id, s.event_time AS start_time, c.commit_time AS answered_time
FROM fe s JOIN c ON s.user_id = c.u AND s.questionnaire_id = c.q
 AND c.commit_time >= s.event_time AND c.commit_time <= s.event_time + INTERVAL 2 HOUR
WHERE lower(s.event) = 'start' AND s.event_time IS NOT NULL"""


def event_running_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running count of each user's events and the count within the last hour."""
    fe = form_events(spark, table_dir).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    fe = fe.select("event_id", "user_id", "event_time")
    r = running_count(fe, ["user_id"], "event_time", "event_id", out="running_events")
    return count_in_lookback(r, ["user_id"], "event_time", 3600, out="events_last_hour").select(
        "event_id", "user_id", "event_time", "running_events", "events_last_hour")


EVENT_RUNNING_COUNTS_SQL = with_views(FORM_EVENTS_VIEW) + """
SELECT event_id, user_id, event_time,
  count(*) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS running_events,
  count(*) OVER (PARTITION BY user_id ORDER BY event_time
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS events_last_hour
FROM fe WHERE user_id IS NOT NULL AND event_time IS NOT NULL"""


def previous_event_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each event with the same user's previous event in the same questionnaire."""
    fe = _lower_event(form_events(spark, table_dir)).filter(
        F.col("user_id").isNotNull() & F.col("questionnaire_id").isNotNull() & F.col("event_time").isNotNull())
    fe = fe.select("event_id", "user_id", "questionnaire_id", "event_time", "event")
    p = previous_and_first(fe, ["user_id", "questionnaire_id"], "event_time", "event_id", ["event"])
    gap = F.floor((F.unix_micros("event_time") - F.unix_micros("prev_time")) / F.lit(1_000_000)).cast("long")
    return p.select("event_id", "event", "prev_event", "prev_time", gap.alias("gap_seconds"),
                    "first_event")


PREVIOUS_EVENT_GAPS_SQL = with_views(FORM_EVENTS_VIEW) + """
SELECT event_id, lower(event) AS event, lower(lag(event) OVER w) AS prev_event, lag(event_time) OVER w AS prev_time,
       CAST(floor((epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000000) AS BIGINT) AS gap_seconds,
       lower(first_value(event) OVER w) AS first_event
FROM fe WHERE user_id IS NOT NULL AND questionnaire_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY user_id, questionnaire_id ORDER BY event_time, event_id)"""
