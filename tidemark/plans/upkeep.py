"""Keeping change logs and result tables in order: audits, compaction, erasure, repair."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import ANSWER_FIELDS, QUESTION_FIELDS, envelope_schema, with_object, with_parsed
from tidemark.operators.changelog import POSITION, changelog
from tidemark.operators.maintain import last_change
from tidemark.plans.common import answer_log, current_answers, form_event_log, question_log, questions
from tidemark.plans.forms import FORM_EVENT_SCHEMA
from tidemark.plans.results import ANSWER_DETAIL_AS_LOGGED_SQL
from tidemark.plans.sql_views import ANSWER_VIEWS, QUESTION_VIEWS, current_cte, decoded_cte, with_views
from tidemark.session import new_run_dir
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import table_path
from tidemark.sources.topics import LOG_SCHEMA
from tidemark.streaming.cdc_job import answer_detail_as_logged_job


# -- breaks in a change log ------------------------------------------------------------

def chain_breaks(events: DataFrame, fields: Sequence[str], key: str = "id") -> DataFrame:
    """Events that don't fit their row as last known, in log-time order, with the ``problem``.

    An add of a row that is there is ``already_present``, a withdrawal of one
    that isn't ``not_present``, and a withdrawal of other values than were added
    ``image_differs``. Each event is then taken as given, so one lost message
    shows once. One shuffle by key; a key has only its own row's events.
    """
    image = F.struct(*fields)
    w = Window.partitionBy(key).orderBy("_log_time", *POSITION)
    known = F.lag(F.when(F.col("_add"), image)).over(w)
    problem = (F.when(F.col("_add") & F.col("_known").isNotNull(), "already_present")
               .when(~F.col("_add") & F.col("_known").isNull(), "not_present")
               .when(~F.col("_add") & ~F.col("_known").eqNullSafe(image), "image_differs"))
    return events.withColumn("_known", known).withColumn("problem", problem).filter("problem IS NOT NULL").drop("_known")


def answer_chain_breaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Breaks in the answer change log, a sign of lost messages; redeliveries don't count."""
    log = answer_log(spark, table_dir)
    # Of messages with equal key and value in a partition, the first counts; a digest stands for their text.
    text = F.sha2(F.to_json(F.struct("key", "value")), 256)
    events = changelog(log.withColumn("text", text), ANSWER_FIELDS, dedupe=False, keep=("text",))
    first = F.min(F.struct("_offset", "_log_time", "_add", *ANSWER_FIELDS)).alias("e")
    once = events.groupBy("_partition", "text", "_sub").agg(first).select("_partition", "_sub", "e.*")
    return chain_breaks(once, ANSWER_FIELDS).select(
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset"), "id", F.col("_log_time").alias("log_time"), "problem")


ANSWER_CHAIN_BREAKS_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + f"""
, firsts AS (
  SELECT partition, min("offset") AS "offset" FROM answer_raw GROUP BY partition, key, value),
ordered AS (
  SELECT e.*, lag(_add) OVER w AS there, {", ".join(f"lag({f}) OVER w AS p_{f}" for f in ANSWER_FIELDS)}
  FROM answer_events e JOIN firsts f ON f.partition = e._partition AND f."offset" = e._offset
  WINDOW w AS (PARTITION BY id ORDER BY _log_time, _partition, _offset, _sub)),
found AS (
  SELECT *, CASE WHEN _add AND there THEN 'already_present' WHEN NOT _add AND NOT coalesce(there, FALSE) THEN 'not_present'
    WHEN NOT _add AND ({" OR ".join(f"{f} IS DISTINCT FROM p_{f}" for f in ANSWER_FIELDS)}) THEN 'image_differs' END AS problem
  FROM ordered)
SELECT _partition AS partition, _offset AS "offset", id, _log_time AS log_time, problem FROM found WHERE problem IS NOT NULL"""


# -- drift of the declared fields -------------------------------------------------------

def field_drift(log: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Image fields that ``declared`` lacks, that an image lacks, or that hold neither text nor null.

    One row per topic, field and problem, with the number of messages and their
    first and last log time. Only messages with a finding are shuffled.
    """
    images = T.StructType([T.StructField("before", T.VariantType()), T.StructField("after", T.VariantType())])
    names = F.array(*map(F.lit, declared))

    def problems(found: Column, problem: str) -> Column:
        return F.transform(found, lambda f: F.struct(f.alias("field"), F.lit(problem).alias("problem")))

    side = F.explode(F.array("_msg.before", "_msg.after"))
    read = (with_object(log, images, "_msg").select("topic", "partition", "offset", "log_time", side.alias("image"))
            .filter(F.schema_of_variant("image").startswith("OBJECT"))
            .withColumn("image", F.try_variant_get("image", "$", "map<string,variant>")))
    fields = F.map_keys("image")
    not_text = F.map_keys(F.map_filter("image", lambda _, v: ~F.coalesce(F.schema_of_variant(v), F.lit("VOID")).isin("STRING", "VOID")))
    found = F.concat(problems(F.array_except(fields, names), "unknown_field"), problems(F.array_except(names, fields), "missing_field"),
                     problems(F.array_intersect(not_text, names), "not_text"))
    return (read.select("topic", "partition", "offset", "log_time", F.inline(found))
            .dropDuplicates(["topic", "partition", "offset", "field", "problem"])
            .groupBy("topic", "field", "problem")
            .agg(F.count("*").alias("messages"), F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen")))


def changed_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fields of the answer and question change logs that don't fit the declared tables."""
    return (field_drift(answer_log(spark, table_dir), ANSWER_FIELDS)
            .unionAll(field_drift(question_log(spark, table_dir), QUESTION_FIELDS)))


def _drift_sql(table: str, declared: Sequence[str]) -> str:
    names = "[" + ", ".join(f"'{f}'" for f in declared) + "]"
    return f"""
SELECT topic, field, problem, count(DISTINCT (partition, "offset")) AS messages, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM (
  SELECT *, CASE WHEN NOT list_contains({names}, field) THEN 'unknown_field' WHEN NOT list_contains(json_keys(image), field) THEN 'missing_field'
      WHEN json_type(image, '$."' || field || '"') NOT IN ('VARCHAR', 'NULL') THEN 'not_text' END AS problem
  FROM (
    SELECT *, unnest(list_distinct(list_concat({names}, json_keys(image)))) AS field FROM (
      SELECT topic, partition, "offset", log_time, unnest([json_extract(value, '$.before'), json_extract(value, '$.after')]) AS image
      FROM {table} WHERE json_valid(value) AND json_type(value) = 'OBJECT')
    WHERE json_type(image) = 'OBJECT'))
WHERE problem IS NOT NULL GROUP BY 1, 2, 3"""


CHANGED_FIELDS_SQL = _drift_sql("answer_log", ANSWER_FIELDS) + "\nUNION ALL" + _drift_sql("question_log", QUESTION_FIELDS)


# -- compaction --------------------------------------------------------------------------

def compacted(log: DataFrame) -> DataFrame:
    """The fewest messages of a change log from which a reader builds the same current rows.

    These are the messages that hold a current row's last event. One shuffle by row
    id, before which each task keeps one message per id.
    """
    events = changelog(log, ("id",), dedupe=False, keep=("topic", "key", "value"))
    return (last_change(events, ("id",), extra=("_log_time", "topic", "key", "value")).filter("_add")
            .select("topic", F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
                    F.col("_log_time").alias("log_time"), "key", "value"))


def compacted_answer_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the answer log's compacted form as a new table; the log stays as it is."""
    path = new_run_dir(spark, "compacted-log")
    compacted(answer_log(spark, table_dir)).write.parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


COMPACTED_ANSWER_LOG_SQL = with_views(
    decoded_cte("answer", "answer_log", ANSWER_FIELDS),
    current_cte("answer", ANSWER_FIELDS, "current_answers", extra=", _partition, _offset")) + """
SELECT DISTINCT l.topic, l.partition, l."offset", l.log_time, l.key, l.value
FROM answer_log l JOIN current_answers c ON l.partition = c._partition AND l."offset" = c._offset"""


# -- erasure -----------------------------------------------------------------------------

def erase_from_log(log: DataFrame, concerns: DataFrame, by_key: bool) -> DataFrame:
    """The messages of ``log`` that stay, once each.

    ``concerns`` is the log with ``_gone``: whether a message itself must go.
    With ``by_key``, all messages under the key of one that goes for ``_user``
    go too, tombstones and older versions among them.
    """
    stay = concerns.filter(~F.coalesce("_gone", F.lit(False)) & ~F.coalesce("_user", F.lit(False)))
    if by_key:
        keys = concerns.filter("_user AND key IS NOT NULL").select("key").distinct()
        stay = stay.join(keys, "key", "left_anti")
    return stay.select(*log.columns).dropDuplicates(["topic", "partition", "offset"])


def logs_without_users(spark: SparkSession, table_dir: str, users: Sequence[str] = ("1000",)) -> DataFrame:
    """Write the answer log and the form event log anew, without any trace of some users.

    Messages that cannot be read might tell of them, so these go too. Each
    log becomes a table of its own; the messages of both are returned.
    """
    def is_erased(user: Column) -> Column:
        return user.isin(*users) if users else F.lit(False)

    unread = F.col("value").isNotNull() & F.col("_msg").isNull()
    answers, forms = answer_log(spark, table_dir), form_event_log(spark, table_dir)
    changes = with_object(answers, envelope_schema(("user_id",)), "_msg").withColumns({
        "_gone": unread, "_user": F.coalesce(is_erased(F.col("_msg.before.user_id")), F.lit(False)) | is_erased(F.col("_msg.after.user_id"))})
    events = with_object(forms, FORM_EVENT_SCHEMA, "_msg").withColumns({
        "_gone": unread, "_user": F.coalesce(is_erased(F.col("key")), F.lit(False)) | is_erased(F.col("_msg.user_id"))})
    path = new_run_dir(spark, "erased-users")
    erase_from_log(answers, changes, by_key=True).write.parquet(f"{path}/answer_log.parquet")
    erase_from_log(forms, events, by_key=False).write.parquet(f"{path}/form_events.parquet")
    return answer_log(spark, path).unionByName(form_event_log(spark, path))


LOGS_WITHOUT_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM answer_log),
hit AS (SELECT * FROM a WHERE j->>'$.before.user_id' = '1000' OR j->>'$.after.user_id' = '1000'),
f AS (SELECT DISTINCT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM form_events)
SELECT topic, partition, "offset", log_time, key, value FROM a
WHERE (value IS NULL OR j IS NOT NULL) AND (partition, "offset") NOT IN (SELECT (partition, "offset") FROM hit)
  AND (key IS NULL OR key NOT IN (SELECT key FROM hit WHERE key IS NOT NULL))
UNION ALL
SELECT topic, partition, "offset", log_time, key, value FROM f
WHERE (value IS NULL OR j IS NOT NULL) AND key IS DISTINCT FROM '1000' AND (j->>'$.user_id') IS DISTINCT FROM '1000'"""


# -- pseudonyms --------------------------------------------------------------------------

def pseudonym(user: Column, secret: str) -> Column:
    """A text for each user id that only who knows ``secret`` can work out; NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\0"), user), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\0"), inner), 256)


def _renamed(fields: Column, secret: str) -> Column:
    """A map of JSON fields with the pseudonym as its ``user_id``, which may be a text, a number or null."""
    def named(name: Column, v: Column) -> Column:
        user = F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))
        return F.when((name == "user_id") & (F.schema_of_variant(v) != "VOID"),
                      F.try_parse_json(F.concat(F.lit('"'), pseudonym(user, secret), F.lit('"')))).otherwise(v)
    return F.transform_values(fields, named)


def with_pseudonyms(log: DataFrame, secret: str, images: bool) -> DataFrame:
    """The distinct messages of ``log`` with each user's pseudonym in place of the id.

    With ``images``, ids stand in the before and after images, otherwise in the
    key and at the top of the value. All other fields stay, unknown ones too.
    A value that is not one JSON object might hold an id anywhere, so its message is left out.
    """
    def fields(v: Column) -> Column:
        return F.try_variant_get(v, "$", "map<string,variant>")

    # The text is read as the first element of a list, so that anything behind the object shows.
    d = with_parsed(log, F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(",0]"))), "_list")
    first = F.try_variant_get("_list", "$[0]", "variant")
    whole = (F.schema_of_variant(first).startswith("OBJECT") & (F.try_variant_get("_list", "$[1]", "int") == 0)
             & F.try_variant_get("_list", "$[2]", "variant").isNull())
    d = d.filter(F.col("value").isNull() | whole).withColumn("_fields", fields(first))
    if images:
        new = F.transform_values("_fields", lambda name, v: F.when(
            name.isin("before", "after") & F.schema_of_variant(v).startswith("OBJECT"), F.to_variant_object(_renamed(fields(v), secret))).otherwise(v))
    else:
        new = _renamed(F.col("_fields"), secret)
        d = d.withColumn("key", pseudonym(F.col("key"), secret))
    value = F.when(F.col("value").isNotNull(), F.to_json(F.to_variant_object(new)))
    return d.withColumn("value", value).select(*log.columns).dropDuplicates(["topic", "partition", "offset"])


def pseudonymous_logs(spark: SparkSession, table_dir: str, secret: str | None = None) -> DataFrame:
    """Write the answer log and the form event log anew, with a pseudonym for every user, the same in both.

    Without a ``secret`` each run draws its own, so that nobody can link two runs.
    """
    secret, path = secret or secrets.token_hex(32), new_run_dir(spark, "pseudonymous-logs")
    with_pseudonyms(answer_log(spark, table_dir), secret, images=True).write.parquet(table_path(path, "answer_log"))
    with_pseudonyms(form_event_log(spark, table_dir), secret, images=False).write.parquet(table_path(path, "form_events"))
    return answer_log(spark, path).unionByName(form_event_log(spark, path))


# -- stale lookups -----------------------------------------------------------------------

def latest_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each question's title after its latest change by log time, NULL if that removed it."""
    events = changelog(question_log(spark, table_dir), ("id", "title"), dedupe=False)
    last = (events.groupBy("id").agg(F.max(F.struct("_log_time", *POSITION, "_add", "title")).alias("e"))
            .select("id", F.lit(True).alias("changed"), F.when(F.col("e._add"), F.col("e.title")).alias("new_title")))
    return (questions(spark, table_dir).select("id", "title").join(last, "id", "full_outer")
            .select("id", F.when(F.col("changed"), F.col("new_title")).otherwise(F.col("title")).alias("title")))


def stale_titles(spark: SparkSession, table: KeyedTable, table_dir: str) -> DataFrame:
    """Rows of an enriched answer table whose question has another title now."""
    asked = current_answers(spark, table_dir, fields=("id", "question_id"))
    now = latest_titles(spark, table_dir).select(F.col("id").alias("question_id"), F.col("title").alias("new_title"))
    stored = table.read_stored().filter("_live").select("id", "user_id", "type", F.col("title").alias("old_title"), "_pos")
    return (stored.join(asked, "id").join(now, "question_id", "left")
            .filter(~F.col("old_title").eqNullSafe(F.col("new_title"))))


def repair_stale_titles(spark: SparkSession, table: KeyedTable, table_dir: str) -> DataFrame:
    """Write the titles that questions have now into ``table``; returns the rows changed.

    Only these rows are committed. They keep their log position, so that later changes of the answers still apply.
    """
    path = new_run_dir(spark, "stale-titles")
    stale_titles(spark, table, table_dir).write.parquet(path)
    stale = spark.read.parquet(path)
    table.commit(stale.select("id", "user_id", "type", F.col("new_title").alias("title"), "_pos", F.lit(True).alias("_add")),
                 table.last_batch() + 1, force=True)
    return stale.select("id", "question_id", "old_title", "new_title")


def repaired_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Enrich the answers with each question as it stood, then correct the titles that have gone stale since."""
    job = answer_detail_as_logged_job(spark, table_path(table_dir, "answer_log"), table_path(table_dir, "questions"),
                                      table_path(table_dir, "question_log"), new_run_dir(spark, "repaired-titles"))
    return repair_stale_titles(spark, job.run(), table_dir)


REPAIRED_TITLES_SQL = with_views(ANSWER_VIEWS, QUESTION_VIEWS) + f"""
, stored AS ({ANSWER_DETAIL_AS_LOGGED_SQL}),
latest AS (
  SELECT id, CASE WHEN _add THEN title END AS title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _log_time DESC, _partition DESC, _offset DESC, _sub DESC) AS rn
    FROM question_events) WHERE rn = 1
  UNION ALL SELECT id, title FROM questions WHERE id NOT IN (SELECT id FROM question_events))
SELECT s.id, a.question_id, s.title AS old_title, l.title AS new_title
FROM stored s JOIN current_answers a ON a.id = s.id LEFT JOIN latest l ON l.id = a.question_id
WHERE s.title IS DISTINCT FROM l.title"""
