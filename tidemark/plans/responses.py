"""Survey responses for those who evaluate them: results, exports, and what happened around submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import with_object
from tidemark.functions.text import norm_type, split_choices
from tidemark.operators.changelog import POSITION
from tidemark.plans.common import answer_events, current_answers, current_questions, options
from tidemark.plans.forms import FORM_EVENTS_VIEW, form_events
from tidemark.plans.sql_views import ANSWER_VIEWS, QUESTION_VIEWS, with_views, ws_trim_sql
from tidemark.session import new_run_dir

RESPONSE = ("user_id", "questionnaire_id", "schedule_id")


def same(a: DataFrame, b: DataFrame, names: tuple[str, ...]) -> Column:
    """Equality of the named columns, NULL equal to NULL."""
    on = F.lit(True)
    for n in names:
        on = on & a[n].eqNullSafe(b[n])
    return on


def question_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_questions(spark, table_dir).select(F.col("id").alias("question_id"), "title")


def submissions(spark: SparkSession, table_dir: str) -> DataFrame:
    """When each response was last submitted."""
    submits = form_events(spark, table_dir).filter((F.lower("event") == "submit") & F.col("event_time").isNotNull())
    return submits.groupBy(*RESPONSE).agg(F.max("event_time").alias("submitted_at"))


# -- results ---------------------------------------------------------------------------

def option_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each option of each question was chosen, with options that nobody chose.

    ``share`` is of the question's answers that choose anything. Answers are
    counted per option before the shuffle, so a popular question is one row per task.
    """
    multi = F.coalesce(norm_type(F.col("type")) == "multi", F.lit(False))
    chosen = F.when(multi, F.array_distinct(split_choices(F.col("value")))).otherwise(F.array_compact(F.array("option_id")))
    answers = current_answers(spark, table_dir).select("question_id", chosen.alias("chosen")).filter(F.size("chosen") > 0)
    # An answer counts for each of its options, and once, under no option, for its question.
    counted = answers.select("question_id", F.explode(F.concat("chosen", F.array(F.lit(None).cast("string")))).alias("option_id"), F.lit(1).alias("n"))
    offered = (with_object(options(spark, table_dir), T.StructType([T.StructField("question_id", T.StringType())]), "_extra", "extra")
               .filter("_extra.question_id IS NOT NULL").select("_extra.question_id", F.col("id").alias("option_id"), F.lit(0).alias("n")))
    counts = counted.unionAll(offered).groupBy("question_id", "option_id").agg(F.sum("n").alias("chosen"))
    whole = Window.partitionBy("question_id")
    shares = (counts.withColumn("answers", F.max(F.when(F.col("option_id").isNull(), F.col("chosen"))).over(whole))
              .filter("option_id IS NOT NULL").withColumn("share", F.col("chosen") / F.col("answers")))
    labels = options(spark, table_dir).select(F.col("id").alias("option_id"), F.col("require").alias("label"))
    return (shares.join(question_titles(spark, table_dir), "question_id", "left").join(labels, "option_id", "left")
            .select("question_id", "option_id", "title", "label", "chosen", "share"))


_CHOICES = f"""
choices AS (
  SELECT id, question_id, i, multi, CASE WHEN multi THEN {ws_trim_sql('x')} ELSE x END AS option_id FROM (
    SELECT id, question_id, multi, unnest(o) AS x, generate_subscripts(o, 1) AS i FROM (
      SELECT *, CASE WHEN multi THEN string_split(value, ',') ELSE [option_id] END AS o FROM (
        SELECT *, coalesce(lower({ws_trim_sql('type')}) = 'multi', FALSE) AS multi FROM current_answers)))
  WHERE x IS NOT NULL AND NOT (multi AND {ws_trim_sql('x')} = ''))"""

OPTION_RESULTS_SQL = with_views(ANSWER_VIEWS, QUESTION_VIEWS, _CHOICES) + """
, once AS (SELECT DISTINCT id, question_id, option_id FROM choices),
totals AS (SELECT question_id, count(DISTINCT id) AS answers FROM once GROUP BY 1),
pairs AS (
  SELECT question_id, option_id FROM once
  UNION SELECT extra->>'$.question_id', id FROM options
  WHERE json_valid(extra) AND json_type(extra) = 'OBJECT' AND extra->>'$.question_id' IS NOT NULL)
SELECT p.question_id, p.option_id, q.title, o.require AS label, count(c.id) AS chosen, count(c.id) / any_value(t.answers) AS share
FROM pairs p LEFT JOIN once c ON c.question_id IS NOT DISTINCT FROM p.question_id AND c.option_id = p.option_id
LEFT JOIN totals t ON t.question_id IS NOT DISTINCT FROM p.question_id
LEFT JOIN current_questions q ON q.id = p.question_id LEFT JOIN options o ON o.id = p.option_id
GROUP BY 1, 2, 3, 4"""


def abandonment_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last question answered by users who started a questionnaire but never submitted it."""
    ids = ["user_id", "questionnaire_id"]
    event = F.lower("event")
    gave_up = (form_events(spark, table_dir).filter("user_id IS NOT NULL AND questionnaire_id IS NOT NULL").groupBy(*ids)
               .agg(F.max(event == "start").alias("started"), F.max(event == "submit").alias("submitted"))
               .filter(F.col("started") & ~F.coalesce("submitted", F.lit(False))))
    last = current_answers(spark, table_dir).groupBy(*ids).agg(F.max(F.struct("created_at", "id", "question_id")).alias("last"))
    points = gave_up.join(last, ids, "left").groupBy("questionnaire_id", F.col("last.question_id").alias("question_id")).agg(F.count("*").alias("users"))
    return (points.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("questionnaire_id")))
            .join(question_titles(spark, table_dir), "question_id", "left")
            .select("questionnaire_id", "question_id", "title", "users", "share"))


ABANDONMENT_POINTS_SQL = with_views(ANSWER_VIEWS, QUESTION_VIEWS, FORM_EVENTS_VIEW) + """
, gave_up AS (
  SELECT DISTINCT user_id, questionnaire_id FROM fe s WHERE lower(event) = 'start' AND user_id IS NOT NULL AND questionnaire_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM fe e WHERE e.user_id = s.user_id AND e.questionnaire_id = s.questionnaire_id AND lower(e.event) = 'submit')),
last AS (
  SELECT user_id, questionnaire_id, question_id FROM current_answers
  QUALIFY row_number() OVER (PARTITION BY user_id, questionnaire_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
SELECT g.questionnaire_id, l.question_id, q.title, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY g.questionnaire_id) AS share
FROM gave_up g LEFT JOIN last l ON l.user_id = g.user_id AND l.questionnaire_id = g.questionnaire_id
LEFT JOIN current_questions q ON q.id = l.question_id GROUP BY 1, 2, 3"""


# -- export ----------------------------------------------------------------------------

def response_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write one row per response, with all its answers in readable form, as a table.

    Choices appear by their labels. A response is one row, so it must fit into a task's memory.
    """
    kind = norm_type(F.col("type"))
    parts = (F.when(kind == "multi", split_choices(F.col("value")))
             .when(kind == "single", F.array_compact(F.array("option_id"))))
    answers = current_answers(spark, table_dir).withColumn("parts", parts)
    labels = options(spark, table_dir).select(F.col("id").alias("part"), "require")
    named = (answers.select("id", F.posexplode("parts").alias("i", "part")).join(labels, "part", "left")
             .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("i", F.coalesce("require", "part").alias("label")))).alias("labels"))
             .select("id", F.array_join("labels.label", "; ").alias("labels")))
    answer = F.struct("question_id", "id", "title", F.coalesce("labels", "value").alias("answer"))
    responses = (answers.join(named, "id", "left").join(question_titles(spark, table_dir), "question_id", "left")
                 .groupBy(*RESPONSE).agg(F.sort_array(F.collect_list(answer)).alias("answers")))
    submitted = submissions(spark, table_dir)
    in_order = F.transform("answers", lambda a: F.struct(a["id"].alias("id"), a["question_id"].alias("question_id"),
                                                         a["title"].alias("title"), a["answer"].alias("answer")))
    path = new_run_dir(spark, "response-export")
    (responses.join(submitted, same(responses, submitted, RESPONSE), "left")
     .select(*[responses[c] for c in RESPONSE], in_order.alias("answers"), "submitted_at").write.parquet(path))
    return spark.read.parquet(path)


RESPONSE_EXPORT_SQL = with_views(ANSWER_VIEWS, QUESTION_VIEWS, FORM_EVENTS_VIEW, _CHOICES) + f"""
, labels AS (
  SELECT c.id, string_agg(coalesce(o.require, c.option_id), '; ' ORDER BY i) AS labels
  FROM choices c LEFT JOIN options o ON o.id = c.option_id GROUP BY 1),
submits AS (SELECT user_id, questionnaire_id, schedule_id, max(event_time) AS submitted_at FROM fe WHERE lower(event) = 'submit' GROUP BY ALL),
responses AS (
  SELECT user_id, questionnaire_id, schedule_id, list({{'id': a.id, 'question_id': question_id, 'title': q.title, 'answer':
      CASE WHEN lower({ws_trim_sql('a.type')}) IN ('multi', 'single') THEN coalesce(l.labels, a.value) ELSE a.value END}}
    ORDER BY question_id NULLS FIRST, a.id) AS answers
  FROM current_answers a LEFT JOIN labels l ON l.id = a.id LEFT JOIN current_questions q ON q.id = a.question_id GROUP BY ALL)
SELECT r.*, s.submitted_at FROM responses r LEFT JOIN submits s ON s.user_id IS NOT DISTINCT FROM r.user_id
  AND s.questionnaire_id IS NOT DISTINCT FROM r.questionnaire_id AND s.schedule_id IS NOT DISTINCT FROM r.schedule_id"""


# -- after submission ------------------------------------------------------------------

def changes_after_submit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers added, edited or deleted after their response had been submitted.

    Each answer's events meet only the submissions of responses that it ever
    belonged to; of these events, the last by then and the last of all count.
    """
    sent = submissions(spark, table_dir).filter("user_id IS NOT NULL AND questionnaire_id IS NOT NULL")
    events = answer_events(spark, table_dir, dedupe=False).select(
        "id", *RESPONSE, "value", "option_id", "_add", *POSITION, F.coalesce("_commit_time", "_log_time").alias("_time"))
    belongs = (events.join(sent, same(events, sent, RESPONSE)).select("id", F.struct(*[sent[c] for c in RESPONSE], "submitted_at").alias("r"))
               .distinct())
    last = F.struct(*POSITION, "_add", *RESPONSE, "value", "option_id")
    states = (events.join(belongs, "id").groupBy("id", "r")
              .agg(F.max(F.when(F.col("_time") <= F.col("r.submitted_at"), last)).alias("old"), F.max(last).alias("new")))

    def there(side: str) -> Column:
        held = F.col(f"{side}._add")
        for c in RESPONSE:
            held = held & F.col(f"{side}.{c}").eqNullSafe(F.col(f"r.{c}"))
        return F.coalesce(held, F.lit(False))

    edited = ~(F.col("old.value").eqNullSafe(F.col("new.value")) & F.col("old.option_id").eqNullSafe(F.col("new.option_id")))
    change = (F.when(there("new") & ~there("old"), "added").when(there("old") & ~there("new"), "deleted")
              .when(there("old") & there("new") & edited, "edited"))
    return (states.withColumn("change", change).filter("change IS NOT NULL")
            .select("r.*", "id", "change", F.when(there("old"), F.col("old.value")).alias("old_value"),
                    F.when(there("new"), F.col("new.value")).alias("new_value")))


CHANGES_AFTER_SUBMIT_SQL = with_views(ANSWER_VIEWS, FORM_EVENTS_VIEW) + """
, sent AS (
  SELECT user_id AS u, questionnaire_id AS q, schedule_id AS s, max(event_time) AS submitted_at FROM fe
  WHERE lower(event) = 'submit' AND user_id IS NOT NULL AND questionnaire_id IS NOT NULL GROUP BY ALL HAVING max(event_time) IS NOT NULL),
ids AS (SELECT DISTINCT sent.*, id FROM sent JOIN answer_events ON user_id = u AND questionnaire_id = q AND schedule_id IS NOT DISTINCT FROM s),
old AS (
  SELECT * FROM (
    SELECT i.u, i.q, i.s, e.*, row_number() OVER (PARTITION BY i.u, i.q, i.s, i.id ORDER BY _partition DESC, _offset DESC, _sub DESC) AS rn
    FROM ids i JOIN answer_events e ON e.id = i.id AND coalesce(e._commit_time, e._log_time) <= i.submitted_at)
  WHERE rn = 1 AND _add AND user_id = u AND questionnaire_id = q AND schedule_id IS NOT DISTINCT FROM s)
SELECT i.u AS user_id, i.q AS questionnaire_id, i.s AS schedule_id, i.submitted_at, i.id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'deleted' ELSE 'edited' END AS change, o.value AS old_value, n.value AS new_value
FROM ids i LEFT JOIN old o ON o.id = i.id AND o.u = i.u AND o.q = i.q AND o.s IS NOT DISTINCT FROM i.s
LEFT JOIN current_answers n ON n.id = i.id AND n.user_id = i.u AND n.questionnaire_id = i.q AND n.schedule_id IS NOT DISTINCT FROM i.s
WHERE (o.id IS NULL) <> (n.id IS NULL)
   OR (o.id = n.id AND (o.value IS DISTINCT FROM n.value OR o.option_id IS DISTINCT FROM n.option_id))"""
