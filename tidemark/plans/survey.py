"""Survey results over time and across questions, from the answer change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import ANSWER_FIELDS
from tidemark.functions.text import norm_type, split_choices
from tidemark.operators.changelog import changelog, daily_states
from tidemark.plans.common import answer_log, current_answers
from tidemark.plans.sql_views import ANSWER_VIEWS, decoded_cte, with_views, ws_trim_sql


def daily_answer_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers per questionnaire and day: held at its start, gained, lost, and held at its end.

    An answer that comes and goes on one day counts nowhere; one that moves to
    another questionnaire is lost there and gained here. Only days on which
    an answer changed are computed; the balance between them is carried on.
    """
    log = answer_log(spark, table_dir)
    last_day = log.agg(F.to_date(F.max("log_time"))).first()[0]
    states = daily_states(changelog(log, ("id", "questionnaire_id"), dedupe=False), ("id", "questionnaire_id"))
    held = F.when(F.col("_add"), F.struct("questionnaire_id"))
    before = F.lag("held").over(Window.partitionBy("id").orderBy("day"))
    moved = (states.select("id", "day", held.alias("held")).withColumn("before", before)
             .filter(~F.col("held").eqNullSafe(F.col("before"))))
    flows = moved.select("day", F.explode(F.array(F.struct(F.col("before").alias("at"), F.lit(0).alias("gained"), F.lit(1).alias("lost")),
                                                  F.struct(F.col("held").alias("at"), F.lit(1).alias("gained"), F.lit(0).alias("lost")))).alias("f"))
    per_day = (flows.filter("f.at IS NOT NULL").groupBy(F.col("f.at.questionnaire_id").alias("questionnaire_id"), "day")
               .agg(F.sum("f.gained").alias("gained"), F.sum("f.lost").alias("lost")))
    w = Window.partitionBy("questionnaire_id").orderBy("day")
    balance = (per_day.withColumn("closing", F.sum(F.col("gained") - F.col("lost")).over(w))
               .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last_day))))
    same = F.col("day") == F.col("changed")
    # The day itself, and the unchanged days after it while any answer is held.
    return (balance.withColumnRenamed("day", "changed").withColumn("day", F.explode(
                F.when(F.col("closing") > 0, F.sequence("changed", "until")).otherwise(F.array("changed"))))
            .select("day", "questionnaire_id",
                    F.when(same, F.col("closing") - F.col("gained") + F.col("lost")).otherwise(F.col("closing")).alias("opening"),
                    F.when(same, F.col("gained")).otherwise(0).cast("long").alias("gained"),
                    F.when(same, F.col("lost")).otherwise(0).cast("long").alias("lost"), "closing")
            .filter("opening > 0 OR closing > 0"))


DAILY_ANSWER_BALANCE_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + """
, days AS (SELECT CAST(unnest(generate_series(CAST(min(log_time) AS DATE), CAST(max(log_time) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
           FROM answer_log),
held AS (
  SELECT day, id, questionnaire_id FROM (
    SELECT d.day, e.*, row_number() OVER (PARTITION BY d.day, id ORDER BY _partition DESC, _offset DESC, _sub DESC) AS rn
    FROM days d JOIN answer_events e ON CAST(e._log_time AS DATE) <= d.day) WHERE rn = 1 AND _add),
days_held AS (
  SELECT coalesce(a.day, b.day + 1) AS day, coalesce(a.id, b.id) AS id,
         CASE WHEN a.id IS NULL THEN b.questionnaire_id ELSE a.questionnaire_id END AS questionnaire_id,
         a.id IS NOT NULL AS after, b.id IS NOT NULL AS before
  FROM held a FULL JOIN held b ON a.day = b.day + 1 AND a.id = b.id AND a.questionnaire_id IS NOT DISTINCT FROM b.questionnaire_id)
SELECT day, questionnaire_id, count(*) FILTER (WHERE before) AS opening, count(*) FILTER (WHERE after AND NOT before) AS gained,
       count(*) FILTER (WHERE before AND NOT after) AS lost, count(*) FILTER (WHERE after) AS closing
FROM days_held WHERE day <= (SELECT max(day) FROM days) GROUP BY ALL"""


def choice_crosstab(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every two options of different questions of a questionnaire, how many users chose both.

    A user's choices in a questionnaire are gathered as a set, so its size is
    bounded by the questionnaire's options, however many answers the user gave.
    """
    ca = current_answers(spark, table_dir).filter("user_id IS NOT NULL AND questionnaire_id IS NOT NULL AND question_id IS NOT NULL")
    chosen = F.when(norm_type(F.col("type")) == "multi", split_choices(F.col("value"))).otherwise(F.array("option_id"))
    choices = ca.select("questionnaire_id", "user_id", "question_id", F.explode(chosen).alias("option_id")).filter("option_id IS NOT NULL")
    sets = choices.groupBy("questionnaire_id", "user_id").agg(F.collect_set(F.struct("question_id", "option_id")).alias("s"))

    def with_others(a: Column) -> Column:
        """A choice with itself, which counts its users, and with those of later questions."""
        others = F.filter("s", lambda b: (b["question_id"] > a["question_id"]) | (b == a))
        return F.transform(others, lambda b: F.struct(a.alias("a"), b.alias("b")))

    counts = (sets.select("questionnaire_id", F.explode(F.flatten(F.transform("s", with_others))).alias("p"))
              .groupBy("questionnaire_id", "p").agg(F.count("*").alias("users")))
    alone = counts.filter("p.a = p.b")
    pairs = counts.filter("p.a <> p.b").select("questionnaire_id", F.col("p.a").alias("a"), F.col("p.b").alias("b"), "users")
    for side in ("a", "b"):
        pairs = pairs.join(alone.select("questionnaire_id", F.col("p.a").alias(side), F.col("users").alias(f"users_{side}")),
                           ["questionnaire_id", side])
    return pairs.select("questionnaire_id", F.col("a.question_id").alias("question_a"), F.col("a.option_id").alias("option_a"),
                        F.col("b.question_id").alias("question_b"), F.col("b.option_id").alias("option_b"), "users", "users_a", "users_b")


CHOICE_CROSSTAB_SQL = with_views(ANSWER_VIEWS) + f"""
, parts AS (
  SELECT questionnaire_id, user_id, question_id, {ws_trim_sql('unnest(o)')} AS option_id FROM (
    SELECT *, CASE WHEN lower({ws_trim_sql('type')}) = 'multi' THEN string_split(value, ',') ELSE [option_id] END AS o
    FROM current_answers WHERE user_id IS NOT NULL AND questionnaire_id IS NOT NULL AND question_id IS NOT NULL)),
c AS (
  SELECT DISTINCT * FROM (
    SELECT questionnaire_id, user_id, question_id, option_id FROM parts p
    WHERE option_id IS NOT NULL AND option_id <> '')),
n AS (SELECT questionnaire_id, question_id, option_id, count(*) AS users FROM c GROUP BY ALL)
SELECT a.questionnaire_id, a.question_id AS question_a, a.option_id AS option_a, b.question_id AS question_b, b.option_id AS option_b,
       count(*) AS users, any_value(x.users) AS users_a, any_value(y.users) AS users_b
FROM c a JOIN c b ON a.questionnaire_id = b.questionnaire_id AND a.user_id = b.user_id AND a.question_id < b.question_id
JOIN n x ON x.questionnaire_id = a.questionnaire_id AND x.question_id = a.question_id AND x.option_id = a.option_id
JOIN n y ON y.questionnaire_id = b.questionnaire_id AND y.question_id = b.question_id AND y.option_id = b.option_id
GROUP BY 1, 2, 3, 4, 5"""
