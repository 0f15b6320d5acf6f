"""Queries over the current answers reconstructed from the answer change log.

Each function takes ``(spark, table_dir)`` and returns a DataFrame. All start
from :func:`tidemark.plans.common.current_answers` (one shuffle by answer id
with map-side pre-aggregation); aggregations shuffle once more on their
group keys, again with partial aggregation, so a hot user or questionnaire
is reduced on the map side before it crosses the network.

The ``*_SQL`` constants state each result in plain DuckDB SQL over the raw
tables; tests compare the Spark plans with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import (is_blank, norm_type, numeric_score, parse_db_time,
                                     split_choices, ws_collapse, ws_trim)
from tidemark.plans.common import current_answers, questions
from tidemark.plans.sql_views import WS, ANSWER_VIEWS, score_sql, with_views, ws_trim_sql

_CA = with_views(ANSWER_VIEWS)
_SCORE = score_sql("type", "value")
_NTYPE = f"lower({ws_trim_sql('type')})"


def _scored(spark: SparkSession, table_dir: str) -> DataFrame:
    ca = current_answers(spark, table_dir)
    return ca.withColumn("score", numeric_score(F.col("type"), F.col("value")))


# -- snapshot and filter -----------------------------------------------------

def answers_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current contents of the answers table: one row per surviving answer id."""
    return current_answers(spark, table_dir)


ANSWERS_SNAPSHOT_SQL = _CA + "SELECT * FROM current_answers"


def nonblank_text_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current text answers whose value is not blank; updates move rows in and out."""
    ca = current_answers(spark, table_dir)
    return ca.filter((norm_type(F.col("type")) == "text") & ~is_blank(F.col("value")))


NONBLANK_TEXT_ANSWERS_SQL = _CA + f"""
SELECT * FROM current_answers
WHERE {_NTYPE} = 'text' AND value IS NOT NULL AND {ws_trim_sql('value')} <> ''"""


# -- aggregates ----------------------------------------------------------------

def score_totals_per_questionnaire(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer counts and numeric score totals per questionnaire (NULL is a group)."""
    s = _scored(spark, table_dir)
    return s.groupBy("questionnaire_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count("score").alias("scored"),
        F.sum("score").alias("score_sum"),
        F.avg("score").alias("score_avg"))


SCORE_TOTALS_PER_QUESTIONNAIRE_SQL = _CA + f"""
SELECT questionnaire_id, count(*) AS answers, count(score) AS scored,
       sum(score) AS score_sum, avg(score) AS score_avg
FROM (SELECT *, {_SCORE} AS score FROM current_answers) GROUP BY questionnaire_id"""


def score_range_per_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lowest and highest numeric score per question, and how many there are."""
    s = _scored(spark, table_dir).filter(F.col("score").isNotNull())
    return s.groupBy("question_id").agg(
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.count(F.lit(1)).alias("n"))


SCORE_RANGE_PER_QUESTION_SQL = _CA + f"""
SELECT question_id, min(score) AS min_score, max(score) AS max_score, count(*) AS n
FROM (SELECT *, {_SCORE} AS score FROM current_answers) WHERE score IS NOT NULL
GROUP BY question_id"""


def distinct_reach(rows: DataFrame) -> DataFrame:
    """Distinct users and questions per questionnaire of answer rows."""
    return rows.groupBy("questionnaire_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("question_id").alias("questions"))


def distinct_reach_per_questionnaire(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct users and questions answered per questionnaire."""
    return distinct_reach(current_answers(spark, table_dir))


DISTINCT_REACH_PER_QUESTIONNAIRE_SQL = _CA + """
SELECT questionnaire_id, count(DISTINCT user_id) AS users, count(DISTINCT question_id) AS questions
FROM current_answers GROUP BY questionnaire_id"""


def user_questionnaire_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (user, questionnaire) pairs among current answers."""
    return current_answers(spark, table_dir).select("user_id", "questionnaire_id").distinct()


USER_QUESTIONNAIRE_PAIRS_SQL = _CA + "SELECT DISTINCT user_id, questionnaire_id FROM current_answers"


def answer_counts_with_subtotals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts by (questionnaire, type), questionnaire subtotals and a grand total.

    ``level`` is the grouping id: 0 for (questionnaire, type), 1 for
    (questionnaire), 3 for the grand total, which is a global aggregate so
    that it exists even when there are no answers.
    """
    ca = current_answers(spark, table_dir).select(
        "questionnaire_id", norm_type(F.col("type")).alias("t"))
    sets = (ca.groupingSets([["questionnaire_id", "t"], ["questionnaire_id"]],
                            "questionnaire_id", "t")
            .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("answers")))
    total = ca.agg(F.count(F.lit(1)).alias("answers")).select(
        F.lit(None).cast("string").alias("questionnaire_id"), F.lit(None).cast("string").alias("t"),
        F.lit(3).alias("level"), "answers")
    return (sets.select("questionnaire_id", "t", "level", "answers").unionByName(total)
            .withColumnRenamed("t", "type"))


ANSWER_COUNTS_WITH_SUBTOTALS_SQL = _CA + f"""
SELECT questionnaire_id, t AS type, level, answers FROM (
  SELECT questionnaire_id, t, 0 AS level, count(*) AS answers
  FROM (SELECT questionnaire_id, {_NTYPE} AS t FROM current_answers) GROUP BY 1, 2
  UNION ALL
  SELECT questionnaire_id, NULL, 1, count(*) FROM current_answers GROUP BY 1
  UNION ALL
  SELECT NULL, NULL, 3, count(*) FROM current_answers)"""


def score_spread(rows: DataFrame) -> DataFrame:
    """Variance and standard deviation of numeric scores per question of answer rows."""
    s = rows.withColumn("score", numeric_score(F.col("type"), F.col("value"))).filter(F.col("score").isNotNull())
    return s.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("score").alias("var_pop"), F.var_samp("score").alias("var_samp"),
        F.stddev_pop("score").alias("stddev_pop"), F.stddev_samp("score").alias("stddev_samp"))


def score_spread_per_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population and sample variance and standard deviation of scores per question."""
    return score_spread(current_answers(spark, table_dir))


SCORE_SPREAD_PER_QUESTION_SQL = _CA + f"""
SELECT question_id, count(*) AS n, var_pop(score) AS var_pop,
       CASE WHEN count(*) > 1 THEN var_samp(score) END AS var_samp,
       stddev_pop(score) AS stddev_pop,
       CASE WHEN count(*) > 1 THEN stddev_samp(score) END AS stddev_samp
FROM (SELECT *, {_SCORE} AS score FROM current_answers) WHERE score IS NOT NULL
GROUP BY question_id"""


def questionnaires_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's sorted list of questionnaires with a current answer.

    ``collect_set`` pre-aggregates per task, so even a user with a large
    share of all answers ships at most one set of distinct questionnaires
    per task, bounded by the number of questionnaires.
    """
    return questionnaire_lists(current_answers(spark, table_dir))


def questionnaire_lists(rows: DataFrame) -> DataFrame:
    """Per user, the sorted distinct questionnaires of answer rows and their number."""
    g = rows.groupBy("user_id").agg(F.sort_array(F.collect_set("questionnaire_id")).alias("questionnaires"))
    return g.withColumn("n", F.size("questionnaires"))


QUESTIONNAIRES_PER_USER_SQL = _CA + """
SELECT user_id,
       coalesce(list_sort(list_distinct(list(questionnaire_id) FILTER (WHERE questionnaire_id IS NOT NULL))), []) AS questionnaires,
       CAST(count(DISTINCT questionnaire_id) AS INTEGER) AS n
FROM current_answers GROUP BY user_id"""


def scores_above_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric score answers strictly above the mean of all current scores.

    The mean is a scalar subquery: Spark computes it once and filters with it.
    """
    s = _scored(spark, table_dir).filter(F.col("score").isNotNull()).select("id", "question_id", "score")
    mean = s.select(F.avg("score")).scalar()
    return s.filter(F.col("score") > mean)


SCORES_ABOVE_AVERAGE_SQL = _CA + f"""
, s AS (SELECT id, question_id, {_SCORE} AS score FROM current_answers)
SELECT id, question_id, score FROM s
WHERE score IS NOT NULL AND score > (SELECT avg(score) FROM s)"""


def answers_per_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live answer volume per question with its title.

    Aggregate first, then join: the join sees one row per question id.
    """
    return question_volumes(current_answers(spark, table_dir), questions(spark, table_dir))


def question_volumes(rows: DataFrame, question_rows: DataFrame) -> DataFrame:
    """Answers, distinct users and last update per question of answer rows, with the title."""
    agg = rows.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("user_id").alias("users"),
        F.max("updated_at").alias("last_updated"))
    q = question_rows.select(F.col("id").alias("question_id"), "title")
    return (agg.join(q, on="question_id", how="left")
            .select("question_id", "title", "answers", "users", "last_updated"))


ANSWERS_PER_QUESTION_SQL = _CA + """
SELECT a.question_id, q.title, a.answers, a.users, a.last_updated FROM (
  SELECT question_id, count(*) AS answers, count(DISTINCT user_id) AS users,
         max(updated_at) AS last_updated
  FROM current_answers GROUP BY question_id) a
LEFT JOIN questions q ON a.question_id = q.id"""


def user_questionnaire_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user and questionnaire: distinct questions answered, blanks, first and last write."""
    ca = current_answers(spark, table_dir)
    return ca.groupBy("user_id", "questionnaire_id").agg(
        F.count_distinct("question_id").alias("answered"),
        F.sum(is_blank(F.col("value")).cast("long")).alias("blank"),
        F.min("created_at").alias("first_created"),
        F.max("updated_at").alias("last_updated"))


USER_QUESTIONNAIRE_PROGRESS_SQL = _CA + f"""
SELECT user_id, questionnaire_id, count(DISTINCT question_id) AS answered,
       sum(CASE WHEN value IS NULL OR {ws_trim_sql('value')} = '' THEN 1 ELSE 0 END) AS blank,
       min(created_at) AS first_created, max(updated_at) AS last_updated
FROM current_answers GROUP BY user_id, questionnaire_id"""


def top_users_per_questionnaire(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` users with most current answers in each questionnaire.

    Counting first bounds the window input to one row per (questionnaire,
    user); ``row_number() <= n`` lets Spark cut each window partition to ``n``
    rows before and after the shuffle.
    """
    return top_users(current_answers(spark, table_dir), n)


def top_users(rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` users with most answer rows per questionnaire, ranked."""
    return top_counted_users(rows.groupBy("questionnaire_id", "user_id").agg(F.count(F.lit(1)).alias("answers")), n)


def top_counted_users(counts: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` users per questionnaire by their number of ``answers``, ranked."""
    w = Window.partitionBy("questionnaire_id").orderBy(
        F.desc("answers"), F.asc_nulls_last("user_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("questionnaire_id", "rank", "user_id", "answers"))


TOP_USERS_PER_QUESTIONNAIRE_SQL = _CA + """
SELECT questionnaire_id, rank, user_id, answers FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY questionnaire_id
                 ORDER BY answers DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT questionnaire_id, user_id, count(*) AS answers FROM current_answers GROUP BY 1, 2))
WHERE rank <= 3"""


def top_questionnaires(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` questionnaires with most current answers, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition.
    """
    ca = current_answers(spark, table_dir)
    counts = ca.groupBy("questionnaire_id").agg(F.count(F.lit(1)).alias("answers"))
    top = counts.orderBy(F.desc("answers"), F.asc_nulls_last("questionnaire_id")).limit(k)
    w = Window.orderBy(F.desc("answers"), F.asc_nulls_last("questionnaire_id"))
    return top.select(F.row_number().over(w).alias("rank"), "questionnaire_id", "answers")


TOP_QUESTIONNAIRES_SQL = _CA + """
SELECT CAST(row_number() OVER (ORDER BY answers DESC, questionnaire_id ASC NULLS LAST) AS INTEGER) AS rank,
       questionnaire_id, answers
FROM (SELECT questionnaire_id, count(*) AS answers FROM current_answers GROUP BY 1)
ORDER BY answers DESC, questionnaire_id ASC NULLS LAST LIMIT 10"""


# -- lookups -------------------------------------------------------------------

def _question_cols(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    return questions(spark, table_dir).select(F.col("id").alias("_qid"), *cols)


def answers_with_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Left lookup: question title, type and status for each current answer."""
    ca = current_answers(spark, table_dir).select("id", "question_id")
    q = _question_cols(spark, table_dir, "title", F.col("type").alias("question_type"), "status")
    return (ca.join(q, ca.question_id == q._qid, "left")
            .select("id", "question_id", "title", "question_type", "status"))


ANSWERS_WITH_QUESTION_SQL = _CA + """
SELECT a.id, a.question_id, q.title, q.type AS question_type, q.status
FROM current_answers a LEFT JOIN questions q ON a.question_id = q.id"""


def answers_with_known_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inner lookup: current answers whose question exists, with its title."""
    ca = current_answers(spark, table_dir).select("id", "user_id", "type", "question_id")
    q = _question_cols(spark, table_dir, "title")
    return ca.join(q, ca.question_id == q._qid, "inner").select("id", "user_id", "type", "title")


ANSWERS_WITH_KNOWN_QUESTION_SQL = _CA + """
SELECT a.id, a.user_id, a.type, q.title
FROM current_answers a JOIN questions q ON a.question_id = q.id"""


def question_miss_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current answers whose question lookup misses, counted by question id."""
    ca = current_answers(spark, table_dir).select("question_id", "user_id")
    q = _question_cols(spark, table_dir)
    miss = ca.join(q, ca.question_id == q._qid, "left_anti")
    return miss.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("user_id").alias("users"))


QUESTION_MISS_REPORT_SQL = _CA + """
SELECT question_id, count(*) AS answers, count(DISTINCT user_id) AS users
FROM current_answers a
WHERE question_id IS NULL OR NOT EXISTS (SELECT 1 FROM questions q WHERE q.id = a.question_id)
GROUP BY question_id"""


BANDS = [(0.0, 6.0, "low"), (7.0, 8.0, "middle"), (9.0, 10.0, "high")]  # inclusive score bands


def scores_in_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Range join of numeric scores against a fixed three-row band table.

    The band table is a literal of three rows, so broadcasting it is safe at
    any data size; the join runs as a broadcast nested loop on the map side.
    """
    s = _scored(spark, table_dir).filter(F.col("score").isNotNull()).select("id", "score")
    bands = spark.createDataFrame(BANDS, "lo double, hi double, band string")
    j = s.join(F.broadcast(bands), (s.score >= bands.lo) & (s.score <= bands.hi), "inner")
    return j.select("id", "score", "band")


SCORES_IN_BANDS_SQL = _CA + f"""
, bands(lo, hi, band) AS (VALUES (0.0, 6.0, 'low'), (7.0, 8.0, 'middle'), (9.0, 10.0, 'high'))
SELECT id, score, band FROM (SELECT id, {_SCORE} AS score FROM current_answers) s
JOIN bands b ON s.score >= b.lo AND s.score <= b.hi"""


# -- scalar functions ----------------------------------------------------------

def typed_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Types and defaults for the all-text answer columns."""
    ca = current_answers(spark, table_dir)
    t = ws_trim(F.col("type"))
    type_norm = F.when(F.col("type").isNull() | (t == ""), F.lit("unknown")).otherwise(F.lower(t))
    return ca.select(
        "id", type_norm.alias("type_norm"),
        numeric_score(F.col("type"), F.col("value")).alias("score"),
        parse_db_time(F.col("created_at")).alias("created_ts"),
        (F.col("schedule_id").isNotNull() & (F.col("schedule_id") != "")).alias("has_schedule"))


TYPED_ANSWERS_SQL = _CA + f"""
SELECT id,
  CASE WHEN type IS NULL OR {ws_trim_sql('type')} = '' THEN 'unknown' ELSE {_NTYPE} END AS type_norm,
  {_SCORE} AS score,
  CASE WHEN regexp_matches(created_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
       THEN TRY_CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS created_ts,
  (schedule_id IS NOT NULL AND schedule_id <> '') AS has_schedule
FROM current_answers"""


def text_answer_measures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalized text, length, first word and MD5 of free-text answers."""
    ca = current_answers(spark, table_dir).filter(
        (norm_type(F.col("type")) == "text") & F.col("value").isNotNull())
    clean = F.lower(ws_collapse(F.col("value")))
    out = ca.select("id", "value", clean.alias("clean"))
    return out.select(
        "id", "clean", F.char_length("clean").alias("chars"),
        F.substring_index("clean", " ", 1).alias("first_word"),
        F.md5(F.col("value").cast("binary")).alias("md5"))


TEXT_ANSWER_MEASURES_SQL = _CA + f"""
, c AS (SELECT id, value, lower(trim(regexp_replace(value, '{WS}+', ' ', 'g'), ' ')) AS clean
        FROM current_answers WHERE {_NTYPE} = 'text' AND value IS NOT NULL)
SELECT id, clean, CAST(length(clean) AS INTEGER) AS chars, split_part(clean, ' ', 1) AS first_word,
       md5(value) AS md5 FROM c"""


def answer_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parsed creation and update times, day, hour, week start and time to update."""
    ca = current_answers(spark, table_dir)
    c = parse_db_time(F.col("created_at"))
    u = parse_db_time(F.col("updated_at"))
    out = ca.select("id", c.alias("created_ts"), u.alias("updated_ts"))
    return out.select(
        "id", "created_ts", "updated_ts",
        F.to_date("created_ts").alias("created_day"),
        F.hour("created_ts").alias("created_hour"),
        F.date_trunc("week", "created_ts").alias("week_start"),
        (F.unix_timestamp("updated_ts") - F.unix_timestamp("created_ts")).alias("seconds_to_update"))


ANSWER_TIMES_SQL = _CA + """
, t AS (SELECT id,
  CASE WHEN regexp_matches(created_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
       THEN TRY_CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS created_ts,
  CASE WHEN regexp_matches(updated_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
       THEN TRY_CAST(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS updated_ts
  FROM current_answers)
SELECT id, created_ts, updated_ts, CAST(created_ts AS DATE) AS created_day,
       CAST(hour(created_ts) AS INTEGER) AS created_hour,
       date_trunc('week', created_ts) AS week_start,
       CAST(epoch(updated_ts) - epoch(created_ts) AS BIGINT) AS seconds_to_update
FROM t"""


def score_arithmetic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Percent of scale, half-away-from-zero rounding, square, bucket and log1p."""
    s = _scored(spark, table_dir).filter(F.col("score").isNotNull())
    sc = F.col("score")
    return s.select(
        "id", "score", (sc * 10).alias("pct"), F.round(sc).cast("bigint").alias("rounded"),
        (sc * sc).alias("squared"), F.floor(sc / 2).cast("bigint").alias("bucket"),
        F.when(sc > -1, F.log1p(sc)).alias("log1p"))


SCORE_ARITHMETIC_SQL = _CA + f"""
SELECT id, score, score * 10 AS pct,
       CAST(sign(score) * floor(abs(score) + 0.5) AS BIGINT) AS rounded,
       score * score AS squared, CAST(floor(score / 2) AS BIGINT) AS bucket,
       CASE WHEN score > -1 THEN ln(1 + score) END AS log1p
FROM (SELECT id, {_SCORE} AS score FROM current_answers) WHERE score IS NOT NULL"""


def multi_choice_collections(spark: SparkSession, table_dir: str) -> DataFrame:
    """Multi-choice values as an array, its length, first element and position map."""
    ca = current_answers(spark, table_dir).filter(
        (norm_type(F.col("type")) == "multi") & F.col("value").isNotNull())
    opts = split_choices(F.col("value"))
    out = ca.select("id", opts.alias("options"))
    distinct = F.array_distinct("options")
    positions = F.map_from_arrays(
        distinct, F.transform(distinct, lambda x: F.array_position("options", x).cast("int")))
    return out.select("id", "options", F.size("options").alias("n"),
                      F.try_element_at("options", F.lit(1)).alias("first"),
                      positions.alias("positions"))


MULTI_CHOICE_COLLECTIONS_SQL = _CA + f"""
, p AS (SELECT id, list_filter(list_transform(string_split(value, ','), lambda x: {ws_trim_sql('x')}), lambda x: x <> '') AS options
        FROM current_answers WHERE {_NTYPE} = 'multi' AND value IS NOT NULL)
SELECT id, options, CAST(len(options) AS INTEGER) AS n, options[1] AS first,
       map_from_entries(list_transform(list_distinct(options), lambda x: {{'k': x, 'v': CAST(list_position(options, x) AS INTEGER)}})) AS positions
FROM p"""


def chosen_options(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per chosen option of each current multi-choice answer."""
    ca = current_answers(spark, table_dir).filter(norm_type(F.col("type")) == "multi")
    ex = ca.select("id", "user_id", F.posexplode(split_choices(F.col("value"))).alias("p", "option_id"))
    return ex.select("id", (F.col("p") + 1).cast("int").alias("pos"), "option_id", "user_id")


CHOSEN_OPTIONS_SQL = _CA + f"""
, parts AS (
  SELECT id, user_id, {ws_trim_sql('unnest(string_split(value, \',\'))')} AS part,
         generate_subscripts(string_split(value, ','), 1) AS raw_pos
  FROM current_answers WHERE {_NTYPE} = 'multi' AND value IS NOT NULL)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY raw_pos) AS INTEGER) AS pos,
       part AS option_id, user_id
FROM parts WHERE part <> ''"""



def approx_score_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of numeric scores per question.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a popular question costs one sketch per task.
    """
    s = _scored(spark, table_dir).filter(F.col("score").isNotNull())
    g = s.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("question_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
