"""Aggregates over current answers kept current by streaming jobs.

The answer log is streamed; each micro-batch updates the aggregate result and
what is remembered of the answers (see :mod:`tidemark.streaming.maintained`).
After the whole log is consumed the result equals the aggregate over the
current answers, however the log was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import ANSWER_FIELDS
from tidemark.functions.text import norm_type, numeric_score
from tidemark.plans import answers, custom
from tidemark.plans.common import questions
from tidemark.session import new_run_dir
from tidemark.sources.tables import table_path
from tidemark.streaming.maintained import CountedValuesJob, SignedTotalsJob


def _score() -> Column:
    return numeric_score(F.col("type"), F.col("value"))


def _run(spark: SparkSession, table_dir: str, name: str, job: Callable[..., SignedTotalsJob]) -> DataFrame:
    """The result of a job over the whole answer log."""
    built = job(spark, table_path(table_dir, "answer_log"), new_run_dir(spark, name))
    built.run()
    return built.read()


# -- signed totals ------------------------------------------------------------------

def score_totals_job(spark: SparkSession, log_path: str, root: str, **kw) -> SignedTotalsJob:
    """Answers and numeric score totals per questionnaire."""
    return SignedTotalsJob(spark, log_path, root, ANSWER_FIELDS, ["questionnaire_id"],
                           {"questionnaire_id": F.col("questionnaire_id"), "score": _score()}, ["score"], **kw)


def maintained_score_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer counts and score totals per questionnaire, maintained by signed deltas."""
    return _run(spark, table_dir, "score_totals", score_totals_job).select(
        "questionnaire_id", F.col("rows").alias("answers"), F.col("score_count").alias("scored"), "score_sum", "score_avg")


MAINTAINED_SCORE_TOTALS_SQL = answers.SCORE_TOTALS_PER_QUESTIONNAIRE_SQL


def distinct_pairs_job(spark: SparkSession, log_path: str, root: str, **kw) -> SignedTotalsJob:
    """A (user, questionnaire) pair lives while its row count is positive."""
    keys = ["user_id", "questionnaire_id"]
    return SignedTotalsJob(spark, log_path, root, ANSWER_FIELDS, keys, {k: F.col(k) for k in keys}, **kw)


def maintained_user_questionnaire_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (user, questionnaire) pairs of current answers, kept by signed counts."""
    return _run(spark, table_dir, "pairs", distinct_pairs_job).select("user_id", "questionnaire_id")


MAINTAINED_USER_QUESTIONNAIRE_PAIRS_SQL = answers.USER_QUESTIONNAIRE_PAIRS_SQL


def _grouping_sets(rows: DataFrame) -> DataFrame:
    """Each signed answer row counted at the three levels (questionnaire, type), (questionnaire), ()."""
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(q.alias("questionnaire_id"), t.alias("type"), F.lit(level).alias("level")) for q, t, level in (
        (F.col("q"), F.col("t"), 0), (F.col("q"), none, 1), (none, none, 3))])
    return rows.select("_add", F.inline(levels))


def grouping_sets_job(spark: SparkSession, log_path: str, root: str, **kw) -> SignedTotalsJob:
    """Counts over three grouping sets; the grand total is kept even at zero."""
    return SignedTotalsJob(spark, log_path, root, ANSWER_FIELDS, ["questionnaire_id", "type", "level"],
                           {"q": F.col("questionnaire_id"), "t": norm_type(F.col("type"))},
                           expand=_grouping_sets, keep_empty=lambda: F.col("level") == 3, **kw)


def maintained_answer_counts_with_subtotals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer counts by (questionnaire, type), questionnaire subtotals and grand total."""
    out = _run(spark, table_dir, "grouping_sets", grouping_sets_job).select(
        "questionnaire_id", "type", "level", F.col("rows").alias("answers"))
    total = out.filter(F.col("level") == 3).agg(F.count(F.lit(1)).alias("_n"))
    # A log without any valid change has no stored grand total yet: report it as 0.
    empty = total.filter(F.col("_n") == 0).select(
        F.lit(None).cast("string").alias("questionnaire_id"), F.lit(None).cast("string").alias("type"),
        F.lit(3).alias("level"), F.lit(0).cast("long").alias("answers"))
    return out.unionByName(empty)


MAINTAINED_ANSWER_COUNTS_WITH_SUBTOTALS_SQL = answers.ANSWER_COUNTS_WITH_SUBTOTALS_SQL


def answer_counts_job(spark: SparkSession, log_path: str, root: str, **kw) -> SignedTotalsJob:
    """Answers per questionnaire."""
    return SignedTotalsJob(spark, log_path, root, ANSWER_FIELDS, ["questionnaire_id"],
                           {"questionnaire_id": F.col("questionnaire_id")}, **kw)


def maintained_top_questionnaires(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` questionnaires with most current answers: counts kept by signed
    deltas, then the top ``k`` of the small per-questionnaire totals."""
    counts = _run(spark, table_dir, "top_questionnaires", answer_counts_job).select(
        "questionnaire_id", F.col("rows").alias("answers"))
    order = [F.desc("answers"), F.asc_nulls_last("questionnaire_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "questionnaire_id", "answers")


MAINTAINED_TOP_QUESTIONNAIRES_SQL = answers.TOP_QUESTIONNAIRES_SQL


# -- counted values -----------------------------------------------------------------

def _scores_job(spark: SparkSession, log_path: str, root: str, aggregate: Callable[[DataFrame], DataFrame], **kw) -> CountedValuesJob:
    """How often each numeric score was given to a question, and what follows from it."""
    return CountedValuesJob(spark, log_path, root, ANSWER_FIELDS, ["question_id"], ["score"],
                            {"question_id": F.col("question_id"), "score": _score()}, aggregate,
                            expand=lambda rows: rows.filter("score IS NOT NULL"), **kw)


def score_range(counted: DataFrame) -> DataFrame:
    """Extremes per question of scores that occur ``n`` times each."""
    return counted.groupBy("question_id").agg(
        F.min("score").alias("min_score"), F.max("score").alias("max_score"), F.sum("n").alias("n"))


def score_range_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    return _scores_job(spark, log_path, root, score_range, **kw)


def maintained_score_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lowest and highest numeric score per question, recovering after deletes."""
    return _run(spark, table_dir, "score_range", score_range_job)


MAINTAINED_SCORE_RANGE_SQL = answers.SCORE_RANGE_PER_QUESTION_SQL


def spread_of_counted(counted: DataFrame) -> DataFrame:
    """Variance and standard deviation per question of scores that occur ``n`` times each."""
    question = Window.partitionBy("question_id")
    n = F.sum("n").over(question)
    off = F.col("score") - F.sum(F.col("n") * F.col("score")).over(question) / n
    sums = (counted.select("question_id", "n", (F.col("n") * off * off).alias("squares"))
            .groupBy("question_id").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares")))
    pop, samp = F.col("squares") / F.col("n"), F.when(F.col("n") > 1, F.try_divide("squares", F.col("n") - 1))
    return sums.select("question_id", "n", pop.alias("var_pop"), samp.alias("var_samp"),
                       F.sqrt(pop).alias("stddev_pop"), F.sqrt(samp).alias("stddev_samp"))


def score_spread_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    return _scores_job(spark, log_path, root, spread_of_counted, **kw)


def maintained_score_spread(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score variance and standard deviation per question, from counted scores."""
    return _run(spark, table_dir, "score_spread", score_spread_job)


MAINTAINED_SCORE_SPREAD_SQL = answers.SCORE_SPREAD_PER_QUESTION_SQL


def median_scores_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    return _scores_job(spark, log_path, root, lambda counted: (
        counted.withColumnRenamed("n", "cnt").groupBy("question_id").applyInPandas(custom.weighted_median, custom.MEDIAN_SCHEMA)), **kw)


def maintained_median_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The caller's exact median per question, from counted scores."""
    return _run(spark, table_dir, "median_scores", median_scores_job)


MAINTAINED_MEDIAN_SCORES_SQL = custom.MEDIAN_SCORE_PER_QUESTION_SQL


def _each(*names: str) -> Callable[[DataFrame], DataFrame]:
    """Count the values of several columns of a row, each under its column's name."""
    return lambda rows: rows.select("*", F.inline(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("value")) for c in names])))


def _values(of: str) -> Column:
    return F.when(F.col("of") == of, F.col("value"))


def distinct_reach_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    columns = ["questionnaire_id", "user_id", "question_id"]
    return CountedValuesJob(spark, log_path, root, ANSWER_FIELDS, ["questionnaire_id"], ["of", "value"], {c: F.col(c) for c in columns},
                            lambda counted: counted.groupBy("questionnaire_id").agg(
                                F.count(_values("user_id")).alias("users"), F.count(_values("question_id")).alias("questions")),
                            expand=_each("user_id", "question_id"), **kw)


def maintained_distinct_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct users and questions per questionnaire, from counted ids."""
    return _run(spark, table_dir, "distinct_reach", distinct_reach_job)


MAINTAINED_DISTINCT_REACH_SQL = answers.DISTINCT_REACH_PER_QUESTIONNAIRE_SQL


def questionnaire_lists_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    return CountedValuesJob(spark, log_path, root, ANSWER_FIELDS, ["user_id"], ["questionnaire_id"],
                            {c: F.col(c) for c in ("user_id", "questionnaire_id")}, answers.questionnaire_lists, **kw)


def maintained_questionnaire_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's sorted questionnaires, from counted ids."""
    return _run(spark, table_dir, "questionnaire_lists", questionnaire_lists_job)


MAINTAINED_QUESTIONNAIRE_LISTS_SQL = answers.QUESTIONNAIRES_PER_USER_SQL


def top_users_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    return CountedValuesJob(spark, log_path, root, ANSWER_FIELDS, ["questionnaire_id"], ["user_id"],
                            {c: F.col(c) for c in ("user_id", "questionnaire_id")},
                            lambda counted: answers.top_counted_users(counted.withColumnRenamed("n", "answers")),
                            result_key=["questionnaire_id", "rank"], **kw)


def maintained_top_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top three users per questionnaire, refilled when a member's answers go."""
    return _run(spark, table_dir, "top_users", top_users_job)


MAINTAINED_TOP_USERS_SQL = answers.TOP_USERS_PER_QUESTIONNAIRE_SQL


def question_volumes_job(spark: SparkSession, log_path: str, root: str, **kw) -> CountedValuesJob:
    return CountedValuesJob(spark, log_path, root, ANSWER_FIELDS, ["question_id"], ["of", "value"],
                            {c: F.col(c) for c in ("question_id", "user_id", "updated_at")},
                            lambda counted: counted.groupBy("question_id").agg(
                                F.sum(F.when(F.col("of") == "user_id", F.col("n"))).alias("answers"),
                                F.count(_values("user_id")).alias("users"), F.max(_values("updated_at")).alias("last_updated")),
                            expand=_each("user_id", "updated_at"), **kw)


def maintained_question_volumes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live answer volume per question, from counted values, with the question's title."""
    titles = questions(spark, table_dir).select(F.col("id").alias("question_id"), "title")
    return (_run(spark, table_dir, "question_volumes", question_volumes_job).join(titles, "question_id", "left")
            .select("question_id", "title", "answers", "users", "last_updated"))


MAINTAINED_QUESTION_VOLUMES_SQL = answers.ANSWERS_PER_QUESTION_SQL
