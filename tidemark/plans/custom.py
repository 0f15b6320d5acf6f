"""Caller-supplied functions inside maintained answer queries.

* a scalar function (vectorized ``pandas_udf``): mask decimal digits;
* an aggregate: exact median of scores per question, computed from a
  per-question histogram so no group ever ships its raw values to one task;
* a row-to-rows function (Arrow-backed Python UDTF): word tokens of a text.

Each runs on the current answers, so it follows updates and deletes like
any column. The functions must be deterministic.
"""

from __future__ import annotations

import sys

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from tidemark.functions.text import norm_type, numeric_score
from tidemark.plans.common import current_answers
from tidemark.plans.sql_views import ANSWER_VIEWS, score_sql, with_views, ws_trim_sql

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# -- scalar --------------------------------------------------------------------

_DIGIT = regex.compile(r"\p{Nd}")


@pandas_udf(T.StringType())
def mask_digits(s: pd.Series) -> pd.Series:
    """Replace every character of Unicode category Nd with '#'."""
    return s.map(lambda v: None if v is None else _DIGIT.sub("#", v), na_action="ignore")


def masked_text_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current text answers with digits masked by the caller's function."""
    ca = current_answers(spark, table_dir).filter(norm_type(F.col("type")) == "text")
    return ca.select("id", mask_digits(F.col("value")).alias("masked"))


MASKED_TEXT_ANSWERS_SQL = with_views(ANSWER_VIEWS) + f"""
SELECT id, regexp_replace(value, '\\p{{Nd}}', '#', 'g') AS masked
FROM current_answers WHERE lower({ws_trim_sql('type')}) = 'text'"""


# -- aggregate -------------------------------------------------------------------

MEDIAN_SCHEMA = T.StructType([T.StructField("question_id", T.StringType()), T.StructField("n", T.LongType()),
                              T.StructField("median", T.DoubleType())])


def weighted_median(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact median of a group given as distinct values with counts."""
    h = pdf.sort_values("score")
    n = int(h["cnt"].sum())
    cum = h["cnt"].cumsum().to_numpy()
    vals = h["score"].to_numpy()

    def kth(k: int) -> float:  # 1-based rank
        return float(vals[(cum >= k).argmax()])

    med = kth((n + 1) // 2) if n % 2 else (kth(n // 2) + kth(n // 2 + 1)) / 2.0
    return pd.DataFrame({"question_id": [pdf["question_id"].iloc[0]], "n": [n], "median": [med]})


def median_score_per_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact median of numeric scores per question via the caller's aggregate.

    Scores are first counted per (question, value) with partial aggregation;
    the aggregate then sees one row per distinct score of a question, which
    is bounded by the number of distinct score values, not by answers.
    """
    return median_scores(current_answers(spark, table_dir))


def median_scores(rows: DataFrame) -> DataFrame:
    """Exact median of numeric scores per question of answer rows (histogram first)."""
    s = rows.select("question_id", numeric_score(F.col("type"), F.col("value")).alias("score")).filter(
        F.col("score").isNotNull())
    hist = s.groupBy("question_id", "score").agg(F.count(F.lit(1)).alias("cnt"))
    return hist.groupBy("question_id").applyInPandas(weighted_median, MEDIAN_SCHEMA)


MEDIAN_SCORE_PER_QUESTION_SQL = with_views(ANSWER_VIEWS) + f"""
SELECT question_id, count(*) AS n, median(score) AS median
FROM (SELECT question_id, {score_sql('type', 'value')} AS score FROM current_answers)
WHERE score IS NOT NULL GROUP BY question_id"""


# -- row to rows -----------------------------------------------------------------

_TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


@udtf(returnType=T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("token", T.StringType())]),
      useArrow=True)
class WordTokens:
    """Maximal runs of letters and decimal digits of a text, lower-cased, in order."""

    def eval(self, text: str | None):
        if text is None:
            return
        for i, m in enumerate(_TOKEN.finditer(text), start=1):
            yield i, m.group(0).lower()


TEXT_ANSWER_TOKENS_SQL = with_views(ANSWER_VIEWS) + f"""
, t AS (SELECT id, regexp_extract_all(value, '[\\p{{L}}\\p{{Nd}}]+') AS toks
        FROM current_answers WHERE lower({ws_trim_sql('type')}) = 'text' AND value IS NOT NULL)
SELECT id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, lower(unnest(toks)) AS token FROM t"""


def text_answer_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per word token of each current text answer (lateral join on the UDTF)."""
    ca = current_answers(spark, table_dir).filter(norm_type(F.col("type")) == "text").select("id", "value")
    return ca.lateralJoin(WordTokens(F.col("value").outer())).select("id", "pos", "token")
