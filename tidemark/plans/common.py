"""Loaders shared by the questionnaire queries.

Every query takes ``(spark, table_dir)`` where ``table_dir`` holds the
Parquet tables ``answer_log``, ``question_log``, ``form_events``,
``questions`` and ``options``. Loaders only declare the plan; nothing is
computed until an action runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import ANSWER_FIELDS, QUESTION_FIELDS
from tidemark.operators.changelog import changelog, current_rows
from tidemark.sources.tables import (OPTION_SCHEMA, QUESTION_SCHEMA,
                                     read_keyed_table, table_path)
from tidemark.sources.topics import read_log

AS_OF_DEFAULT = "2026-03-15 00:00:00"
LOG_END_DEFAULT = "2026-04-01 00:00:00"


def answer_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_log(spark, table_path(table_dir, "answer_log"))


def question_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_log(spark, table_path(table_dir, "question_log"))


def form_event_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_log(spark, table_path(table_dir, "form_events"))


def questions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed_table(spark, table_path(table_dir, "questions"), QUESTION_SCHEMA)


def options(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed_table(spark, table_path(table_dir, "options"), OPTION_SCHEMA)


def until(log: DataFrame, t: str | None) -> DataFrame:
    """Messages with ``log_time`` at most ``t`` (UTC text); pushed into the scan."""
    if t is None:
        return log
    return log.filter(F.col("log_time") <= F.to_timestamp(F.lit(t)))


def answer_events(spark: SparkSession, table_dir: str, dedupe: bool = True,
                  as_of: str | None = None, fields: Sequence[str] = ANSWER_FIELDS) -> DataFrame:
    return changelog(until(answer_log(spark, table_dir), as_of), fields, dedupe=dedupe)


def current_answers(spark: SparkSession, table_dir: str, as_of: str | None = None,
                    extra: tuple[str, ...] = (), fields: Sequence[str] = ANSWER_FIELDS) -> DataFrame:
    """The answers table as reconstructed from its change log; only ``fields`` are decoded and shuffled."""
    ev = answer_events(spark, table_dir, dedupe=False, as_of=as_of, fields=fields)
    return current_rows(ev, fields, extra=extra)


def current_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The questions table with its change log applied (see ``question_dim_sync``)."""
    from tidemark.operators.maintain import apply_changes
    ev = changelog(question_log(spark, table_dir), QUESTION_FIELDS, dedupe=False)
    return apply_changes(questions(spark, table_dir), ev, QUESTION_FIELDS)
