"""Physical-plan properties of the core queries."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tidemark.plans import answers, logs
from tidemark.plans.common import current_answers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scan_is_pruned_and_parsed_once(spark):
    p = _plan(answers.score_totals_per_questionnaire(spark, data_dir("sf0.001")))
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", p)
    assert schemas and all("key" not in s.split(",") and "topic" not in s for s in schemas)
    assert p.count("from_json(") == 1


def test_as_of_filter_reaches_the_scan(spark):
    p = _plan(logs.answers_as_of(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*log_time", p)


def test_some_fields_of_current_answers_are_shuffled_alone(spark):
    some = current_answers(spark, data_dir("sf0.001"), fields=("id", "question_id"))
    assert "schedule_id" not in _plan(some)
    assert sorted(map(str, some.collect())) == sorted(
        map(str, current_answers(spark, data_dir("sf0.001")).select("id", "question_id").collect()))
