"""Queries without reference SQL, checked against plain Python over the
current answers of the odd table copy (nulls, repeats, odd text)."""

from __future__ import annotations

import hashlib
import math
import re

import pytest
import regex

from tests.compare import duck, duck_rows
from tests.conftest import data_dir
from tidemark.plans import answers, custom, forms
from tidemark.plans.sql_views import ANSWER_VIEWS, with_views

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


@pytest.fixture(scope="module")
def current():
    d = data_dir("odd")
    return duck_rows(duck(d), with_views(ANSWER_VIEWS) + "SELECT id, type, value, question_id FROM current_answers")


def _ntype(t):
    return None if t is None else t.strip(WS).lower()


def test_text_measures(spark, current):
    got = {r["id"]: tuple(r)[1:] for r in answers.text_answer_measures(spark, data_dir("odd")).collect()}
    want = {}
    for i, t, v, _ in current:
        if _ntype(t) == "text" and v is not None:
            clean = re.sub(f"[{WS}]+", " ", v).strip(" ").lower()
            want[i] = (clean, len(clean), clean.split(" ")[0] if clean else "",
                       hashlib.md5(v.encode("utf-8")).hexdigest())
    assert got == want


def _choices(v):
    return [p.strip(WS) for p in v.split(",") if p.strip(WS)]


def test_multi_choice_collections(spark, current):
    got = {r["id"]: (r["options"], r["n"], r["first"], dict(r["positions"]))
           for r in answers.multi_choice_collections(spark, data_dir("odd")).collect()}
    want = {}
    for i, t, v, _ in current:
        if _ntype(t) == "multi" and v is not None:
            o = _choices(v)
            pos = {}
            for k, x in enumerate(o, start=1):
                pos.setdefault(x, k)
            want[i] = (o, len(o), o[0] if o else None, pos)
    assert got == want


def test_digit_mask_and_tokens(spark, current):
    texts = {i: v for i, t, v, _ in current if _ntype(t) == "text"}
    got = {r["id"]: r["masked"] for r in custom.masked_text_answers(spark, data_dir("odd")).collect()}
    assert got == {i: None if v is None else regex.sub(r"\p{Nd}", "#", v) for i, v in texts.items()}
    toks = sorted(tuple(r) for r in custom.text_answer_tokens(spark, data_dir("odd")).collect())
    want = sorted((i, k, m.lower()) for i, v in texts.items() if v is not None
                  for k, m in enumerate(regex.findall(r"[\p{L}\p{Nd}]+", v), start=1))
    assert toks == want


def test_approx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    exact = {}
    for q, s in duck_rows(duck(d), with_views(ANSWER_VIEWS) + """
            SELECT question_id, score FROM (SELECT question_id,
            CASE WHEN lower(trim(type)) = 'score' AND regexp_matches(trim(value), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                 THEN CAST(trim(value) AS DOUBLE) END AS score FROM current_answers) WHERE score IS NOT NULL"""):
        exact.setdefault(q, []).append(s)
    got = {r["question_id"]: r for r in answers.approx_score_quantiles(spark, d).collect()}
    assert set(got) == set(exact)
    for q, scores in exact.items():
        n = len(scores)
        assert got[q]["n"] == n
        for p, v in ((0.5, got[q]["p50"]), (0.9, got[q]["p90"])):
            assert v in scores
            assert sum(s <= v for s in scores) >= (p - 0.01) * n
            assert sum(s >= v for s in scores) >= (1 - p - 0.01) * n


def test_approx_daily_users_within_error(spark):
    d = data_dir("sf0.01")
    from tests.compare import duck as _duck
    sql = with_views(forms.FORM_EVENTS_VIEW) + """
        SELECT questionnaire_id, CAST(event_time AS DATE) AS day, count(DISTINCT user_id) FROM fe
        WHERE user_id IS NOT NULL AND questionnaire_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""
    exact = {(q, day): n for q, day, n in duck_rows(_duck(d), sql)}
    got = {(r["questionnaire_id"], r["day"]): r["users_est"] for r in forms.approx_daily_reach(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else math.ceil(0.05 * n))


def test_approx_daily_users_holds_one_sketch_at_a_time(spark):
    plan = forms.approx_daily_reach(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line and "Aggregate(" in line]
    assert sketches and all("SortAggregate(" in line for line in sketches)
    assert not any("Exchange" in line for line in plan[plan.index(sketches[0]):plan.index(sketches[-1])].splitlines())
