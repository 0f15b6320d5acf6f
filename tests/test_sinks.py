"""Result-table behaviours of the streaming job and the keyed sinks.

The messages below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans.results import answer_detail_changes
from tidemark.sinks.publish import publish
from tests.conftest import data_dir


def test_retraction_applied_to_start_gives_end(spark):
    d = data_dir("odd")
    from tidemark.plans.results import enriched_answers
    start = {r["id"]: tuple(r) for r in enriched_answers(spark, d, as_of="2026-03-15 00:00:00").collect()}
    end = {r["id"]: tuple(r) for r in enriched_answers(spark, d).collect()}
    for r in answer_detail_changes(spark, d).collect():
        if r["_add"]:
            start[r["id"]] = tuple(r)[:4]
        else:
            assert start.pop(r["id"]) == tuple(r)[:4]
    assert start == end


def test_publish_writes_null_fields(spark, scratch):
    msgs = spark.createDataFrame([(None,)], "title string").select(
        F.to_json(F.struct(F.lit("1").alias("id"))).alias("key"),
        F.to_json(F.struct(F.lit("1").alias("id"), "title", F.lit(True).alias("_add")),
                  {"ignoreNullFields": "false"}).alias("value"))
    publish(msgs, f"{scratch}/out")
    r = spark.read.parquet(f"{scratch}/out").first()
    assert json.loads(r["key"]) == {"id": "1"} and json.loads(r["value"]) == {"id": "1", "title": None, "_add": True}


def test_processing_time_is_one_value_per_batch_within_the_run(spark):
    import datetime as dt
    from tidemark.plans.results import enriched_answers, stamped_answers
    d = data_dir("odd")
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = stamped_answers(spark, d).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r["proctime"] for r in rows}
    assert len(stamps) == 1 and start <= next(iter(stamps)) <= end
    want = sorted((r["id"], r["user_id"], r["type"]) for r in enriched_answers(spark, d).collect())
    assert sorted((r["id"], r["user_id"], r["type"]) for r in rows) == want


def test_published_messages_parse_to_the_retraction_rows(spark):
    from tidemark.plans.results import published_changes
    d = data_dir("odd")
    msgs = published_changes(spark, d).collect()
    got = sorted((json.loads(m["key"])["id"],) + tuple(json.loads(m["value"])[c] for c in
                 ("id", "user_id", "type", "title", "_add")) for m in msgs)
    want = sorted((r["id"],) + tuple(r) for r in answer_detail_changes(spark, d).collect())
    assert got == want and all(set(json.loads(m["value"])) == {"id", "user_id", "type", "title", "_add"}
                               for m in msgs)
