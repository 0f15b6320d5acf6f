"""Laws of log and table maintenance, on the odd tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.compare import diff, spark_rows
from tests.conftest import data_dir
from tidemark.functions.envelope import ANSWER_FIELDS
from tidemark.operators.changelog import changelog, current_rows
from tidemark.plans import repairs, upkeep
from tidemark.plans.common import answer_log, current_answers, form_event_log
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import table_path


def test_compacting_keeps_the_current_rows_and_happens_once(spark):
    log = answer_log(spark, data_dir("odd"))
    once = upkeep.compacted(log).persist()
    assert diff(spark_rows(upkeep.compacted(once)), spark_rows(once)) == ""

    def current(messages):
        return spark_rows(current_rows(changelog(messages, ANSWER_FIELDS, dedupe=False), ANSWER_FIELDS))

    assert diff(current(once), current(log)) == "" and once.count() == len(current(log))


def test_erasing_again_removes_nothing(spark, scratch):
    left = upkeep.logs_without_users(spark, data_dir("odd"), ("1000", "7")).persist()
    for topic, name in left.groupBy("topic").agg({"key": "max"}).select("topic", "topic").collect():
        left.filter(left.topic == topic).write.parquet(table_path(scratch, "form_events" if "form" in name else "answer_log"))
    assert diff(spark_rows(upkeep.logs_without_users(spark, scratch, ("1000", "7"))), spark_rows(left)) == ""
    assert upkeep.logs_without_users(spark, scratch, ()).count() == left.count()


def test_pseudonyms_replace_user_ids_and_nothing_else(spark):
    d = data_dir("odd")
    got = {(r["topic"], r["partition"], r["offset"]): r for r in upkeep.pseudonymous_logs(spark, d, "made up").collect()}
    names: dict[str, str] = {}

    def read(value):
        try:
            found = json.loads(value)
        except ValueError:
            return None
        return found if isinstance(found, dict) else None

    def same(old, new):
        """Equal but for the user id, which must have one pseudonym throughout."""
        if not isinstance(old, dict) or old.get("user_id") is None:
            return old == new
        text = old["user_id"] if isinstance(old["user_id"], str) else json.dumps(old["user_id"])
        return names.setdefault(text, new["user_id"]) == new["user_id"] != text and old | {"user_id": 0} == new | {"user_id": 0}

    kept = set()
    for log, images in ((answer_log(spark, d), True), (form_event_log(spark, d), False)):
        for r in log.collect():
            at, old = (r["topic"], r["partition"], r["offset"]), r["value"] and read(r["value"])
            if r["value"] is not None and not isinstance(old, dict):
                assert at not in got
                continue
            kept.add(at)
            new = got[at]["value"] and json.loads(got[at]["value"])
            if images and old is not None:
                assert got[at]["key"] == r["key"] and all(same(old.get(side), new.get(side)) for side in ("before", "after"))
                assert old | {"before": 0, "after": 0} == new | {"before": 0, "after": 0}
            elif not images:
                assert same(old, new) and (r["key"] is None or names.setdefault(r["key"], got[at]["key"]) == got[at]["key"])
    assert kept == set(got) and len(set(names.values())) == len(names) > 1


def test_reconciled_answers_equal_the_log_again(spark, scratch):
    """A stored table with a changed, a missing and a surplus row, all made up for the test."""
    log = answer_log(spark, data_dir("sf0.001"))
    table, truth = KeyedTable(spark, f"{scratch}/t", repairs.ANSWER_SCHEMA).create(), current_answers(spark, data_dir("sf0.001"))
    first, second = [r["id"] for r in truth.orderBy("id").limit(2).collect()]
    changed = truth.withColumn("value", F.when(F.col("id") == first, "made up").otherwise(F.col("value")))
    table.overwrite(changed.filter(F.col("id") != second).unionAll(truth.filter(F.col("id") == first).withColumn("id", F.lit("none"))))
    assert sorted(tuple(r) for r in repairs.reconcile_answers(spark, table, log).collect()) == sorted(
        [(first, "differs", ["value"]), (second, "missing", None), ("none", "surplus", None)])
    assert repairs.drifted_answers(table, log).count() == 0 and diff(spark_rows(table.read()), spark_rows(truth)) == ""
