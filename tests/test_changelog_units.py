"""Decoding, keyed tables and the streaming job on small rows built here.

All messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tidemark.functions.envelope import ANSWER_FIELDS, decode_messages
from tidemark.operators.changelog import changelog, current_rows
from tidemark.operators.maintain import last_change
from tidemark.operators.tree import resolve_parents
from tidemark.sinks.writes import insert_select
from tidemark.sources.tables import QUESTION_SCHEMA
from tidemark.sources.topics import LOG_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def log_df(spark, rows):
    """rows: (partition, offset, value) -> a log DataFrame."""
    data = [("t", p, o, T0 + dt.timedelta(seconds=o), None, v) for p, o, v in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def msg(op, before=None, after=None, ts=1772323200000):
    return json.dumps({"op": op, "before": before, "after": after, "source": {"ts_ms": ts}})


def test_rejection_reasons(spark):
    rows = [
        (0, 0, None),
        (0, 1, '{"op":"c","after":{"id":"1"'),
        (0, 2, "[1, 2]"),
        (0, 3, msg("t")),
        (0, 4, msg("c")),
        (0, 5, msg("u", after={"id": "2"})),
        (0, 6, msg("d")),
        (0, 7, msg("c", after={"ID": "3"})),
        (0, 8, msg("u", before={"id": "4"}, after={"id": None})),
        (0, 9, msg("c", after={"id": 44, "user_id": 7})),
    ]
    d = decode_messages(log_df(spark, rows), ANSWER_FIELDS)
    got = {r["offset"]: (r["reason"], r["is_valid"]) for r in d.collect()}
    assert got[0] == (None, False)
    assert got[1][0] == "malformed_json" and got[2][0] == "malformed_json"
    assert got[3][0] == "unknown_op"
    assert got[4][0] == got[5][0] == got[6][0] == "missing_image"
    assert got[7][0] == got[8][0] == "null_key"
    assert got[9] == (None, True)
    ev = changelog(log_df(spark, rows), ANSWER_FIELDS).collect()
    assert [(e["id"], e["user_id"], e["_kind"]) for e in ev] == [("44", "7", "+I")]


def test_current_rows_follow_updates_deletes_and_key_changes(spark):
    rows = [
        (0, 0, msg("c", after={"id": "1", "value": "a"})),
        (0, 1, msg("u", before={"id": "1", "value": "a"}, after={"id": "1", "value": "b"})),
        (0, 2, msg("c", after={"id": "2", "value": "x"})),
        (0, 3, msg("d", before={"id": "2", "value": "x"})),
        (0, 4, msg("c", after={"id": "3", "value": "k"})),
        (0, 5, msg("u", before={"id": "3", "value": "k"}, after={"id": "9", "value": "k"})),
        (0, 5, msg("u", before={"id": "3", "value": "k"}, after={"id": "9", "value": "k"})),
    ]
    cur = current_rows(changelog(log_df(spark, rows), ANSWER_FIELDS, dedupe=False), ANSWER_FIELDS)
    assert sorted((r["id"], r["value"]) for r in cur.collect()) == [("1", "b"), ("9", "k")]


def _changes(spark, rows):
    return last_change(changelog(log_df(spark, rows), ANSWER_FIELDS, dedupe=False), ANSWER_FIELDS)


def test_odd_but_valid_envelopes(spark):
    """Made-up messages: a part of another type spoils that part only; text behind the object spoils all."""
    rows = [(0, 0, '{"op":"c","after":{"id":7},"source":"db1"}'), (0, 1, '{"op":"c","after":"x","source":{"ts_ms":1000}}'),
            (0, 2, '{"op":"c","after":{"id":"1"}} rest'), (0, 3, '["op"]'), (0, 4, '{"op":"d","before":{"id":"1"},"source":{"ts_ms":2000}} ')]
    got = {r["offset"]: r for r in decode_messages(log_df(spark, rows), ANSWER_FIELDS).collect()}
    assert [got[i]["reason"] for i in range(5)] == [None, "missing_image", "malformed_json", "malformed_json", None]
    assert got[0]["after"]["id"] == "7" and got[1]["after"] is None and got[1]["commit_time"].second == 1


def test_insert_select_needs_existing_table(spark):
    rows = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(LookupError):
        insert_select(spark, "no_such_table_here", rows)


def test_parent_chains_and_cycles(spark):
    nodes = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "0"), ("e", "zz"), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s")],
        "id string, parent_id string")
    got = {r["id"]: (r["root_id"], r["depth"], r["path"], r["in_cycle"])
           for r in resolve_parents(nodes, none_values=("0",)).collect()}
    assert got["c"] == ("a", 2, ["a", "b", "c"], False)
    assert got["a"] == ("a", 0, ["a"], False)
    assert got["d"] == ("d", 0, ["d"], False) and got["e"] == ("e", 0, ["e"], False)
    for k in ("x", "y", "z", "s"):
        assert got[k] == (None, None, None, True)


def _write_batch(spark, folder, name, rows):
    log_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _questions(spark, path, rows):
    data = [(i, t) + (None,) * 7 for i, t in rows]
    spark.createDataFrame(data, QUESTION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def test_a_message_is_one_whole_object(spark):
    add = msg("c", after={"id": "1"})
    texts = [add, f"  {add}\n", f'{add} {{"x":1}}', f'{add},{{"x":1}}', f"{add} rest", f"{add}], [{add}", add[:-1], f"[{add}]", "{}", "null", "",
             add.replace('"', "'")]
    got = decode_messages(log_df(spark, [(0, i, t) for i, t in enumerate(texts)]), ANSWER_FIELDS).orderBy("offset")
    assert [r["reason"] for r in got.collect()] == [None, None, *["malformed_json"] * 6, "unknown_op", *["malformed_json"] * 3]

    from tidemark.plans.forms import decode_form_messages
    texts = ['{"event_id":1}', '{"event_id":1} rest', '{"event_id":"x"}', '{"event_id":1,"device":[2]}', '{"event_id":1}{}']
    got = decode_form_messages(log_df(spark, [(0, i, t) for i, t in enumerate(texts)])).orderBy("offset")
    assert [r["is_event"] for r in got.collect()] == [True, False, False, True, False]


def test_as_of_lookup_takes_the_latest_change_by_log_time(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.asof import as_of_lookup
    # A newer edit in a lower partition: its time decides, not its position.
    events = spark.createDataFrame(
        [("q", "new", True, T0 + dt.timedelta(seconds=50), 0, 7, 1), ("q", "old", True, T0 + dt.timedelta(seconds=10), 3, 1, 1)],
        "id string, title string, _add boolean, _log_time timestamp, _partition int, _offset long, _sub int")
    facts = spark.createDataFrame([(i, "q", T0 + dt.timedelta(seconds=s)) for i, s in enumerate((5, 20, 60, 9000))], "n int, k string, t timestamp")
    base = spark.createDataFrame([("q", "base")], "id string, title string")
    got = as_of_lookup(facts, "k", "t", base, events, "id", ["title"]).orderBy(F.col("n")).collect()
    assert [r["title"] for r in got] == ["base", "old", "new", "new"]
