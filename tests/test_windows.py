"""Window operators over parts of keys against plain Python on generated event times."""

from __future__ import annotations

import datetime as dt
import json
import random

from tidemark.operators.windows import count_in_lookback, even_parts, interval_pairs, previous_and_first, running_count, sessionize

BASE = dt.datetime(2026, 3, 1, 22, 0)


def _events(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows, t = [], BASE
    for i in range(n):
        # Mostly short steps, so sessions run across several midnights; some long pauses.
        t += dt.timedelta(minutes=rnd.choice([1, 5, 20, 29, 30, 31, 90]))
        rows.append((i, rnd.choice(["u1", "u1", "u1", "u2"]), t, rnd.choice(["q1", "q2", None])))
    return rows


def _sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for u in sorted({r[1] for r in rows}):
        ev = sorted((r for r in rows if r[1] == u), key=lambda r: r[2])
        cur = [ev[0]]
        for e in ev[1:]:
            if e[2] - cur[-1][2] < gap:
                cur.append(e)
            else:
                out.append(cur)
                cur = [e]
        out.append(cur)
    return sorted((s[0][1], s[0][2], s[-1][2] + gap, len(s), len({e[3] for e in s if e[3]})) for s in out)


def test_sessions_across_parts(spark):
    rows = _events(3)
    df = spark.createDataFrame(rows, "id long, user_id string, t timestamp, q string")
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "t", 1800, "q", parts=9).collect())
    assert got == _sessions(rows)


def test_running_and_lookback_counts(spark):
    rows = _events(5)
    df = spark.createDataFrame(rows, "id long, user_id string, t timestamp, q string")
    r = running_count(df, ["user_id"], "t", "id", out="run", parts=9)
    r = count_in_lookback(r, ["user_id"], "t", 3600, out="hour")
    got = {x["id"]: (x["run"], x["hour"]) for x in r.collect()}
    for i, u, t, _ in rows:
        mine = [e for e in rows if e[1] == u]
        run = sum(1 for e in mine if (e[2], e[0]) <= (t, i))
        hour = sum(1 for e in mine if t - dt.timedelta(hours=1) <= e[2] <= t)
        assert got[i] == (run, hour)


def test_previous_and_first_rows(spark):
    rows = _events(6)
    df = spark.createDataFrame(rows, "id long, user_id string, t timestamp, q string")
    for x in previous_and_first(df, ["user_id"], "t", "id", ["id"], parts=9).collect():
        mine = [e[0] for e in rows if e[1] == x["user_id"]]
        at = mine.index(x["id"])
        assert x["prev_id"] == (mine[at - 1] if at else None) and x["first_id"] == mine[0]


def test_a_user_with_half_of_all_rows_is_split_evenly(spark):
    df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 0, id % 500) AS user_id", "timestamp_seconds(1772400000) AS t")
    sizes = sorted(r["count"] for r in even_parts(df, ["user_id", "t", "id"], 20).groupBy("_c").count().collect())
    assert len(sizes) >= 19 and sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_interval_pairs_match_all_pairs(spark):
    rows = _events(7, 120)
    left = spark.createDataFrame([(i, u, t) for i, u, t, _ in rows if i % 3 == 0], "lid long, lu string, lt timestamp")
    right = spark.createDataFrame([(i, u, t) for i, u, t, _ in rows if i % 3 != 0], "rid long, ru string, rt timestamp")
    got = sorted((r["lid"], r["rid"]) for r in interval_pairs(left, right, [("lu", "ru")], "lt", "rt", 7200).collect())
    want = sorted((a[0], b[0]) for a in rows if a[0] % 3 == 0 for b in rows if b[0] % 3 != 0
                  and a[1] == b[1] and a[2] <= b[2] <= a[2] + dt.timedelta(hours=2))
    assert got == want


def test_stream_interval_join_matches_reference(spark, scratch):
    from tests.compare import diff, duck, duck_rows, spark_rows
    from tests.conftest import data_dir
    from tidemark.plans.forms import STARTS_TO_ANSWERS_SQL
    from tidemark.streaming.interval import starts_to_answers_stream
    d = data_dir("sf0.01")
    got = starts_to_answers_stream(spark, f"{d}/form_events.parquet", f"{d}/answer_log.parquet", scratch)
    assert diff(spark_rows(got), duck_rows(duck(d), STARTS_TO_ANSWERS_SQL)) == ""
