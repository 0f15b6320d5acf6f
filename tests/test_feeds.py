"""Results that follow several logs or late events are the same however the logs are cut. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest
from tidemark.sources.topics import LOG_SCHEMA
from tidemark.streaming.late import LateCountsJob


def deliver(spark, path, rows):
    """rows: (offset, log time, value)."""
    spark.createDataFrame([("t", 0, o, t, None, v) for o, t, v in rows], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_late_events_correct_published_hours(spark, scratch):
    def event(i, time):
        return json.dumps({"event_id": i, "event_time": time})

    at = dt.datetime(2026, 3, 1, 10, 30)
    rows = [(1, at, event(1, "2026-03-01T10:15:00Z")), (2, at.replace(hour=13, minute=0), event(2, "2026-03-01T10:59:59Z")),
            (3, at.replace(hour=12, minute=59), event(3, "2026-03-01T10:00:00Z")), (4, at.replace(day=3), event(4, "2026-03-01T10:00:00Z")),
            (5, at.replace(day=4), event(1, "2026-03-01T10:15:00Z")), (6, at, event(5, "1970-01-01T00:00:00Z")), (7, at, event(6, None))]
    for n, cuts in enumerate(([rows], [rows[4:], rows[1:4], rows[:2]])):  # a later copy may come first
        for cut in cuts:
            deliver(spark, f"{scratch}/log{n}", cut)
        job = LateCountsJob(spark, f"{scratch}/log{n}", f"{scratch}/job{n}", max_files_per_trigger=1)
        job.run()
        assert {tuple(r) for r in job.read().collect()} == {
            (dt.datetime(2026, 3, 1, 10), 2, 2, 4, at.replace(day=3)), (dt.datetime(1970, 1, 1), 0, 1, 1, at)}
