"""Session behaviour the queries rely on."""

from __future__ import annotations

from tests.conftest import data_dir
from tidemark.plans import answers
from tidemark.sources.tables import table_path
from tidemark.sources.topics import read_log


def test_reading_a_log_runs_the_session_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    read_log(spark, table_path(data_dir("sf0.001"), "answer_log"))
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    # Hours derived from UTC text stay the same whatever zone the session had before.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    hours = {r["id"]: r["created_hour"] for r in answers.answer_times(spark, data_dir("sf0.001")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    again = {r["id"]: r["created_hour"] for r in answers.answer_times(spark, data_dir("sf0.001")).collect()}
    assert hours == again
