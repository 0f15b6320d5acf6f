"""Maintained aggregates equal their one-shot result whatever the batch cuts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir
from tidemark.plans import maintained
from tidemark.sources.tables import table_path
from tidemark.sources.topics import read_log


def _staged(spark, folder, out, files):
    """The same log rows laid out as several files, in random order of rows."""
    (read_log(spark, table_path(folder, "answer_log")).repartition(files, F.rand(7))
     .write.parquet(out))
    return out


def test_totals_and_ranges_over_many_batches(spark, scratch):
    d = data_dir("odd")
    log = _staged(spark, d, f"{scratch}/log", 5)
    con = duck(d)
    t = maintained.score_totals_job(spark, log, f"{scratch}/totals", max_files_per_trigger=1)
    t.run()
    got = t.read().select("questionnaire_id", F.col("rows").alias("answers"), F.col("score_count").alias("scored"),
                          "score_sum", "score_avg")
    assert diff(spark_rows(got), duck_rows(con, maintained.MAINTAINED_SCORE_TOTALS_SQL)) == ""
    r = maintained.score_range_job(spark, log, f"{scratch}/range", max_files_per_trigger=1)
    r.run()
    assert diff(spark_rows(r.read()), duck_rows(con, maintained.MAINTAINED_SCORE_RANGE_SQL)) == ""


def test_counted_values_recover_from_deletes_and_late_copies(spark, scratch):
    """Made-up scores: extremes go, come back by a redelivery, and values leave a group one by one."""
    from tests.test_changelog_units import log_df, msg

    def score(i, value, question="q"):
        return {"id": str(i), "type": "score", "value": value, "question_id": question, "user_id": "u", "questionnaire_id": "n"}

    create9 = msg("c", after=score(1, "9"))
    rows = [(0, 1, create9), (0, 2, msg("c", after=score(2, "5"))), (0, 3, msg("c", after=score(3, "5.5"))),
            (0, 4, msg("d", before=score(1, "9"))), (0, 5, msg("u", before=score(2, "wrong"), after=score(2, "3"))),
            (1, 1, msg("c", after=score(4, "1"))), (1, 2, msg("u", before=score(4, "1"), after=score(4, "1", "other"))),
            (0, 6, create9), (0, 7, msg("d", before=score(3, "5.5"))), (1, 3, msg("d", before=score(4, "1", "other")))]
    log = f"{scratch}/log"
    for a, b in ((0, 4), (3, 7), (7, 10)):
        log_df(spark, rows[a:b]).coalesce(1).write.mode("append").parquet(log)
    job = maintained.score_spread_job(spark, log, f"{scratch}/job", max_files_per_trigger=1)
    job.run()
    assert [tuple(r)[:4] for r in job.read().collect()] == [("q", 2, 9.0, 18.0)]
    assert maintained.score_range(job.counted(job.totals.read())).first()[1:] == (3.0, 9.0, 2)


def test_group_and_sum_shapes_over_many_batches(spark, scratch):
    d = data_dir("odd")
    log = _staged(spark, d, f"{scratch}/log", 4)
    con = duck(d)
    top = maintained.top_users_job(spark, log, f"{scratch}/top", max_files_per_trigger=1)
    top.run()
    assert diff(spark_rows(top.read()), duck_rows(con, maintained.MAINTAINED_TOP_USERS_SQL)) == ""
    sets = maintained.grouping_sets_job(spark, log, f"{scratch}/sets", max_files_per_trigger=1)
    sets.run()
    got = sets.read().select("questionnaire_id", "type", "level", F.col("rows").alias("answers"))
    assert diff(spark_rows(got), duck_rows(con, maintained.MAINTAINED_ANSWER_COUNTS_WITH_SUBTOTALS_SQL)) == ""
    pairs = maintained.distinct_pairs_job(spark, log, f"{scratch}/pairs", max_files_per_trigger=1)
    pairs.run()
    got = pairs.read().select("user_id", "questionnaire_id")
    assert diff(spark_rows(got), duck_rows(con, maintained.MAINTAINED_USER_QUESTIONNAIRE_PAIRS_SQL)) == ""
