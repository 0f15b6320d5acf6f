"""Hourly event counts as first published, and the late events that correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.forms import decode_form_messages
from tidemark.streaming.maintained import CountedValuesJob


def corrected_counts(counted: DataFrame) -> DataFrame:
    """Per hour, the events that came in time and those that came late."""
    late = F.col("late_at").isNotNull()
    return counted.groupBy("hour").agg(
        F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("published"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late"),
        F.sum("n").alias("total"), F.max("late_at").alias("last_late"))


class LateCountsJob(CountedValuesJob):
    """Form-event topic -> one row per hour of event time, corrected whenever late events arrive.

    An hour's count is published ``lateness`` hours after the hour's end; what the
    broker stored later is late, however long after, and told apart from it.
    Of an event delivered several times the first arrival counts. Should that
    reach the job after a later copy, the copy's count is taken back.
    """

    #: The earliest arrival is the greatest position.
    pos_type = T.StructType([T.StructField("arrival", T.LongType()), T.StructField("partition", T.IntegerType()),
                             T.StructField("offset", T.LongType())])

    def __init__(self, spark: SparkSession, log_path: str, root: str, lateness: int = 2, **kw):
        hour = F.date_trunc("hour", "event_time")
        due = hour + F.expr(f"INTERVAL '{lateness + 1}' HOUR")
        super().__init__(spark, log_path, root, [], ["hour"], ["late_at"],
                         {"hour": hour, "late_at": F.when(F.col("log_time") >= due, F.col("log_time"))},
                         corrected_counts, expand=lambda rows: rows.filter("hour IS NOT NULL"), key="event_id", **kw)

    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
                             T.StructField("log_time", T.TimestampType())])

    def last_changes(self, batch: DataFrame) -> DataFrame:
        arrival = F.struct((-F.unix_micros("log_time")).alias("arrival"), (-F.col("partition")).alias("partition"),
                           (-F.col("offset")).alias("offset"))
        first = (decode_form_messages(batch).filter("is_event").groupBy("event_id")
                 .agg(F.max(F.struct(arrival.alias("_pos"), "event_time", "log_time")).alias("e")).select("event_id", "e.*"))
        return self._remembered(first, "_pos").withColumn("_add", F.lit(True))
