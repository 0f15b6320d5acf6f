"""Stream-stream interval join: form start events with the answers created
by the same user in the same questionnaire within two hours after them.

Both inputs are followed from their first file with watermarks on their own
event times, so Spark can drop join state once no later partner can arrive:
a start is kept until the creation watermark passes start + 2 hours, a
creation until the start watermark passes it. Repeated deliveries are
dropped within the watermark before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import ANSWER_FIELDS, decode_messages
from tidemark.plans.forms import decode_form_messages
from tidemark.sources.topics import stream_log


def starts_to_answers_stream(spark: SparkSession, form_log: str, answer_log: str, out_root: str,
                             lateness: str = "2 days") -> DataFrame:
    starts = (decode_form_messages(stream_log(spark, form_log))
              .filter(F.col("is_event") & (F.lower("event") == "start") & F.col("user_id").isNotNull()
                      & F.col("questionnaire_id").isNotNull() & F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["event_id"])
              .select("event_id", "user_id", "questionnaire_id", F.col("event_time").alias("start_time")))
    made = (decode_messages(stream_log(spark, answer_log), ANSWER_FIELDS)
            .filter(F.col("is_valid") & (F.col("op") == "c") & F.col("commit_time").isNotNull())
            .withWatermark("commit_time", lateness)
            .dropDuplicatesWithinWatermark(["partition", "key", "value"])
            .select(F.col("after.id").alias("answer_id"), F.col("after.user_id").alias("_u"),
                    F.col("after.questionnaire_id").alias("_q"), F.col("commit_time").alias("answered_time")))
    cond = ((starts.user_id == made._u) & (starts.questionnaire_id == made._q)
            & (made.answered_time >= starts.start_time)
            & (made.answered_time <= starts.start_time + F.expr("INTERVAL 2 HOURS")))
    pairs = starts.join(made, cond, "inner").select(
        "event_id", "answer_id", "user_id", "questionnaire_id", "start_time", "answered_time")
    q = (pairs.writeStream.format("parquet").outputMode("append")
         .option("path", f"{out_root}/pairs").option("checkpointLocation", f"{out_root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(pairs.schema).parquet(f"{out_root}/pairs")
