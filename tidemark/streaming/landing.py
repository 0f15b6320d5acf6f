"""Land the form event stream in a day-partitioned table, once per event id.

Per micro-batch (``foreachBatch``): decode the plain JSON events, send
messages that are not JSON objects with an ``event_id`` to a quarantine
folder, keep the first arrival of each event id in the batch, and append it
partitioned by the UTC day of ``log_time``. Redeliveries in later batches and
replayed batches add rows; reading keeps the earliest arrival of each event,
whichever batch brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.forms import FORM_EVENT_COLUMNS, decode_form_messages, first_arrivals
from tidemark.sources.files import path_kind
from tidemark.sources.topics import stream_log


class FormEventLanding:
    """Form event topic -> ``root/table`` (partitioned by ``day``) plus ``root/quarantine``."""

    def __init__(self, spark: SparkSession, log_path: str, root: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.log_path = log_path
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/table"
        self.max_files = max_files_per_trigger
        self.checkpoint = f"{self.root}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        d = decode_form_messages(batch).persist()
        try:
            (d.filter(~F.col("is_event")).select("partition", "offset", "value")
             .dropDuplicates(["partition", "offset"])
             .write.mode("append").parquet(f"{self.root}/quarantine"))
            ev = first_arrivals(d).select(*FORM_EVENT_COLUMNS).withColumn("day", F.to_date("log_time"))
            ev.write.mode("append").partitionBy("day").parquet(self.table_path)
        finally:
            d.unpersist()

    def run(self) -> DataFrame:
        stream = stream_log(self.spark, self.log_path, self.max_files)
        q = (stream.writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("event_id", T.LongType()), T.StructField("user_id", T.StringType()),
            T.StructField("questionnaire_id", T.StringType()), T.StructField("schedule_id", T.StringType()),
            T.StructField("event", T.StringType()), T.StructField("event_time", T.TimestampType()),
            T.StructField("os", T.StringType()), T.StructField("app", T.StringType()),
            T.StructField("page", T.IntegerType()), T.StructField("duration_ms", T.LongType()),
            T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
            T.StructField("log_time", T.TimestampType()), T.StructField("day", T.DateType())])
        if path_kind(self.spark, self.table_path) is None:
            return self.spark.createDataFrame([], schema)
        landed = self.spark.read.schema(schema).parquet(self.table_path)
        return first_arrivals(landed.withColumn("is_event", F.lit(True))).select(*schema.fieldNames())
