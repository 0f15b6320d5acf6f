"""Drop repeated deliveries from an event stream, keeping each id's first arrival.

Per micro-batch the messages that carry an event id are reduced to the
earliest (log_time, partition, offset) per id and merged into a keyed table
that keeps the least position per id. The merge only touches the buckets of
the batch's ids, a replayed batch is skipped by its id, and because the
earliest arrival wins whatever order batches come in, a redelivery that
lands in a later batch never replaces the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.forms import decode_form_messages
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.topics import stream_log

ARRIVAL = T.StructType([T.StructField("log_time", T.TimestampType()),
                        T.StructField("partition", T.IntegerType()),
                        T.StructField("offset", T.LongType())])

FIRST_DELIVERY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.StringType())])


class FirstDeliveryJob:
    """Form-event topic -> keyed table of the first delivery of each event id."""

    def __init__(self, spark: SparkSession, log_path: str, root: str, buckets: int = 16,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.log_path = log_path
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.table = KeyedTable(spark, f"{self.root}/table", FIRST_DELIVERY_SCHEMA, key=("event_id",),
                                buckets=buckets, pos_type=ARRIVAL, keep="first")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        d = decode_form_messages(batch).filter(F.col("is_event"))
        changes = d.select("event_id", "partition", "offset", "log_time", "value",
                           F.struct("log_time", "partition", "offset").alias("_pos"),
                           F.lit(True).alias("_add"))
        self.table.commit(changes, batch_id)

    def run(self) -> KeyedTable:
        self.table.create(if_exists="ignore")
        q = (stream_log(self.spark, self.log_path, self.max_files).writeStream
             .foreachBatch(self.process_batch)
             .option("checkpointLocation", f"{self.root}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return self.table
