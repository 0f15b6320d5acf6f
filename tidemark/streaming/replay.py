"""Replay a topic log as a stream, from its earliest message on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.topics import LOG_SCHEMA, stream_log


def replay_topic(spark: SparkSession, log_path: str, out_root: str) -> DataFrame:
    """Follow the log with a declared schema and land each message once.

    Copies of a message (equal topic, partition, offset) are dropped by a
    streaming de-duplication on the message id; its state holds one key per
    message seen. The landed files are read back as a table.
    """
    stream = stream_log(spark, log_path).dropDuplicates(["topic", "partition", "offset"])
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", f"{out_root}/messages")
         .option("checkpointLocation", f"{out_root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out_root}/messages")
