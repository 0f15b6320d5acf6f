"""Topic logs: one row per message as read from a change or event topic.

A log table holds ``topic, partition, offset, log_time, key, value``.
``(topic, partition, offset)`` identifies a message; rows equal on it are
copies of one message. Offsets order the messages of a partition.

Batch reads go straight to Parquet with a declared schema, so Catalyst can
prune columns and push ``log_time`` filters into the scan. Streaming reads
follow a folder of log files from the earliest file on, as a topic consumer
started at the earliest offset would (the Kafka form is
``readStream.format("kafka").option("startingOffsets", "earliest")``).

Times in the logs and their messages are UTC; reading a log sets the session
time zone to UTC so that dates, hours and parsed times derived from them are
UTC as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import ensure_utc
from tidemark.sources.files import path_kind

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a log (file or folder of Parquet files), schema declared."""
    ensure_utc(spark)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def stream_log(spark: SparkSession, path: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a log as a stream, from its first file (or offset) on.

    ``path`` is a folder of log files, a single log file (read through its
    folder with a file-name filter, because a streaming file source watches
    folders), or ``kafka://host:port[,host:port]/topic`` for a live topic read
    from the earliest offset (needs Spark's Kafka connector).

    The store says whether ``path`` is a file or a folder, whatever its name;
    a missing path is an error.
    """
    ensure_utc(spark)
    if path.startswith("kafka://"):
        return stream_topic(spark, path, max_files_per_trigger)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(f"no log at {path}")
    if kind == "file":
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    # Log files may land in sub-folders (one per delivery); read them all.
    return reader.option("recursiveFileLookup", "true").parquet(path)


def stream_topic(spark: SparkSession, url: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a log stream with the same columns as the landed files."""
    from pyspark.sql import functions as F
    servers, topic = url[len("kafka://"):].rsplit("/", 1)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("topic"), F.col("partition"), F.col("offset"),
                      F.col("timestamp").alias("log_time"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
