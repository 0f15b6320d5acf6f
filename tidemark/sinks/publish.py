"""Publish key/value messages to a topic, or to a folder where no broker is at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, target: str) -> None:
    """Write ``key``/``value`` string messages.

    ``target`` is ``kafka://host:port[,host:port]/topic`` for a Kafka topic
    (needs Spark's Kafka connector on the classpath), or a folder, where the
    messages are written as Parquet with the same two columns.
    """
    if target.startswith("kafka://"):
        servers, topic = target[len("kafka://"):].rsplit("/", 1)
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        messages.select("key", "value").write.mode("error").parquet(target)
