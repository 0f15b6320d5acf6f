"""Keyed tables (dimensions and results) read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Columns of the questions dimension, all strings, keyed by id.
QUESTION_SCHEMA = _strings("id", "title", "placeholder", "key", "type", "require",
                           "status", "created_at", "updated_at")

# Columns of the options dimension, all strings, keyed by id.
OPTION_SCHEMA = _strings("id", "questionnaire_id", "parent_id", "value", "require",
                         "desc", "option_type", "extra", "created_at", "updated_at")


def table_path(table_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a keyed table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def register_keyed_table(spark: SparkSession, path: str, schema: T.StructType,
                         name: str) -> DataFrame:
    """Read a keyed table and register it as a temp view under ``name``."""
    df = read_keyed_table(spark, path, schema)
    df.createOrReplaceTempView(name)
    return spark.table(name)
