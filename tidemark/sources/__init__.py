"""Declared-schema readers: topic logs (batch and streaming) and keyed tables."""

from tidemark.sources.tables import (
    OPTION_SCHEMA,
    QUESTION_SCHEMA,
    read_keyed_table,
    register_keyed_table,
    table_path,
)
from tidemark.sources.topics import LOG_SCHEMA, read_log, stream_log

__all__ = [
    "LOG_SCHEMA", "OPTION_SCHEMA", "QUESTION_SCHEMA", "read_keyed_table",
    "read_log", "register_keyed_table", "stream_log", "table_path",
]
