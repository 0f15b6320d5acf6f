"""Helpers for working beside the columns a caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until ``rows`` has no such column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
