"""Writes into existing tables: by column position, INSERT ... SELECT, and
tables whose schema is cloned from another table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_column_list(columns: str) -> list[str]:
    """A comma-separated column list, names trimmed; empty names are an error."""
    names = [c.strip() for c in columns.split(",")]
    if any(not n for n in names):
        raise ValueError(f"empty column name in list {columns!r}")
    return names


def write_by_position(rows: DataFrame, target: ClonedTable, columns: str) -> None:
    """Append field i of ``rows`` under listed column i of ``target`` (by position); every row is kept.

    The list is checked against the query and the target before anything is
    written: it must name as many columns as the query has fields, only
    columns the target has, and each at most once.
    """
    names = parse_column_list(columns)
    if len(names) != len(rows.columns):
        raise ValueError(f"column list has {len(names)} names, the query has {len(rows.columns)} fields")
    types = {f.name: f.dataType for f in target.fields}
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"target table has no column(s) {unknown}")
    if len(set(names)) != len(names):
        raise ValueError(f"column list repeats a name: {columns!r}")
    mapped = rows.toDF(*names).select(*[(F.col(c) if c in names else F.lit(None)).cast(t).alias(c)
                                        for c, t in types.items()])
    mapped.write.mode("append").parquet(target.path)


def insert_select(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to the existing catalog table ``table``, matching columns by position.

    Fails before writing when the table is missing or the column counts differ.
    """
    if not spark.catalog.tableExists(table):
        raise LookupError(f"target table {table!r} does not exist")
    target_cols = spark.table(table).columns
    if len(target_cols) != len(rows.columns):
        raise ValueError(f"query has {len(rows.columns)} columns, table {table!r} has {len(target_cols)}")
    rows.write.insertInto(table)


@dataclass
class ClonedTable:
    """A folder-backed table whose schema was cloned from another table."""
    path: str
    schema: T.StructType

    @property
    def fields(self) -> list[T.StructField]:
        return list(self.schema.fields)


def clone_schema_table(spark: SparkSession, source: T.StructType,
                       extra: Sequence[tuple[str, T.DataType]], path: str) -> ClonedTable:
    """Create an empty table at ``path`` with ``source``'s columns (``LIKE``) plus ``extra``.

    The empty table is written at once, so it is readable with its schema
    before the first row arrives.
    """
    schema = T.StructType(list(source.fields) + [T.StructField(n, t) for n, t in extra])
    spark.createDataFrame([], schema).write.mode("error").parquet(path)
    return ClonedTable(path, schema)
