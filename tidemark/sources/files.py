"""What lies at a path, asked of the store that holds it."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder`` or ``file``, or None if nothing is there; any other failure is raised.

    Spark's own file system layer answers, so local disks and remote stores
    behave alike.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(where):
        return None
    return "folder" if store.getFileStatus(where).isDirectory() else "file"
