"""Primary-keyed result tables on plain Parquet, hash-bucketed on the key.

Layout below a table folder ``root``::

    root/data/v<n>-<run>/bucket=<b>/part-*.parquet   rows of bucket b as of version n
    root/manifest/part-*.json                        per version: which folder holds each bucket

Every stored row carries ``_pos`` (the log position of the change that wrote
it) and ``_live`` (false for a deleted key). Keeping the positions of deleted
keys makes the table independent of how the log is cut into batches: a
change only wins over the stored row when its position is greater.

A commit for batch ``id``:

1. skips the batch when the newest manifest already records ``id`` from the
   same stream (a replay after a crash between the write and the stream's
   progress record); a stream with a new checkpoint counts its batches anew;
2. reduces the batch to its last change per key and finds the touched buckets
   (at most ``buckets`` numbers reach the driver);
3. merges the touched buckets' stored rows with the changes, one shuffle by
   key over those buckets only, and writes them to a new folder, a large
   bucket in several files;
4. publishes a new manifest version. Untouched buckets keep their folders;
   a bucket that loses its last live row keeps its deleted keys' positions
   and reads as zero rows with the table's schema.

One writer per table is assumed. On table formats with ``MERGE INTO``
(Delta, Iceberg) the same upsert is one statement; this layout needs only
Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import path_kind

POS_TYPE = T.StructType([
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()),
    T.StructField("_sub", T.IntegerType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("columns", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("generation", T.LongType()),
])


def bucket_of(key_cols: Sequence[Column], buckets: int) -> Column:
    """Stable bucket number of a key: equal keys get equal buckets in every run."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int")


class TableState(NamedTuple):
    """The newest manifest version. ``generation`` counts how often the table was replaced."""
    version: int = -1
    batch_id: int = -1
    stream: str = ""
    generation: int = 0
    folders: dict[int, str] = {}


class KeyedTable:
    """A keyed, hash-bucketed table at ``root`` (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 key: Sequence[str] = ("id",), buckets: int = 16,
                 pos_type: T.StructType = POS_TYPE, keep: str = "last", bucket_by: Sequence[str] | None = None):
        """``bucket_by`` are the key columns whose rows shall lie together, by default all of them.
        ``pos_type`` is the struct that orders changes to one key; with
        ``keep="last"`` the greatest position wins (upserts), with
        ``keep="first"`` the least (first arrival of a key)."""
        if keep not in ("last", "first"):
            raise ValueError("keep must be 'last' or 'first'")
        self.pos_type = pos_type
        self.keep = keep
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets
        self.bucket_by = list(bucket_by or key)
        self.columns = [f.name for f in schema.fields]
        # The single writer keeps this current after each publish.
        self._state: TableState | None = None

    # -- layout --------------------------------------------------------------
    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [
            T.StructField("_pos", self.pos_type), T.StructField("_live", T.BooleanType())])

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifest")

    def exists(self) -> bool:
        return self._load_state().version >= 0

    def create(self, if_exists: str = "error") -> KeyedTable:
        """Create the empty table (version 0). ``if_exists``: error, ignore or replace.

        ``replace`` starts a new table generation: older data folders are no
        longer referenced by the manifest and read as absent.
        """
        state = self._load_state()
        if self.exists():
            if if_exists == "ignore":
                return self
            if if_exists == "error":
                raise FileExistsError(f"keyed table already exists at {self.root}")
        self._publish(TableState(state.version + 1, generation=state.generation + self.exists()))
        return self

    def _load_state(self) -> TableState:
        """The newest version; only a missing manifest means that there is no table."""
        if self._state is None:
            if path_kind(self.spark, f"{self.root}/manifest") is None:
                return TableState()
            m = self._manifest()
            top = m.agg(F.max("version")).first()[0]
            if top is None:
                return TableState()
            rows = m.filter(F.col("version") == top).collect()  # rows of one version: buckets + 1
            self._state = TableState(int(top), max(int(r.batch_id) for r in rows), rows[0].stream or "",
                                     int(rows[0].generation or 0),
                                     {int(r.bucket): r.folder for r in rows if r.bucket is not None and r.folder})
        return self._state

    def version(self) -> int:
        return self._load_state().version

    def generation(self) -> int:
        """How often the table was replaced; a stream that fills it needs a checkpoint per generation."""
        return self._load_state().generation

    def last_batch(self) -> int:
        """The last batch id committed (-1 for a new table)."""
        return self._load_state().batch_id

    def _stream(self) -> str:
        """The streaming query that is writing, known by its checkpoint; empty outside of one."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""

    def holds(self, batch_id: int) -> bool:
        """Whether this stream's batch ``batch_id`` was committed already."""
        state = self._load_state()
        return state.stream == self._stream() and batch_id <= state.batch_id

    def _folders(self) -> dict[int, str]:
        return dict(self._load_state().folders)

    def _publish(self, state: TableState) -> None:
        shared = (state.version, state.stream, state.generation)
        rows = [(state.batch_id, None, None, json.dumps(self.columns), *shared)]
        rows += [(state.batch_id, b, f, None, *shared) for b, f in sorted(state.folders.items())]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/manifest"))
        self._state = state

    def schema_rows(self) -> DataFrame:
        """No rows, with the table's columns."""
        return self.spark.createDataFrame([], self.schema)

    # -- reads ---------------------------------------------------------------
    def _read_buckets(self, buckets: Sequence[int] | None) -> DataFrame:
        """Stored rows with their ``bucket``; folders are pruned by bucket."""
        with_bucket = T.StructType(list(self.stored_schema.fields)
                                   + [T.StructField("bucket", T.IntegerType())])
        by_folder: dict[str, list[int]] = {}
        for b, f in self._folders().items():
            if buckets is None or b in set(buckets):
                by_folder.setdefault(f, []).append(b)
        if not by_folder:
            return self.spark.createDataFrame([], with_bucket)
        out = None
        for f, bs in sorted(by_folder.items()):
            part = (self.spark.read.schema(with_bucket).parquet(f"{self.root}/data/{f}")
                    .filter(F.col("bucket").isin(*bs)))
            out = part if out is None else out.unionByName(part)
        return out

    def read_stored(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Stored rows (live and deleted keys) of all or some buckets."""
        return self._read_buckets(buckets).drop("bucket")

    def read(self) -> DataFrame:
        """The visible table: live rows, table columns only."""
        return self.read_stored().filter(F.col("_live")).select(*self.columns)

    def read_with_bucket(self) -> DataFrame:
        """The visible table plus each row's ``bucket``."""
        return self._read_buckets(None).filter(F.col("_live")).select(*self.columns, "bucket")

    # -- writes --------------------------------------------------------------
    def commit(self, changes: DataFrame, batch_id: int, force: bool = False, replace: bool = False) -> bool:
        """Apply one batch of changes; returns False when the batch was already applied.

        ``changes`` has the table columns plus ``_add`` and the position
        columns ``_partition, _offset, _sub``; several changes per key are
        allowed (the greatest position wins). With ``force`` the batch's
        changes replace stored rows whatever their positions; with ``replace``
        they become the whole table, as a new generation.
        """
        if self.holds(batch_id) and not replace:
            return False
        state = self._load_state()
        if "_pos" in changes.columns:
            pos = F.col("_pos").cast(self.pos_type)
        else:
            pos = F.struct(F.col("_partition").cast("int").alias("_partition"),
                           F.col("_offset").cast("long").alias("_offset"),
                           F.col("_sub").cast("int").alias("_sub"))
        incoming = changes.select(*[F.col(c) for c in self.columns],
                                  pos.alias("_pos"), F.col("_add").alias("_live"))
        incoming = incoming.withColumn("_bucket", bucket_of([F.col(k) for k in self.bucket_by], self.buckets))
        # Used twice (touched buckets, then the merge): compute the changes once.
        incoming = incoming.persist()
        touched = sorted(int(r[0]) for r in incoming.select("_bucket").distinct().collect())
        stored = (self.read_stored([] if replace else touched)
                  .withColumn("_bucket", bucket_of([F.col(k) for k in self.bucket_by], self.buckets))
                  .withColumn("_prio", F.lit(0)))
        both = stored.unionByName(incoming.withColumn("_prio", F.lit(1 if force else 0)))
        others = [c for c in self.columns if c not in self.key]
        # A forced change outranks stored rows; then the position decides.
        if self.keep == "last":
            pick, rank = F.max, F.col("_prio")
        else:
            pick, rank = F.min, -F.col("_prio")
        best = pick(F.struct(rank.alias("_prio"), F.col("_pos"), F.col("_live"), F.col("_bucket"),
                              *[F.col(c) for c in others])).alias("_w")
        merged = (both.groupBy(*self.key).agg(best)
                  .select(*[F.col(k) for k in self.key],
                          *[F.col("_w")[c].alias(c) for c in others],
                          F.col("_w._pos").alias("_pos"), F.col("_w._live").alias("_live"),
                          F.col("_w._bucket").alias("bucket")))
        folder = self._new_folder()
        if touched:
            (merged.select(*self.columns, "_pos", "_live", "bucket").hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}"))
        # Deleted keys stay as rows with _live false, so every touched bucket
        # has files in the new folder even when none of its keys is live.
        folders = ({} if replace else self._folders()) | dict.fromkeys(touched, folder)
        self._publish(TableState(state.version + 1, batch_id, self._stream(), state.generation + replace, folders))
        incoming.unpersist()
        return True

    def _new_folder(self) -> str:
        """A folder no other write has used, so that a failed write harms no version."""
        return f"v{self.version() + 1}-{uuid.uuid4().hex[:8]}"

    def overwrite(self, rows: DataFrame, batch_id: int = 0) -> None:
        """Replace the whole table with ``rows`` (table columns, unique keys) in one new version."""
        changes = (rows.select(*self.columns)
                   .withColumn("_add", F.lit(True))
                   .withColumn("_partition", F.lit(-1)).withColumn("_offset", F.lit(-1).cast("long"))
                   .withColumn("_sub", F.lit(0)))
        self.commit(changes, batch_id, replace=True)
