"""Aggregates over a change stream, kept current batch by batch.

Structured Streaming treats every input row as an insert, so an aggregate
over a changelog needs explicit maintenance. The jobs below remember, for each
source row, its position in the log and the few values that count, so that a
change takes back exactly what the row stood for. The withdrawn values come from
there, not from the message: a redelivered or out-of-order change is harmless.

* :class:`SignedTotalsJob` - withdrawn rows (-1) and added rows (+1) are summed
  per group and added to the stored totals.
* :class:`CountedValuesJob` - the totals count how often each value occurs in a
  group. Whatever depends on the values only (extremes, distinct counts, spreads,
  medians, ranks) is worked out again from the counted values of touched groups,
  never from source rows.

Replay safety: totals are committed first, then results, then the remembered
rows, and each table skips a batch id it already holds. A batch replayed after
a crash between two commits finds the same changes and goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import decode_messages, image_schema
from tidemark.operators.changelog import changelog_from_decoded
from tidemark.operators.maintain import last_change, sign
from tidemark.sinks.keyed_table import POS_TYPE, KeyedTable, bucket_of
from tidemark.sources.topics import stream_log

POS = ("_partition", "_offset", "_sub")
# Sums are kept as decimals, so that what was added can be taken back exactly.
SUM_TYPE = T.DecimalType(38, 9)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class SnapshotJob:
    """Shared part: stream, decode, and the winning changes against the remembered rows.

    A job built on it sets ``result``, a keyed table, and has ``process_batch``.
    """

    def __init__(self, spark: SparkSession, log_path: str, root: str, fields: Sequence[str],
                 columns: dict[str, Column] | None = None, key: str = "id", buckets: int = 16,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None):
        """``columns`` are what to remember of a source row, by default all ``fields``.
        ``trigger`` is the stream's trigger, such as ``{"processingTime": "10 seconds"}`` for a
        job that keeps running; by default it stops once the log is read."""
        self.spark = spark
        self.trigger = trigger or {"availableNow": True}
        self.log_path = log_path
        self.root = root.rstrip("/")
        self.fields = list(fields)
        self.key = key
        self.columns = {c: F.col(c) for c in fields if c != key} if columns is None else dict(columns)
        self.max_files = max_files_per_trigger
        schema = self._remembered(spark.createDataFrame([], self.source_schema())).schema
        self.snapshot = KeyedTable(spark, f"{self.root}/snapshot", schema, key=(key,), buckets=buckets, pos_type=self.pos_type)
        self.checkpoint = f"{self.root}/_checkpoint"

    #: Type of ``_pos``, which orders the changes of a row; the greatest counts.
    pos_type = POS_TYPE

    def source_schema(self) -> T.StructType:
        """What ``columns`` are worked out from."""
        return image_schema(self.fields)

    def last_changes(self, batch: DataFrame) -> DataFrame:
        """Per key, the last change in a batch: the remembered columns, ``_add`` and ``_pos``."""
        d = decode_messages(batch, self.fields).filter(F.col("is_valid"))
        events = self._remembered(changelog_from_decoded(d, self.fields), "_add", *POS)
        return last_change(events, self.snapshot.columns, self.key).withColumn("_pos", F.struct(*POS)).drop(*POS)

    def _remembered(self, images: DataFrame, *more: str) -> DataFrame:
        return images.select(F.col(self.key), *[c.alias(name) for name, c in self.columns.items()], *more)

    def changes(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(withdrawn rows, added rows) of the changes that win, as remembered."""
        names = self.snapshot.columns
        last = self.last_changes(batch).withColumnRenamed("_pos", "_newpos").withColumn(
            "_bucket", bucket_of([F.col(self.key)], self.snapshot.buckets)).persist()
        touched = sorted(int(r[0]) for r in last.select("_bucket").distinct().collect())
        stored = self.snapshot.read_stored(touched).select(
            F.col(self.key).alias("_sk"), F.col("_pos").alias("_oldpos"), F.col("_live").alias("_oldlive"),
            *[F.col(f).alias(f"_o_{f}") for f in names if f != self.key])
        j = last.join(stored, last[self.key] == stored["_sk"], "left")
        wins = j.filter(F.col("_oldpos").isNull() | (F.col("_newpos") > F.col("_oldpos"))).persist()
        self._last = last
        old = wins.filter(F.col("_oldlive")).select(
            *[F.col(self.key) if f == self.key else F.col(f"_o_{f}").alias(f) for f in names])
        new = wins.filter(F.col("_add")).select(*names)
        self._wins = wins
        return old, new

    def commit_snapshot(self, batch_id: int) -> None:
        wins = self._wins
        rows = wins.select(*self.snapshot.columns, "_add", F.col("_newpos").alias("_pos"))
        self.snapshot.commit(rows, batch_id)
        wins.unpersist()
        self._last.unpersist()

    def run(self) -> KeyedTable:
        self.snapshot.create(if_exists="ignore")
        self.result.create(if_exists="ignore")
        q = (stream_log(self.spark, self.log_path, self.max_files).writeStream
             .foreachBatch(self.process_batch)
             .option("checkpointLocation", self.checkpoint)
             .trigger(**self.trigger).start())
        q.awaitTermination()
        return self.result


def batch_changes(rows: DataFrame, batch_id: int) -> DataFrame:
    """Result rows with their ``_add`` as the changes of a batch, in place of a log position."""
    return (rows.withColumn("_partition", F.lit(batch_id).cast("int"))
            .withColumn("_offset", F.lit(0).cast("long")).withColumn("_sub", F.lit(0)))


class SignedTotalsJob(SnapshotJob):
    """Row counts and sums of measures per group, kept by signed deltas.

    The totals hold ``_rows`` and, per measure ``m``, ``m_sum`` and ``m_n``
    (count of non-NULL values); :meth:`read` derives counts, sums and means.
    """

    def __init__(self, spark: SparkSession, log_path: str, root: str, fields: Sequence[str],
                 group_keys: Sequence[str], columns: dict[str, Column], measures: Sequence[str] = (),
                 expand: Callable[[DataFrame], DataFrame] | None = None,
                 keep_empty: Callable[[], Column] | None = None,
                 bucket_by: Sequence[str] | None = None, **kw):
        """``columns`` are the values of a source row that count, ``group_keys`` and ``measures``
        some of their names. ``expand`` maps rows of ``columns`` and a sign to rows with the group keys
        (none, or several per source row, e.g. one per grouping set);
        ``keep_empty`` marks groups kept even when their row count reaches 0."""
        super().__init__(spark, log_path, root, fields, columns, **kw)
        self.group_keys = list(group_keys)
        self.measures = list(measures)
        self.expand = expand
        self.keep_empty = keep_empty
        grouped = self._signed(self.snapshot.schema_rows(), True).schema
        cols = [grouped[k] for k in self.group_keys] + [T.StructField("_rows", T.LongType())]
        for m in self.measures:
            cols += [T.StructField(f"{m}_sum", SUM_TYPE), T.StructField(f"{m}_n", T.LongType())]
        self.totals = self.result = KeyedTable(spark, f"{self.root}/totals", T.StructType(cols), key=self.group_keys,
                                               buckets=self.snapshot.buckets, bucket_by=bucket_by)

    def _signed(self, rows: DataFrame, add: bool) -> DataFrame:
        signed = rows.withColumn("_add", F.lit(add))
        if self.expand is not None:
            signed = self.expand(signed)
        return signed.select(*self.group_keys, "_add", *self.measures)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        old, new = self.changes(batch)
        s = sign(F.col("_add"))
        aggs = [F.sum(s).cast("long").alias("_d_rows")]
        for m in self.measures:
            aggs.append(F.sum(s * F.col(m).try_cast(SUM_TYPE)).alias(f"_d_{m}_sum"))
            aggs.append(F.sum(F.when(F.col(m).isNotNull(), s).otherwise(0)).cast("long").alias(f"_d_{m}_n"))
        delta = (self._signed(old, False).unionByName(self._signed(new, True)).groupBy(*self.group_keys).agg(*aggs)
                 .withColumn("_bucket", bucket_of([F.col(k) for k in self.totals.bucket_by], self.totals.buckets)).persist())
        touched = sorted(int(r[0]) for r in delta.select("_bucket").distinct().collect())
        if not self.totals.holds(batch_id):
            self._add_to_totals(delta, touched, batch_id)
        self.update_results(delta, touched, batch_id)
        delta.unpersist()
        self.commit_snapshot(batch_id)

    def _add_to_totals(self, delta: DataFrame, touched: list[int], batch_id: int) -> None:
        stored = self.totals.read_stored(touched).filter("_live").select(*self.totals.columns)
        j = delta.join(stored, _null_safe_on(delta, stored, self.group_keys), "left")

        def plus(a: str, b: str, kind: T.DataType = T.LongType()) -> Column:
            return (F.coalesce(stored[a], F.lit(0)) + F.coalesce(delta[b], F.lit(0))).cast(kind).alias(a)

        merged = j.select(
            *[delta[k] for k in self.group_keys], plus("_rows", "_d_rows"),
            *[c for m in self.measures for c in (plus(f"{m}_sum", f"_d_{m}_sum", SUM_TYPE), plus(f"{m}_n", f"_d_{m}_n"))])
        live = F.col("_rows") > 0
        if self.keep_empty is not None:
            live = live | self.keep_empty()
        self.totals.commit(batch_changes(merged.withColumn("_add", live), batch_id), batch_id, force=True)

    def update_results(self, delta: DataFrame, touched: list[int], batch_id: int) -> None:
        """What follows from the new totals of the groups in ``delta``; the totals are the result here."""

    def read(self) -> DataFrame:
        t = self.result.read()
        out = [*self.group_keys, F.col("_rows").alias("rows")]
        for m in self.measures:
            n, total = F.col(f"{m}_n"), F.col(f"{m}_sum").cast("double")
            out += [n.alias(f"{m}_count"), F.when(n > 0, total).alias(f"{m}_sum"), F.when(n > 0, total / n).alias(f"{m}_avg")]
        return t.select(*out)


class CountedValuesJob(SignedTotalsJob):
    """Any aggregate of a group's values, worked out from how often each value occurs.

    ``aggregate`` maps rows of ``group_keys``, ``value_keys`` and ``n``, all
    counted values of some groups, to those groups' result rows.
    """

    def __init__(self, spark: SparkSession, log_path: str, root: str, fields: Sequence[str],
                 group_keys: Sequence[str], value_keys: Sequence[str], columns: dict[str, Column],
                 aggregate: Callable[[DataFrame], DataFrame], result_key: Sequence[str] | None = None, **kw):
        """``result_key`` is the key of the result rows when a group yields
        several rows (e.g. group key plus rank); it defaults to the group key."""
        super().__init__(spark, log_path, root, fields, [*group_keys, *value_keys], columns, bucket_by=group_keys, **kw)
        self.groups = list(group_keys)
        self.aggregate = aggregate
        schema = aggregate(self.counted(self.totals.schema_rows())).schema
        self.result = KeyedTable(spark, f"{self.root}/result", schema, key=result_key or group_keys,
                                 buckets=self.totals.buckets, bucket_by=group_keys)

    def counted(self, totals: DataFrame) -> DataFrame:
        return totals.select(*self.group_keys, F.col("_rows").alias("n"))

    def run(self) -> KeyedTable:
        self.totals.create(if_exists="ignore")
        return super().run()

    def update_results(self, delta: DataFrame, touched: list[int], batch_id: int) -> None:
        if self.result.holds(batch_id):
            return
        groups = delta.select(*self.groups).distinct()

        def of_groups(table: KeyedTable) -> DataFrame:
            rows = table.read_stored(touched).filter("_live").select(*table.columns)
            return rows.join(groups, _null_safe_on(rows, groups, self.groups), "left_semi")

        fresh, stored = self.aggregate(self.counted(of_groups(self.totals))), of_groups(self.result)
        gone = stored.join(fresh, _null_safe_on(stored, fresh, self.result.key), "left_anti")
        changes = fresh.withColumn("_add", F.lit(True)).unionByName(gone.withColumn("_add", F.lit(False)))
        self.result.commit(batch_changes(changes, batch_id), batch_id, force=True)

    def read(self) -> DataFrame:
        return self.result.read()
