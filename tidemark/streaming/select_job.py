"""Keep the result of a caller's SELECT current while its tables' change logs are followed.

The logs are read in one stream. What a batch brings is stored as each row's last
event per day, so that the tables can be seen as they stood at any day's end,
whichever log a batch was ahead in. The query runs over such views; its result is
compared with the stored table on the key, and only the rows that changed are
committed: a withdrawal deletes its key, an add upserts it.

The text is wrapped as ``SELECT * FROM (<text>)``, so a common table
expression is accepted and anything that is not a query is rejected by the
parser. The result key must be unique.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import decode_messages
from tidemark.operators.changelog import POSITION, changelog_from_decoded, daily_states
from tidemark.operators.maintain import retract
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sinks.writes import parse_column_list
from tidemark.sources.topics import stream_log
from tidemark.streaming.maintained import batch_changes


class SelectToKeyedTable:
    """A query and the existing keyed table that holds its result, in the columns listed."""

    def __init__(self, spark: SparkSession, select_sql: str, target: KeyedTable, columns: str):
        self.spark = spark
        self.sql = select_sql
        self.target = target
        self.columns = parse_column_list(columns)
        if not target.exists():
            raise LookupError(f"target table at {target.root} does not exist")
        unknown = [c for c in self.columns if c not in target.columns]
        if unknown:
            raise ValueError(f"target table has no column(s) {unknown}")

    def result(self, views: dict[str, DataFrame]) -> DataFrame:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        out = self.spark.sql(f"SELECT * FROM ({self.sql}\n) AS q")
        if len(out.columns) != len(self.columns):
            raise ValueError(f"query has {len(out.columns)} fields, column list has {len(self.columns)}")
        return out.toDF(*self.columns)

    def apply(self, new: DataFrame, batch_id: int) -> bool:
        dup = new.groupBy(*self.target.key).count().filter(F.col("count") > 1).limit(1).collect()
        if dup:
            raise ValueError(f"the query yields the key {tuple(dup[0])[:-1]} more than once")
        old = self.target.read().select(*self.columns)
        # A changed row yields a withdrawal and an add; the add must win.
        changes = batch_changes(retract(old, new, self.target.key), batch_id).withColumn("_sub", F.col("_add").cast("int"))
        types = {f.name: f.dataType for f in self.target.schema.fields}
        full = changes.select(*[F.col(c) if c in self.columns else F.lit(None).cast(types[c]).alias(c) for c in self.target.columns],
                              "_add", *POSITION)
        return self.target.commit(full, batch_id, force=True)


@dataclass
class FollowedTable:
    """A table that the query sees: its change log and, if it has one, the rows before any change."""
    log_path: str
    fields: Sequence[str]
    base: DataFrame | None = None


class SelectJob:
    """Follows the change logs of ``tables`` and keeps a SELECT over them current after every batch.

    With ``feed``, the rows that each UTC day's changes withdrew and added are kept too. A batch
    may bring messages of days already seen, as one log lags behind the other; all days from its
    first on are then compared anew, so the feed depends on the logs only, not on how they are cut.
    Applying all its days in order gives the query over the whole logs.
    """

    def __init__(self, spark: SparkSession, root: str, select: SelectToKeyedTable, tables: dict[str, FollowedTable],
                 feed: bool = False, max_files_per_trigger: int | None = None, trigger: dict | None = None):
        """``trigger`` is the stream's trigger, such as ``{"processingTime": "10 seconds"}`` for a
        job that keeps running; by default it stops once the logs are read."""
        self.spark, self.root, self.select, self.tables = spark, root.rstrip("/"), select, tables
        self.max_files, self.trigger = max_files_per_trigger, trigger or {"availableNow": True}
        self.feed = None
        if feed:
            kept = [f for f in select.target.schema.fields if f.name in select.columns]
            schema = T.StructType([T.StructField("day", T.DateType()), *kept, T.StructField("added", T.BooleanType())])
            self.feed = KeyedTable(spark, f"{self.root}/feed", schema, key=("day", *select.target.key, "added"), bucket_by=("day",))

    def run(self) -> KeyedTable:
        if self.feed:
            self.feed.create(if_exists="ignore")
        logs = [stream_log(self.spark, t.log_path, self.max_files).withColumn("_table", F.lit(name)) for name, t in self.tables.items()]
        q = (reduce(DataFrame.unionByName, logs).writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(**self.trigger).start())
        q.awaitTermination()
        return self.select.target

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        brought, seen = set(), set()
        for name, table in self.tables.items():
            decoded = decode_messages(batch.filter(F.col("_table") == name), table.fields).filter("is_valid")
            events = f"{self.root}/events/{name}"
            self._last_per_day(changelog_from_decoded(decoded, table.fields), table.fields).write.mode("overwrite").parquet(
                f"{events}/batch={batch_id}")
            for r in self.spark.read.parquet(events).select("day", F.col("batch") == batch_id).distinct().collect():
                seen.add(r[0])
                if r[1]:
                    brought.add(r[0])
        if not brought:
            return
        states = {name: self._states(name, table, batch_id) for name, table in self.tables.items()}
        if self.feed and not self.feed.holds(batch_id):
            earlier = [d for d in seen if d < min(brought)]
            now = self._compare_days(states, [max(earlier, default=None), *sorted(seen - set(earlier))], batch_id)
        else:
            now = self.select.result(as_of(states, max(seen)))
        self.select.apply(now, batch_id)

    def _last_per_day(self, events: DataFrame, fields: Sequence[str]) -> DataFrame:
        """A row's event of greatest position among those of a day."""
        rest = [c for c in fields if c != "id"]
        last = F.max(F.struct(*POSITION, "_add", "_log_time", *rest)).alias("e")
        return events.groupBy("id", F.to_date("_log_time").alias("day")).agg(last).select("id", "day", "e.*")

    def _states(self, name: str, table: FollowedTable, batch_id: int) -> DataFrame:
        """The table's rows by the days between which they stood, written once for all days' queries.

        They are sorted by their first day, so that a day's query skips the parts of a file that came later.
        """
        events = self.spark.read.parquet(f"{self.root}/events/{name}").drop("batch", "day")
        if table.base is not None:
            before = table.base.select(*table.fields).withColumns({
                "_partition": F.lit(-1), "_offset": F.lit(-1).cast("long"), "_sub": F.lit(1), "_add": F.lit(True),
                "_log_time": F.to_timestamp(F.lit("0001-01-02"))})
            events = events.unionByName(before)
        path = f"{self.root}/states/{name}/{batch_id}"
        daily_states(events, table.fields).sortWithinPartitions("day").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _compare_days(self, states: dict[str, DataFrame], days: list[dt.date | None], batch_id: int) -> DataFrame:
        """Put what changed in the query's result from each day to the next into the feed; returns the last day's result.

        The first of ``days`` was compared before; it is None if there was none, and no result then.
        """
        # Each day's query is planned and run by itself: Spark would plan a union of all anew after each of its many stages.
        path, types = f"{self.root}/results/{batch_id}", {f.name: f.dataType for f in self.feed.schema.fields}
        for i, day in enumerate(days):
            if day:
                result = self.select.result(as_of(states, day))
                typed = [F.col(f.name).cast(types[f.name]) if isinstance(f.dataType, T.NullType) else f.name for f in result.schema.fields]
                result.select(*typed).write.mode("overwrite").parquet(f"{path}/_on={i}")
        rows = self.spark.read.parquet(path).groupBy(*self.select.columns).agg(F.collect_set("_on").alias("on"))
        after = F.transform("on", lambda i: i + 1)

        def moved(on: Column, added: bool) -> Column:
            return F.transform(on, lambda i: F.struct(i.alias("i"), F.lit(added).alias("added")))

        moves = F.concat(moved(F.array_except("on", after), True), moved(F.array_except(after, "on"), False))
        fresh = (rows.withColumn("m", F.explode(moves)).filter(F.col("m.i").between(1, len(days) - 1))
                 .select(F.array(*map(F.lit, days))[F.col("m.i")].alias("day"), *self.select.columns, "m.added"))
        # All that these days held is withdrawn; of equal keys, the fresh row's add wins.
        stored = self.feed.read().filter(F.col("day") >= days[1])
        changes = fresh.withColumn("_add", F.lit(True)).unionByName(stored.withColumn("_add", F.lit(False)))
        self.feed.commit(batch_changes(changes, batch_id).withColumn("_sub", F.col("_add").cast("int")), batch_id, force=True)
        return self.spark.read.parquet(f"{path}/_on={len(days) - 1}")


def as_of(states: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The tables as they stood at the end of ``day``."""
    return {name: s.filter(F.col("_add") & (F.col("day") <= day) & (F.col("until").isNull() | (F.col("until") > day)))
            .drop("_add", "day", "until") for name, s in states.items()}
