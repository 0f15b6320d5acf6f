"""Repairs of the stored answer table: rejected changes, and rows that drifted from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import ANSWER_FIELDS, MALFORMED_JSON, UNKNOWN_OP, decode_messages, image_schema, with_object
from tidemark.operators.changelog import changelog, changelog_from_decoded
from tidemark.operators.maintain import last_change
from tidemark.plans.common import answer_log
from tidemark.plans.sql_views import decoded_cte, with_views
from tidemark.session import new_run_dir
from tidemark.sinks.keyed_table import KeyedTable

ANSWER_SCHEMA = image_schema(ANSWER_FIELDS)


# -- rejected changes --------------------------------------------------------------------

def with_repaired_images(rejected: DataFrame) -> DataFrame:
    """Fill in the row ids that rejected changes lack; ``repaired`` tells where that made a valid change.

    An image without ``id`` takes its field ``ID``, else the id in the message
    key. A missing before image becomes one that holds only the key's id.
    """
    upper = T.StructType([T.StructField("ID", T.StringType())])
    d = with_object(rejected, T.StructType([T.StructField("before", upper), T.StructField("after", upper)]), "_upper")
    d = with_object(d, T.StructType([T.StructField("id", T.StringType())]), "_key", value="key")
    op, before, after = F.col("op"), F.col("before"), F.col("after")

    def image(side: str) -> Column:
        found = F.coalesce(F.col(side)["id"], F.col(f"_upper.{side}.ID"), F.col("_key.id"))
        return F.struct(found.alias("id"), *[F.col(side)[f].alias(f) for f in ANSWER_FIELDS if f != "id"])

    needs_before = before.isNotNull() | op.isin("u", "d")
    new_before, new_after = F.when(needs_before, image("before")), F.when(after.isNotNull(), image("after"))
    repaired = (~F.col("reason").isin(MALFORMED_JSON, UNKNOWN_OP) & ((op == "d") | after.isNotNull())
                & (~needs_before | image("before")["id"].isNotNull()) & (after.isNull() | image("after")["id"].isNotNull()))
    return (d.withColumns({"before": new_before, "after": new_after, "repaired": F.coalesce(repaired, F.lit(False))})
            .drop("_upper", "_key"))


def repair_rejected_changes(spark: SparkSession, table: KeyedTable, log: DataFrame, quarantine: str) -> None:
    """Write the changes of ``log`` that only lack a row id into ``table``, each at its own log position.

    A repaired change never overwrites a later one. What cannot be
    repaired is written to the folder ``quarantine``, with its reason.
    """
    rejected = decode_messages(log, ANSWER_FIELDS).filter("value IS NOT NULL AND reason IS NOT NULL")
    tried = with_repaired_images(rejected).checkpoint()
    (tried.filter("NOT repaired").select("topic", "partition", "offset", "log_time", "key", "value", "reason")
     .dropDuplicates(["topic", "partition", "offset"]).write.parquet(quarantine))
    events = changelog_from_decoded(tried.filter("repaired"), ANSWER_FIELDS).withColumn("repaired", F.lit(True))
    table.commit(events, table.last_batch() + 1)


def answers_with_repaired_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The answer table from valid and repaired changes; ``repaired`` marks rows that a repaired change wrote last."""
    run, log = new_run_dir(spark, "repaired-changes"), answer_log(spark, table_dir)
    schema = T.StructType([*ANSWER_SCHEMA.fields, T.StructField("repaired", T.BooleanType())])
    table = KeyedTable(spark, f"{run}/table", schema).create()
    valid = last_change(changelog(log, ANSWER_FIELDS, dedupe=False), ANSWER_FIELDS)
    table.commit(valid.withColumn("repaired", F.lit(False)), 0)
    repair_rejected_changes(spark, table, log, f"{run}/quarantine")
    return table.read()


def _repaired_image(side: str, row_id: str) -> str:
    return ", ".join([f"{row_id} AS id", *[f"j->>'$.{side}.{f}' AS {f}" for f in ANSWER_FIELDS if f != "id"]])


ANSWERS_WITH_REPAIRED_CHANGES_SQL = with_views(decoded_cte("answer", "answer_log", ANSWER_FIELDS)) + f"""
, keyed AS (
  SELECT *, CASE WHEN json_valid(key) AND json_type(key) = 'OBJECT' THEN key->>'$.id' END AS key_id
  FROM answer_msgs WHERE reason IN ('missing_image', 'null_key')),
found AS (
  SELECT *, coalesce(j->>'$.before.id', j->>'$.before.ID', key_id) AS before_id, coalesce(j->>'$.after.id', j->>'$.after.ID', key_id) AS after_id
  FROM keyed),
fixed AS (
  SELECT * FROM found WHERE (op = 'd' OR ta = 'OBJECT') AND (ta = 'NULL' OR after_id IS NOT NULL)
    AND ((op IN ('r', 'c') AND tb = 'NULL') OR before_id IS NOT NULL)),
events AS (
  SELECT {", ".join(ANSWER_FIELDS)}, FALSE AS repaired, _add, _partition, _offset, _sub FROM answer_events
  UNION ALL SELECT {_repaired_image("before", "before_id")}, TRUE, FALSE, partition, "offset", 0 FROM fixed WHERE op IN ('u', 'd')
  UNION ALL SELECT {_repaired_image("after", "after_id")}, TRUE, TRUE, partition, "offset", 1 FROM fixed WHERE op <> 'd')
SELECT {", ".join(ANSWER_FIELDS)}, repaired FROM events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _partition DESC, _offset DESC, _sub DESC) = 1 AND _add"""


# -- drift from the log ------------------------------------------------------------------

def drifted_answers(table: KeyedTable, log: DataFrame) -> DataFrame:
    """Rows in which a stored answer table and the table that its log describes differ.

    ``problem`` is ``missing``, ``surplus`` or ``differs``, with the names of the
    differing ``fields``. The row as it should be follows, with ``_add`` and ``_pos``
    as :meth:`KeyedTable.commit` takes them. Both sides meet in one join by id.
    """
    others = [f for f in ANSWER_FIELDS if f != "id"]
    told = last_change(changelog(log, ANSWER_FIELDS, dedupe=False), ANSWER_FIELDS).select(
        "*", F.struct("_partition", "_offset", "_sub").alias("_pos")).drop("_partition", "_offset", "_sub")
    stored = table.read_stored().filter("_live").select("id", F.struct(*others, "_pos").alias("_stored"))
    both = told.join(stored, "id", "full_outer")
    live, held = F.coalesce("_add", F.lit(False)), F.col("_stored").isNotNull()
    fields = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col("_stored")[f]), F.lit(f)) for f in others]))
    problem = (F.when(live & ~held, "missing").when(held & ~live, "surplus")
               .when(held & live & (F.size(fields) > 0), "differs"))
    return (both.withColumn("problem", problem).filter("problem IS NOT NULL")
            .select("id", "problem", F.when(F.col("problem") == "differs", fields).alias("fields"), *others,
                    live.alias("_add"), F.coalesce("_pos", "_stored._pos").alias("_pos")))


def reconcile_answers(spark: SparkSession, table: KeyedTable, log: DataFrame) -> DataFrame:
    """Bring a stored answer table in line with its change log; returns the rows that had drifted.

    Only these rows are committed. They get the position of their last change, so that later changes still apply.
    """
    path = new_run_dir(spark, "drifted-answers")
    drifted_answers(table, log).write.parquet(path)
    found = spark.read.parquet(path)
    table.commit(found.drop("problem", "fields"), table.last_batch() + 1, force=True)
    return found.select("id", "problem", "fields")
