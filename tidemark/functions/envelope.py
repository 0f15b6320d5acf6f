"""Change envelopes: JSON ``{"before", "after", "op", "source": {"ts_ms"}}``.

Decoding is a single ``from_json`` with a narrow declared schema, so it runs
inside whole-stage code generation on the executors. Image fields are
declared as strings: a JSON number becomes its decimal text, a missing field
or one spelled in another case (``ID``) is NULL, unknown fields are ignored.
A value that is not one JSON object (cut off, an array, a scalar, text behind
the object) is rejected as ``malformed_json``.

Event kinds follow the changelog convention: ``+I`` insert (snapshot read or
create), ``-U``/``+U`` the before and after images of an update, ``-D`` the
before image of a delete. ``_sub`` is 0 for a before image, 1 for an after
image; ``(partition, offset, _sub)`` is an event's position in the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored columns of the answers table (answer_lists), all strings.
ANSWER_FIELDS = ("id", "user_id", "questionnaire_id", "type", "question_id",
                 "option_id", "value", "created_at", "updated_at", "schedule_id")

# Stored columns of the questions table, all strings.
QUESTION_FIELDS = ("id", "title", "placeholder", "key", "type", "require",
                   "status", "created_at", "updated_at")

VALID_OPS = ("r", "c", "u", "d")

# Rejection reasons, in the order they are tested.
MALFORMED_JSON = "malformed_json"
UNKNOWN_OP = "unknown_op"
MISSING_IMAGE = "missing_image"
NULL_KEY = "null_key"


def image_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def envelope_schema(fields: Sequence[str]) -> T.StructType:
    img = image_schema(fields)
    return T.StructType([
        T.StructField("before", img),
        T.StructField("after", img),
        T.StructField("op", T.StringType()),
        # Declared as text so an odd commit time never spoils the whole record.
        T.StructField("source", T.StructType([T.StructField("ts_ms", T.StringType())])),
    ])


def with_object(df: DataFrame, schema: T.StructType, name: str, value: str = "value") -> DataFrame:
    """Add column ``name``: the text in ``value`` as a struct if it is one JSON object, else NULL.

    ``from_json`` alone reads the first object of a text and ignores what
    follows. So the text is read as the first element of a list that ends with
    a mark: cut-off text or anything behind the object leaves no such list. A
    part of an unexpected type is NULL by itself.
    """
    marked = T.StructType([*schema.fields, T.StructField("_end", T.BooleanType())])
    read = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(',{"_end":true}]')), T.ArrayType(marked),
                       {"allowSingleQuotes": "false"})
    out = with_parsed(df, read, "_read")
    found = F.col("_read")
    whole = (F.size(found) == 2) & found[1]["_end"]
    return out.withColumn(name, F.when(whole, found[0])).drop("_read")


def rejection_reason(env: Column, value: Column) -> Column:
    """Why a non-tombstone message cannot be applied, or NULL if it is valid."""
    op = env["op"]
    before, after = env["before"], env["after"]
    missing = (
        (op.isin("r", "c") & after.isNull())
        | ((op == "u") & (before.isNull() | after.isNull()))
        | ((op == "d") & before.isNull())
    )
    null_key = ((before.isNotNull() & before["id"].isNull())
                | (after.isNotNull() & after["id"].isNull()))
    return (F.when(value.isNull(), F.lit(None))
            .when(env.isNull(), F.lit(MALFORMED_JSON))
            .when(op.isNull() | ~op.isin(*VALID_OPS), F.lit(UNKNOWN_OP))
            .when(missing, F.lit(MISSING_IMAGE))
            .when(null_key, F.lit(NULL_KEY)))


def with_parsed(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Filters on columns derived from a projected expression are pushed below
    the projection with the expression substituted in, so a JSON parse
    referenced by several conditions would run once per reference. Produced
    by a one-element ``explode``, the column is a generator output that no
    filter can be pushed beneath.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def decode_messages(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``op, commit_time, before, after, reason, is_valid`` to a log.

    Narrow per-row work only (no shuffle). ``reason`` is NULL for tombstones
    and valid changes; ``is_valid`` is true only for valid changes.
    """
    out = with_object(log, envelope_schema(fields), "_env")
    reason = rejection_reason(F.col("_env"), F.col("value"))
    return (out
            .withColumn("reason", reason)
            .withColumn("op", F.col("_env.op"))
            .withColumn("commit_time", F.timestamp_millis(
                F.col("_env.source.ts_ms").try_cast("bigint")))
            .withColumn("before", F.col("_env.before"))
            .withColumn("after", F.col("_env.after"))
            .withColumn("is_valid", F.col("value").isNotNull() & F.col("reason").isNull())
            .drop("_env"))


def event_images() -> Column:
    """The events of a valid change, as an array of (image, _sub, _kind)."""
    op, before, after = F.col("op"), F.col("before"), F.col("after")

    def ev(img: Column, sub: int, kind: str) -> Column:
        return F.struct(img.alias("image"), F.lit(sub).alias("_sub"), F.lit(kind).alias("_kind"))

    return (F.when(op.isin("r", "c"), F.array(ev(after, 1, "+I")))
            .when(op == "u", F.array(ev(before, 0, "-U"), ev(after, 1, "+U")))
            .when(op == "d", F.array(ev(before, 0, "-D"))))


def is_add(kind: Column) -> Column:
    """True for an event that adds its image (``+I`` or ``+U``)."""
    return kind.isin("+I", "+U")
