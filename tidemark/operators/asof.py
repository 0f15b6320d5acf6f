"""Point-in-time lookup of a changing dimension (an as-of join).

For each fact row with dimension key ``k`` and time ``t``, find the dimension
row as it stood at ``t``: among the dimension's change events with key ``k``
and log time at most ``t``, the latest by log time, then position, decides (an
add gives its image, a withdrawal removes the row); with no such event the
``base`` row stands.

Spark has no as-of join, and an equi-join on ``k`` followed by a time filter
would emit every (fact, event) pair of a key. Instead facts and events are
merged and ordered by time, and a running maximum carries the latest event
to each fact. To keep one popular key from landing in a single task, time is
cut into chunks: a small per-(key, chunk) summary carries the state into each
chunk, and the running maximum only spans one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changelog import POSITION


def _chunk(t: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("long")


def as_of_lookup(facts: DataFrame, fact_key: str, fact_time: str, base: DataFrame,
                 events: DataFrame, dim_key: str, values: Sequence[str],
                 chunk_seconds: int = 3600) -> DataFrame:
    """``facts`` plus the dimension ``values`` as of each fact's ``fact_time``.

    ``events`` is a changelog of the dimension (``dim_key``, ``values``,
    ``_add``, ``_log_time`` and the position columns); ``base`` holds the
    dimension rows before any event (``dim_key`` and ``values``).
    """
    state_fields = [F.col("_log_time")] + [F.col(c) for c in POSITION] + [F.col("_add")] + [F.col(v) for v in values]
    ev = events.select(F.col(dim_key).alias("_k"), F.col("_log_time").alias("_t"),
                       F.struct(*state_fields).alias("_s"))
    ev = ev.withColumn("_c", _chunk(F.col("_t"), chunk_seconds))
    fact_cols = facts.columns
    pr = (facts.withColumn("_k", F.col(fact_key)).withColumn("_t", F.col(fact_time))
          .withColumn("_c", _chunk(F.col(fact_time), chunk_seconds)))

    # State carried into each chunk: the greatest event of all earlier chunks.
    summary = ev.groupBy("_k", "_c").agg(F.max("_s").alias("_cs"))
    probe_chunks = pr.select("_k", "_c").distinct().withColumn("_cs", F.lit(None).cast(summary.schema["_cs"].dataType))
    w_carry = Window.partitionBy("_k").orderBy("_c").rangeBetween(Window.unboundedPreceding, -1)
    carry = (summary.unionByName(probe_chunks)
             .withColumn("_carry", F.max("_cs").over(w_carry))
             .groupBy("_k", "_c").agg(F.max("_carry").alias("_carry")))

    # Within a chunk: events at or before each fact's time (events sort first on ties).
    null_s = F.lit(None).cast(ev.schema["_s"].dataType)
    both = (pr.select(*[F.col(c) for c in fact_cols], "_k", "_c", "_t", null_s.alias("_s"),
                      F.lit(1).alias("_probe"))
            .unionByName(ev.select(*[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols],
                                   "_k", "_c", "_t", "_s", F.lit(0).alias("_probe"))))
    w_run = (Window.partitionBy("_k", "_c").orderBy("_t", "_probe")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    probes = (both.withColumn("_run", F.max("_s").over(w_run)).filter(F.col("_probe") == 1)
              .join(carry, ["_k", "_c"], "left")
              .withColumn("_state", F.greatest(F.col("_run"), F.col("_carry"))))

    b = base.select(F.col(dim_key).alias("_bk"), *[F.col(v).alias(f"_b_{v}") for v in values])
    out = probes.join(b, probes["_k"] == b["_bk"], "left")
    picked = [F.when(F.col("_state").isNotNull(),
                     F.when(F.col("_state._add"), F.col("_state")[v]))
              .otherwise(F.col(f"_b_{v}")).alias(v) for v in values]
    return out.select(*[F.col(c) for c in fact_cols if c not in values], *picked)
