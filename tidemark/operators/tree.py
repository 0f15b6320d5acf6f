"""Resolve parent chains (option -> parent option -> ... -> root) at scale.

Pointer doubling: every node keeps a pointer ``hop`` to an ancestor and the
path from that ancestor to itself. Each round joins the nodes with the node
their pointer names and jumps to that node's pointer, so the covered
distance doubles per round; a chain of length d resolves in about log2(d)
rounds. Nodes whose chain never reaches a root (they sit on, or lead into,
a cycle) stop making progress; the loop ends in the first round in which no
node reaches its root, and the remaining nodes are flagged ``in_cycle``.

The driver only counts nodes per round; all data stays on the executors.
Each round's state is persisted once; lineage is cut with a reliable
checkpoint (in the session's checkpoint folder) every few rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_parents(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id",
                    none_values: Sequence[str] = (), checkpoint_every: int = 4) -> DataFrame:
    """Per node: ``root_id``, ``depth``, ``path`` (root first) and ``in_cycle``.

    A node's parent is the node whose id equals ``parent_col``; a NULL parent,
    one of ``none_values`` or an unknown id means the node is a root.
    """
    n = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("p"))
    if none_values:
        n = n.withColumn("p", F.when(F.col("p").isin(*none_values), F.lit(None)).otherwise(F.col("p")))
    ids = n.select(F.col("id").alias("_pid"))
    with_parent = n.join(ids, n.p == ids._pid, "left")
    state = with_parent.select(
        "id",
        F.coalesce("_pid", "id").alias("hop"),
        F.when(F.col("_pid").isNotNull(), 1).otherwise(0).alias("depth"),
        F.when(F.col("_pid").isNotNull(), F.array("_pid", "id")).otherwise(F.array("id")).alias("path"),
        F.col("_pid").isNull().alias("done"))

    state = state.persist()
    done_before = state.filter("done").count()
    rounds = 0
    while True:
        previous = state
        rounds += 1
        other = state.select(F.col("id").alias("_y"), F.col("hop").alias("_yhop"),
                             F.col("depth").alias("_ydepth"), F.col("path").alias("_ypath"),
                             F.col("done").alias("_ydone"))
        j = state.join(other, state.hop == other._y, "left")
        state = j.select(
            "id",
            F.when(F.col("done"), F.col("hop")).otherwise(F.col("_yhop")).alias("hop"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("_ydepth")).alias("depth"),
            F.when(F.col("done"), F.col("path"))
             .otherwise(F.concat(F.slice("_ypath", 1, F.size("_ypath") - 1), F.col("path"))).alias("path"),
            (F.col("done") | F.col("_ydone")).alias("done"))
        state = state.checkpoint() if rounds % checkpoint_every == 0 else state.persist()
        done_now = state.filter("done").count()
        previous.unpersist()
        if done_now == done_before:
            break
        done_before = done_now

    # Cut the lineage of the last round so the result does not hold cached blocks.
    final = state.checkpoint()
    state.unpersist()
    state = final
    cyc = ~F.col("done")
    return state.select(
        "id",
        F.when(cyc, F.lit(None)).otherwise(F.col("hop")).alias("root_id"),
        F.when(cyc, F.lit(None)).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.when(cyc, F.lit(None)).otherwise(F.col("path")).alias("path"),
        cyc.alias("in_cycle"))
