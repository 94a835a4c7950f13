"""Totals of all subtrees by parallel tree contraction.

A tree is a table of nodes with their parents.  Climbing it level by level
takes as many joins as it is deep, and a chain of a thousand replies is a
thousand levels deep.  Contraction takes a number of rounds that grows with
the logarithm of the number of nodes, whatever the shape:

* *Rake* removes all leaves.  Each hands its total to its parent.
* *Compress* removes nodes with a single child, no two of them neighbours in
  the tree.  The child moves up to the grandparent and carries what the
  removed node had gathered.

Removed nodes are then expanded again: what is missing in a node's total is
the total of the child that took its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ScratchTables


def subtree_totals(tree: DataFrame, values: Sequence[str], tables: ScratchTables) -> DataFrame:
    """Sum of ``values`` over each node and all nodes below it.

    ``tree`` has a row per node: the number ``node``, its ``parent`` (null for
    a top node; there may be several trees) and the whole numbers ``values``.
    Returns ``node`` and the totals under the same names.  An empty tree gives
    no rows.
    """
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    alive = tables.write("contraction/0", tree.join(children, "node", "left").select(
        "node", "parent", F.coalesce("kids", F.lit(0)).cast("long").alias("kids"), *values,
        *(F.lit(0).cast("long").alias(f"up_{v}") for v in values),
        F.lit(None).cast("long").alias("took"), *(F.lit(None).cast("long").alias(f"took_{v}") for v in values)))
    rounds = 0
    while not alive.where("kids > 0").isEmpty():
        rounds += 1
        alive = tables.write(f"contraction/{rounds}", contract(alive, values, rounds))
    steps = tables.read("contraction", alive)
    raked = steps.where("kids = 0").select("node", *values)
    return raked.unionByName(expand(steps, raked, values, tables))


def contract(alive: DataFrame, values: Sequence[str], number: int) -> DataFrame:
    """One round of rake and compress over the nodes that are left.

    ``up_*`` is what a node adds to its parent beside its own total, for the
    nodes between them that are gone.  ``took`` names the node whose place the
    row took in this round, and ``took_*`` what that node's total has more than
    the row's own.
    """
    leaf = F.col("kids") == 0
    below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~leaf).alias("kids"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
        *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"up_{v}"))), F.lit(0)).alias(f"raked_{v}") for v in values))
    inner = alive.where(~leaf).drop("kids").join(below, "node").withColumns(
        {v: F.col(v) + F.col(f"raked_{v}") for v in values})

    def lot(node: str):
        return F.xxhash64(F.lit(number), node)

    # Of a chain, the nodes that draw a lower lot than both neighbours go.
    goes = (F.col("kids") == 1) & F.col("parent").isNotNull() & (lot("node") < lot("child")) & (lot("node") < lot("parent"))
    inner = inner.withColumn("goes", F.coalesce(goes, F.lit(False)))
    gone = inner.where("goes").select(
        F.col("child").alias("node"), F.col("node").alias("gone"), F.col("parent").alias("above"),
        *(F.col(v).alias(f"gone_{v}") for v in values), *(F.col(f"up_{v}").alias(f"gone_up_{v}") for v in values))
    moved = F.col("gone").isNotNull()
    return inner.where("not goes").join(gone, "node", "left").select(
        "node", F.when(moved, F.col("above")).otherwise(F.col("parent")).alias("parent"), "kids", *values,
        *(F.when(moved, F.col(f"up_{v}") + F.col(f"gone_{v}") + F.col(f"gone_up_{v}")).otherwise(F.col(f"up_{v}"))
          .alias(f"up_{v}") for v in values),
        F.col("gone").alias("took"), *((F.col(f"up_{v}") + F.col(f"gone_{v}")).alias(f"took_{v}") for v in values))


def expand(steps: DataFrame, raked: DataFrame, values: Sequence[str], tables: ScratchTables) -> DataFrame:
    """Totals of the nodes that compress removed.

    A node may have given way to one that later gave way itself.  Each pass
    joins the removed nodes with themselves and so halves the way to a raked one.
    """
    removed = tables.write("expansion/0", steps.where("took is not null").select(
        F.col("took").alias("node"), F.col("node").alias("heir"), *(F.col(f"took_{v}").alias(v) for v in values)))
    passes = 0
    while True:
        further = removed.select(F.col("node").alias("heir"), F.col("heir").alias("next"),
                                 *(F.col(v).alias(f"next_{v}") for v in values))
        if removed.join(further, "heir", "left_semi").isEmpty():
            break
        passes += 1
        removed = tables.write(f"expansion/{passes}", removed.join(further, "heir", "left").select(
            "node", F.coalesce("next", "heir").alias("heir"),
            *((F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values)))
    totals = raked.select(F.col("node").alias("heir"), *(F.col(v).alias(f"heir_{v}") for v in values))
    return removed.join(totals, "heir").select("node", *((F.col(v) + F.col(f"heir_{v}")).alias(v) for v in values))
