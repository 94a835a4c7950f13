"""Apply captured changes to a table: upserts and deletes by primary key.

The final state of a key depends only on its last change (by ``seq``): a
delete removes the row, any other change leaves its after image.  So the
mirror is one aggregation -- ``max_by(image, seq)`` per key -- which Spark
runs as a partial aggregate before the shuffle and a final one after it.
There is no per-row ordering work and no hot key problem: keys are primary
keys.  A truncate removes every row whose last change precedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.sources.captured import CapturedTable

# Sorts before every real position of the feed; marks snapshot rows.
SNAPSHOT_SEQ = -(2 ** 63)


def keyed_events(typed: DataFrame, table: CapturedTable,
                 ops=("c", "r", "u", "d")) -> DataFrame:
    """``seq, op, mt, k, image, before`` per change: ``k`` is the after key
    for c/r/u and the before key for d; ``image`` is the after image (null
    for d); ``before`` is the before image as sent."""
    k = table.key
    return (typed.where(F.col("op").isin(list(ops)))
            .select("seq", "op", "mt",
                    F.when(F.col("op") == "d", F.col(f"before.{k}"))
                     .otherwise(F.col(f"after.{k}")).alias("k"),
                    F.when(F.col("op") != "d", F.col("after")).alias("image"),
                    "before"))


def snapshot_events(snapshot: DataFrame, table: CapturedTable) -> DataFrame:
    """Snapshot rows as events that precede every change."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in table.columns.fields]
    return snapshot.select(F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"),
                           F.lit("r").alias("op"),
                           F.lit(None).cast("long").alias("mt"),
                           F.col(table.key).alias("k"),
                           F.struct(*cols).alias("image"),
                           F.lit(None).cast(table.columns).alias("before"))


def apply_changes(events: DataFrame, table: CapturedTable,
                  truncates: DataFrame | None = None) -> DataFrame:
    """Final table from keyed events (snapshot rows included, if any).

    ``truncates`` is an optional frame of the table's truncate events
    (column ``seq``); keys whose last change precedes the last truncate are
    gone.  The last truncate is a scalar subquery, not a join.
    """
    last = (events.where(F.col("k").isNotNull())
            .groupBy("k")
            .agg(F.max_by(F.struct("op", "image"), "seq").alias("last"),
                 F.max("seq").alias("last_seq")))
    if truncates is not None:
        t_seq = truncates.agg(F.max("seq")).scalar()
        last = last.where(F.col("last_seq") > F.coalesce(t_seq, F.lit(SNAPSHOT_SEQ)))
    return (last.where(F.col("last.op") != "d")
            .select([F.col(f"last.image.{f.name}").alias(f.name)
                     for f in table.columns.fields]))


def replay(events: DataFrame) -> DataFrame:
    """Events in key order with ``_prev`` (the row's image before the event,
    null after a delete or at the start) and ``_last`` (no later event).

    One window per primary key serves both the final table
    (:func:`current_rows`) and the keys each change invalidates, so the
    events are parsed and shuffled once.
    """
    w = Window.partitionBy("k").orderBy("seq")
    return (events.where(F.col("k").isNotNull())
            .withColumn("_prev", F.lag("image").over(w))
            .withColumn("_last", F.lead("seq").over(w).isNull()))


def current_rows(replayed: DataFrame, table: CapturedTable) -> DataFrame:
    """Final table from :func:`replay` output: each key's last event unless
    it is a delete."""
    return (replayed.where(F.col("_last") & (F.col("op") != "d"))
            .select([F.col(f"image.{f.name}").alias(f.name) for f in table.columns.fields]))


def version_history(events: DataFrame, table: CapturedTable) -> DataFrame:
    """Every version of every row with the commit times it was current.

    Snapshot rows are version 0 (``valid_from_ms`` null); each ``c`` and
    ``u`` starts a version valid from its commit time; each ``u`` or ``d``
    ends the current version.  ``r`` events start nothing.
    Versions are numbered per key in ``seq`` order.
    """
    ev = events.where(F.col("op").isin("c", "u", "d") | (F.col("seq") == SNAPSHOT_SEQ))
    w = Window.partitionBy("k").orderBy("seq")
    # The next event ends the current version only if it is an update or a
    # delete; an insert starts a new version and leaves the old one open.
    nxt_op, nxt_mt = F.lead("op").over(w), F.lead("mt").over(w)
    ev = ev.withColumn("valid_to_ms", F.when(nxt_op.isin("u", "d"), nxt_mt))
    starts = ev.where(F.col("op") != "d")
    w2 = Window.partitionBy("k").orderBy("seq")
    out = starts.select(
        F.col("k").alias(table.key),
        (F.row_number().over(w2) - 1).cast("int").alias("version"),
        *[F.col(f"image.{f.name}").alias(f.name) for f in table.columns.fields
          if f.name != table.key],
        F.when(F.col("seq") != SNAPSHOT_SEQ, F.col("mt")).alias("valid_from_ms"),
        "valid_to_ms")
    return out
