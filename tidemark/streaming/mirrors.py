"""Keep copies of captured tables current from their change stream.

Each copy is a :class:`~tidemark.sinks.versioned.VersionedTable` keyed by
the table's primary key.  Rows carry the ``seq`` of the change that wrote
them (``_seq``) and deletes leave tombstones (``_deleted``), so a change is
applied only if it is newer than what the copy holds: redelivered copies and
replayed micro-batches change nothing.  Within a batch only the last change
per key is applied.  A truncate turns every older row into a tombstone; its ``seq``
is kept with the table, and older changes that arrive later are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changes as ch
from tidemark.operators import mirror
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.captured import CapturedTable
from tidemark.streaming.runner import apply_trigger, partitions_by_cores


def state_schema(table: CapturedTable) -> T.StructType:
    return T.StructType(list(table.columns.fields) + [
        T.StructField("_seq", T.LongType()), T.StructField("_deleted", T.BooleanType())])


def mirror_table(spark: SparkSession, root: str, table: CapturedTable,
                 n_buckets: int = 64) -> VersionedTable:
    return VersionedTable(spark, root, state_schema(table), [table.key], table.key, n_buckets)


def current(spark: SparkSession, root: str, table: CapturedTable) -> DataFrame:
    """The live rows of a mirrored table (any bucket count)."""
    t = mirror_table(spark, root, table)
    return t.read().where(~F.col("_deleted")).select(*[f.name for f in table.columns.fields])


def latest_by_seq(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per key, the row written by the newest change (``_seq``)."""
    cols = old.columns
    key = cols[0]
    both = old.select(*cols).unionByName(new.select(*cols))
    return both.groupBy(key).agg(F.max_by(F.struct(*cols), "_seq").alias("r")).select("r.*")


def _rows(last: DataFrame, table: CapturedTable) -> DataFrame:
    return last.select(F.col("k").alias(table.key),
                       *[F.col(f"l.image.{f.name}").alias(f.name) for f in table.columns.fields
                         if f.name != table.key],
                       "_seq", (F.col("l.op") == "d").alias("_deleted"))


def apply_batch(batch: DataFrame, batch_id: int, root: str, table: CapturedTable,
                ops: Sequence[str] = ("c", "r", "u", "d"), truncates: bool = True,
                n_buckets: int = 64) -> None:
    """Merge one micro-batch of raw topic records into the copy."""
    spark = batch.sparkSession
    state = mirror_table(spark, root, table, n_buckets)
    if state.manifest()["batch_id"] >= batch_id:
        return
    typed = ch.typed_table_changes(batch, table).persist()
    try:
        # Changes from before a truncate may be delivered again after it.
        past = state.manifest().get("info", {}).get("truncated_at")
        t_seq = typed.where(F.col("op") == "t").agg(F.max("seq")).first()[0] if truncates else None
        if t_seq is not None and past is not None and t_seq <= past:
            t_seq = None
        ev = mirror.keyed_events(typed, table, ops=ops).where(F.col("k").isNotNull())
        if truncates and (t_seq is not None or past is not None):
            ev = ev.where(F.col("seq") > (past if t_seq is None else t_seq))
        last = ev.groupBy("k").agg(F.max_by(F.struct("op", "image"), "seq").alias("l"),
                                   F.max("seq").alias("_seq"))
        new_rows = _rows(last, table)
        if t_seq is None:
            state.upsert(new_rows, batch_id, merge=latest_by_seq)
            return
        # A truncate: every row written before it becomes a tombstone.
        old = state.read()
        gone = old.select(*[F.col(f.name) for f in table.columns.fields],
                          F.greatest("_seq", F.lit(t_seq)).alias("_seq"),
                          (F.col("_deleted") | (F.col("_seq") < t_seq)).alias("_deleted"))
        state.overwrite(latest_by_seq(gone, new_rows), batch_id, {"truncated_at": t_seq})
    finally:
        typed.unpersist()


def mirror_stream(spark: SparkSession, topic: DataFrame, table: CapturedTable, root: str,
                  checkpoint: str, snapshot: DataFrame | None = None,
                  ops: Sequence[str] = ("c", "r", "u", "d"), truncates: bool = True,
                  trigger: str | None = "availableNow", n_buckets: int = 64) -> StreamingQuery:
    """Start keeping the copy at ``root`` current from ``topic``.

    ``snapshot`` (the table as it stood when capture began) seeds an empty
    copy once, ahead of every change.  ``ops`` chooses which changes apply:
    a descriptor-driven upsert passes ``("c", "r", "u")`` and no truncates.
    """
    state = mirror_table(spark, root, table, n_buckets)
    if snapshot is not None and not state.exists():
        state.overwrite(snapshot.select(
            *[F.col(f.name).cast(f.dataType) for f in table.columns.fields],
            F.lit(mirror.SNAPSHOT_SEQ).cast("long").alias("_seq"), F.lit(False).alias("_deleted")))

    def each(batch, batch_id):
        apply_batch(batch, batch_id, root, table, ops, truncates, n_buckets)

    w = topic.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    with partitions_by_cores(spark):
        return apply_trigger(w, trigger).start()


def route_upserts(spark: SparkSession, topic: DataFrame, targets: dict[str, tuple[CapturedTable, str]],
                  checkpoint: str, trigger: str | None = "availableNow",
                  n_buckets: int = 64) -> StreamingQuery:
    """Descriptor-driven upserts: each captured table named in ``targets``
    (``table name -> (descriptor, target root)``) is upserted into its own
    target; every listed column is overwritten, deletes are not applied."""

    def each(batch, batch_id):
        batch = batch.persist()
        try:
            for _, (table, root) in sorted(targets.items()):
                apply_batch(batch, batch_id, root, table, ops=("c", "r", "u"), truncates=False,
                            n_buckets=n_buckets)
        finally:
            batch.unpersist()

    w = topic.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    with partitions_by_cores(spark):
        return apply_trigger(w, trigger).start()
