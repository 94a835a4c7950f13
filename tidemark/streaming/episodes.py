"""Report alert episodes while changes stream in.

What is known of the rows lies in a layered table: the last change of each row
and its open episodes.  A micro-batch reads the rows that it touches (and, after
a truncate, those of the table with open episodes), and adds one small layer.
A second table holds the reports: an episode is written when it opens and again when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changes as ch
from tidemark.operators.episodes import EPISODE, breached_rules, episodes
from tidemark.sinks.layered import LayeredTable
from tidemark.streaming.runner import apply_trigger, partitions_by_cores

ROW = ["tb", "row_key"]
KNOWN = f"tb string, row_key string, seq bigint, open array<{EPISODE}>, batch bigint"
REPORTS = "opened_seq bigint, rule_id int, tb string, row_key string, opened_ms bigint, closed_ms bigint, batch bigint"


def known_rows(spark: SparkSession, checkpoint: str) -> LayeredTable:
    return LayeredTable(spark, f"{checkpoint}/rows", T.StructType.fromDDL(KNOWN), ROW, "batch")


def reports(spark: SparkSession, out: str) -> LayeredTable:
    return LayeredTable(spark, out, T.StructType.fromDDL(REPORTS), ["opened_seq", "rule_id"], "batch")


def read_episodes(spark: SparkSession, out: str) -> DataFrame:
    """All episodes; ``closed_ms`` is null while one is open."""
    return reports(spark, out).read().drop("batch")


def apply_batch(batch: DataFrame, batch_id: int, rules: DataFrame, out: str, checkpoint: str) -> None:
    """Report what a micro-batch of topic records opens and closes.

    The reports are stored first and what is known of the rows last.  A batch
    that stopped in between is computed again from unchanged knowledge, and its
    reports are not stored twice.
    """
    spark = batch.sparkSession
    known, reported = known_rows(spark, checkpoint), reports(spark, out)
    if known.manifest()["batch_id"] >= batch_id:
        return
    states = breached_rules(ch.changes(batch, distinct=False), rules).persist()
    earlier = known.read(states.where("row_key is not null").select(*ROW))
    emptied = [r.tb for r in states.where("row_key is null").select("tb").distinct().collect()]  # watched tables at most
    if emptied:
        open_rows = known.read().where(F.col("tb").isin(emptied) & (F.size("open") > 0))
        earlier = earlier.unionByName(open_rows).distinct()
    earlier = earlier.drop("batch").persist()
    # A copy that comes in a later batch is not newer than what is known of its row.
    last = earlier.select(*ROW, F.col("seq").alias("last_seq"))
    new = states.join(last, ROW, "left").where("last_seq is null or seq > last_seq").drop("last_seq")
    found = episodes(new, earlier).withColumn("batch", F.lit(batch_id)).persist()
    try:
        reported.append(found.where("not known or closed_seq is not null"), batch_id)
        still_open = found.where("closed_seq is null").groupBy(*ROW).agg(
            F.collect_list(F.struct("rule_id", "opened_seq", "opened_ms")).alias("open"))
        rows = new.where("row_key is not null").select(*ROW, "seq").unionByName(earlier.select(*ROW, "seq"))
        known.append(rows.groupBy(*ROW).agg(F.max("seq").alias("seq")).join(still_open, ROW, "left").select(
            *ROW, "seq", F.coalesce("open", F.array()).alias("open"), F.lit(batch_id).alias("batch")), batch_id)
        known.compact()
        reported.compact()
    finally:
        for rows in (found, earlier, states):
            rows.unpersist()


def live_episodes(topic: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                  trigger: str | None = "availableNow") -> StreamingQuery:
    """Follow ``topic`` (raw topic records) and keep the episodes at ``out`` current; read them with
    :func:`read_episodes`.  The rules are those at the start of the query."""
    w = (topic.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, rules, out, checkpoint))
         .option("checkpointLocation", f"{checkpoint}/stream"))
    with partitions_by_cores(topic.sparkSession):
        return apply_trigger(w, trigger).start()
