"""Topic-level views of raw records: numbering, compaction, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import utf8_text
from tidemark.operators.ordered import DEFAULT_BLOCK_WIDTH, running_totals

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies are one record.

    Copies are whole-row equal, so ``distinct`` over the given columns (a
    hash aggregate) collapses them."""
    return records.distinct()


def number_records(records: DataFrame, block_width: int | None = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """``topic, partition, offset, n``: zero-based number in offset order
    within the topic partition (gap-free even where offsets have gaps)."""
    recs = distinct_records(records.select(*RECORD_ID))
    out = running_totals(recs, ["topic", "partition"], ["offset"], block_width=block_width)
    return out.select(*RECORD_ID, (F.col("rn") - 1).alias("n"))


def compacted_view(records: DataFrame) -> DataFrame:
    """Latest record per ``(topic, key)`` as log compaction keeps it.

    Null keys are ignored; the latest record is the one with the highest
    offset (a key always lands in one partition); a tombstone removes the key.
    """
    last = (records.where(F.col("key").isNotNull())
            .groupBy("topic", "key")
            .agg(F.max_by(F.struct("partition", "offset", "value"),
                          F.struct("offset", "partition")).alias("r")))
    return (last.where(F.col("r.value").isNotNull())
            .select("topic", utf8_text("key").alias("key"), "r.partition", "r.offset",
                    utf8_text("r.value").alias("value")))


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, all rows, offset range, gaps,
    tombstones and broker time range.

    Two aggregation levels: per record (collapsing copies) and per partition.
    Both run partial aggregates before their shuffles, so a large partition
    is spread over many tasks rather than counted by one.
    """
    per_record = (records.groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max(F.col("value").isNull().cast("int")).alias("tomb"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    s = (per_record.groupBy("topic", "partition")
         .agg(F.count(F.lit(1)).alias("records"),
              F.sum("copies").alias("rows"),
              F.min("offset").alias("min_offset"),
              F.max("offset").alias("max_offset"),
              F.sum("tomb").cast("long").alias("tombstones"),
              F.min("first_ts").alias("first_ts"),
              F.max("last_ts").alias("last_ts")))
    return s.select("topic", "partition", "records", "rows", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                    "tombstones", "first_ts", "last_ts")


def dedup_with_copies(records: DataFrame) -> DataFrame:
    """One row per ``seq`` with the number of delivered copies."""
    return (records.groupBy("seq")
            .agg(F.any_value("topic").alias("topic"),
                 F.any_value("partition").alias("partition"),
                 F.any_value("offset").alias("offset"),
                 F.any_value("ts").alias("ts"),
                 F.count(F.lit(1)).alias("copies")))
