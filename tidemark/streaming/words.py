"""Word counts over lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.words import tokenize
from tidemark.sinks.text import as_lines, stream_lines
from tidemark.streaming.runner import apply_trigger


def running_word_totals(lines: DataFrame, out_dir: str, checkpoint: str,
                        trigger: str | None = "availableNow") -> StreamingQuery:
    """Each word's total so far, emitted as JSON lines after every
    micro-batch for the words it touched (one folder per batch)."""
    counts = tokenize(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return stream_lines(counts, out_dir, checkpoint, trigger, output_mode="update")


def last_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last emitted total of every word.  Totals only grow, so it is the largest one."""
    rows = spark.read.option("recursiveFileLookup", "true").schema("word string, count bigint").json(out_dir)
    return rows.groupBy("word").agg(F.max("count").alias("count"))


def word_windows(lines: DataFrame, out_dir: str, checkpoint: str, ts: str = "recv_ts",
                 size: str = "5 seconds", delay: str = "0 seconds",
                 trigger: str | None = "availableNow") -> StreamingQuery:
    """Occurrences per word in tumbling windows of arrival time, each window
    written once as JSON lines when the watermark closes it."""
    toks = tokenize(lines.withWatermark(ts, delay), keep=(ts,))
    c = (toks.groupBy("word", F.window(ts, size).alias("w"))
         .agg(F.count(F.lit(1)).alias("total"))
         .select("word", F.col("w.start").alias("window_start"),
                 F.col("w.end").alias("window_end"), "total"))
    w = (as_lines(c).writeStream.format("text").outputMode("append").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()
