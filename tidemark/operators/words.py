"""Word jobs over text lines: tokens, counts, top words, windows, sketches.

Tokens follow :func:`tidemark.functions.text.tokens`.  Counting is a
partial + final hash aggregate, so frequent words are pre-counted on the map
side; per-word running counts use the block-split scan of
:mod:`tidemark.operators.ordered`, so a very frequent word is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.dates import hour_of
from tidemark.functions.text import tokens
from tidemark.operators.ordered import DEFAULT_BLOCK_WIDTH, running_totals


def tokenize(lines: DataFrame, text: str = "value", keep=("seq",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (zero-based) and ``word``."""
    return (lines.select(*keep, F.posexplode(tokens(text)).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def word_count(toks: DataFrame) -> DataFrame:
    """``word, count`` over all tokens."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``; ties by word
    (UTF-8 byte order, which is code point order).  Runs as a per-partition
    top-k followed by a merge of ``k`` rows per task, not a full sort."""
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def top_k_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most frequent words per ``group``.

    ``row_number() <= k`` over a window lets Spark insert a group limit
    before the shuffle (each task forwards at most ``k`` rows per group).
    """
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "count")


def running_word_count(toks: DataFrame, block_width: int | None = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """``seq, pos, word, count``: occurrences of the word so far, ordered by
    ``(seq, pos)``."""
    out = running_totals(toks, ["word"], ["seq", "pos"], block_width=block_width, rn="count")
    return out.select("seq", "pos", "word", "count")


def window_counts(toks: DataFrame, ts: str, size: str) -> DataFrame:
    """``word, window_start, window_end, total`` per word and tumbling window."""
    return (toks.groupBy("word", F.window(ts, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("total"))
            .select("word", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "total"))


def hourly_distinct(toks: DataFrame, ts: str, rsd: float = 0.01) -> DataFrame:
    """Tokens and an HLL estimate of distinct words per UTC hour."""
    return (toks.groupBy(hour_of(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))


def heavy_hitters(toks: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts come from the partially aggregated word count; the total is a
    scalar subquery over the same counts.  The estimate is exact.
    """
    counts = word_count(toks)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= total * F.lit(share))
            .select("word", F.col("count").cast("double").alias("est_count")))
