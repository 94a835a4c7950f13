"""Word jobs over received text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import hour_of
from tidemark.operators import words as W
from tidemark.operators.ordered import block_width_for
from tidemark.sources.tables import read_table
from tidemark.sources.topics import read_lines

# Reference SQL for the tokenizer and word counts (DuckDB dialect).
TOKENS_SQL = """
WITH t AS (
  SELECT seq, recv_ts,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT seq, recv_ts, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
FROM t, range(1, len(toks) + 1) r(i)
"""

TOKENIZE_SQL = f"SELECT seq, pos, word FROM ({TOKENS_SQL})"
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"
WORD_WINDOW_COUNT_END_SQL = f"""
SELECT word, (epoch_ms(recv_ts) // 5000) * 5000 + 5000 AS end_ms, count(*) AS count
FROM ({TOKENS_SQL}) GROUP BY 1, 2
"""
WORD_WINDOW_SUM_SQL = f"""
SELECT word, make_timestamp(((epoch_ms(recv_ts) // 5000) * 5000) * 1000) AS window_start,
       make_timestamp(((epoch_ms(recv_ts) // 5000) * 5000 + 5000) * 1000) AS window_end,
       count(*) AS total
FROM ({TOKENS_SQL}) GROUP BY 1, 2, 3
"""
RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({TOKENS_SQL})
"""
HEAVY_HITTER_WORDS_SQL = f"""
SELECT word, CAST(count(*) AS DOUBLE) AS est_count FROM ({TOKENS_SQL}) GROUP BY word
HAVING count(*) >= 0.001 * (SELECT count(*) FROM ({TOKENS_SQL}))
"""
WORD_COUNT_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20
"""
WORD_WINDOW_TOP_K_SQL = f"""
SELECT window_start, rank, word, count FROM (
  SELECT window_start, word, count,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM (SELECT date_trunc('hour', recv_ts) AS window_start, word, count(*) AS count
        FROM ({TOKENS_SQL}) GROUP BY 1, 2))
WHERE rank <= 3
"""


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "text_lines")


def _tokens(spark, tables_dir, keep=("seq",)):
    return W.tokenize(_lines(spark, tables_dir), keep=keep)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into words on single spaces: ``seq, pos, word``."""
    return _tokens(spark, tables_dir)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return W.word_count(_tokens(spark, tables_dir, keep=()))


def word_count_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words."""
    return W.top_k(W.word_count(_tokens(spark, tables_dir, keep=())), k)


def word_window_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words per UTC hour of arrival."""
    t = _tokens(spark, tables_dir, keep=("recv_ts",))
    counts = (t.groupBy(hour_of("recv_ts").alias("window_start"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    return W.top_k_per_group(counts, "window_start", k)


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's total so far after every occurrence, in arrival order."""
    width = block_width_for(_lines(spark, tables_dir), "seq")
    return W.running_word_count(_tokens(spark, tables_dir), block_width=width)


def word_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word in 5-second tumbling windows of arrival time."""
    return W.window_counts(_tokens(spark, tables_dir, keep=("recv_ts",)), "recv_ts", "5 seconds")


def word_window_count_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word and 5-second window, with the window's end in ms."""
    c = W.window_counts(_tokens(spark, tables_dir, keep=("recv_ts",)), "recv_ts", "5 seconds")
    return c.select("word", F.unix_millis("window_end").alias("end_ms"),
                    F.col("total").alias("count"))


def approx_distinct_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and estimated distinct words per UTC hour of arrival."""
    return W.hourly_distinct(_tokens(spark, tables_dir, keep=("recv_ts",)), "recv_ts")


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least a tenth of a percent of all tokens."""
    return W.heavy_hitters(_tokens(spark, tables_dir, keep=()))


def count_file_words(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every word in the text files of a folder."""
    words = W.tokenize(read_lines(spark, path), keep=())
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
