"""Tokenizer and word jobs."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_frame
from tidemark.operators import words as W
from tidemark.plans import text
from tidemark.sources.topics import read_lines, stream_lines


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")


@pytest.mark.parametrize("line, expected", [
    ("a b a", ["a", "b", "a"]),
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("   ", []),
    ("A\ta", ["A\ta"]),
    ("x\r", ["x\r"]),
    ("é, 漢字", ["é,", "漢字"]),
])
def test_tokens_match_single_space_split(spark, line, expected):
    toks = W.tokenize(_lines(spark, [line])).orderBy("pos").collect()
    assert [r.word for r in toks] == expected
    assert [r.pos for r in toks] == list(range(len(expected)))


def test_running_word_count_per_occurrence(spark):
    toks = W.tokenize(_lines(spark, ["a b a", "a"]))
    got = W.running_word_count(toks, block_width=1).orderBy("seq", "pos").collect()
    assert [(r.word, r["count"]) for r in got] == [("a", 1), ("b", 1), ("a", 2), ("a", 3)]


def test_running_word_count_blocks_agree_with_brute_force(spark):
    # Made-up lines with a dominant word, so one key spans many blocks.
    lines = [" ".join(["the"] * (i % 5 + 1) + ["w%d" % (i % 3)]) for i in range(200)]
    toks = W.tokenize(_lines(spark, lines))
    got = W.running_word_count(toks, block_width=7).toPandas()
    rows = [(s, p, w) for s, line in enumerate(lines) for p, w in enumerate(line.split(" "))]
    exp = pd.DataFrame(rows, columns=["seq", "pos", "word"]).sort_values(["seq", "pos"])
    exp["count"] = exp.groupby("word").cumcount() + 1
    assert_same_rows(spark.createDataFrame(got), exp, ["seq", "pos", "word", "count"])


def test_top_k_ties_break_by_word(spark):
    toks = W.tokenize(_lines(spark, ["b a", "c"]))
    got = W.top_k(W.word_count(toks), 2).orderBy("rank").collect()
    assert [(r.rank, r.word, r["count"]) for r in got] == [(1, "a", 1), (2, "b", 1)]


def test_heavy_hitters_threshold(spark):
    lines = ["x"] * 5 + ["y"] * 995
    toks = W.tokenize(_lines(spark, lines))
    got = {r.word: r.est_count for r in W.heavy_hitters(toks, 0.01).collect()}
    assert got == {"y": 995.0}


@pytest.mark.parametrize("job, sql", [
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_top_k, text.WORD_COUNT_TOP_K_SQL),
    (text.word_window_top_k, text.WORD_WINDOW_TOP_K_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (text.word_window_sum, text.WORD_WINDOW_SUM_SQL),
    (text.word_window_count_end, text.WORD_WINDOW_COUNT_END_SQL),
])
def test_word_jobs_match_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duckdb_frame(tables_dir, sql))


def test_word_count_sums_to_tokens(spark, odd_dir):
    wc = text.word_count(spark, odd_dir).agg(F.sum("count")).first()[0]
    assert wc == text.tokenize(spark, odd_dir).count()


def test_hourly_distinct_within_bound(spark, tables_dir):
    est = text.approx_distinct_words_hourly(spark, tables_dir).toPandas()
    exact = duckdb_frame(tables_dir, f"""
        SELECT date_trunc('hour', recv_ts) AS hour, count(*) AS tokens,
               count(DISTINCT word) AS d FROM ({text.TOKENS_SQL}) GROUP BY 1""")
    exact["hour"] = pd.to_datetime(exact["hour"]).dt.tz_localize(None)
    m = est.merge(exact, on="hour")
    assert len(m) == len(exact) == len(est)
    assert (m.tokens_x == m.tokens_y).all()
    assert ((m.distinct_words - m.d).abs() <= 0.05 * m.d).all()


def test_heavy_hitters_match_sql(spark, tables_dir, odd_dir):
    for d in (tables_dir, odd_dir):
        assert_same_rows(text.heavy_hitter_words(spark, d), duckdb_frame(d, text.HEAVY_HITTER_WORDS_SQL))


def test_streamed_lines_end_like_those_of_a_batch(spark, tmp_dir):
    """Only a line feed ends a line; a carriage return inside one stays."""
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/lines.txt", "wb") as file:
        file.write(b"a\rb\r\n\nc\r\r\nlast")
    expected = ["", "a\rb", "c\r", "last"]
    assert sorted(r.value for r in read_lines(spark, f"{tmp_dir}/in").collect()) == expected
    query = stream_lines(spark, f"{tmp_dir}/in").writeStream.format("parquet").option("path", f"{tmp_dir}/out").option(
        "checkpointLocation", f"{tmp_dir}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == expected
