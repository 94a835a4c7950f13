"""Writer jobs: what they write reads back as the matching query's rows."""

import json

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.plans import changefeed, outputs, quotes, text


def test_period_averages_table_round_trip(spark, tables_dir, tmp_dir):
    outputs.write_period_averages(spark, tables_dir, f"{tmp_dir}/avg")
    back = spark.read.parquet(f"{tmp_dir}/avg").select("fund_code", "date", "interval_type", "net_value")
    assert_same_rows(back, quotes.period_averages(spark, tables_dir).toPandas())


def test_word_count_lines_round_trip(spark, tables_dir, tmp_dir):
    outputs.write_word_counts(spark, tables_dir, f"{tmp_dir}/wc")
    got = {(j["word"], j["count"]) for j in
           (json.loads(r.value) for r in spark.read.text(f"{tmp_dir}/wc").collect())}
    assert got == {(r.word, r["count"]) for r in text.word_count(spark, tables_dir).collect()}


def test_audit_append_and_quarantine(spark, tables_dir, tmp_dir):
    outputs.append_audit_log(spark, tables_dir, f"{tmp_dir}/audit")
    back = spark.read.parquet(f"{tmp_dir}/audit")
    assert back.count() == changefeed.change_audit_log(spark, tables_dir).count()
    assert back.where(F.col("day") != F.to_date("modify_time")).count() == 0
    outputs.write_quarantine(spark, tables_dir, f"{tmp_dir}/bad")
    assert spark.read.parquet(f"{tmp_dir}/bad").count() == changefeed.change_quarantine(spark, tables_dir).count()


def test_distinct_records_append_twice(spark, tables_dir, tmp_dir):
    outputs.append_distinct_records(spark, tables_dir, f"{tmp_dir}/d")
    outputs.append_distinct_records(spark, tables_dir, f"{tmp_dir}/d")
    back = spark.read.parquet(f"{tmp_dir}/d")
    assert_same_rows(back, changefeed.change_dedup(spark, tables_dir).toPandas())


def test_command_line_runs_a_job(spark, tables_dir, tmp_dir):
    from tidemark.__main__ import main
    main(["quotes.yearly_average", tables_dir, f"{tmp_dir}/y"])
    assert spark.read.parquet(f"{tmp_dir}/y").count() == quotes.yearly_average(spark, tables_dir).count()
