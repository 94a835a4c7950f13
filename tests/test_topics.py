"""Topic views: numbering, compaction, partition summaries."""

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators import topics
from tidemark.plans import changefeed


def _log(tables_dir):
    return pd.read_parquet(f"{tables_dir}/change_log.parquet")


def test_number_records_gap_free(spark, odd_dir):
    got = topics.number_records(spark.read.parquet(f"{odd_dir}/change_log.parquet"),
                                block_width=16).toPandas()
    cl = _log(odd_dir).drop_duplicates(["topic", "partition", "offset"])
    cl = cl.sort_values("offset")
    cl["n"] = cl.groupby(["topic", "partition"]).cumcount()
    m = got.merge(cl[["topic", "partition", "offset", "n"]], on=["topic", "partition", "offset"])
    assert len(m) == len(got) == len(cl) and (m.n_x == m.n_y).all()


def test_ingest_text_and_numbers(spark, tables_dir):
    got = changefeed.checkpointed_topic_ingest(spark, tables_dir)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    row = got.where(F.col("text").isNotNull()).first()
    assert row.text.startswith(f"offset: {row.offset}; value: ")


def test_compacted_view(spark, tables_dir):
    got = {(r.topic, r.key): r.offset for r in changefeed.compacted_topic_view(spark, tables_dir).collect()}
    cl = _log(tables_dir)
    cl = cl[cl.key.notna()].sort_values("offset")
    exp = {}
    for r in cl.itertuples():
        exp[(r.topic, bytes(r.key))] = r
    exp = {(t, k.decode("utf-8", "replace")): r.offset for (t, k), r in exp.items() if r.value is not None}
    assert got == exp


def test_partition_summary(spark, odd_dir):
    got = changefeed.topic_partition_summary(spark, odd_dir).toPandas()
    cl = _log(odd_dir)
    for r in got.itertuples():
        p = cl[(cl.topic == r.topic) & (cl.partition == r.partition)]
        d = p.drop_duplicates("offset")
        assert r.rows == len(p) and r.records == len(d)
        assert r.gaps == r.max_offset - r.min_offset + 1 - r.records
        assert r.tombstones == d.value.isna().sum()


def test_topic_decode_keeps_copies(spark, odd_dir):
    assert changefeed.topic_decode(spark, odd_dir).count() == len(_log(odd_dir))


def test_topic_views_match_sql(spark, tables_dir, odd_dir):
    from tests.compare import assert_same_rows, duckdb_frame
    for d in (tables_dir, odd_dir):
        for job, sql in [(changefeed.topic_partition_summary, changefeed.TOPIC_PARTITION_SUMMARY_SQL),
                         (changefeed.change_dedup, changefeed.CHANGE_DEDUP_SQL),
                         (changefeed.number_records, changefeed.NUMBER_RECORDS_SQL)]:
            assert_same_rows(job(spark, d), duckdb_frame(d, sql))
