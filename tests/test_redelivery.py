"""Nothing is lost, revived or repeated when records come late, twice or with odd values."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import RECORD, T0, _q, _stream, _write_batch
from tidemark.operators import changes as ch
from tidemark.sinks import audit
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.captured import FUND_QUOTE, TALLY
from tidemark.streaming import jobs, mirrors


def _records(spark, table, changes, hours=0):
    rows = [(seq, table.topic, 0, seq, None, bytearray(json.dumps(
        {"op": op, "before": before, "after": after,
         "source": {"db": "d", "schema": "public", "table": table.table, "ts_ms": seq}}).encode()), T0)
        for seq, op, before, after in changes]
    return spark.createDataFrame(rows, RECORD).withColumn("ts", F.col("ts") + F.expr(f"interval {hours} hours"))


def test_alert_for_a_record_far_behind(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    os.makedirs(feed)
    far = 7200 * 3
    _write_batch(spark, feed, 0, [(far, "c", None, _q(1, "A", "2021-01-04", 5.0))])
    _write_batch(spark, feed, 1, [(far + 1, "c", None, _q(2, "A", "2021-01-04", 6.0))])
    _write_batch(spark, feed, 2, [(3, "c", None, _q(3, "A", "2021-01-04", 7.0)),
                                  (far, "c", None, _q(1, "A", "2021-01-04", 5.0))])  # late, and a copy
    rules = spark.createDataFrame([(1, "fund_quote", "net_value", "g", 4.0)],
                                  "rule_id int, tb string, field string, sign string, threshold double")
    jobs.live_alerts(spark, _stream(spark, feed), rules, f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    got = sorted(json.loads(r.value)["seq"] for r in spark.read.text(f"{tmp_dir}/out").collect())
    assert got == [3, far, far + 1]


def test_a_value_that_does_not_fit_becomes_null(spark):
    recs = _records(spark, TALLY, [(1, "u", {"tally_id": 1, "value": "a", "counts": 1},
                                    {"tally_id": 1, "value": "a", "counts": 3_000_000_000}),
                                   (2, "c", None, {"tally_id": 2, "value": "b", "counts": 2.5})])
    cut_off = recs.withColumn("value", F.expr("substring(value, 1, 60)")).withColumn("seq", F.col("seq") + 10)
    got = {r.seq: (r.after.tally_id, r.after.value, r.after.counts)
           for r in ch.typed_table_changes(recs.union(cut_off), TALLY).collect()}
    assert got == {1: (1, "a", None), 2: (2, "b", None)}


def test_a_writer_that_stops_leaves_the_last_version(spark, tmp_dir):
    rows = spark.range(100).select("id", F.lit(1).alias("n"))
    table = VersionedTable(spark, f"{tmp_dir}/t", rows.schema, ["id"], "id", 4)
    table.overwrite(rows)
    before = sorted(os.listdir(f"{tmp_dir}/t/_manifests"))
    with open(f"{tmp_dir}/t/_manifests/00000002.json.tmp", "w") as f:  # stopped before the rename
        f.write("{")
    assert table.exists() and table.read().count() == 100
    assert table.upsert(spark.createDataFrame([(5, 2)], rows.schema), 1)
    assert table.read().count() == 100 and table.read().where("n = 2").count() == 1
    assert set(before) < set(os.listdir(f"{tmp_dir}/t/_manifests"))


def test_a_copy_from_before_a_truncate_stays_gone(spark, tmp_dir):
    first = (1, "c", None, {"tally_id": 1, "value": "a", "counts": 1})
    batches = [[first, (2, "t", None, None)], [first, (3, "c", None, {"tally_id": 2, "value": "b", "counts": 2})]]
    for i, batch in enumerate(batches):
        mirrors.apply_batch(_records(spark, TALLY, batch), i, f"{tmp_dir}/t", TALLY)
    assert [r.tally_id for r in mirrors.current(spark, f"{tmp_dir}/t", TALLY).collect()] == [2]


def test_audit_rows_are_stored_once(spark, tmp_dir):
    recs = _records(spark, FUND_QUOTE, [(i, "c", None, _q(i, "A", "2021-01-04", 1.0)) for i in range(5)])
    for _ in range(2):
        audit.append_audit(ch.changes(recs), f"{tmp_dir}/audit")
    assert spark.read.parquet(f"{tmp_dir}/audit").count() == 5


def test_changes_without_commit_time_are_audited_once(spark, tmp_dir):
    value = json.dumps({"op": "c", "before": None, "after": _q(1, "A", "2021-01-04", 1.0), "source": {"table": "fund_quote"}})
    recs = _records(spark, FUND_QUOTE, [(1, "c", None, None)]).withColumn("value", F.lit(value).cast("binary"))
    for _ in range(2):
        audit.append_audit(ch.changes(recs), f"{tmp_dir}/audit")
    assert spark.read.parquet(f"{tmp_dir}/audit").count() == 1


def test_tail_and_audit_streams_write_late_copies_once(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    os.makedirs(feed)
    change = (1, "c", None, _q(1, "A", "2021-01-04", 5.0))
    for i, batch in enumerate([[change], [change, (2, "d", _q(1, "A", "2021-01-04", 5.0), None)]]):
        _write_batch(spark, feed, i, batch)
    jobs.change_tail_stream(spark, _stream(spark, feed), "fundb", 0, f"{tmp_dir}/tail",
                            f"{tmp_dir}/ck1").awaitTermination()
    assert spark.read.text(f"{tmp_dir}/tail").count() == 2
    audit.stream_audit(ch.changes(_stream(spark, feed), distinct=False), f"{tmp_dir}/audit",
                       f"{tmp_dir}/ck2").awaitTermination()
    assert spark.read.parquet(f"{tmp_dir}/audit").count() == 2
