"""Streaming jobs over small feeds written by the tests, including restarts."""

import datetime as dt
import json
import os
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import changes as ch
from tidemark.operators import mirror, periods
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.captured import FUND_QUOTE
from tidemark.streaming import jobs

RECORD = ("seq long, topic string, partition int, offset long, key binary, value binary, "
          "ts timestamp")
T0 = dt.datetime(2022, 1, 3)


def _q(i, fund, date, v):
    d = (dt.date.fromisoformat(date) - dt.date(1970, 1, 1)).days
    return {"quote_id": i, "fund_code": fund, "quote_date": d, "net_value": v}


def _write_batch(spark, folder, idx, changes):
    """Write one micro-batch file of made-up quote change records."""
    rows = []
    for seq, op, before, after in changes:
        env = {"op": op, "before": before, "after": after,
               "source": {"db": "fundb", "schema": "public", "table": "fund_quote", "ts_ms": seq}}
        rows.append((seq, "pg.public.fund_quote", 0, seq, None,
                     bytearray(json.dumps(env).encode()), T0 + dt.timedelta(seconds=seq)))
    path = f"{folder}/tmp-{idx}"
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    dest = f"{folder}/batch-{idx:03d}.parquet"
    os.rename(f"{path}/{part}", dest)
    os.utime(dest, (time.time() + idx, time.time() + idx))


def _stream(spark, folder):
    return (spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "batch-*.parquet").parquet(folder))


def _batch_result(spark, folder, snapshot):
    recs = spark.read.schema(RECORD).parquet(f"{folder}/batch-*.parquet")
    typed = ch.typed_changes(ch.changes(recs, FUND_QUOTE), FUND_QUOTE)
    ev = mirror.snapshot_events(snapshot, FUND_QUOTE).unionByName(mirror.keyed_events(typed, FUND_QUOTE))
    rep = mirror.replay(ev)
    dirty = periods.dirty_periods(periods.touched_keys(rep, reads=True, snapshot=True))
    return periods.recompute_periods(mirror.current_rows(rep, FUND_QUOTE), dirty)


def _periods(df):
    return {(r.fund_code, r.date, r.interval_type): r.net_value for r in df.collect()}


BATCHES = [
    [(1, "c", None, _q(10, "A", "2021-01-04", 1.0)), (2, "c", None, _q(11, "A", "2021-01-05", 3.0)),
     (3, "u", _q(1, "A", "2020-12-30", 2.0), _q(1, "B", "2020-12-30", 2.5))],
    [(4, "d", _q(10, "A", "2021-01-04", 1.0), None), (5, "u", None, _q(2, "A", "2021-03-01", 7.0)),
     (2, "c", None, _q(11, "A", "2021-01-05", 3.0))],          # a redelivered copy of seq 2
    [(6, "u", _q(11, "A", "2021-01-05", 3.0), _q(11, "A", "2021-01-05", None)),
     (7, "r", None, _q(1, "B", "2020-12-30", 2.5))],
]


def test_live_period_averages_resume_equals_batch(spark, tmp_dir):
    snap = spark.createDataFrame(
        [(1, "A", dt.date(2020, 12, 30), 2.0), (2, "A", dt.date(2021, 2, 1), 5.0)],
        "quote_id long, fund_code string, quote_date date, net_value double",
    ).withColumn("net_value", F.col("net_value").cast("decimal(18,4)"))
    feed, target, ck = f"{tmp_dir}/feed", f"{tmp_dir}/target", f"{tmp_dir}/ck"
    os.makedirs(feed)
    for i, b in enumerate(BATCHES[:2]):
        _write_batch(spark, feed, i, b)
    jobs.live_period_averages(spark, _stream(spark, feed), snap, target, ck).awaitTermination()
    first = jobs.average_table(spark, target).manifest()["batch_id"]
    _write_batch(spark, feed, 2, BATCHES[2])        # more changes arrive; the job restarts
    jobs.live_period_averages(spark, _stream(spark, feed), snap, target, ck).awaitTermination()
    assert jobs.average_table(spark, target).manifest()["batch_id"] > first
    got = _periods(jobs.read_averages(spark, target))
    exp = _periods(_batch_result(spark, feed, snap))
    assert got.keys() == exp.keys()
    assert all((got[k] is None and exp[k] is None) or abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_live_averages_count_unparsable_records(spark, tmp_dir):
    """Records cut off for the test are counted, and the count goes on after a restart."""
    feed, target, ck = f"{tmp_dir}/feed", f"{tmp_dir}/target", f"{tmp_dir}/ck"
    os.makedirs(feed)
    snap = spark.createDataFrame([], "quote_id long, fund_code string, quote_date date, net_value decimal(18,4)")
    for number, bad in enumerate([2, 1]):
        _write_batch(spark, feed, 2 * number, [(10 * number, "c", None, _q(number, "A", "2021-01-04", 1.0))])
        cut_off = spark.range(bad).select(
            (F.col("id") + 100 * (number + 1)).alias("seq"), F.lit("pg.public.fund_quote").alias("topic"), F.lit(0).alias("partition"),
            F.col("id").alias("offset"), F.lit(None).cast("binary").alias("key"), F.lit('{"op": "c", "af').cast("binary").alias("value"),
            F.lit(T0).alias("ts"))
        cut_off.coalesce(1).write.parquet(f"{feed}/bad-{number}")
        part = next(f for f in os.listdir(f"{feed}/bad-{number}") if f.startswith("part-"))
        os.rename(f"{feed}/bad-{number}/{part}", f"{feed}/batch-{2 * number + 1:03d}.parquet")
        jobs.live_period_averages(spark, _stream(spark, feed), snap, target, ck).awaitTermination()
    assert jobs.unparsable_records(spark, target) == 3


def test_versioned_table_upsert_and_replay(spark, tmp_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    t = VersionedTable(spark, f"{tmp_dir}/t", schema, ["k"], "k", 4)
    t.overwrite(spark.createDataFrame([(i, "a") for i in range(10)], schema))
    assert t.upsert(spark.createDataFrame([(1, "b"), (20, None)], schema), 0)
    assert not t.upsert(spark.createDataFrame([(1, "c")], schema), 0)   # replayed batch
    rows = {r.k: r.v for r in t.read().collect()}
    assert len(rows) == 11 and rows[1] == "b" and rows[20] is None


def test_numbered_ingest_continues_after_restart(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    os.makedirs(feed)
    _write_batch(spark, feed, 0, [(1, "c", None, {"quote_id": 1}), (2, "c", None, {"quote_id": 2})])
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    jobs.numbered_ingest(spark, _stream(spark, feed), out, ck).awaitTermination()
    _write_batch(spark, feed, 1, [(2, "c", None, {"quote_id": 2}), (3, "c", None, {"quote_id": 3})])
    jobs.numbered_ingest(spark, _stream(spark, feed), out, ck).awaitTermination()
    got = sorted((r.offset, r.n) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0), (2, 1), (3, 2)]


def test_live_alerts_write_each_alert_once(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    os.makedirs(feed)
    rules = spark.createDataFrame([(1, "fund_quote", "net_value", "g", 4.5)],
                                  "rule_id int, tb string, field string, sign string, threshold double")
    _write_batch(spark, feed, 0, [(1, "c", None, _q(1, "A", "2021-01-04", 5.0))])
    _write_batch(spark, feed, 1, [(1, "c", None, _q(1, "A", "2021-01-04", 5.0)),
                                  (2, "u", _q(1, "A", "2021-01-04", 5.0), _q(1, "A", "2021-01-04", 6.0))])
    jobs.live_alerts(spark, _stream(spark, feed), rules, f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    got = sorted(json.loads(r.value)["seq"] for r in spark.read.text(f"{tmp_dir}/out").collect())
    assert got == [1, 2]


def test_feed_writers_stream_equals_batch(spark, tmp_dir):
    """Tail, audit, publish and quarantine streams write what their batch
    forms return over the same records."""
    from tidemark.operators import changes as chg
    from tidemark.sinks import audit
    feed = f"{tmp_dir}/feed"
    os.makedirs(feed)
    for i, b in enumerate(BATCHES):
        _write_batch(spark, feed, i, b)
    recs = spark.read.schema(RECORD).parquet(f"{feed}/batch-*.parquet")
    start = 2
    jobs.change_tail_stream(spark, _stream(spark, feed), "fundb", start, f"{tmp_dir}/tail",
                            f"{tmp_dir}/ck1").awaitTermination()
    tail = {json.loads(r.value)["seq"] for r in spark.read.text(f"{tmp_dir}/tail").collect()}
    assert tail == {r.seq for r in chg.changes(recs).where(F.col("mt") >= start).select("seq").collect()}
    audit.stream_audit(chg.changes(_stream(spark, feed), distinct=False), f"{tmp_dir}/audit",
                       f"{tmp_dir}/ck2").awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/audit").count()
    assert got == chg.changes(recs).count()
    audit.stream_publish(chg.changes(_stream(spark, feed), distinct=False, extra=["key"]),
                         f"{tmp_dir}/ck3", path=f"{tmp_dir}/pub").awaitTermination()
    pub = {r.seq for r in spark.read.json(f"{tmp_dir}/pub").select("seq").collect()}
    assert pub == {r.seq for r in chg.changes(recs).collect()}
    audit.stream_quarantine(_stream(spark, feed), f"{tmp_dir}/bad", f"{tmp_dir}/ck4").awaitTermination()
    assert spark.read.parquet(f"{tmp_dir}/bad").count() == chg.quarantine(recs).count() == 0


@pytest.mark.parametrize("job", ["averages", "alerts", "mirror", "upserts", "episodes"])
def test_live_jobs_shuffle_in_partitions_that_follow_the_cores(spark, tmp_dir, monkeypatch, job):
    """Each step of a micro-batch goes through all partitions, also those without rows."""
    from tidemark.streaming import episodes, mirrors
    name = "spark.sql.shuffle.partitions"
    held, seen = spark.conf.get(name), []
    for module in (jobs, mirrors, episodes):
        monkeypatch.setattr(module, "apply_trigger", lambda writer, trigger: SimpleNamespace(
            start=lambda: seen.append(int(spark.conf.get(name)))))
    monkeypatch.setattr(jobs, "seed_period_averages", lambda *_: None)
    topic = spark.readStream.schema(RECORD).parquet(tmp_dir)
    rules = spark.createDataFrame([], "rule_id int, tb string, field string, sign string, threshold double")
    out, checkpoint = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    spark.conf.set(name, 100_000)
    try:
        {"averages": lambda: jobs.live_period_averages(spark, topic, None, out, checkpoint),
         "alerts": lambda: jobs.live_alerts(spark, topic, rules, out, checkpoint),
         "mirror": lambda: mirrors.mirror_stream(spark, topic, FUND_QUOTE, out, checkpoint),
         "upserts": lambda: mirrors.route_upserts(spark, topic, {}, checkpoint),
         "episodes": lambda: episodes.live_episodes(topic, rules, out, checkpoint)}[job]()
        assert spark.conf.get(name) == "100000"
    finally:
        spark.conf.set(name, held)
    assert seen == [max(8, 4 * spark.sparkContext.defaultParallelism)]
