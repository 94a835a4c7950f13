"""Change envelopes: parsing, changed fields, quarantine, typed images."""

import json

import pytest
from pyspark.sql import functions as F

from tests import sequential as ref
from tidemark.operators import changes as ch
from tidemark.plans import changefeed
from tidemark.sources.captured import FUND_INFO


def _records(spark, envs):
    rows = []
    for i, e in enumerate(envs):
        v = None if e is None else (e if isinstance(e, (bytes, bytearray)) else json.dumps(e).encode())
        rows.append((i, "t", 0, i, None, bytearray(v) if v is not None else None))
    return spark.createDataFrame(
        rows, "seq long, topic string, partition int, offset long, key binary, value binary"
    ).withColumn("ts", F.current_timestamp())


DIFF_CASES = [
    ({"z": 1, "a": 1}, {"z": 2, "a": 2}, ["z", "a"]),
    ({"a": None}, {"a": None}, []),
    ({"a": None}, {"a": 1}, ["a"]),
    ({"a": 1}, {"a": "1"}, ["a"]),
    ({"a": 1}, {"a": 1, "b": 2}, []),
    ({"a": 1, "b": None}, {"a": 1}, ["b"]),
]


def test_changed_fields_cases(spark):
    envs = [{"op": "u", "before": b, "after": a, "source": {"table": "x"}} for b, a, _ in DIFF_CASES]
    envs.append({"op": "c", "before": None, "after": {"a": 1}, "source": {"table": "x"}})
    envs.append({"op": "u", "before": None, "after": {"a": 1}, "source": {"table": "x"}})
    got = ch.changes(_records(spark, envs), with_diff=True).orderBy("seq").collect()
    assert [r.diff_field for r in got] == [d for _, _, d in DIFF_CASES] + [None, None]


def test_long_decimals_compare_exactly(spark):
    raw = (b'{"op":"u","source":{"table":"x"},"before":{"a":12345678901234567890.1},'
           b'"after":{"a":12345678901234567890.2}}')
    got = ch.changes(_records(spark, [raw]), with_diff=True).first()
    assert got.diff_field == ["a"]


def test_quarantine_reasons_and_tombstones(spark):
    # Made-up broken values: cut-off JSON, an array, an unknown op, no table.
    envs = [b'{"op":"c","after":{"a":1', b"[1,2]", {"op": "x", "source": {"table": "t"}},
            {"op": "c", "source": {}}, None, b'{"op":"c","source":{"table":"t"},"after":{"a":"\xff"}}']
    bad = {r.offset: r.reason for r in ch.quarantine(_records(spark, envs)).collect()}
    assert set(bad) == {0, 1, 2, 3}
    assert ch.changes(_records(spark, envs)).count() == 1


def test_decode_with_offset_replaces_bad_bytes(spark):
    rows = [(7, bytearray(b"hi")), (9, bytearray(b"a\xffb")), (10, None)]
    df = spark.createDataFrame(rows, "offset long, value binary").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "value")
    got = [r.text for r in ch.decode_records(df).orderBy("offset").collect()]
    assert got == ["offset: 7; value: hi", "offset: 9; value: a�b", None]


def test_type_row_images_declared_schema(spark):
    envs = [{"op": "c", "source": {"table": "fund_info"}, "before": None,
             "after": {"fund_code": "F1", "fund_name": "x\u0000 ", "launch_date": 18628,
                       "fee_rate": 0.0207}},
            {"op": "c", "source": {"table": "fund_info"}, "before": None,
             "after": {"fund_code": "F2", "launch_date": -1}}]
    chg = ch.typed_changes(ch.changes(_records(spark, envs)), FUND_INFO).orderBy("seq").collect()
    a0, a1 = chg[0].after, chg[1].after
    assert (a0.fund_name, str(a0.launch_date), str(a0.fee_rate)) == ("x\u0000 ", "2021-01-01", "0.0207")
    assert a1.fund_name is None and str(a1.launch_date) == "1969-12-31"
    assert chg[0].before is None


def test_changed_fields_job_matches_sequential_replay(spark, tables_dir):
    exp = {e["seq"]: (changed(e) if e["op"] == "u" else None) for e in ref.envelopes(tables_dir)
           for changed in [lambda e: ref.changed(e["before"], e["after"])]}
    got = {r.seq: r.diff_field for r in changefeed.changed_fields_job(spark, tables_dir).collect()}
    assert got == exp


def test_dedup_counts_copies(spark, odd_dir):
    d = changefeed.change_dedup(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/change_log.parquet").count()
    assert d.agg(F.sum("copies")).first()[0] == total
    assert d.count() == d.select("seq").distinct().count()


def test_volume_counts_match_sequential_replay(spark, tables_dir):
    envs = ref.envelopes(tables_dir)
    got = changefeed.change_volume_hourly(spark, tables_dir).agg(F.sum("changes")).first()[0]
    assert got == len(envs)


@pytest.mark.parametrize("job", [changefeed.change_audit_log, changefeed.change_tail,
                                 changefeed.change_publish, changefeed.normalize_changes])
def test_feed_jobs_run_on_odd_rows(spark, odd_dir, job):
    rows = job(spark, odd_dir)
    seqs = [r.seq for r in rows.select("seq").collect()]
    assert seqs and len(seqs) == len(set(seqs))


def test_audit_images_parse_back(spark, tables_dir):
    envs = {e["seq"]: e for e in ref.envelopes(tables_dir)}
    for r in changefeed.change_audit_log(spark, tables_dir).collect():
        e = envs[r.seq]
        assert json.loads(r.before) == json.loads(json.dumps(e["before"], default=float))
        assert json.loads(r.after) == json.loads(json.dumps(e["after"], default=float))


def _utc_day(ms):
    import datetime as dt
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()


def test_changed_keys_estimate_within_bound(spark, tables_dir):
    import collections
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for e in ref.envelopes(tables_dir):
        if e["key"] is None:
            continue
        day = _utc_day(e["mt"])
        exact[(e["tb"], day)].add(bytes(e["key"]))
        counts[(e["tb"], day)] += 1
    got = changefeed.approx_changed_keys_daily(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.tb, r.day)])
        assert r.changes == counts[(r.tb, r.day)] and abs(r.changed_keys - n) <= 0.05 * n


def test_latency_quantiles_rank_bound(spark, tables_dir):
    import collections
    import math
    lat = collections.defaultdict(list)
    for e in ref.envelopes(tables_dir):
        ts_ms = int(e["ts"].value // 1_000_000)
        day = _utc_day(e["mt"])
        lat[(e["tb"], day)].append(ts_ms - e["mt"])
    for r in changefeed.capture_latency_quantiles(spark, tables_dir).collect():
        vals = sorted(lat[(r.tb, r.day)])
        n = len(vals)
        assert r.changes == n
        for q, est in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(x - math.ceil(q * n)) for x in ranks) <= max(1, 0.01 * n)


def test_append_new_records_never_repeats_a_seq(spark, odd_dir, tmp_dir):
    from tidemark.sinks.audit import append_new_records
    recs = spark.read.parquet(f"{odd_dir}/change_log.parquet")
    append_new_records(recs.where("seq % 2 = 0"), f"{tmp_dir}/t")
    append_new_records(recs, f"{tmp_dir}/t")
    out = spark.read.parquet(f"{tmp_dir}/t")
    assert out.count() == out.select("seq").distinct().count() == recs.select("seq").distinct().count()
