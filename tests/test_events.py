"""Keyed event windows: time windows, sessions, count windows."""

import datetime as dt

import pandas as pd
import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tidemark.operators import windows as win
from tidemark.operators.ordered import running_totals, scan
from tidemark.plans import events

BASE = dt.datetime(2022, 3, 1, 0, 0, 0)


def _events(spark, seconds, key="k"):
    rows = [(i, key, BASE + dt.timedelta(seconds=s), 1) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "seq long, key string, ts timestamp, n long")


SECONDS = [0, 1, 2, 3, 4, 9, 15]


def test_tumbling(spark):
    got = win.time_windows(_events(spark, SECONDS), "key", "ts", "5 seconds").collect()
    assert sorted((r.window_start.second, r.n_sum) for r in got) == [(0, 5), (5, 1), (15, 1)]


def test_sliding(spark):
    got = win.time_windows(_events(spark, SECONDS), "key", "ts", "5 seconds", "1 second").collect()
    assert len(got) == 19 and sum(r.n_sum for r in got) == 35


def test_sessions_gap_is_inclusive(spark):
    got = win.sessions(_events(spark, SECONDS), "key", "ts", 5, block_us=3_000_000).collect()
    assert sorted((r.session_start.second, r.session_end.second, r.n_sum) for r in got) == [
        (0, 14, 6), (15, 20, 1)]


def test_count_window_keeps_only_full_runs(spark):
    got = win.count_windows(_events(spark, SECONDS), "key", 3, block_width=2).collect()
    assert sorted(r.n_sum for r in got) == [3, 3]


def test_sliding_count_window(spark):
    got = win.sliding_count_windows(_events(spark, SECONDS), "key", 3, 2, block_width=2)
    assert [r.n_sum for r in got.orderBy("seq").collect()] == [2, 3, 3]


def test_sliding_windows_are_dealt_out_by_number_of_events(spark):
    few, many = (win.time_windows(_events(spark, SECONDS), "key", "ts", "7 seconds", "2 seconds", n_events=n)
                 for n in (1, 100 * win.TASK_EVENTS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert many.rdd.getNumPartitions() == 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(few.collect()) == sorted(many.collect())
    assert sum(r.events for r in few.collect()) == sum(len([s for s in range(-6, 60, 2) if s <= x < s + 7]) for x in SECONDS)


def test_count_or_timeout(spark):
    got = win.count_or_timeout(_events(spark, SECONDS), "key", "ts", "5 seconds", 3).collect()
    assert sorted((r.window_start.second, r.chunk, r.events) for r in got) == [
        (0, 0, 3), (0, 1, 2), (5, 0, 1), (15, 0, 1)]


def test_scan_matches_brute_force_across_blocks(spark):
    # Made-up keyed rows: one hot key and a few small ones, some nulls.
    rows = [(i, "hot" if i % 4 else f"k{i % 3}", None if i % 7 == 0 else i % 5)
            for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, key string, n long")
    got = running_totals(df, ["key"], ["seq"], sums=["n"], block_width=11).toPandas()
    p = pd.DataFrame(rows, columns=["seq", "key", "n"]).sort_values("seq")
    p["rn"] = p.groupby("key").cumcount() + 1
    p["n_total"] = p.groupby("key")["n"].transform(lambda s: s.fillna(0).cumsum())
    p["n_count"] = p.groupby("key")["n"].transform(lambda s: s.notna().cumsum())
    assert_same_rows(spark.createDataFrame(got[["seq", "rn", "n_total", "n_count"]]),
                     p, ["seq", "rn", "n_total", "n_count"])
    ex = scan(df, ["key"], ["seq"], {"m": ("max", df["n"])}, block_width=13,
              inclusive=False).toPandas().sort_values("seq")
    p["m"] = p.groupby("key")["n"].transform(lambda s: s.shift().cummax().ffill())
    exp_m = p.set_index("seq")["m"]
    for s, m in zip(ex["seq"], ex["m"]):
        e = exp_m[s]
        assert (pd.isna(e) and pd.isna(m)) or e == m


@pytest.mark.parametrize("job, sql", [
    (events.tumbling_sum, events.TUMBLING_SUM_SQL),
    (events.tumbling_count, events.TUMBLING_COUNT_SQL),
    (events.sliding_sum, events.SLIDING_SUM_SQL),
    (events.session_sum, events.SESSION_SUM_SQL),
    (events.count_window_sum, events.COUNT_WINDOW_SUM_SQL),
    (events.sliding_count_window_sum, events.SLIDING_COUNT_WINDOW_SUM_SQL),
    (events.count_or_timeout_sum, events.COUNT_OR_TIMEOUT_SUM_SQL),
    (events.event_running_count, events.EVENT_RUNNING_COUNT_SQL),
    (events.device_totals, events.DEVICE_TOTALS_SQL),
    (events.late_events_hourly, events.LATE_EVENTS_HOURLY_SQL),
])
def test_event_jobs_match_sql(spark, tables_dir, odd_dir, job, sql):
    for d in (tables_dir, odd_dir):
        assert_same_rows(job(spark, d), duckdb_frame(d, sql))
