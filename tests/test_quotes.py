"""Quote mirror, history, point-in-time view and period averages."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import sequential as ref
from tests.compare import assert_same_rows, duckdb_frame
from tidemark.operators import changes as ch
from tidemark.operators import mirror, periods
from tidemark.plans import quotes
from tidemark.sources.captured import FUND_QUOTE, TALLY


def _as_dict(df, key="quote_id"):
    return {r[key]: (r.fund_code, r.quote_date, r.net_value) for r in df.collect()}


def test_quote_mirror_matches_sequential_apply(spark, tables_dir):
    assert _as_dict(quotes.quote_mirror(spark, tables_dir)) == ref.quote_mirror(tables_dir)


def test_quotes_as_of_matches_sequential_apply(spark, tables_dir):
    cut = int(dt.datetime(2022, 2, 15, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = _as_dict(quotes.quotes_as_of(spark, tables_dir, "2022-02-15T00:00:00"))
    assert got == ref.quote_mirror(tables_dir, as_of_ms=cut)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def _periods(df):
    return {(r.fund_code, r.date, r.interval_type): r.net_value for r in df.collect()}


def test_live_averages_match_sequential_replay(spark, tables_dir):
    got = _periods(quotes.live_fund_period_averages_batch(spark, tables_dir))
    exp = ref.live_averages(tables_dir)
    assert got.keys() == exp.keys()
    assert all(_close(got[k], exp[k]) for k in exp)


def test_full_equals_live_where_present(spark, odd_dir):
    live = _periods(quotes.live_fund_period_averages_batch(spark, odd_dir))
    full = _periods(quotes.fund_period_averages_full(spark, odd_dir))
    assert set(full) <= set(live)
    assert all(_close(full[k], live[k]) for k in full)
    assert all(live[k] is None for k in set(live) - set(full))


def test_upsert_law(spark, tables_dir):
    up = _periods(quotes.upsert_by_key(spark, tables_dir))
    live = _periods(quotes.live_fund_period_averages_batch(spark, tables_dir))
    assert up.keys() == live.keys() and all(_close(up[k], live[k]) for k in live)
    twice = periods.upsert_averages(quotes.upsert_by_key(spark, tables_dir),
                                    quotes.recompute_periods(spark, tables_dir))
    assert _periods(twice) == up


def _quote_records(spark, batches):
    rows, seq = [], 0
    for op, before, after in batches:
        env = {"op": op, "before": before, "after": after,
               "source": {"db": "fundb", "schema": "public", "table": "fund_quote", "ts_ms": seq}}
        rows.append((seq, "pg.public.fund_quote", 0, seq, None, bytearray(json.dumps(env).encode())))
        seq += 1
    return spark.createDataFrame(
        rows, "seq long, topic string, partition int, offset long, key binary, value binary"
    ).withColumn("ts", F.current_timestamp())


def _q(i, date, v):
    d = (dt.date.fromisoformat(date) - dt.date(1970, 1, 1)).days
    return {"quote_id": i, "fund_code": "F", "quote_date": d, "net_value": v}


def test_incremental_example(spark):
    """One fund: three inserts, then a delete and a move to another month."""
    b1 = [("c", None, _q(1, "2020-12-31", 1)), ("c", None, _q(2, "2021-01-03", 2)),
          ("c", None, _q(3, "2021-01-04", 4))]
    b2 = [("d", _q(1, "2020-12-31", 1), None), ("u", _q(3, "2021-01-04", 4), _q(3, "2021-02-01", 4))]
    empty = spark.createDataFrame([], "quote_id long, fund_code string, quote_date date, "
                                      "net_value decimal(18,4)")
    recs = _quote_records(spark, b1 + b2)
    typed = ch.typed_changes(ch.changes(recs, FUND_QUOTE), FUND_QUOTE)
    ev = mirror.snapshot_events(empty, FUND_QUOTE).unionByName(mirror.keyed_events(typed, FUND_QUOTE))
    rep = mirror.replay(ev)
    got = _periods(periods.recompute_periods(
        mirror.current_rows(rep, FUND_QUOTE), periods.dirty_periods(periods.touched_keys(rep))))
    d = dt.date.fromisoformat
    exp = {("F", d("2020-12-28"), 2): 2.0, ("F", d("2021-01-04"), 2): None,
           ("F", d("2021-02-01"), 2): 4.0, ("F", d("2020-12-01"), 3): None,
           ("F", d("2021-01-01"), 3): 2.0, ("F", d("2021-02-01"), 3): 4.0,
           ("F", d("2020-01-01"), 4): None, ("F", d("2021-01-01"), 4): 3.0}
    assert got == exp


def test_version_history_small(spark):
    recs = _quote_records(spark, [("c", None, _q(1, "2021-01-01", 1)),
                                  ("u", _q(1, "2021-01-01", 1), _q(1, "2021-01-01", 2)),
                                  ("r", None, _q(1, "2021-01-01", 2)),
                                  ("d", _q(1, "2021-01-01", 2), None)])
    typed = ch.typed_changes(ch.changes(recs, FUND_QUOTE), FUND_QUOTE)
    snap = spark.createDataFrame([(1, "F", dt.date(2020, 1, 1), Decimal("0.5"))],
                                 "quote_id long, fund_code string, quote_date date, net_value decimal(18,4)")
    ev = mirror.snapshot_events(snap, FUND_QUOTE).unionByName(
        mirror.keyed_events(typed, FUND_QUOTE, ops=("c", "u", "d")))
    got = [(r.version, float(r.net_value), r.valid_from_ms, r.valid_to_ms)
           for r in mirror.version_history(ev, FUND_QUOTE).orderBy("version").collect()]
    assert got == [(0, 0.5, None, None), (1, 1.0, 0, 1), (2, 2.0, 1, 3)]
    # an insert leaves the version before it open; the update ends only the current one


def test_truncate_empties_tally(spark):
    def env(op, before, after, seq):
        e = {"op": op, "before": before, "after": after, "source": {"table": "tally", "ts_ms": seq}}
        return (seq, "pg.public.tally", 0, seq, None, bytearray(json.dumps(e).encode()))
    rows = [env("c", None, {"tally_id": 1, "value": "a", "counts": 1}, 0),
            env("c", None, {"tally_id": 2, "value": "b", "counts": None}, 1),
            env("t", None, None, 2),
            env("c", None, {"tally_id": 3, "value": "c", "counts": 3}, 3)]
    recs = spark.createDataFrame(rows, "seq long, topic string, partition int, offset long, "
                                       "key binary, value binary").withColumn("ts", F.current_timestamp())
    typed = ch.typed_changes(ch.changes(recs, TALLY), TALLY)
    out = mirror.apply_changes(mirror.keyed_events(typed, TALLY), TALLY,
                               truncates=typed.where(F.col("op") == "t").select("seq"))
    assert [r.tally_id for r in out.collect()] == [3]


@pytest.mark.parametrize("job, sql", [
    (quotes.period_averages, quotes.PERIOD_AVERAGES_SQL),
    (quotes.weekly_average, quotes.WEEKLY_AVERAGE_SQL),
    (quotes.monthly_average, quotes.MONTHLY_AVERAGE_SQL),
    (quotes.yearly_average, quotes.YEARLY_AVERAGE_SQL),
    (quotes.calendar_bounds, quotes.CALENDAR_BOUNDS_SQL),
])
def test_period_jobs_match_sql(spark, tables_dir, odd_dir, job, sql):
    for d in (tables_dir, odd_dir):
        assert_same_rows(job(spark, d), duckdb_frame(d, sql))


def test_calendar_bounds_leap_day(spark):
    from tidemark.functions import dates as D
    df = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    r = df.select(D.week_start("d"), D.week_end("d"), D.month_start("d"), D.month_end("d"),
                  D.year_start("d"), D.year_end("d")).first()
    assert [str(x) for x in r] == ["2020-02-24", "2020-03-01", "2020-02-01", "2020-02-29",
                                   "2020-01-01", "2020-12-31"]


def test_date_at_utc_plus_8(spark):
    from tidemark.functions import dates as D
    ms = int(dt.datetime(2021, 1, 1, 16, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    r = spark.range(1).select(D.date_at_offset(F.lit(ms), "+08:00")).first()[0]
    assert str(r) == "2021-01-02"


def test_quantiles_rank_bound(spark, tables_dir):
    import math
    got = quotes.approx_net_value_quantiles(spark, tables_dir).collect()
    q = duckdb_frame(tables_dir, "SELECT fund_code, CAST(date_trunc('month', quote_date) AS DATE) m, "
                                 "net_value FROM fund_quote WHERE net_value IS NOT NULL")
    q["m"] = [x.date() for x in q["m"]]
    groups = {k: sorted(float(x) for x in g.net_value) for k, g in q.groupby(["fund_code", "m"])}
    for r in got:
        vals = groups.get((r.fund_code, r.month), [])
        assert r.quotes == len(vals)
        for qq, est in ((0.5, r.p50), (0.9, r.p90)):
            if not vals:
                assert est is None
                continue
            n = len(vals)
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - float(est)) < 1e-9]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_recompute_periods_matches_sequential_replay(spark, tables_dir):
    q = __import__("pandas").read_parquet(f"{tables_dir}/fund_quote.parquet")
    snap = {int(r.quote_id): (r.fund_code, r.quote_date, r.net_value) for r in q.itertuples(index=False)}
    exp = ref.live_averages_from(snap, ref.envelopes(tables_dir, "fund_quote"),
                                 reads=False, snapshot_keys=False)
    got = _periods(quotes.recompute_periods(spark, tables_dir))
    assert got.keys() == exp.keys()
    assert all(_close(got[k], exp[k]) for k in exp)


def test_version_history_matches_sequential_replay(spark, tables_dir):
    got = {(r.quote_id, r.version, r.fund_code, r.quote_date,
            None if r.net_value is None else Decimal(str(r.net_value)), r.valid_from_ms, r.valid_to_ms)
           for r in quotes.quote_version_history(spark, tables_dir).collect()}
    exp = {(k, i, f, d, None if v is None else v.normalize(), fr, to)
           for k, i, f, d, v, fr, to in ref.version_history(tables_dir)}
    got = {(k, i, f, d, None if v is None else v.normalize(), fr, to) for k, i, f, d, v, fr, to in got}
    assert got == exp


def test_fund_code_variants(spark, odd_dir):
    import pandas as pd
    q = pd.read_parquet(f"{odd_dir}/fund_quote.parquet")
    counts = q.fund_code.value_counts()
    folded = {}
    for code in counts.index:
        folded.setdefault(code.strip(" ").upper(), []).append(code)
    exp = {(k, c, int(counts[c])) for k, cs in folded.items() if len(cs) > 1 for c in cs}
    got = {(r.folded, r.fund_code, r.quotes) for r in quotes.fund_code_variants(spark, odd_dir).collect()}
    assert got == exp


def test_two_ways_of_averaging_wanted_periods_agree(spark, odd_dir):
    rep = mirror.replay(quotes._quote_events(spark, odd_dir, distinct=False))
    current = mirror.current_rows(rep, FUND_QUOTE)
    dirty = periods.dirty_periods(periods.touched_keys(rep))
    a = _periods(periods.recompute_periods(current, dirty))
    b = _periods(periods.averages_of_periods(current, dirty))
    assert a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)


def test_fund_code_variants_match_sql(spark, odd_dir):
    assert_same_rows(quotes.fund_code_variants(spark, odd_dir),
                     duckdb_frame(odd_dir, quotes.FUND_CODE_VARIANTS_SQL))
