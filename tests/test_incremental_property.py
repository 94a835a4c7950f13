"""Incremental period averages equal a one-change-at-a-time replay and, on
their non-null rows, a full recompute -- for generated change sequences."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import sequential as ref
from tidemark.operators import changes as ch
from tidemark.operators import mirror, periods
from tidemark.sources.captured import FUND_QUOTE

DATES = [dt.date(2020, 12, 28), dt.date(2020, 12, 31), dt.date(2021, 1, 3), dt.date(2021, 1, 4),
         dt.date(2021, 2, 1)]
FUNDS = ["A", "B"]


def _img(i, fund, d, v):
    return {"quote_id": i, "fund_code": fund, "quote_date": (d - dt.date(1970, 1, 1)).days,
            "net_value": None if v is None else Decimal(v)}


@st.composite
def feeds(draw):
    """A snapshot and a consistent change sequence: inserts of new ids,
    updates (some without a before image, some moving the key), re-reads
    and deletes of existing ids."""
    value = st.one_of(st.none(), st.integers(0, 50).map(lambda x: f"{x / 10:.1f}"))
    snapshot, state, envs = {}, {}, []
    for i in range(draw(st.integers(0, 3))):
        row = (draw(st.sampled_from(FUNDS)), draw(st.sampled_from(DATES)), draw(value))
        snapshot[i] = state[i] = row
    next_id = len(snapshot)
    for _ in range(draw(st.integers(1, 12))):
        live = sorted(state)
        op = draw(st.sampled_from(["c", "u", "d", "r"] if live else ["c"]))
        if op == "c":
            row = (draw(st.sampled_from(FUNDS)), draw(st.sampled_from(DATES)), draw(value))
            envs.append(("c", None, _img(next_id, *row)))
            state[next_id] = row
            next_id += 1
            continue
        k = draw(st.sampled_from(live))
        before = _img(k, *state[k])
        if op == "d":
            envs.append(("d", before, None))
            del state[k]
        elif op == "r":
            envs.append(("r", None, before))
        else:
            row = (draw(st.sampled_from(FUNDS)), draw(st.sampled_from(DATES)), draw(value))
            envs.append(("u", None if draw(st.booleans()) else before, _img(k, *row)))
            state[k] = row
    return snapshot, envs


def _spark_live(spark, snapshot, envs):
    rows = []
    for seq, (op, b, a) in enumerate(envs):
        env = {"op": op, "before": b, "after": a,
               "source": {"db": "fundb", "schema": "public", "table": "fund_quote", "ts_ms": seq}}
        rows.append((seq, "pg.public.fund_quote", 0, seq, None, bytearray(_dump(env).encode())))
    recs = spark.createDataFrame(rows, "seq long, topic string, partition int, offset long, "
                                       "key binary, value binary").withColumn("ts", F.current_timestamp())
    snap = spark.createDataFrame(
        [(k, f, d, None if v is None else Decimal(v)) for k, (f, d, v) in snapshot.items()],
        "quote_id long, fund_code string, quote_date date, net_value decimal(18,4)")
    typed = ch.typed_changes(ch.changes(recs, FUND_QUOTE), FUND_QUOTE)
    ev = mirror.snapshot_events(snap, FUND_QUOTE).unionByName(mirror.keyed_events(typed, FUND_QUOTE))
    rep = mirror.replay(ev)
    dirty = periods.dirty_periods(periods.touched_keys(rep, reads=True, snapshot=True))
    current = mirror.current_rows(rep, FUND_QUOTE)
    live = periods.recompute_periods(current, dirty)
    full = periods.period_averages(current)
    as_dict = lambda df: {(r.fund_code, r.date, r.interval_type): r.net_value for r in df.collect()}
    return as_dict(live), as_dict(full)


def _dump(env):
    """JSON text with decimals written as JSON numbers."""
    def enc(v):
        if isinstance(v, Decimal):
            return str(v)
        if isinstance(v, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{enc(x)}" for k, x in v.items()) + "}"
        return json.dumps(v)
    return enc(env)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds())
def test_incremental_equals_replay_and_full(spark, feed):
    snapshot, envs = feed
    live, full = _spark_live(spark, snapshot, envs)
    ref_envs = [{"op": op, "before": b, "after": a} for op, b, a in envs]
    exp = ref.live_averages_from(snapshot, ref_envs)
    assert live.keys() == exp.keys()
    assert all(_close(live[k], exp[k]) for k in exp)
    assert set(full) <= set(live)
    assert all(_close(full[k], live[k]) for k in full)
    assert all(live[k] is None for k in set(live) - set(full))
