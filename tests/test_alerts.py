"""Threshold alerts."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests import sequential as ref
from tidemark.operators import alerts as al
from tidemark.operators import changes as ch
from tidemark.plans import alerting

# Made-up rules on tanks and pumps: one upper bound, and two lower bounds on one field.
RULES = [(11, "tank", "level", "g", 8.5), (12, "pump", "flow", "l", 3.0), (13, "pump", "flow", "l", 1.0),
         (14, "pump", "pressure", "g", 120.0)]


def _changes(spark, envs):
    rows = [(i, "t", 0, i, None, bytearray(json.dumps(e).encode())) for i, e in enumerate(envs)]
    recs = spark.createDataFrame(rows, "seq long, topic string, partition int, offset long, "
                                       "key binary, value binary").withColumn("ts", F.current_timestamp())
    return ch.changes(recs)


def _rules(spark):
    return spark.createDataFrame(RULES, "rule_id int, tb string, field string, sign string, threshold double")


def _env(op, tb, before, after):
    return {"op": op, "before": before, "after": after, "source": {"table": tb, "ts_ms": 1}}


@pytest.mark.parametrize("env, n", [
    (_env("c", "tank", None, {"level": 8.75}), 1),
    (_env("c", "tank", None, {"level": 8.5}), 0),
    (_env("c", "tank", None, {"level": "NaN"}), 0),
    (_env("c", "pump", None, {"flow": 0.5, "pressure": 130}), 3),
    (_env("c", "pump", None, {"flow": 2, "pressure": 90}), 1),
    (_env("c", "pump", None, {"flow": None}), 2),
    (_env("u", "tank", {"level": 9}, {"level": 10}), 1),
    (_env("u", "tank", {"level": 9, "name": "a"}, {"level": 9, "name": "b"}), 0),
    (_env("r", "tank", None, {"level": 99}), 0),
    (_env("d", "tank", {"level": 99}, None), 0),
    (_env("c", "valve", None, {"level": 99}), 0),
])
def test_alert_cases(spark, env, n):
    assert al.alerts(_changes(spark, [env]), _rules(spark)).count() == n


def test_null_as_zero_off(spark):
    c = _changes(spark, [_env("c", "pump", None, {"flow": None})])
    assert al.alerts(c, _rules(spark), null_as_zero=False).count() == 0


def test_rules_are_broadcast(spark):
    plan = al.alerts(_changes(spark, [_env("c", "tank", None, {"level": 9})]), _rules(spark))
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()


def _brute_alerts(tables_dir, ops):
    import pandas as pd
    rules = pd.read_parquet(f"{tables_dir}/alert_rules.parquet")
    out = set()
    for e in ref.envelopes(tables_dir):
        a = e["after"]
        if e["op"] not in ops or not a:
            continue
        diff = ref.changed(e["before"], a) if e["op"] == "u" else None
        for r in rules[rules.tb == e["tb"]].itertuples():
            if r.field not in a or (e["op"] == "u" and e["before"] is not None and r.field not in diff):
                continue
            v = a[r.field]
            try:
                val = 0.0 if v is None or isinstance(v, bool) else float(v)
            except (TypeError, ValueError):
                val = 0.0
            if math.isnan(val) or math.isnan(r.threshold):
                continue
            if (r.sign == "g" and val > r.threshold) or (r.sign == "l" and val < r.threshold):
                out.add((e["seq"], int(r.rule_id)))
    return out


def test_alerts_match_sequential_replay(spark, tables_dir):
    got = {(r.seq, r.rule_id) for r in alerting.change_alerts(spark, tables_dir).collect()}
    assert got == _brute_alerts(tables_dir, ("c", "u"))
    ins = {(r.seq, r.rule_id) for r in alerting.alert_on_insert(spark, tables_dir).collect()}
    assert ins == _brute_alerts(tables_dir, ("c",))


def test_filter_changes_and_daily_counts(spark, tables_dir):
    f = alerting.filter_changes(spark, tables_dir)
    assert f.where(~F.col("op").isin("c", "u")).count() == 0
    total = alerting.alert_counts_daily(spark, tables_dir).agg(F.sum("alerts")).first()[0] or 0
    assert total == alerting.change_alerts(spark, tables_dir).count()


def test_alert_rule_check(spark, tables_dir):
    import pandas as pd
    got = {r.rule_id: r for r in alerting.alert_rule_check(spark, tables_dir).collect()}
    rules = pd.read_parquet(f"{tables_dir}/alert_rules.parquet")
    envs = ref.envelopes(tables_dir)
    tables = {e["tb"] for e in envs}
    fields = {(e["tb"], f) for e in envs if e["after"] for f in e["after"]}
    counts = {}
    for seq, rule in _brute_alerts(tables_dir, ("c", "u")):
        counts[rule] = counts.get(rule, 0) + 1
    for r in rules.itertuples():
        g = got[r.rule_id]
        assert g.sign_known == (r.sign in ("g", "l"))
        assert g.threshold_usable == (not math.isnan(r.threshold))
        assert g.table_seen == (r.tb in tables)
        assert g.field_seen == ((r.tb, r.field) in fields)
        assert g.alerts == counts.get(r.rule_id, 0)
