"""Threshold alerts on captured changes.

Rules are rows ``rule_id, tb, field, sign, threshold``: sign ``g`` alerts
when the new value is strictly greater than the threshold, ``l`` when it is
strictly less; any other sign, and NaN on either side, never matches.  Only
the new value is tested -- a level test, not a crossing.

Matching is an equi-join on ``(tb, field)`` between the watched fields of
each change and the rules.  The rule table is configuration: it is broadcast
when its size is checked to be under a bound, and joined by shuffle on
``(tb, field)`` otherwise (where adaptive skew handling splits hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import field_as_double, field_differs
from tidemark.sinks.util import bounded_broadcast

RULE_BROADCAST_ROWS = 100_000


def watched_changes(chg: DataFrame, rules: DataFrame) -> DataFrame:
    """Inserts and updates with an after image on tables that have rules."""
    tables = bounded_broadcast(rules.select("tb").distinct(), RULE_BROADCAST_ROWS)
    kept = chg.where(F.col("op").isin("c", "u") & F.col("after").isNotNull())
    return kept.join(tables, "tb", "left_semi")


def alerts(chg: DataFrame, rules: DataFrame, ops=("c", "u"),
           null_as_zero: bool = True) -> DataFrame:
    """One row per change and matching rule.

    For an update only changed fields are tested (all of them when the
    before image is missing).  ``null_as_zero`` reads a null or non-numeric
    value as 0.0; when false such values never match.
    """
    kept = chg.where(F.col("op").isin(list(ops)) & F.col("after").isNotNull())
    fields = kept.select("*", F.explode(F.map_keys("after")).alias("field"))
    r = bounded_broadcast(rules.select("rule_id", "tb", "field", "sign", "threshold"),
                          RULE_BROADCAST_ROWS)
    j = fields.join(r, ["tb", "field"])
    changed = F.map_contains_key("before", F.col("field")) & field_differs("before", "after", "field")
    tested = (F.col("op") != "u") | F.col("before").isNull() | changed
    raw = F.try_variant_get(F.try_element_at(F.col("after"), F.col("field")), "$", "double")
    value = field_as_double("after", "field") if null_as_zero else raw
    j = j.withColumn("value", value)
    hit = (~F.isnan("value") & ~F.isnan("threshold")
           & (((F.col("sign") == "g") & (F.col("value") > F.col("threshold")))
              | ((F.col("sign") == "l") & (F.col("value") < F.col("threshold")))))
    # Few values are beyond a rule, so only theirs are compared with the earlier ones.
    return j.where(hit & tested)
