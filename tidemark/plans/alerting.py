"""Alert jobs: watched changes, insert/update alerts, episodes and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators import alerts as al
from tidemark.operators import changes as ch
from tidemark.operators import episodes as ep
from tidemark.sources.tables import read_table


def _inputs(spark, tables_dir):
    chg = ch.changes(read_table(spark, tables_dir, "change_log"))
    rules = read_table(spark, tables_dir, "alert_rules")
    return chg, rules


def filter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts and updates with a new row on watched tables."""
    chg, rules = _inputs(spark, tables_dir)
    return al.watched_changes(chg, rules).select("seq", "tb", "op")


def alert_on_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watched field of each inserted row against its rules."""
    chg, rules = _inputs(spark, tables_dir)
    return al.alerts(chg, rules, ops=("c",)).select("seq", "tb", "rule_id", "field", "value")


def alert_on_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the changed watched fields of each updated row against its rules."""
    chg, rules = _inputs(spark, tables_dir)
    return al.alerts(chg, rules, ops=("u",)).select("seq", "tb", "rule_id", "field", "value")


def change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of inserts and updates together (the live job's output)."""
    chg, rules = _inputs(spark, tables_dir)
    return al.alerts(chg, rules).select("seq", "mt", "tb", "op", "rule_id", "field",
                                        "value", "threshold")


def alert_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per rule and UTC commit day."""
    a = change_alerts(spark, tables_dir)
    return (a.groupBy("rule_id", utc_day("mt").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def alert_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of every rule: a known sign, a usable threshold, a table the
    feed carries, a field its new rows hold, and how many alerts it raised.

    Fields seen per table come from one aggregation over the after images
    (distinct ``(tb, field)`` pairs, partially aggregated); the rule table is
    joined to those small results.
    """
    chg, rules = _inputs(spark, tables_dir)
    seen_tables = chg.select("tb").distinct().withColumn("table_seen", F.lit(True))
    seen_fields = (chg.where(F.col("after").isNotNull())
                   .select("tb", F.explode(F.map_keys("after")).alias("field")).distinct()
                   .withColumn("field_seen", F.lit(True)))
    counts = (al.alerts(chg, rules).groupBy("rule_id")
              .agg(F.count(F.lit(1)).alias("alerts")))
    return (rules.join(seen_tables, "tb", "left").join(seen_fields, ["tb", "field"], "left")
            .join(counts, "rule_id", "left")
            .select("rule_id", "tb", "field", "sign", "threshold",
                    F.col("sign").isin("g", "l").alias("sign_known"),
                    (~F.isnan("threshold")).alias("threshold_usable"),
                    F.coalesce("table_seen", F.lit(False)).alias("table_seen"),
                    F.coalesce("field_seen", F.lit(False)).alias("field_seen"),
                    F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")))


def alert_episodes_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each watched row went beyond a rule and when it came back, in one pass over the feed."""
    chg = ch.changes(read_table(spark, tables_dir, "change_log"), distinct=False)
    found = ep.episodes(ep.breached_rules(chg, read_table(spark, tables_dir, "alert_rules")))
    return found.select("opened_seq", "rule_id", "tb", "row_key", "opened_ms", "closed_ms")
