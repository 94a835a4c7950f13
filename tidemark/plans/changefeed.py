"""Jobs over the raw change topic (``change_log``): decoding, normalizing,
quarantine, dedup and feed statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day, utc_hour
from tidemark.functions.envelope import changed_fields, image_text, typed_image
from tidemark.operators import changes as ch
from tidemark.operators import continuity, topics
from tidemark.operators.ordered import block_width_for
from tidemark.sinks import audit
from tidemark.sources.captured import FUND_INFO, FUND_QUOTE
from tidemark.sources.tables import read_table

CHANGE_LOG = "change_log"

# Reference SQL for the topic views (DuckDB dialect).
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) AS "rows",
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM change_log GROUP BY topic, "partition"
"""
CHANGE_DEDUP_SQL = """
SELECT seq, any_value(topic) AS topic, any_value("partition") AS "partition",
       any_value("offset") AS "offset", any_value(ts) AS ts, count(*) AS copies
FROM change_log GROUP BY seq
"""
NUMBER_RECORDS_SQL = """
SELECT topic, "partition", "offset",
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS n
FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_log)
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANGE_LOG)


def _epoch_ms(ts: str) -> int:
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def topic_decode(spark: SparkSession, tables_dir: str, with_offset: bool = True) -> DataFrame:
    """Every record as a text line, optionally prefixed by its offset."""
    return ch.decode_records(_records(spark, tables_dir), with_offset)


def number_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based running number of each record in its topic partition."""
    recs = _records(spark, tables_dir)
    return topics.number_records(recs, block_width=block_width_for(recs, "offset"))


def checkpointed_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the resumable ingest: each distinct record once, numbered
    in its partition, with its decoded text."""
    recs = topics.distinct_records(_records(spark, tables_dir)
                                   .select("topic", "partition", "offset", "value"))
    numbered = topics.number_records(recs, block_width=block_width_for(
        _records(spark, tables_dir), "offset"))
    text = ch.decode_records(recs, with_offset=True)
    return (numbered.join(text, topics.RECORD_ID)
            .select("topic", "partition", "offset", "n", "text"))


def compacted_topic_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record per topic and key, with tombstones removing keys."""
    return topics.compacted_view(_records(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offsets, gaps, copies, tombstones and time range per partition."""
    return topics.partition_summary(_records(spark, tables_dir))


def change_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct seq with its number of delivered copies."""
    return topics.dedup_with_copies(_records(spark, tables_dir))


def change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is not a usable change envelope, with the reason."""
    return ch.quarantine(_records(spark, tables_dir)).drop("value")


def normalize_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote changes as typed records with the list of changed fields."""
    c = ch.changes(_records(spark, tables_dir), FUND_QUOTE, with_diff=True)
    return c.select("seq", "mt", "db", "sm", "tb", "op",
                    typed_image("before", FUND_QUOTE.columns).alias("before"),
                    typed_image("after", FUND_QUOTE.columns).alias("after"),
                    "diff_field")


def changed_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each captured update changed, for every table."""
    c = ch.changes(_records(spark, tables_dir))
    return c.select("seq", "tb", "op", changed_fields("op", "before", "after").alias("diff_field"))


def type_row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund info images typed by the table's declared schema."""
    c = ch.changes(_records(spark, tables_dir), FUND_INFO)
    return c.select("seq", "op",
                    typed_image("before", FUND_INFO.columns).alias("before"),
                    typed_image("after", FUND_INFO.columns).alias("after"))


def change_tail(spark: SparkSession, tables_dir: str, database: str = "fundb",
                tables: list[str] | None = None,
                start: str = "2022-02-01T00:00:00") -> DataFrame:
    """Changes of one database from a start time on, without a snapshot."""
    c = ch.changes(_records(spark, tables_dir))
    c = c.where((F.col("db") == database) & (F.col("mt") >= F.lit(_epoch_ms(start))))
    if tables:
        c = c.where(F.col("tb").isin(tables))
    c = c.withColumn("diff_field", changed_fields("op", "before", "after"))
    return c.select("seq", "mt", "db", "sm", "tb", "op",
                    image_text("before").alias("before"), image_text("after").alias("after"),
                    "diff_field")


def change_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per change: time, source names, operation, both images."""
    return audit.audit_rows(ch.changes(_records(spark, tables_dir))).drop("day")


def change_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized change records keyed by the row's primary key, as topic
    records ready to publish (``seq, key, value``)."""
    return audit.publish_records(ch.changes(_records(spark, tables_dir), extra=["key"]))


def publish_value():
    """JSON text of a normalized change record."""
    return F.to_json(F.struct(
        "seq", "mt", "db", "sm", "tb", "op", "before", "after",
        changed_fields("op", "before", "after").alias("diffField")),
        {"ignoreNullFields": "false"})


def change_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per source table, operation and UTC hour of commit time."""
    c = ch.changes(_records(spark, tables_dir))
    return (c.groupBy("tb", "op",
                      utc_hour("mt").alias("hour"))
            .agg(F.count(F.lit(1)).alias("changes")))


def field_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each column of each table was changed by an update."""
    c = ch.changes(_records(spark, tables_dir))
    c = c.where((F.col("op") == "u") & F.col("before").isNotNull())
    return (c.select("tb", F.explode(changed_fields("op", "before", "after")).alias("field"))
            .groupBy("tb", "field").agg(F.count(F.lit(1)).alias("updates")))


def _latency(spark, tables_dir):
    c = ch.changes(_records(spark, tables_dir), extra=["ts"])
    return c.select("tb", "mt", (F.unix_millis("ts") - F.col("mt")).alias("lat"))


def capture_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-to-topic latency per table and UTC hour of commit."""
    c = _latency(spark, tables_dir)
    return (c.groupBy("tb", utc_hour("mt").alias("hour"))
            .agg(F.count(F.lit(1)).alias("changes"), F.min("lat").alias("min_ms"),
                 F.max("lat").alias("max_ms"), F.avg("lat").alias("avg_ms")))


def capture_latency_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of latency per table and commit day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and merges sketches across tasks.
    """
    c = _latency(spark, tables_dir)
    q = F.percentile_approx("lat", [0.5, 0.99], accuracy)
    return (c.groupBy("tb", utc_day("mt").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"), q.alias("q"))
            .select("tb", "day", "changes", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p99_ms")))


def approx_changed_keys_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Changes and an HLL estimate of distinct changed rows per table and day."""
    c = ch.changes(_records(spark, tables_dir), extra=["key"])
    c = c.where(F.col("key").isNotNull())
    return (c.groupBy("tb", utc_day("mt").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.approx_count_distinct("key", rsd).cast("double").alias("changed_keys")))


def lost_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that do not follow on from what is known of their row, which shows that an earlier one was lost."""
    snapshot = read_table(spark, tables_dir, "fund_quote").drop("updated_at")
    changed = continuity.row_changes(ch.changes(_records(spark, tables_dir), distinct=False))
    return continuity.broken_chains(changed, continuity.snapshot_rows(snapshot, FUND_QUOTE.table, FUND_QUOTE.key))
