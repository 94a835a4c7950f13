"""Audit and publish sinks for change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import utc_day
from tidemark.functions.envelope import changed_fields, image_text
from tidemark.functions.text import utf8_text
from tidemark.streaming.runner import apply_trigger


def audit_rows(chg: DataFrame) -> DataFrame:
    """One audit row per change: time, source names, operation, both images
    as JSON text (an absent image is the text ``null``), plus ``day``."""
    return chg.select("seq",
                      F.timestamp_millis("mt").alias("modify_time"),
                      F.col("db").alias("database"), F.col("sm").alias("schema_name"),
                      F.col("tb").alias("table_name"), F.col("op").alias("operation"),
                      F.coalesce(image_text("before"), F.lit("null")).alias("before"),
                      F.coalesce(image_text("after"), F.lit("null")).alias("after"),
                      utc_day("mt").alias("day"))


def append_audit(chg: DataFrame, path: str) -> None:
    """Append audit rows to a parquet table partitioned by day.

    Changes that the table holds already are left out, so a repeated run
    appends nothing twice.  Only the days of the new rows are looked through.
    """
    _append_new_rows(audit_rows(chg), path)


def _append_new_rows(rows: DataFrame, path: str) -> None:
    from tidemark.session import hadoop_fs

    rows = rows.dropDuplicates(["seq"])
    fs, p = hadoop_fs(rows.sparkSession, path)
    if fs.exists(p):
        days = [r[0] for r in rows.select("day").distinct().collect()]
        held = rows.sparkSession.read.schema("seq long, day date").parquet(path).where(
            F.col("day").isin(days) | F.col("day").isNull())  # changes without a commit time have no day
        rows = rows.join(held.select("seq"), "seq", "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(path)


def stream_audit(chg: DataFrame, path: str, checkpoint: str,
                 trigger: str | None = "availableNow") -> StreamingQuery:
    """Append audit rows as changes arrive.  Neither a replay after a restart
    nor a copy delivered later appends a row twice."""
    w = (audit_rows(chg).writeStream.foreachBatch(lambda rows, _: _append_new_rows(rows, path))
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def publish_records(chg: DataFrame) -> DataFrame:
    """Change records as topic records: ``key`` (the row's primary key, from
    the input record) and ``value`` (JSON of the normalized record)."""
    value = F.to_json(F.struct("seq", "mt", "db", "sm", "tb", "op", "before", "after",
                               changed_fields("op", "before", "after").alias("diffField")),
                      {"ignoreNullFields": "false"})
    return chg.select("seq", utf8_text("key").alias("key"), value.alias("value"))


def stream_publish(chg: DataFrame, checkpoint: str, topic: str | None = None,
                   kafka_options: dict | None = None, path: str | None = None,
                   trigger: str | None = "availableNow") -> StreamingQuery:
    """Publish change records to a Kafka topic (at least once), or to JSON
    files under ``path`` when no broker is given."""
    recs = publish_records(chg)
    if kafka_options:
        w = (recs.select("key", "value").writeStream.format("kafka").options(**kafka_options)
             .option("topic", topic).option("checkpointLocation", checkpoint))
    else:
        w = (recs.writeStream.format("json").option("path", path)
             .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append quarantined records (raw value included) to their own table."""
    bad.write.mode("append").parquet(path)


def stream_quarantine(topic: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = "availableNow") -> StreamingQuery:
    """Set aside unusable records as they arrive, while other jobs keep
    processing the usable ones from the same topic."""
    from tidemark.operators.changes import parse_records

    bad = (parse_records(topic).where(F.col("reason").isNotNull())
           .select("seq", "topic", "partition", "offset", "reason", "value", "ts"))
    w = (bad.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def append_new_records(records: DataFrame, path: str) -> None:
    """Append records with a seq the table at ``path`` does not hold yet,
    each distinct seq once with its number of copies.  Later runs append
    only what is new, so no seq is stored twice."""
    from tidemark.operators.topics import dedup_with_copies
    from tidemark.session import hadoop_fs

    fresh = dedup_with_copies(records)
    fs, p = hadoop_fs(records.sparkSession, path)
    if fs.exists(p):
        held = records.sparkSession.read.parquet(path).select("seq")
        fresh = fresh.join(held, "seq", "left_anti")
    fresh.write.mode("append").parquet(path)
