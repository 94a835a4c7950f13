"""Streaming jobs: live period averages, live alerts, numbered ingest,
device totals and watermarked windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import alerts as al
from tidemark.operators import changes as ch
from tidemark.functions.dates import period_starts
from tidemark.operators import mirror, periods
from tidemark.plans.changefeed import publish_value
from tidemark.sinks.versioned import VersionedTable, bucket_of
from tidemark.sources.captured import FUND_QUOTE
from tidemark.streaming.runner import apply_trigger, partitions_by_cores

QUOTE_STATE = T.StructType(list(FUND_QUOTE.columns.fields) + [
    T.StructField("_seq", T.LongType()), T.StructField("_deleted", T.BooleanType())])
# Stored per period: the exact sum and count of non-null net values.
PERIOD_STATE = T.StructType([
    T.StructField("fund_code", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("interval_type", T.IntegerType()),
    T.StructField("net_sum", T.DecimalType(38, 4)), T.StructField("net_count", T.LongType())])
PERIOD_KEYS = ["fund_code", "date", "interval_type"]


def quote_state(spark: SparkSession, root: str, n_buckets: int = 64) -> VersionedTable:
    """Current copy of the quote table (with tombstones), bucketed by quote id."""
    return VersionedTable(spark, root, QUOTE_STATE, ["quote_id"], "quote_id", n_buckets)


def average_table(spark: SparkSession, root: str, n_buckets: int = 64) -> VersionedTable:
    """Per-period sums and counts keyed by fund, date and interval type."""
    return VersionedTable(spark, root, PERIOD_STATE, PERIOD_KEYS, "fund_code", n_buckets)


def read_averages(spark: SparkSession, root: str, n_buckets: int = 64) -> DataFrame:
    """The average table: ``fund_code, date, interval_type, net_value`` with
    NULL where a period holds no value."""
    t = average_table(spark, root, n_buckets).read()
    mean = F.col("net_sum").cast("double") / F.col("net_count")
    return t.select(*PERIOD_KEYS, F.when(F.col("net_count") > 0, mean).alias("net_value"))


def unparsable_records(spark: SparkSession, root: str) -> int:
    """How many quote records the job behind the average table at ``root`` could not use so far.

    A copy that is delivered in a later micro-batch counts again.
    """
    return average_table(spark, root).manifest()["info"].get("unparsable", 0)


def _latest_by_seq(old: DataFrame, new: DataFrame) -> DataFrame:
    cols = [f.name for f in QUOTE_STATE.fields]
    both = old.select(*cols).unionByName(new.select(*cols))
    return (both.groupBy("quote_id").agg(F.max_by(F.struct(*cols), "_seq").alias("r"))
            .select("r.*"))


def _add_deltas(old: DataFrame, delta: DataFrame) -> DataFrame:
    d = delta.select(*PERIOD_KEYS, F.col("net_sum").alias("_ds"), F.col("net_count").alias("_dc"))
    j = old.join(d, PERIOD_KEYS, "full_outer")
    return j.select(*PERIOD_KEYS,
                    (F.coalesce("net_sum", F.lit(0)) + F.coalesce("_ds", F.lit(0)))
                    .cast("decimal(38,4)").alias("net_sum"),
                    (F.coalesce("net_count", F.lit(0)) + F.coalesce("_dc", F.lit(0)))
                    .cast("long").alias("net_count"))


def _period_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Each quote row's share of its week, month and year: ``sign`` times its
    value and 1 (0 for a null value)."""
    p = F.explode(period_starts("quote_date")).alias("p")
    return (rows.where(F.col("quote_date").isNotNull())
            .select("fund_code", "net_value", p)
            .select("fund_code", "p.date", "p.interval_type",
                    (F.coalesce(F.col("net_value"), F.lit(0)) * F.lit(sign))
                    .cast("decimal(38,4)").alias("net_sum"),
                    (F.col("net_value").isNotNull().cast("long") * F.lit(sign)).alias("net_count")))


def seed_period_averages(spark: SparkSession, snapshot: DataFrame, state_root: str,
                         target_root: str, n_buckets: int = 64) -> None:
    """Load the snapshot once: the quote copy and the sums of every snapshot
    period.  The period sums are written first and the quote copy last, so a
    crash in between re-seeds both on restart."""
    state = quote_state(spark, state_root, n_buckets)
    if state.exists():
        return
    sums = (_period_contributions(snapshot, 1).groupBy(*PERIOD_KEYS)
            .agg(F.sum("net_sum").cast("decimal(38,4)").alias("net_sum"),
                 F.sum("net_count").alias("net_count")))
    average_table(spark, target_root, n_buckets).overwrite(sums)
    rows = snapshot.select(*[F.col(f.name).cast(f.dataType) for f in FUND_QUOTE.columns.fields],
                           F.lit(mirror.SNAPSHOT_SEQ).cast("long").alias("_seq"),
                           F.lit(False).alias("_deleted"))
    state.overwrite(rows)


def apply_quote_batch(batch: DataFrame, batch_id: int, state_root: str, target_root: str,
                      work_root: str, changes_out: str | None, n_buckets: int = 64) -> None:
    """One micro-batch of the live average job (called by ``foreachBatch``).

    1. normalize the batch's quote changes; drop copies;
    2. ignore changes the quote copy already holds (``seq`` not newer);
    3. read the previous rows of the changed quotes (only their buckets);
    4. per period, the delta is new rows' values minus previous rows' values
       (sum and count of non-null values); every invalidated period gets a
       row, so an emptied period keeps its row with NULL;
    5. add the deltas to the period sums, then apply the changes to the
       quote copy (last change per quote wins).

    The work per batch grows with the batch, not with the quote table: no
    period is recomputed from all its quotes.  Sums are exact decimals, so
    deltas never drift.  Step 5 commits the period sums before the quote
    copy, each recording the batch id; a replay skips what committed and
    redoes the rest from the unchanged quote copy.
    """
    spark = batch.sparkSession
    state = quote_state(spark, state_root, n_buckets)
    target = average_table(spark, target_root, n_buckets)
    if state.manifest()["batch_id"] >= batch_id:
        return
    batch = batch.persist()
    try:
        typed = ch.typed_table_changes(batch, FUND_QUOTE)
        if changes_out:
            (ch.changes(batch, FUND_QUOTE).select(publish_value().alias("value"))
             .write.mode("overwrite").text(f"{changes_out}/batch={batch_id}"))
        ev = mirror.keyed_events(typed, FUND_QUOTE).where(F.col("k").isNotNull()).persist()
        # Only the buckets holding this batch's quotes are read (<= n_buckets ids).
        buckets = [r[0] for r in ev.select(bucket_of("k", state.n_buckets)).distinct().collect()]
        old = state.read_buckets(buckets).join(
            ev.select(F.col("k").alias("quote_id")).distinct(), "quote_id", "left_semi")
        ev = (ev.join(old.select(F.col("quote_id").alias("k"), F.col("_seq").alias("_old_seq")),
                      "k", "left")
              .where(F.col("_old_seq").isNull() | (F.col("seq") > F.col("_old_seq")))
              .drop("_old_seq"))
        last = (ev.groupBy("k").agg(F.max_by(F.struct("op", "image"), "seq").alias("l"),
                                    F.max("seq").alias("_seq")))
        new_rows = last.select(
            F.col("k").alias("quote_id"),
            *[F.col(f"l.image.{f.name}").alias(f.name) for f in FUND_QUOTE.columns.fields
              if f.name != "quote_id"],
            "_seq", (F.col("l.op") == "d").alias("_deleted")).persist()
        if target.manifest()["batch_id"] < batch_id:
            prev = old.where(~F.col("_deleted")).join(
                new_rows.select("quote_id"), "quote_id", "left_semi")
            prior = prev.select(
                F.col("_seq").alias("seq"), F.lit("_prior").alias("op"),
                F.lit(None).cast("long").alias("mt"), F.col("quote_id").alias("k"),
                F.struct(*[F.col(f.name) for f in FUND_QUOTE.columns.fields]).alias("image"),
                F.lit(None).cast(FUND_QUOTE.columns).alias("before"))
            touched = periods.dirty_periods(periods.touched_keys(ev.unionByName(prior), reads=True))
            zero = touched.select(*PERIOD_KEYS, F.lit(0).cast("decimal(38,4)").alias("net_sum"),
                                  F.lit(0).cast("long").alias("net_count"))
            delta = (_period_contributions(new_rows.where(~F.col("_deleted")), 1)
                     .unionByName(_period_contributions(prev, -1))
                     .unionByName(zero)
                     .groupBy(*PERIOD_KEYS)
                     .agg(F.sum("net_sum").cast("decimal(38,4)").alias("net_sum"),
                          F.sum("net_count").cast("long").alias("net_count")))
            unusable = ch.parse_records(batch, [FUND_QUOTE.topic]).where("reason is not null").select("seq").distinct().count()
            target.upsert(delta, batch_id, merge=_add_deltas,
                          info={"unparsable": unparsable_records(spark, target_root) + unusable})
        state.upsert(new_rows, batch_id, merge=_latest_by_seq)
        new_rows.unpersist()
        ev.unpersist()
    finally:
        batch.unpersist()


def live_period_averages(spark: SparkSession, topic: DataFrame, snapshot: DataFrame,
                         target_root: str, checkpoint: str, changes_out: str | None = None,
                         trigger: str | None = "availableNow", n_buckets: int = 64) -> StreamingQuery:
    """Keep the week/month/year average table at ``target_root`` current
    while quote changes stream in on ``topic`` (raw topic records); read it
    with :func:`read_averages`.

    The snapshot is read once; the quote copy lives below ``checkpoint``;
    every change passes on unchanged to ``changes_out`` (JSON lines, one
    folder per batch).  Records that do not parse are skipped and counted, see
    :func:`unparsable_records`.  ``n_buckets`` sizes both tables: a micro-batch
    rewrites only the buckets it touches, so more buckets mean smaller
    rewrites on large tables and more small files on small ones.
    """
    state_root = f"{checkpoint}/quotes"
    seed_period_averages(spark, snapshot, state_root, target_root, n_buckets)
    # No stream-level dedup: a redelivered copy carries a seq the quote copy
    # already holds, so each batch ignores it.

    def each(batch, batch_id):
        apply_quote_batch(batch, batch_id, state_root, target_root, f"{checkpoint}/work",
                          changes_out, n_buckets)

    w = (topic.writeStream.foreachBatch(each)
         .option("checkpointLocation", f"{checkpoint}/stream"))
    with partitions_by_cores(spark):
        return apply_trigger(w, trigger).start()


def live_alerts(spark: SparkSession, topic: DataFrame, rules: DataFrame, out_dir: str,
                checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Alerts for every inserted or updated row beyond a rule, as JSON lines.

    The rule table is loaded once and joined to each micro-batch.  Copies of
    a change are removed after matching, by change and rule, so the state
    grows with the alerts only and no record is too late to raise one.  The
    file sink's commit log makes the output exactly-once across restarts.
    """
    a = al.alerts(ch.changes(topic, distinct=False), rules).select(
        "seq", "mt", "tb", "op", "rule_id", "field", "value", "threshold")
    a = a.dropDuplicates(["seq", "rule_id"])
    w = (a.select(F.to_json(F.struct("*")).alias("value")).writeStream.format("text")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    with partitions_by_cores(spark):
        return apply_trigger(w, trigger).start()


NUMBERED = "topic string, partition int, offset bigint, n bigint, text string"
NUMBER_STATE = "count long, max_offset long"


def numbered_ingest(spark: SparkSession, topic: DataFrame, out_dir: str, checkpoint: str,
                    trigger: str | None = "availableNow") -> StreamingQuery:
    """Decode every record with its offset and number it within its topic
    partition, exactly once across restarts.

    The number is keyed state per topic partition: the count so far and the
    highest offset seen (a topic partition delivers in offset order, so an
    offset at or below it is a redelivered copy).
    """
    decoded = ch.decode_records(topic, with_offset=True)

    # Defined here so that it is shipped to Python workers by value.
    def number(key, pdfs, state):
        import pandas as pd

        count, max_offset = state.get if state.exists else (0, -1)
        frames = list(pdfs)
        pdf = pd.concat(frames) if frames else None
        if pdf is not None and len(pdf):
            pdf = pdf[pdf["offset"] > max_offset].drop_duplicates("offset").sort_values("offset")
            pdf = pdf.assign(n=range(count, count + len(pdf)))
            if len(pdf):
                count += len(pdf)
                max_offset = int(pdf["offset"].max())
            state.update((count, max_offset))
            # In slices, so that the texts of a large partition are not copied all at once.
            for first in range(0, len(pdf), 10_000):
                yield pdf[["topic", "partition", "offset", "n", "text"]].iloc[first:first + 10_000]

    numbered = decoded.groupBy("topic", "partition").applyInPandasWithState(
        number, NUMBERED, NUMBER_STATE, "append", "NoTimeout")
    w = (numbered.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return apply_trigger(w, trigger).start()


def device_totals(spark: SparkSession, events: DataFrame, target_root: str, checkpoint: str,
                  trigger: str | None = "availableNow") -> StreamingQuery:
    """Per-device event count, amount total and last seq, upserted into a
    versioned table after every micro-batch.  Copies of an event count once and
    no event is too late; for that, the state keeps every ``seq``."""
    schema = T.StructType([T.StructField("key", T.StringType()),
                           T.StructField("events", T.LongType()),
                           T.StructField("n_total", T.LongType()),
                           T.StructField("last_seq", T.LongType())])
    table = VersionedTable(spark, target_root, schema, ["key"], "key", 16)
    totals = events.dropDuplicates(["seq"]).groupBy("key").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_total"),
        F.max("seq").alias("last_seq"))

    def each(batch, batch_id):
        table.upsert(batch, batch_id)

    w = (totals.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def watermarked_windows(spark: SparkSession, events: DataFrame, out_dir: str, checkpoint: str,
                        size: str = "5 seconds", delay: str = "10 minutes",
                        trigger: str | None = "availableNow") -> StreamingQuery:
    """Tumbling event-time sums per device; rows behind the watermark are
    dropped and each window is written once, when the watermark closes it."""
    e = events.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", delay)
    e = e.dropDuplicatesWithinWatermark(["seq"])
    s = (e.groupBy("key", F.window("ts", size).alias("w"))
         .agg(F.sum("n").alias("n_sum"), F.count(F.lit(1)).alias("events"))
         .select("key", F.col("w.start").alias("window_start"),
                 F.col("w.end").alias("window_end"), "n_sum", "events"))
    w = (s.writeStream.format("parquet").outputMode("append").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def change_tail_stream(spark: SparkSession, topic: DataFrame, database: str, start_ms: int,
                       out_dir: str, checkpoint: str, tables: list[str] | None = None,
                       trigger: str | None = "availableNow") -> StreamingQuery:
    """Follow one database's changes from a commit time on, without a
    snapshot, writing each normalized change as one JSON line.  The topic is
    read from its earliest retained position on the first run and from the
    checkpoint afterwards.  A change that is delivered again is written once;
    for that, the state keeps the position of every change."""
    from tidemark.functions.envelope import changed_fields, image_text
    from tidemark.operators import changes as ch
    from tidemark.sinks.text import as_lines

    c = ch.changes(topic, distinct=False)
    c = c.where((F.col("db") == database) & (F.col("mt") >= F.lit(start_ms)))
    if tables:
        c = c.where(F.col("tb").isin(tables))
    c = c.withColumn("diff_field", changed_fields("op", "before", "after"))
    rows = c.select("seq", "mt", "db", "sm", "tb", "op",
                    image_text("before").alias("before"), image_text("after").alias("after"),
                    "diff_field").dropDuplicates(["seq"])
    w = (as_lines(rows).writeStream.format("text").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()
