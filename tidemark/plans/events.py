"""Keyed event jobs over device events (``keyed_events``).

Rows sharing a ``seq`` are redelivered copies; every job counts them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import hour_of
from tidemark.operators import windows as win
from tidemark.operators.ordered import block_width_for, running_totals
from tidemark.sources.tables import read_table

# Reference SQL over the deduplicated events (DuckDB dialect).
DISTINCT_EVENTS_SQL = "SELECT DISTINCT seq, key, ts, n, recv_ts FROM keyed_events"

TUMBLING_SUM_SQL = f"""
SELECT key, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000) AS window_end,
       sum(n) AS n_sum
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1, 2, 3
"""
TUMBLING_COUNT_SQL = f"""
SELECT key, (epoch_us(ts) // 5000000) * 5000 + 5000 AS end_ms, count(*) AS count
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1, 2
"""
SLIDING_SUM_SQL = f"""
SELECT key, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       sum(n) AS n_sum, count(*) AS events
FROM ({DISTINCT_EVENTS_SQL}) e,
     range(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) - 4,
           CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) + 1) r(s)
GROUP BY 1, 2, 3
"""
SESSION_SUM_SQL = f"""
WITH e AS (SELECT *, epoch_us(ts) AS t FROM ({DISTINCT_EVENTS_SQL})),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY key ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY key ORDER BY t) > 5000000
                     THEN 1 ELSE 0 END AS s FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 5000000) AS session_end,
       sum(n) AS n_sum, count(*) AS events
FROM g GROUP BY key, sid
"""
COUNT_WINDOW_SUM_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS i
           FROM ({DISTINCT_EVENTS_SQL}))
SELECT key, i // 10 AS chunk, min(seq) AS first_seq, max(seq) AS last_seq, sum(n) AS n_sum
FROM e GROUP BY 1, 2 HAVING count(*) = 10
"""
SLIDING_COUNT_WINDOW_SUM_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS i,
                  count(*) OVER w AS events, sum(n) OVER w AS n_sum
           FROM ({DISTINCT_EVENTS_SQL})
           WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT key, seq, events, n_sum FROM e WHERE i % 2 = 0
"""
COUNT_OR_TIMEOUT_SUM_SQL = f"""
WITH e AS (SELECT *, (epoch_us(ts) // 5000000) * 5000000 AS w FROM ({DISTINCT_EVENTS_SQL})),
f AS (SELECT *, (row_number() OVER (PARTITION BY key, w ORDER BY seq) - 1) // 3 AS chunk FROM e)
SELECT key, make_timestamp(w) AS window_start, chunk, count(*) AS events, sum(n) AS n_sum
FROM f GROUP BY key, w, chunk
"""
EVENT_RUNNING_COUNT_SQL = f"""
SELECT seq, key, count(*) OVER w AS events, coalesce(sum(n) OVER w, 0) AS n_total
FROM ({DISTINCT_EVENTS_SQL})
WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
DEVICE_TOTALS_SQL = f"""
SELECT key, count(*) AS events, coalesce(sum(n), 0) AS n_total, max(seq) AS last_seq
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY key
"""
LATE_EVENTS_HOURLY_SQL = f"""
WITH e AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 10 MINUTE AS wm
           FROM ({DISTINCT_EVENTS_SQL}))
SELECT date_trunc('hour', recv_ts) AS hour, count(*) AS events,
       count(*) FILTER (WHERE ts < wm) AS late,
       max((epoch_us(recv_ts) - epoch_us(ts)) // 1000) AS max_delay_ms
FROM e GROUP BY 1
"""


def distinct_events(spark: SparkSession, tables_dir: str, cols=("seq", "key", "ts", "n")) -> DataFrame:
    """Device events with redelivered copies collapsed (one row per seq)."""
    # Copies are whole-row equal: distinct == one row per seq (hash aggregate).
    return read_table(spark, tables_dir, "keyed_events").select(*cols).distinct()


def _width(spark, tables_dir, col="seq"):
    """Block width for ordered scans, sized from the raw table (one pruned
    column), so the deduplicated input is not computed twice."""
    raw = read_table(spark, tables_dir, "keyed_events")
    if col == "ts":
        return block_width_for(raw.select(F.unix_micros("ts").alias("_t")), "_t")
    return block_width_for(raw, col)


def tumbling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amounts per device and 5-second event-time window."""
    e = distinct_events(spark, tables_dir)
    return win.time_windows(e, "key", "ts", "5 seconds").drop("events")


def tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per device and 5-second window, with the window end in ms."""
    e = distinct_events(spark, tables_dir)
    t = win.time_windows(e, "key", "ts", "5 seconds")
    return t.select("key", F.unix_millis("window_end").alias("end_ms"),
                    F.col("events").alias("count"))


def sliding_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per device over 5-second windows sliding by 1 second."""
    e = distinct_events(spark, tables_dir)
    return win.time_windows(e, "key", "ts", "5 seconds", "1 second",
                            n_events=read_table(spark, tables_dir, "keyed_events").count())


def session_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per device over sessions closed by 5 seconds of silence."""
    return win.sessions(distinct_events(spark, tables_dir), "key", "ts", 5,
                        block_us=_width(spark, tables_dir, "ts"))


def count_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per device over complete runs of 10 events in arrival order."""
    return win.count_windows(distinct_events(spark, tables_dir, ("seq", "key", "n")), "key", 10,
                             block_width=_width(spark, tables_dir))


def sliding_count_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every 2nd event of a device, the sum of its last 10 events."""
    return win.sliding_count_windows(distinct_events(spark, tables_dir, ("seq", "key", "n")),
                                     "key", 10, 2, block_width=_width(spark, tables_dir))


def count_or_timeout_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial sums every 3 events within 5-second windows, remainder at the end."""
    return win.count_or_timeout(distinct_events(spark, tables_dir), "key", "ts", "5 seconds", 3)


def event_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running event count and amount total per device, in arrival order."""
    e = running_totals(distinct_events(spark, tables_dir, ("seq", "key", "n")), ["key"], ["seq"],
                       sums=["n"], block_width=_width(spark, tables_dir))
    return e.select("seq", "key", F.col("rn").alias("events"),
                    F.col("n_total").cast("long").alias("n_total"))


def device_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-device totals: distinct events, amount total, last seq."""
    e = distinct_events(spark, tables_dir, ("seq", "key", "n"))
    return (e.groupBy("key")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_total"),
                 F.max("seq").alias("last_seq")))


def late_events_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per arrival hour that fall behind a 10-minute watermark."""
    e = distinct_events(spark, tables_dir, cols=("seq", "ts", "recv_ts"))
    e = win.late_rows(e, "ts", 10 * 60 * 1_000_000, block_width=_width(spark, tables_dir))
    delay = F.floor((F.unix_micros("recv_ts") - F.unix_micros("ts")) / 1000).cast("long")
    return (e.groupBy(hour_of("recv_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.col("late").cast("long")).alias("late"),
                 F.max(delay).alias("max_delay_ms")))
