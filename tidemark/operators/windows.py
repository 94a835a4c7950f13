"""Windows over keyed events: time windows, sessions and count windows.

Time windows use Spark's ``window`` (epoch-aligned, half-open; a row is in
every sliding window that covers it).  Sessions and count windows need an
order per key; they use the block-split scan of
:mod:`tidemark.operators.ordered` so that a key holding a large share of
the events is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.operators.ordered import DEFAULT_BLOCK_WIDTH, block_width_for, running_totals, scan



def _n_sum(n: str = "n"):
    return F.sum(n).alias("n_sum")   # null when every value is null


#: Sliding windows of a key that are dealt out together, and events for each task.
STRETCH = 1_000
TASK_EVENTS = 1 << 17


def _sliding_windows(events: DataFrame, key: str, ts: str, size: str, slide: str, n: str,
                     n_events: int | None) -> DataFrame:
    """Sliding windows, with events dealt out by key and stretch of time.

    An event is in many windows.  It becomes one row for each of them only in the task
    that adds these up, so the rows between tasks are as many as the events, and a
    task's share stays the same however many events there are.
    """
    def micros(interval):
        return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"interval {interval}"))

    us, width, step = F.unix_micros(ts), micros(size), micros(slide)
    last = us - F.pmod(us, step)
    first = last - F.floor((width - 1 - F.pmod(us, step)) / step) * step
    tasks = max(events.sparkSession.sparkContext.defaultParallelism,
                -(-(events.count() if n_events is None else n_events) // TASK_EVENTS))
    stretches = F.sequence(F.floor(first / (step * STRETCH)), F.floor(last / (step * STRETCH)))
    dealt = events.select(F.col(key), F.col(n).alias("_n"), first.alias("_first"), last.alias("_last"),
                          F.explode(stretches).alias("_stretch")).repartition(tasks, key, "_stretch")
    rows = dealt.select(key, "_stretch", "_n", F.explode(F.sequence("_first", "_last", step)).alias("_start"))
    return (rows.where(F.floor(F.col("_start") / (step * STRETCH)) == F.col("_stretch"))
            .groupBy(key, "_stretch", "_start").agg(_n_sum("_n"), F.count(F.lit(1)).alias("events"))
            .select(key, F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + width).alias("window_end"), "n_sum", "events"))


def time_windows(events: DataFrame, key: str, ts: str, size: str, slide: str | None = None,
                 n: str = "n", n_events: int | None = None) -> DataFrame:
    """``key, window_start, window_end, n_sum, events`` per key and window.

    ``n_events``, about how many events there are, saves counting them for sliding windows.
    """
    if slide:
        return _sliding_windows(events, key, ts, size, slide, n, n_events)
    return (events.groupBy(key, F.window(ts, size).alias("w"))
            .agg(_n_sum(n), F.count(F.lit(1)).alias("events"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_sum", "events"))


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int, n: str = "n",
             block_us: int | None = None) -> DataFrame:
    """Event-time sessions per key: a row more than ``gap`` after the previous
    row of its key (in time order) starts a new session; exactly ``gap``
    apart stays in the same one.  ``key, session_start, session_end, n_sum,
    events`` with ``session_end`` = last event + gap (as ``session_window``).

    Two block-split scans: the previous timestamp of each row (exclusive
    running max), then the start of each row's session (running max of
    session starts).  Each session is then one aggregation group.
    """
    gap_us = gap_seconds * 1_000_000
    e = events.withColumn("_t", F.unix_micros(ts))
    if block_us is None:
        block_us = block_width_for(e, "_t")
    e = scan(e, [key], ["_t"], {"_prev": ("max", F.col("_t"))},
             block_width=block_us, inclusive=False)
    starts = F.col("_prev").isNull() | ((F.col("_t") - F.col("_prev")) > gap_us)
    e = scan(e, [key], ["_t"], {"_sess": ("max", F.when(starts, F.col("_t")))},
             block_width=block_us, inclusive=True)
    out = (e.groupBy(key, "_sess")
           .agg(F.max("_t").alias("_last"), _n_sum(n), F.count(F.lit(1)).alias("events")))
    return out.select(key, F.timestamp_micros("_sess").alias("session_start"),
                      F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
                      "n_sum", "events")


def count_windows(events: DataFrame, key: str, size: int, seq: str = "seq", n: str = "n",
                  block_width: int | None = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Complete runs of ``size`` consecutive events per key in ``seq`` order:
    ``key, chunk, first_seq, last_seq, n_sum``.  A short last run waits."""
    e = running_totals(events, [key], [seq], block_width=block_width)
    e = e.withColumn("chunk", F.floor((F.col("rn") - 1) / size).cast("long"))
    g = (e.groupBy(key, "chunk")
         .agg(F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"),
              _n_sum(n), F.count(F.lit(1)).alias("_c")))
    return g.where(F.col("_c") == size).drop("_c")


def sliding_count_windows(events: DataFrame, key: str, size: int, slide: int,
                          seq: str = "seq", n: str = "n",
                          block_width: int | None = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """At every ``slide``-th event of a key, the last ``size`` events:
    ``key, seq, events, n_sum``.

    With running totals ``S`` (sum) and ``C`` (non-null count) per key, the
    window sum at row ``i`` is ``S[i] - S[i - size]``; the value at
    ``i - size`` comes from an equi-join on ``(key, rn)``, a unique key.
    """
    e = running_totals(events, [key], [seq], sums=[n], block_width=block_width)
    e = e.select(key, seq, "rn", F.col(f"{n}_total").alias("S"), F.col(f"{n}_count").alias("C"))
    at = e.where(F.col("rn") % slide == 0)
    back = e.select(key, (F.col("rn") + size).alias("rn"),
                    F.col("S").alias("S0"), F.col("C").alias("C0"))
    j = at.join(back, [key, "rn"], "left")
    cnt = F.col("C") - F.coalesce(F.col("C0"), F.lit(0))
    total = F.col("S") - F.coalesce(F.col("S0"), F.lit(0))
    return j.select(key, seq, F.least(F.col("rn"), F.lit(size)).cast("long").alias("events"),
                    F.when(cnt > 0, total).cast("long").alias("n_sum"))


def count_or_timeout(events: DataFrame, key: str, ts: str, size: str, max_count: int,
                     seq: str = "seq", n: str = "n") -> DataFrame:
    """Within each tumbling window per key, consecutive chunks of
    ``max_count`` events in ``seq`` order; the remainder is the last chunk.
    ``key, window_start, chunk, events, n_sum``.  A window of one key is a
    bounded group, so a plain window function orders it."""
    e = events.withColumn("window_start", F.window(ts, size).start)
    w = Window.partitionBy(key, "window_start").orderBy(seq)
    e = e.withColumn("chunk", F.floor((F.row_number().over(w) - 1) / max_count).cast("long"))
    return (e.groupBy(key, "window_start", "chunk")
            .agg(F.count(F.lit(1)).alias("events"), _n_sum(n)))


def late_rows(events: DataFrame, ts: str, delay_us: int, seq: str = "seq",
              block_width: int | None = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Flag rows behind an event-time watermark: the watermark at a row is
    the greatest ``ts`` among rows with a smaller ``seq``, minus the delay.
    A global running max, computed with the block-split scan (one key)."""
    e = events.withColumn("_all", F.lit(0)).withColumn("_t", F.unix_micros(ts))
    if block_width is None:
        block_width = block_width_for(e, seq)
    e = scan(e, ["_all"], [seq], {"_wm": ("max", F.col("_t"))},
             block_width=block_width, inclusive=False)
    return e.withColumn("late", F.coalesce(F.col("_t") < F.col("_wm") - F.lit(delay_us),
                                           F.lit(False))).drop("_all", "_t", "_wm")
