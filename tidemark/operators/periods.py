"""Week, month and year average net values per fund.

``interval_type`` 2 is the Monday-to-Sunday week dated its Monday, 3 the
calendar month dated the 1st, 4 the calendar year dated 1 January.  A value
is ``sum(non-null) / count(non-null)`` as a double; a period whose values are
all null keeps its row with NULL.

All three periods come from one aggregation: each quote is expanded to its
three period starts (a projection inside the same stage), then one partial
+ final hash aggregate groups by ``(fund_code, interval_type, date)``.  The
partial aggregate runs before the shuffle, so a fund holding a large share
of the quotes adds no skew to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import period_starts

PERIOD_COLUMNS = ["fund_code", "date", "interval_type", "net_value"]


def _mean(value_col: str = "net_value"):
    # Sum exactly (decimal), then divide once as a double.
    v = F.col(value_col)
    return (F.sum(v).cast("double") / F.count(v)).alias("net_value")


def period_averages(quotes: DataFrame, types=(2, 3, 4), date_col: str = "quote_date",
                    value_col: str = "net_value") -> DataFrame:
    """Averages per ``(fund_code, period)`` over ``quotes``."""
    p = F.explode(period_starts(date_col)).alias("p")
    expanded = quotes.select("fund_code", F.col(value_col).alias("net_value"), p)
    expanded = expanded.select("fund_code", "net_value", "p.interval_type", "p.date")
    if tuple(types) != (2, 3, 4):
        expanded = expanded.where(F.col("interval_type").isin(list(types)))
    return (expanded.groupBy("fund_code", "date", "interval_type")
            .agg(_mean("net_value"))
            .select(*PERIOD_COLUMNS))


def affected_keys(typed: DataFrame, fund_col: str = "fund_code",
                  date_col: str = "quote_date") -> DataFrame:
    """Keys ``(fund_code, quote_date)`` whose periods each change invalidates.

    ``c`` gives the after key, ``d`` the before key, ``u`` the after key and
    also the before key when it exists and differs; ``r`` and ``t`` give none.
    Output: ``seq, op, fund_code, quote_date`` (one row per change and key).
    """
    a = F.struct(F.col(f"after.{fund_col}").alias("fund_code"),
                 F.col(f"after.{date_col}").alias("quote_date"))
    b = F.struct(F.col(f"before.{fund_col}").alias("fund_code"),
                 F.col(f"before.{date_col}").alias("quote_date"))
    moved = (F.col("before").isNotNull()
             & ~(F.col(f"before.{fund_col}").eqNullSafe(F.col(f"after.{fund_col}"))
                 & F.col(f"before.{date_col}").eqNullSafe(F.col(f"after.{date_col}"))))
    keys = (F.when(F.col("op") == "c", F.array(a))
            .when(F.col("op") == "d", F.array(b))
            .when(F.col("op") == "u", F.when(moved, F.array(a, b)).otherwise(F.array(a))))
    return (typed.where(F.col("op").isin("c", "d", "u"))
            .select("seq", "op", F.explode(keys).alias("k"))
            .select("seq", "op", "k.fund_code", "k.quote_date"))


def touched_keys(events: DataFrame, reads: bool = False, snapshot: bool = False) -> DataFrame:
    """Keys ``(fund_code, quote_date)`` invalidated by keyed quote events.

    ``events`` are keyed mirror events (``seq, op, k, image, before``) in any
    order, or the output of :func:`tidemark.operators.mirror.replay`.  ``c`` gives the after key, ``d`` the before key, ``u`` the after
    key and also the key the row held just before the change when it
    differs -- taken from the previous event of the same row, or from the
    before image when there is none.  With ``reads``, ``r`` gives its after
    key; with ``snapshot``, every snapshot row gives its key.

    The previous event comes from ``lag`` over a window per primary key, so
    the shuffle is by row key and no fund concentrates in one task.
    """
    from pyspark.sql import Window

    from tidemark.operators.mirror import SNAPSHOT_SEQ

    if "_prev" in events.columns:
        ev = events
    else:
        w = Window.partitionBy("k").orderBy("seq")
        ev = events.withColumn("_prev", F.lag("image").over(w))
    prior = F.coalesce(F.col("_prev"), F.col("before"))
    a = F.struct(F.col("image.fund_code").alias("fund_code"),
                 F.col("image.quote_date").alias("quote_date"))
    p = F.struct(prior["fund_code"].alias("fund_code"),
                 prior["quote_date"].alias("quote_date"))
    moved = prior.isNotNull() & ~(
        prior["fund_code"].eqNullSafe(F.col("image.fund_code"))
        & prior["quote_date"].eqNullSafe(F.col("image.quote_date")))
    gone = F.struct(F.coalesce(F.col("before.fund_code"), F.col("_prev.fund_code")).alias("fund_code"),
                    F.coalesce(F.col("before.quote_date"), F.col("_prev.quote_date")).alias("quote_date"))
    none = F.array().cast("array<struct<fund_code:string,quote_date:date>>")
    is_snap = F.col("seq") == F.lit(SNAPSHOT_SEQ)
    keys = (F.when(is_snap, F.array(a) if snapshot else none)
            .when(F.col("op") == "c", F.array(a))
            .when(F.col("op") == "d", F.array(gone))
            .when(F.col("op") == "u", F.when(moved, F.array(a, p)).otherwise(F.array(a)))
            .when(F.col("op") == "r", F.array(a) if reads else none))
    return ev.select(F.explode(keys).alias("key")).select("key.fund_code", "key.quote_date")


def dirty_periods(keys: DataFrame) -> DataFrame:
    """Distinct ``(fund_code, date, interval_type)`` containing any key."""
    p = F.explode(period_starts("quote_date")).alias("p")
    return (keys.where(F.col("quote_date").isNotNull())
            .select("fund_code", p)
            .select("fund_code", "p.date", "p.interval_type")
            .distinct())


def recompute_periods(quotes: DataFrame, dirty: DataFrame) -> DataFrame:
    """Averages of only the dirty periods, from the current quote table.

    The dirty periods are an equi-join key ``(fund_code, interval_type,
    date)``: quotes are expanded to their period starts, semi-joined to the
    dirty set, aggregated, and left-joined back from the dirty set so that a
    period with no quotes left keeps its row with NULL.
    """
    p = F.explode(period_starts("quote_date")).alias("p")
    expanded = (quotes.select("fund_code", "net_value", p)
                .select("fund_code", "net_value", "p.date", "p.interval_type"))
    keys = ["fund_code", "date", "interval_type"]
    touched = expanded.join(dirty, keys, "left_semi")
    agg = touched.groupBy(*keys).agg(_mean("net_value"))
    return dirty.join(agg, keys, "left").select(*PERIOD_COLUMNS)


def averages_of_periods(quotes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Averages of the ``wanted`` periods (``fund_code, date, interval_type``)
    in one aggregation: quotes expanded to their periods and marker rows for
    the wanted periods are unioned and grouped once; groups without a marker
    are dropped, and a wanted period without quotes keeps its row with NULL.

    Suited to a wanted set that covers most periods: there is no join, and
    the quotes are pre-aggregated on the map side.  For a small wanted set,
    :func:`recompute_periods` reads only the quotes of those periods.
    """
    keys = ["fund_code", "date", "interval_type"]
    p = F.explode(period_starts("quote_date")).alias("p")
    vals = (quotes.select("fund_code", "net_value", p)
            .select("fund_code", "p.date", "p.interval_type", "net_value",
                    F.lit(False).alias("_wanted")))
    marks = wanted.select(*keys, F.lit(None).cast(vals.schema["net_value"].dataType).alias("net_value"),
                          F.lit(True).alias("_wanted"))
    g = (vals.unionByName(marks).groupBy(*keys)
         .agg(_mean("net_value"), F.max("_wanted").alias("_w")))
    return g.where(F.col("_w")).select(*PERIOD_COLUMNS)


def upsert_averages(target: DataFrame, updates: DataFrame,
                    keys=("fund_code", "date", "interval_type"),
                    value_cols=("net_value",)) -> DataFrame:
    """Merge ``updates`` into ``target`` by key, overwriting the value columns
    even with NULL.  A presence flag, not ``coalesce``, decides which side wins.
    """
    keys = list(keys)
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in value_cols],
                       F.lit(True).alias("_in_u"))
    merged = target.join(u, keys, "full_outer")
    return merged.select(*keys, *[
        F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
        for c in value_cols])
