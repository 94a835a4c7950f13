"""Jobs over the quote snapshot and its captured changes: mirrors, history,
point-in-time views and period averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import dates as D
from tidemark.operators import changes as ch
from tidemark.operators import mirror, periods
from tidemark.operators.continuity import with_last_known
from tidemark.session import scratch_path
from tidemark.sinks.layered import LayeredTable
from tidemark.sources.captured import FUND_INFO, FUND_QUOTE, SCORE_SHEET, TALLY, CapturedTable
from tidemark.sources.tables import read_table

# Reference SQL for the period averages of the quote table (DuckDB dialect).
PERIOD_AVERAGES_SQL = """
SELECT fund_code, CAST(date_trunc(g.unit, quote_date) AS DATE) AS date, g.interval_type,
       CAST(sum(net_value) AS DOUBLE) / count(net_value) AS net_value
FROM fund_quote, (VALUES (2, 'week'), (3, 'month'), (4, 'year')) g(interval_type, unit)
GROUP BY ALL
"""


def _period_sql(interval_type: int, unit: str) -> str:
    return f"""
SELECT fund_code, CAST(date_trunc('{unit}', quote_date) AS DATE) AS date,
       {interval_type} AS interval_type,
       CAST(sum(net_value) AS DOUBLE) / count(net_value) AS net_value
FROM fund_quote GROUP BY 1, 2
"""


WEEKLY_AVERAGE_SQL = _period_sql(2, "week")
MONTHLY_AVERAGE_SQL = _period_sql(3, "month")
YEARLY_AVERAGE_SQL = _period_sql(4, "year")

FUND_CODE_VARIANTS_SQL = """
WITH c AS (SELECT fund_code, count(*) AS quotes, upper(trim(fund_code, ' ')) AS folded
           FROM fund_quote GROUP BY fund_code),
g AS (SELECT folded, count(*) AS spellings FROM c GROUP BY folded HAVING count(*) > 1)
SELECT c.folded, c.fund_code, c.quotes, g.spellings FROM c JOIN g USING (folded)
"""

CALENDAR_BOUNDS_SQL = """
SELECT quote_id, quote_date,
       CAST(date_trunc('week', quote_date) AS DATE) AS week_start,
       CAST(date_trunc('week', quote_date) AS DATE) + 6 AS week_end,
       CAST(date_trunc('month', quote_date) AS DATE) AS month_start,
       last_day(quote_date) AS month_end,
       CAST(date_trunc('year', quote_date) AS DATE) AS year_start,
       make_date(year(quote_date), 12, 31) AS year_end
FROM fund_quote
"""


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, "change_log")


def _snapshot(spark, tables_dir):
    return read_table(spark, tables_dir, "fund_quote")


def typed_table_changes(spark: SparkSession, tables_dir: str, table: CapturedTable,
                        distinct: bool = True) -> DataFrame:
    """Typed changes of one captured table.

    ``distinct=False`` keeps redelivered copies.  Jobs whose result only
    depends on the last change per key (mirrors, replays) pass it: a copy
    carries the same seq and image as its original, so it cannot change the
    result, and the dedup shuffle of the raw feed is saved.
    """
    return ch.typed_table_changes(_records(spark, tables_dir), table, distinct=distinct)


def quote_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote table after applying every captured change to the snapshot."""
    return mirror.apply_changes(_quote_events(spark, tables_dir, distinct=False), FUND_QUOTE)


def quotes_as_of(spark: SparkSession, tables_dir: str,
                 as_of: str = "2022-02-15T00:00:00") -> DataFrame:
    """The quote table as it stood at a commit time during the capture."""
    cut = int(dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    typed = typed_table_changes(spark, tables_dir, FUND_QUOTE, distinct=False).where(
        F.col("mt") < F.lit(cut))
    events = mirror.snapshot_events(_snapshot(spark, tables_dir), FUND_QUOTE).unionByName(
        mirror.keyed_events(typed, FUND_QUOTE))
    return mirror.apply_changes(events, FUND_QUOTE)


def quote_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every quote with its validity interval (commit ms)."""
    typed = typed_table_changes(spark, tables_dir, FUND_QUOTE)
    events = mirror.snapshot_events(_snapshot(spark, tables_dir), FUND_QUOTE).unionByName(
        mirror.keyed_events(typed, FUND_QUOTE, ops=("c", "u", "d")))
    return mirror.version_history(events, FUND_QUOTE)


def _mirror_without_snapshot(spark, tables_dir, table, ops=("c", "r", "u", "d"),
                             truncates: bool = False) -> DataFrame:
    typed = typed_table_changes(spark, tables_dir, table, distinct=False)
    events = mirror.keyed_events(typed, table, ops=ops)
    t = typed.where(F.col("op") == "t").select("seq") if truncates else None
    return mirror.apply_changes(events, table, truncates=t)


def score_sheet_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score sheet table from its captured changes."""
    return _mirror_without_snapshot(spark, tables_dir, SCORE_SHEET)


def tally_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tally table from its captured changes, truncates included."""
    return _mirror_without_snapshot(spark, tables_dir, TALLY, truncates=True)


def fund_info_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fund information table from the second database."""
    return _mirror_without_snapshot(spark, tables_dir, FUND_INFO)


def descriptor_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows upserted by a descriptor: the last after image per key;
    deletes and truncates are not applied."""
    return _mirror_without_snapshot(spark, tables_dir, SCORE_SHEET, ops=("c", "r", "u"))


def snapshot_and_changes(spark: SparkSession, tables_dir: str, database: str = "fundb",
                         schemas=("public",), tables=("fund_quote",)) -> DataFrame:
    """The quote snapshot as ``r`` rows (seq 0), then every later change, typed."""
    cols = [f.name for f in FUND_QUOTE.columns.fields]
    snap = _snapshot(spark, tables_dir).select(
        F.lit(0).cast("long").alias("seq"), F.lit(None).cast("long").alias("mt"),
        F.lit("r").alias("op"), *cols)
    c = ch.changes(_records(spark, tables_dir))
    c = c.where((F.col("db") == database) & F.col("sm").isin(list(schemas))
                & F.col("tb").isin(list(tables)))
    c = ch.typed_changes(c, FUND_QUOTE)
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    c = c.select("seq", "mt", "op", img.alias("img")).select(
        "seq", "mt", "op", *[F.col(f"img.{n}").alias(n) for n in cols])
    return snap.unionByName(c)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date encodings of quote changes: epoch days to date and text, commit
    instants to the date at UTC+8 and the quote date at UTC midnight."""
    c = ch.changes(_records(spark, tables_dir), FUND_QUOTE)
    c = c.where(F.col("after").isNotNull() | F.col("before").isNotNull())
    img = F.coalesce(F.col("after"), F.col("before"))
    days = F.try_variant_get(F.try_element_at(img, F.lit("quote_date")), "$", "int")
    d = D.epoch_days_to_date(days)
    return c.select("seq", d.alias("quote_date"), D.date_text(d).alias("quote_date_text"),
                    D.utc_midnight(d).alias("quote_midnight"),
                    D.date_at_offset("mt", "+08:00").alias("commit_date_utc8"))


def calendar_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of each quote's week, month and year."""
    q = _snapshot(spark, tables_dir)
    d = F.col("quote_date")
    return q.select("quote_id", "quote_date",
                    D.week_start(d).alias("week_start"), D.week_end(d).alias("week_end"),
                    D.month_start(d).alias("month_start"), D.month_end(d).alias("month_end"),
                    D.year_start(d).alias("year_start"), D.year_end(d).alias("year_end"))


def period_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly and yearly averages per fund of the quote table."""
    return periods.period_averages(_snapshot(spark, tables_dir))


def weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average net value per fund and Monday-to-Sunday week."""
    return periods.period_averages(_snapshot(spark, tables_dir), types=(2,))


def monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average net value per fund and calendar month."""
    return periods.period_averages(_snapshot(spark, tables_dir), types=(3,))


def yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average net value per fund and calendar year."""
    return periods.period_averages(_snapshot(spark, tables_dir), types=(4,))


def affected_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund and date keys whose period averages each quote change invalidates."""
    typed = typed_table_changes(spark, tables_dir, FUND_QUOTE, distinct=False)
    # Copies give the same (seq, key) rows; the final distinct collapses them.
    return periods.affected_keys(typed).distinct()


def _quote_events(spark, tables_dir, distinct: bool = True):
    typed = typed_table_changes(spark, tables_dir, FUND_QUOTE, distinct=distinct)
    return mirror.snapshot_events(_snapshot(spark, tables_dir), FUND_QUOTE).unionByName(
        mirror.keyed_events(typed, FUND_QUOTE))


def recompute_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages of only the periods containing a key some change affected."""
    rep = mirror.replay(_quote_events(spark, tables_dir, distinct=False))
    current = mirror.current_rows(rep, FUND_QUOTE)
    dirty = periods.dirty_periods(periods.touched_keys(rep))
    return periods.recompute_periods(current, dirty)


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the recomputed periods into the stored averages of the snapshot.

    The averages lie in a layered table below the checkpoint folder.  The merge
    writes the recomputed periods only, and readers see them once all are stored.
    """
    schema = T.StructType.fromDDL("fund_code string, date date, interval_type int, net_value double, batch bigint")
    table = LayeredTable(spark, scratch_path(spark, "averages"), schema, ["fund_code", "date", "interval_type"], "batch")
    table.overwrite(periods.period_averages(_snapshot(spark, tables_dir)).withColumn("batch", F.lit(-1)))
    table.append(recompute_periods(spark, tables_dir).withColumn("batch", F.lit(0)), batch_id=0)
    return table.read().drop("batch")


def fund_period_averages_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period average recomputed from the fully updated quote table."""
    return periods.period_averages(quote_mirror(spark, tables_dir))


def live_fund_period_averages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the live average table, computed in one batch pass.

    Touched periods are those of every snapshot key and every change key;
    each gets the mean of the final quote table (NULL when emptied).
    """
    rep = mirror.replay(_quote_events(spark, tables_dir, distinct=False))
    current = mirror.current_rows(rep, FUND_QUOTE)
    dirty = periods.dirty_periods(periods.touched_keys(rep, reads=True, snapshot=True))
    # Every snapshot period is touched, so the wanted set is nearly all
    # periods: one aggregation with marker rows beats a semi-join and a join.
    return periods.averages_of_periods(current, dirty)


def approx_net_value_quantiles(spark: SparkSession, tables_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of net value per fund and month."""
    q = _snapshot(spark, tables_dir)
    pct = F.percentile_approx("net_value", [0.5, 0.9], accuracy)
    return (q.groupBy("fund_code", D.month_start("quote_date").alias("month"))
            .agg(F.count("net_value").alias("quotes"), pct.alias("p"))
            .select("fund_code", "month", "quotes",
                    F.col("p")[0].cast("decimal(18,4)").alias("p50"),
                    F.col("p")[1].cast("decimal(18,4)").alias("p90")))


def period_average_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods whose average moved during the capture: the average of the
    snapshot (``before``), the current one (``after``) and the change.

    A period that emptied has ``after`` NULL; a period that did not exist
    in the snapshot has ``before`` NULL.  Periods whose value did not move
    are left out.
    """
    keys = ["fund_code", "date", "interval_type"]
    before = periods.period_averages(_snapshot(spark, tables_dir)).withColumnRenamed("net_value", "before")
    after = live_fund_period_averages_batch(spark, tables_dir).withColumnRenamed("net_value", "after")
    j = after.join(before, keys, "left")
    return (j.where(~F.col("before").eqNullSafe(F.col("after")))
            .select(*keys, "before", "after", (F.col("after") - F.col("before")).alias("delta")))


def fund_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund codes that differ only in case or surrounding spaces.

    Codes compare exactly everywhere else, so ``'FD000001 '`` and
    ``'fd000001'`` are separate funds; this report lists each group of
    spellings that fold together (trimmed, upper case), with the quotes each
    spelling holds, so the source can be cleaned.
    """
    q = _snapshot(spark, tables_dir).select("fund_code")
    per_code = q.groupBy("fund_code").agg(F.count(F.lit(1)).alias("quotes"))
    folded = per_code.withColumn("folded", F.upper(F.trim("fund_code")))
    groups = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
              .where(F.col("spellings") > 1))
    return folded.join(groups, "folded").select("folded", "fund_code", "quotes", "spellings")


def quote_changes_with_fund_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote change with the fund's name and fee rate in force when it was committed."""
    quotes = typed_table_changes(spark, tables_dir, FUND_QUOTE, distinct=False)
    row = F.coalesce("after", "before")
    quotes = quotes.where(row.isNotNull()).select(
        "seq", "op", row["quote_id"].alias("quote_id"), row["fund_code"].alias("fund_code"), row["net_value"].alias("net_value"))
    info = typed_table_changes(spark, tables_dir, FUND_INFO, distinct=False)
    # A deleted fund has no image after the change, so its name and rate are null.
    info = info.where("op <> 't'").select("seq", F.coalesce("after", "before")["fund_code"].alias("fund_code"),
                                          "after.fund_name", "after.fee_rate")
    joined = with_last_known(quotes.distinct(), info.distinct(), "fund_code")
    return joined.select("seq", "op", "quote_id", "fund_code", "net_value", "known.fund_name", "known.fee_rate")
