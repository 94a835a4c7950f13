"""Jobs that write their results: each reads the tables in ``tables_dir``,
writes to ``out`` and returns nothing.  Reading ``out`` back gives the same
rows the matching query job returns."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.operators import changes as ch
from tidemark.plans import quotes, text
from tidemark.sinks import audit
from tidemark.sinks.text import write_keyed_table, write_lines
from tidemark.sources.tables import read_table


def write_period_averages(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The weekly, monthly and yearly averages as a table keyed by fund,
    date and interval type, partitioned by interval type."""
    write_keyed_table(quotes.period_averages(spark, tables_dir), out,
                      ["fund_code", "date", "interval_type"], partition_by="interval_type")


def write_word_counts(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One JSON text line per word and its count."""
    write_lines(text.word_count(spark, tables_dir), out)


def append_audit_log(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Append one audit row per change to a table partitioned by day."""
    audit.append_audit(ch.changes(read_table(spark, tables_dir, "change_log")), out)


def write_quarantine(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Set aside unusable records, raw value included."""
    audit.write_quarantine(ch.quarantine(read_table(spark, tables_dir, "change_log")), out)


def append_distinct_records(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Append each record with a seq the table does not hold yet."""
    audit.append_new_records(read_table(spark, tables_dir, "change_log"), out)
