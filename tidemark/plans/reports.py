"""Jobs over nested fund reports (``nested_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.flatten import Pattern, flatten
from tidemark.sources.tables import read_table

# {fund_code: {yyyymmdd: {metric: number}}}
REPORT_PATTERN = Pattern(levels=("code", "date", "item"), leaf="value", leaf_type="number")


def report_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per leaf: ``doc_id, code, date, item, value``."""
    return flatten(read_table(spark, tables_dir, "nested_reports"), REPORT_PATTERN)


def report_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and report date: leaves, valued leaves, total, min, max."""
    f = report_flatten(spark, tables_dir)
    return (f.groupBy("item", "date")
            .agg(F.count(F.lit(1)).alias("leaves"), F.count("value").alias("valued"),
                 F.sum("value").cast("decimal(38,9)").alias("total"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def report_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-null value per fund and metric (greatest date, then doc)."""
    f = report_flatten(spark, tables_dir).where(F.col("value").isNotNull())
    best = (f.groupBy("code", "item")
            .agg(F.max_by(F.struct("date", "doc_id", "value"), F.struct("date", "doc_id")).alias("b")))
    return best.select("code", "item", "b.date", "b.doc_id", "b.value")
