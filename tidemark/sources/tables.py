"""Table readers.

Every job reads its inputs through :func:`read_table`, so the scan is a
plain parquet scan and Catalyst can prune columns and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the same table as a file stream (one micro-batch per new file)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned batch input over the cluster's cores.

    A large file with few row groups scans as few partitions; heavy per-row
    work after it (JSON parsing) would then run on few cores.  When the
    input has fewer partitions than the default parallelism, rows are
    redistributed round-robin; inputs that already scan in parallel (the
    usual case for large tables) are left alone.  Streams are left alone.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
