"""Text sinks: one JSON line per result row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.runner import apply_trigger


def as_lines(df: DataFrame) -> DataFrame:
    """Each row as one line of JSON text (nulls kept as ``null``)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every row as a JSON line to text files under ``path``."""
    as_lines(df).write.mode(mode).text(path)


def stream_lines(df: DataFrame, path: str, checkpoint: str,
                 trigger: str | None = "availableNow", output_mode: str = "append") -> StreamingQuery:
    """Stream rows as JSON lines; the file sink's log makes it exactly-once.
    ``update`` mode goes through ``foreachBatch``, one folder per batch."""
    if output_mode == "append":
        w = (as_lines(df).writeStream.format("text").option("path", path)
             .option("checkpointLocation", checkpoint))
    else:
        def each(batch, batch_id):
            as_lines(batch).write.mode("overwrite").text(f"{path}/batch={batch_id}")
        w = (df.writeStream.outputMode(output_mode).foreachBatch(each)
             .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def write_keyed_table(df: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Write a table with one row per key (checked), optionally partitioned."""
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"rows are not unique on {keys}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
