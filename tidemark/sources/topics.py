"""Topic readers: Kafka or a folder of records with the same schema.

Records carry ``seq, topic, partition, offset, key, value, ts``.  ``seq`` is
the position of a change in the source log; a Kafka topic carries it in a
record header named ``seq`` (the capture tool sets it), so both readers hand
the jobs the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("seq bigint, topic string, partition int, offset bigint, key binary, "
                 "value binary, ts timestamp")


def _from_kafka(df: DataFrame) -> DataFrame:
    seq_header = F.filter("headers", lambda h: h["key"] == "seq")
    # The header holds the log position as decimal text.
    seq = F.try_element_at(seq_header, F.lit(1))["value"].cast("string").try_cast("bigint")
    return df.select(F.coalesce(seq, F.col("offset")).alias("seq"), "topic", "partition",
                     "offset", "key", "value", F.col("timestamp").alias("ts"))


def read_topic(spark: SparkSession, location: str, topics: list[str] | None = None,
               kafka_options: dict | None = None, starting: str = "earliest") -> DataFrame:
    """Batch read of a topic: ``kafka_options`` (``kafka.bootstrap.servers``
    ...) selects Kafka, otherwise ``location`` is a parquet folder."""
    if kafka_options:
        r = (spark.read.format("kafka").options(**kafka_options)
             .option("subscribe", ",".join(topics or [location]))
             .option("startingOffsets", starting).option("includeHeaders", "true").load())
        return _from_kafka(r)
    df = spark.read.schema(RECORD_SCHEMA).parquet(location)
    return df.where(F.col("topic").isin(topics)) if topics else df


def stream_topic(spark: SparkSession, location: str, topics: list[str] | None = None,
                 kafka_options: dict | None = None, starting: str = "earliest",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic.  On restart the query's checkpoint decides
    where to continue; ``starting`` applies to the first run only
    (``earliest``, or ``latest`` to follow from now on)."""
    if kafka_options:
        r = (spark.readStream.format("kafka").options(**kafka_options)
             .option("subscribe", ",".join(topics or [location]))
             .option("startingOffsets", starting).option("includeHeaders", "true").load())
        return _from_kafka(r)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(location)
    return df.where(F.col("topic").isin(topics)) if topics else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as ``seq, value``.

    A line ends at a line feed; one carriage return right before it is not part
    of the line.  ``seq`` tells lines apart and follows their order in a file,
    but not the order of files.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("seq"), _line().alias("value"))


def _line():
    return F.regexp_replace("value", r"\r\z", "")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files arriving in a folder, as a stream of lines with their arrival time, ``recv_ts``.

    Lines end as in :func:`read_lines`.
    """
    lines = spark.readStream.option("lineSep", "\n").text(path)
    return lines.select(_line().alias("value"), F.current_timestamp().alias("recv_ts"))
