"""Change records from raw topic records.

Raw records have the topic schema ``seq, topic, partition, offset, key,
value, ts``; ``value`` is a UTF-8 JSON change envelope or null (a
tombstone).  The functions here decode and parse values once, JVM-side, set
aside records that are not usable envelopes, collapse redelivered copies and
produce the normalized change record:

``seq, mt, db, sm, tb, op, before, after`` (+ ``diff_field`` on request),
where ``before``/``after`` are ``map<string, variant>`` row images.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (
    CORRUPT, OPS, changed_fields, parse_envelope, parsed_once, quarantine_reason, typed_image)
from tidemark.functions.text import utf8_text
from tidemark.sources.captured import CapturedTable
from tidemark.sources.tables import spread

RECORD_COLUMNS = ["seq", "topic", "partition", "offset", "key", "value", "ts"]


def decode_records(records: DataFrame, with_offset: bool = True) -> DataFrame:
    """Topic records as text lines: ``topic, partition, offset, text``.

    ``text`` is the value decoded as UTF-8 (invalid bytes become U+FFFD),
    prefixed by ``offset: N; value: `` when ``with_offset``; a null value
    gives null text.  Nothing is parsed or trimmed.
    """
    text = utf8_text("value")
    if with_offset:
        text = F.when(F.col("value").isNotNull(),
                      F.concat(F.lit("offset: "), F.col("offset").cast("string"),
                               F.lit("; value: "), text))
    return records.select("topic", "partition", "offset", text.alias("text"))


def parse_records(records: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Attach the parsed envelope (``env``) and a quarantine ``reason``.

    ``topics`` narrows the scan to the topics that carry the wanted tables;
    the filter is on a plain column, so it reaches the parquet reader and the
    other topics are never decoded.

    The envelope is produced by a generator (``explode`` of a one-element
    array): filters on its fields then stay above it, so each value is
    parsed once instead of once per filter reference.
    """
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    env = parsed_once(parse_envelope(utf8_text("value"))).alias("env")
    return (records.select("*", env)
            .withColumn("reason", quarantine_reason("value", "env")))


def changes(records: DataFrame, table: CapturedTable | None = None,
            distinct: bool = True, with_diff: bool = False,
            extra: Iterable[str] = ()) -> DataFrame:
    """Normalized change records of usable, non-tombstone envelopes.

    ``table`` keeps only that captured table (exact ``source.table`` match,
    after a pushed-down topic filter).  ``distinct`` collapses redelivered
    copies: rows sharing a ``seq`` are whole-row copies, so the dedup runs on
    the raw, narrow projection before parsing (partial aggregation on the map
    side; each kept value is parsed once).  ``extra`` names raw record
    columns to carry along (e.g. ``key``, ``ts``).
    """
    extra = list(extra)
    if table is not None:
        records = records.where(F.col("topic") == table.topic)
    raw = records.where(F.col("value").isNotNull()).select("seq", "topic", "value", *extra)
    raw = dedup_seq(raw) if distinct else spread(raw)
    out = parse_records(raw).where(F.col("reason").isNull())
    if table is not None:
        out = out.where(F.col("env.source.table") == table.table)
    cols = [F.col("seq"),
            F.col("env.source.ts_ms").alias("mt"),
            F.col("env.source.db").alias("db"),
            F.col("env.source.schema").alias("sm"),
            F.col("env.source.table").alias("tb"),
            F.col("env.op").alias("op"),
            F.col("env.before").alias("before"),
            F.col("env.after").alias("after")]
    cols += [F.col(c) for c in extra]
    out = out.select(*cols)
    if with_diff:
        out = out.withColumn("diff_field", changed_fields("op", "before", "after"))
    return out


def _wire_type(dtype: T.DataType) -> str:
    # Dates travel as epoch day numbers.
    return "int" if isinstance(dtype, T.DateType) else dtype.simpleString()


def typed_table_changes(records: DataFrame, table: CapturedTable, distinct: bool = True,
                        extra: Iterable[str] = ()) -> DataFrame:
    """Changes of one table with ``before``/``after`` parsed straight into
    the table's typed struct.

    For jobs that do not need the list of changed fields (mirrors, period
    averages) this skips the variant map: JSON numbers go directly into
    exact decimals and integers, which is cheaper per record and yields a
    smaller generated plan.  A value that does not fit its column becomes
    null.  Output columns match :func:`changes` followed by
    :func:`typed_changes`.
    """
    extra = list(extra)
    wire = ", ".join(f"`{f.name}`: {_wire_type(f.dataType)}" for f in table.columns.fields)
    ddl = (f"before struct<{wire}>, after struct<{wire}>, "
           "source struct<connector:string,db:string,schema:string,`table`:string,ts_ms:bigint>, "
           f"op string, {CORRUPT} string")
    recs = records.where((F.col("topic") == table.topic) & F.col("value").isNotNull())
    raw = recs.select("seq", "topic", "value", *extra)
    raw = dedup_seq(raw) if distinct else spread(raw)
    env = parsed_once(F.from_json(utf8_text("value"), ddl,
                                  {"columnNameOfCorruptRecord": CORRUPT})).alias("env")
    # A value that does not fit its column also marks the record; only text that is no JSON drops it.
    usable = F.col(f"env.{CORRUPT}").isNull() | F.try_parse_json(F.col(f"env.{CORRUPT}")).isNotNull()
    parsed = raw.select("seq", *extra, env).where(
        usable & F.col("env.op").isin(OPS)
        & (F.col("env.source.table") == table.table))

    def image(side):
        img = F.col(f"env.{side}")
        fields = []
        for f in table.columns.fields:
            v = img[f.name]
            fields.append((F.date_from_unix_date(v) if isinstance(f.dataType, T.DateType) else v)
                          .alias(f.name))
        return F.when(img.isNotNull(), F.struct(*fields)).alias(side)

    return parsed.select("seq", F.col("env.source.ts_ms").alias("mt"),
                         F.col("env.source.db").alias("db"), F.col("env.source.schema").alias("sm"),
                         F.col("env.source.table").alias("tb"), F.col("env.op").alias("op"),
                         image("before"), image("after"), *extra)


def dedup_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``.

    Rows sharing a seq are whole-row copies, so this is a ``distinct`` over
    the (narrow) projection: a hash aggregate keyed on the row bytes, with
    partial dedup before the shuffle.  ``dropDuplicates(["seq"])`` would
    carry variable-width columns in ``first()`` buffers and fall back to a
    sort-based aggregate.
    """
    return df.distinct()


def typed_changes(chg: DataFrame, table: CapturedTable) -> DataFrame:
    """Replace the ``before``/``after`` maps by structs of the table's schema."""
    return (chg.withColumn("before", typed_image("before", table.columns))
               .withColumn("after", typed_image("after", table.columns)))


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose value is not a usable envelope, one row per seq.

    Columns: ``seq, topic, partition, offset, reason, value``.  A tombstone is
    usable; invalid UTF-8 alone is not a reason (bytes are replaced).
    """
    raw = dedup_seq(records.select("seq", "topic", "partition", "offset", "value"))
    bad = parse_records(raw).where(F.col("reason").isNotNull())
    return bad.select("seq", "topic", "partition", "offset", "reason", "value")
