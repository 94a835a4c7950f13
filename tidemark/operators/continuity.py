"""What was known of a row before each of its changes: continuity checks and as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.episodes import row_key
from tidemark.operators.mirror import SNAPSHOT_SEQ
from tidemark.operators.ordered import scan


def image_digest(image: Column) -> Column:
    """A number that is equal for equal row images.

    Numbers are compared by value, texts exactly; an absent field equals a null one.
    """
    def plain(value: Column) -> Column:
        number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        exact = F.try_variant_get(value, "$", "decimal(38,10)").cast("string")
        return F.when(number & exact.isNotNull(), exact).otherwise(F.to_json(value))

    fields = F.map_entries(F.map_filter(image, lambda _, value: ~F.is_variant_null(value)))
    return F.xxhash64(F.array_sort(F.transform(fields, lambda e: F.struct(e["key"], plain(e["value"])))))


def snapshot_rows(snapshot: DataFrame, table: str, key: str) -> DataFrame:
    """Rows of a stored table in the form of :func:`row_changes`, ahead of every change.

    Dates become epoch days, as in the feed.
    """
    dates = {name for name, kind in snapshot.dtypes if kind == "date"}
    image = F.from_json(F.to_json(F.struct(*(
        (F.unix_date(c) if c in dates else F.col(c)).alias(c) for c in snapshot.columns))), "map<string,variant>")
    return snapshot.select(
        F.lit(table).alias("tb"), F.col(key).cast("string").alias("row_key"), F.lit(SNAPSHOT_SEQ).alias("seq"),
        F.lit("r").alias("op"), F.lit(None).cast("long").alias("old"), image_digest(image).alias("new"))


def row_changes(changes: DataFrame) -> DataFrame:
    """``tb, row_key, seq, op`` and digests of the images: ``old`` as the change found the row, ``new`` as it left it.

    Truncates have no ``row_key``.  Other changes whose row has no id are left out.
    """
    before, after = (F.when(F.col(c).isNotNull(), image_digest(F.col(c))) for c in ("before", "after"))
    rows = changes.select(
        "tb", F.when(F.col("op") != "t", row_key()).alias("row_key"), "seq", "op",
        F.when(F.col("op") == "r", after).when(F.col("op") != "c", before).alias("old"),
        F.when(F.col("op").isin("c", "r", "u"), after).alias("new"))
    return rows.where(F.col("row_key").isNotNull() | (F.col("op") == "t")).distinct()


def broken_chains(rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Changes that do not follow on from what is known of their row: an earlier change must be missing.

    A change breaks the chain if it inserts a row that is there, if it updates,
    deletes or reads one that is not, or if it found the row different from how
    the previous change left it.  It is applied all the same.  ``rows`` is as
    :func:`row_changes` gives it, ``snapshot`` as :func:`snapshot_rows` does.  Returns ``seq, tb, row_key, op`` and
    ``prev_seq``, the row's previous change (null if there is none).
    """
    rows = scan(rows, ["tb"], ["seq"], {"truncates": ("count", F.when(F.col("row_key").isNull(), 1))})
    rows = rows.where("row_key is not null").unionByName(snapshot.withColumn("truncates", F.lit(0).cast("long")))
    before = Window.partitionBy("tb", "row_key").orderBy("seq")
    rows = rows.withColumn("last", F.lag(F.struct("seq", "op", "new", "truncates")).over(before))
    present = F.coalesce((F.col("last.op") != "d") & (F.col("last.truncates") == F.col("truncates")), F.lit(False))
    differs = F.coalesce(F.col("old") != F.col("last.new"), F.lit(False))
    broken = F.when(F.col("op") == "c", present).otherwise(~present | differs)
    return rows.where((F.col("seq") != SNAPSHOT_SEQ) & broken).select(
        "seq", "tb", "row_key", "op", F.when(F.col("last.seq") != SNAPSHOT_SEQ, F.col("last.seq")).alias("prev_seq"))


def with_last_known(events: DataFrame, facts: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Add to every event, as the struct ``known``, the last earlier fact with exactly the same ``key``.

    ``facts`` has ``key``, ``order`` and further columns.  ``known`` is null
    where there is no earlier fact, or no key.  The last fact is carried forward
    within blocks of the order, so no pair of event and fact is formed that does
    not end up in the result, and a key with many events is split.
    """
    known = F.struct(order, *(c for c in facts.columns if c not in (key, order)))
    # Null keys would be lost in a join; a sign in front tells them from the others.
    sign = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("_sign")
    both = events.select(F.col(order).alias("_at"), sign, F.struct(*events.columns).alias("_event")).unionByName(
        facts.select(F.col(order).alias("_at"), sign, known.alias("_fact")), allowMissingColumns=True)
    carried = scan(both, ["_sign"], ["_at"], {"known": ("max", F.when(F.col("_sign") != "", F.col("_fact")))}, inclusive=False)
    return carried.where("_event is not null").select("_event.*", "known")
