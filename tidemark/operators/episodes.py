"""How long rows of captured tables were beyond a threshold rule.

An alert says that a value is beyond a rule; an episode says since when, and
when the row came back.  The rules that a row breaches after each change are
compared with those after its previous change.  A truncate ends the episodes of
every row of its table: a running count of truncates tells the rows' changes
apart, so no row is joined with more than one truncate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import field_as_double
from tidemark.operators.ordered import scan
from tidemark.sources.captured import CAPTURED

EPISODE = "struct<rule_id:int,opened_seq:bigint,opened_ms:bigint>"


def row_key() -> Column:
    """The id of a change's row as text: that of the new row, or of the deleted one."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    key = reduce(lambda other, table: F.when(F.col("tb") == table.table, F.lit(table.key)).otherwise(other),
                 CAPTURED.values(), F.lit(None).cast("string"))
    return F.try_variant_get(F.try_element_at(image, key), "$", "string")


def breached_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """``tb, row_key, seq, ms, rules`` for each change of a table that has rules: those it leaves the row beyond.

    Truncates have no ``row_key``.  Other changes whose row has no id are left out.
    """
    watched = rules.groupBy("tb").agg(F.collect_list(F.struct("rule_id", "field", "sign", "threshold")).alias("watched"))

    def beyond(rule: Column) -> Column:
        value, threshold = field_as_double("after", rule["field"]), rule["threshold"]
        return (F.map_contains_key("after", rule["field"]) & ~F.isnan(value) & ~F.isnan(threshold)
                & (((rule["sign"] == "g") & (value > threshold)) | ((rule["sign"] == "l") & (value < threshold))))

    found = F.when(F.col("op").isin("c", "r", "u") & F.col("after").isNotNull(), F.transform(
        F.filter("watched", beyond), lambda rule: rule["rule_id"])).otherwise(F.array().cast("array<int>"))
    rows = changes.join(watched, "tb").select(
        "tb", F.when(F.col("op") != "t", row_key()).alias("row_key"), "seq", F.col("mt").alias("ms"), found.alias("rules"), "op")
    # Copies of a change are removed only now, when nothing of its row travels along.
    return rows.where(F.col("row_key").isNotNull() | (F.col("op") == "t")).drop("op").distinct()


def episodes(states: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Episodes that open, close or stay open in ``states``, as :func:`breached_rules` gives them.

    ``earlier`` holds what was known of rows before: ``tb, row_key, seq`` of
    their last change and the episodes ``open`` then (:data:`EPISODE`).

    Returns ``tb, row_key, rule_id, opened_seq, opened_ms, closed_seq,
    closed_ms`` (the last two null while open) and ``known``: open already in
    ``earlier``.
    """
    rows = states.withColumn("open", F.lit(None).cast(f"array<{EPISODE}>"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(
            "tb", "row_key", "seq", F.lit(None).cast("long").alias("ms"),
            F.transform("open", lambda e: e["rule_id"]).alias("rules"), "open"))
    rows = scan(rows, ["tb"], ["seq"], {"truncates": ("count", F.when(F.col("row_key").isNull(), 1))})
    emptied = rows.where("row_key is null").select(
        "tb", (F.col("truncates") - 1).alias("truncates"), F.col("seq").alias("emptied_seq"), F.col("ms").alias("emptied_ms"))

    of_row = Window.partitionBy("tb", "row_key", "truncates")
    before = F.coalesce(F.lag("rules").over(of_row.orderBy("seq")), F.array().cast("array<int>"))
    began = F.transform(F.array_except("rules", "before"), lambda r: F.struct(r.alias("rule_id"), F.lit(True).alias("begins")))
    ended = F.transform(F.array_except("before", "rules"), lambda r: F.struct(r.alias("rule_id"), F.lit(False).alias("begins")))
    turns = rows.where("row_key is not null").withColumn("before", before).withColumn(
        "turn", F.explode(F.concat(began, ended))).select("*", "turn.*")
    of_rule = Window.partitionBy("tb", "row_key", "truncates", "rule_id").orderBy("seq")
    turns = turns.withColumns({"closed_seq": F.lead("seq").over(of_rule), "closed_ms": F.lead("ms").over(of_rule),
                               "known": F.col("open").isNotNull()})
    since = F.try_element_at(F.filter("open", lambda e: e["rule_id"] == F.col("rule_id")), F.lit(1))
    ends = F.col("closed_seq").isNotNull()
    return turns.where("begins").join(emptied, ["tb", "truncates"], "left").select(
        "tb", "row_key", "rule_id", F.coalesce(since["opened_seq"], "seq").alias("opened_seq"),
        F.when(F.col("known"), since["opened_ms"]).otherwise(F.col("ms")).alias("opened_ms"),
        F.when(ends, F.col("closed_seq")).otherwise(F.col("emptied_seq")).alias("closed_seq"),
        F.when(ends, F.col("closed_ms")).otherwise(F.col("emptied_ms")).alias("closed_ms"), "known")
