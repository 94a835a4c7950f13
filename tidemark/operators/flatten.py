"""Flatten nested JSON documents into one row per leaf.

A pattern names each nesting level: object levels put their key in a column
and descend; the last level is a leaf of type ``number``, ``string`` or
``boolean``.  The document is parsed once into nested ``map`` types (one per
object level) with a ``variant`` leaf, then exploded level by level -- all
JVM-side.  An empty object or a null branch gives no rows; a null leaf, or
the text ``"null"``, keeps its row with a null value.  Numbers stay exact
(``decimal(38,9)``); a string holding a number is read as that number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import parsed_once

NUMBER = "decimal(38,9)"


@dataclass(frozen=True)
class Pattern:
    """Level names from the outside in, and the leaf's column name and type."""

    levels: tuple[str, ...]
    leaf: str
    leaf_type: str = "number"

    def map_ddl(self) -> str:
        t = "variant"
        for _ in self.levels:
            t = f"map<string,{t}>"
        return t


def leaf_value(v: Column, leaf_type: str) -> Column:
    text = F.try_variant_get(v, "$", "string")
    is_null_text = text == F.lit("null")
    if leaf_type == "number":
        out = F.try_variant_get(v, "$", NUMBER)
    elif leaf_type == "boolean":
        out = F.lower(text) == F.lit("true")
    elif leaf_type == "string":
        out = text
    else:
        raise ValueError(f"unknown leaf type {leaf_type!r}")
    return F.when(~F.coalesce(is_null_text, F.lit(False)), out)


def flatten(docs: DataFrame, pattern: Pattern, json_col: str = "json",
            keep=("doc_id",)) -> DataFrame:
    """One row per leaf: ``keep`` columns, one column per level, the leaf."""
    cur = docs.select(*keep, parsed_once(F.from_json(json_col, pattern.map_ddl())).alias("_m"))
    done: list[str] = []
    for level in pattern.levels:
        cur = cur.select(*keep, *done, F.explode("_m").alias(level, "_m"))
        done.append(level)
    return cur.select(*keep, *done, leaf_value(F.col("_m"), pattern.leaf_type).alias(pattern.leaf))
