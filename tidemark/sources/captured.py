"""Declarations of the captured tables: schema, key, source and topic.

The feed carries row images as JSON; these declarations say how to type them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class CapturedTable:
    """A table whose changes arrive on a topic."""

    db: str
    schema: str | None       # None for sources without schemas (MySQL)
    table: str
    key: str
    columns: T.StructType    # typed row image
    topic: str

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.columns.fields)


def _struct(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FUND_QUOTE = CapturedTable(
    "fundb", "public", "fund_quote", "quote_id",
    _struct(("quote_id", T.LongType()), ("fund_code", T.StringType()),
            ("quote_date", T.DateType()), ("net_value", T.DecimalType(18, 4))),
    "pg.public.fund_quote")

SCORE_SHEET = CapturedTable(
    "fundb", "exam", "score_sheet", "sheet_id",
    _struct(("sheet_id", T.LongType()), ("student", T.StringType()),
            ("math", T.IntegerType()), ("chinese", T.IntegerType()),
            ("total", T.IntegerType())),
    "pg.exam.score_sheet")

TALLY = CapturedTable(
    "fundb", "public", "tally", "tally_id",
    _struct(("tally_id", T.LongType()), ("value", T.StringType()),
            ("counts", T.IntegerType())),
    "pg.public.tally")

FUND_INFO = CapturedTable(
    "fundmeta", None, "fund_info", "fund_code",
    _struct(("fund_code", T.StringType()), ("fund_name", T.StringType()),
            ("launch_date", T.DateType()), ("fee_rate", T.DecimalType(6, 4))),
    "my.fundmeta.fund_info")

CAPTURED = {t.table: t for t in (FUND_QUOTE, SCORE_SHEET, TALLY, FUND_INFO)}
