"""Text expressions: UTF-8 decoding and the word jobs' tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD.

    A null value stays null.
    """
    return F.make_valid_utf8(F.col(col) if isinstance(col, str) else col)


def tokens(line: Column | str) -> Column:
    """Split a line into words the way the word jobs do.

    * an empty line gives one empty token;
    * trailing spaces (U+0020 only) are dropped, so a line of spaces gives none;
    * the rest is split at every single space: a leading space, or each extra
      space of a run, yields an empty token;
    * tabs, carriage returns and all other characters stay inside tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)  # strips U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
