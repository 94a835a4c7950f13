"""Small planning helpers shared by operators and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The check counts the (small, configuration-sized) frame once; above the
    bound the frame is returned as is and the join shuffles instead.
    Streaming frames are never counted.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
