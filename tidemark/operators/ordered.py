"""Per-key scans in a fixed order (running counts, sums, maxima), split for skew.

A plain ``sum(...).over(partitionBy(key).orderBy(seq))`` sends every row of
a key to one task; when one device or word holds a large share of the rows,
that task holds it all.  :func:`scan` instead cuts each key's rows into
blocks of the ordering column (``order div width``):

1. a window per ``(key, block)`` gives the running value inside the block;
2. an aggregate per ``(key, block)`` gives each block's total (partial
   aggregation before the shuffle, one row per block after it);
3. a window over those block rows per key gives the total of all earlier
   blocks;
4. an equi-join on ``(key, block)`` combines the two.

Every step is bounded by the block width, not by the size of a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_BLOCK_WIDTH = None      # derive from the data (see block_width_for)
ROWS_PER_BLOCK = 1 << 16


def block_width_for(df: DataFrame, col: str, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """A block width giving about ``rows_per_block`` rows per block overall.

    One small aggregate (min, max, count of a pruned column) sizes the
    blocks from the data, so dense arrival numbers and sparse log positions
    alike give blocks of bounded size -- and a hot key, which can hold at
    most all rows of a block, never more than that per task.
    """
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if r is None or r["n"] == 0 or r["lo"] is None:
        return 1
    span = int(r["hi"]) - int(r["lo"]) + 1
    return max(1, -(-span * rows_per_block // int(r["n"])))

_FUNCS = {"sum": F.sum, "count": F.count, "max": F.max}


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
         aggs: Mapping[str, tuple[str, Column]], block_width: int | None = DEFAULT_BLOCK_WIDTH,
         inclusive: bool = True) -> DataFrame:
    """Add one column per entry of ``aggs`` (``name -> (kind, expr)``, kind
    ``sum``, ``count`` or ``max``): the aggregate of ``expr`` over the rows
    of the same key that come before the row in ``order`` -- the row itself
    included when ``inclusive``.  Sums and counts of no rows are 0; a max of
    no rows is null.

    The first ``order`` column must be integral; it defines the blocks
    (``block_width`` units each; by default sized from the data).  Ties on
    the full ``order`` are broken arbitrarily.
    """
    keys, order = list(keys), list(order)
    if block_width is None:
        block_width = block_width_for(df, order[0])
    blk = "_blk"
    base = df.withColumn(blk, F.floor(F.col(order[0]) / F.lit(block_width)).cast("long"))
    for name, (_, expr) in aggs.items():
        base = base.withColumn(f"_x_{name}", expr)

    upper = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*keys, blk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    local = base
    for name, (kind, _) in aggs.items():
        local = local.withColumn(f"_l_{name}", _FUNCS[kind](f"_x_{name}").over(w_local))

    blocks = base.groupBy(*keys, blk).agg(
        *[_FUNCS[kind](f"_x_{name}").alias(f"_b_{name}") for name, (kind, _) in aggs.items()])
    w_prev = (Window.partitionBy(*keys).orderBy(blk)
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = []
    for name, (kind, _) in aggs.items():
        f = F.max if kind == "max" else F.sum
        prev.append(f(f"_b_{name}").over(w_prev).alias(f"_o_{name}"))
    offsets = blocks.select(*keys, blk, *prev)

    out = local.join(offsets, [*keys, blk])
    for name, (kind, _) in aggs.items():
        o, l_ = F.col(f"_o_{name}"), F.col(f"_l_{name}")
        if kind == "max":
            val = F.greatest(o, l_)
        else:
            val = F.coalesce(o, F.lit(0)) + F.coalesce(l_, F.lit(0))
        out = out.withColumn(name, val)
    drop = [blk] + [f"_{p}_{n}" for n in aggs for p in ("x", "l", "o")]
    return out.drop(*drop)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   sums: Sequence[str] = (), block_width: int | None = DEFAULT_BLOCK_WIDTH,
                   rn: str = "rn") -> DataFrame:
    """Add ``rn`` (1-based position in the key, in ``order``) and, for each
    column ``c`` of ``sums``, ``c_total`` (running sum of non-null values,
    0 when none) and ``c_count`` (running count of non-null values)."""
    aggs: dict[str, tuple[str, Column]] = {rn: ("count", F.lit(1))}
    for c in sums:
        aggs[f"{c}_total"] = ("sum", F.coalesce(F.col(c), F.lit(0)))
        aggs[f"{c}_count"] = ("count", F.col(c))
    out = scan(df, keys, order, aggs, block_width)
    return out.withColumn(rn, F.col(rn).cast("long"))
