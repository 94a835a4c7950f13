"""Mix the documents of several sources so that each source gives a target amount of words.

Each source has a weight and a target share.  A source's documents are all
wanted equally often, ``target / size`` times.  The whole part of that number
is taken as it is.  The fraction is settled by pivotal rounding: two
fractional documents exchange words at random until one of them is wholly in
or wholly out, and the other one goes on to the next exchange.  An exchange
keeps the number of words and every document's chance, so a source's total can
only miss its target by what its last open document holds.

The exchanges form a tree.  Documents are dealt into blocks of bounded size,
each block leaves one open document, and those are dealt into blocks again.  A
source of any size is thus spread over as many tasks as it has blocks.

Very long documents are settled first, and the words by which they miss their
target are passed on to the shorter ones, so that a total ends near its target
also where a few documents hold most of a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, unit_draw, word_count

#: Documents are settled in blocks of about this many.
BLOCK = 256
#: Documents above these shares of their source's words are settled first, in this order.
BANDS = (0.05, 0.005, 0.0)


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of every source of ``sizes`` (``source``, ``size``).

    Sources take the ``weights`` in turn by code point order, null last, and
    share ``share`` times all words by weight.  No target exceeds ``most``
    times its source's words; what is cut off there is shared by the others.

    Sorted by words per weight, the sources that stop at their limit come
    first, so one running total finds the level at which the others share.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                              F.pmod(F.col("_n") - 1, F.lit(len(weights))).cast("int") + 1))
               .withColumn("_limit", most * F.col("source_size")))
    upward = Window.orderBy(F.col("_limit") / F.col("_w"), "_n")
    below = upward.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(below), F.lit(0.0))
    heavy = F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(below), F.lit(0.0))
    level = sources.withColumn("_level", left / heavy)
    open_ = F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.col("_level"))
    return (level.withColumn("_level", F.max(open_).over(whole))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("_level") * F.col("_w"), F.col("_limit")), F.col("_limit"))
                    .alias("target")))


def _exchange(held: Column, other: Column) -> Column:
    """Let two documents exchange words until one is settled; keep the other open.

    ``held`` is the state of a block: the settled documents and the open one.
    ``mass`` is the number of words wanted from a document, from 0 to its size.
    """
    one, two = held["open"], other
    to_fill_one = F.least(one["size"] - one["mass"], two["mass"])
    to_fill_two = F.least(one["mass"], two["size"] - two["mass"])
    up = two["draw"] * (to_fill_one + to_fill_two) < to_fill_two
    first = F.when(up, one["size"] - one["mass"] <= two["mass"]).otherwise(
        one["mass"] <= two["size"] - two["mass"])
    taken = up == first

    def settle(s: Column) -> Column:
        done = F.when(s["first"], one).otherwise(two)
        stay = F.when(s["first"], two).otherwise(one)
        mass = one["mass"] + two["mass"] - F.when(s["taken"], done["size"]).otherwise(0.0)
        return F.struct(
            F.concat(held["done"], F.array(done.withField("mass", F.when(s["taken"], done["size"]).otherwise(0.0))))
            .alias("done"),
            stay.withField("mass", F.greatest(F.lit(0.0), F.least(stay["size"], mass))).alias("open"))

    return F.transform(F.array(F.struct(first.alias("first"), taken.alias("taken"))), settle)[0]


def _settle(items: DataFrame, blocks: Column, seed: int) -> DataFrame:
    """One level of the tree: (``source``, ``done``, ``open``) of each block of ``items``."""
    item = F.struct("key", "doc", "size", "mass", unit_draw(F.col("key"), F.lit(seed)).alias("draw"))
    grouped = (items.groupBy("source", F.pmod(F.xxhash64("key", F.lit(seed + 1)), blocks).alias("_block"))
               .agg(F.array_sort(F.collect_list(item)).alias("items")))
    start = F.struct(F.slice("items", 1, 0).alias("done"), F.col("items")[0].alias("open"))
    rest = F.slice("items", F.lit(2), F.size("items"))
    return grouped.select("source", F.aggregate(rest, start, _exchange).alias("s")).select("source", "s.*")


def take_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Whole copies to take of each document, near its source's target.

    ``docs`` has ``doc`` (any struct, returned as it is), ``key`` (a number that
    tells documents apart), ``source``, ``size``, ``source_size`` and ``target``.
    Returns ``doc``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    Documents without words are taken 0 times.  Reruns give the same copies.
    """
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    docs = docs.withColumn("_whole", F.floor(wanted + 1e-12)).withColumn("_part", F.greatest(
        wanted - F.col("_whole"), F.lit(0.0)))
    of_source = ["source", "source_size", "target", "_whole", "_part"]
    sources = materialize(docs.groupBy(*of_source).agg(F.count("*").alias("_rows")))
    largest = sources.agg(F.max("_rows")).first()[0] or 1
    settled = []
    missed = sources.select("source", F.lit(0.0).alias("_missed"))
    above = math.inf
    for band, share in enumerate(BANDS):
        size = F.col("size").cast("double")
        rows = docs.where((size > 0) & (size > share * F.col("source_size"))
                          & (size <= above * F.col("source_size") if above < math.inf else F.lit(True)))
        held = rows.groupBy(F.col("source").alias("_s")).agg(F.sum(size).alias("_held"))
        levels = (sources.join(missed.withColumnRenamed("source", "_m"), F.col("source").eqNullSafe(F.col("_m")))
                  .join(held, F.col("source").eqNullSafe(F.col("_s")))
                  .select(F.col("source").alias("_s"), "_rows", F.greatest(F.lit(0.0), F.least(
                      F.lit(1.0), F.col("_part") + F.col("_missed") / F.col("_held"))).alias("_p"), "_held",
                      (F.col("_part") * F.col("_held") + F.col("_missed")).alias("_due")))
        levels = materialize(levels)
        items = rows.join(levels, F.col("source").eqNullSafe(F.col("_s"))).select(
            "source", "key", "doc", size.alias("size"), (F.col("_p") * size).alias("mass"), "_rows")
        n = largest if share == 0 else min(largest, math.ceil(1 / share))
        blocks = F.greatest(F.lit(1), F.ceil(F.least(F.col("_rows"), F.lit(n)) / BLOCK))
        level = 0
        while True:
            done = materialize(_settle(items, blocks, seed + 100 * band + 2 * level))
            settled.append(done.select("source", F.explode("done").alias("d")))
            if n <= BLOCK:
                break
            n = math.ceil(n / BLOCK)
            items = done.select("source", "open.key", "open.doc", "open.size", "open.mass",
                                F.lit(n).cast("long").alias("_rows"))
            level += 1
        last = done.select("source", F.col("open").withField("mass", F.when(
            F.col("open.draw") * F.col("open.size") < F.col("open.mass"), F.col("open.size")).otherwise(0.0)).alias("d"))
        settled.append(last)
        if share > 0:
            got = settled[-1]
            for x in settled[-2 - level:-1]:
                got = got.unionByName(x)
            got = got.groupBy(F.col("source").alias("_g")).agg(F.sum("d.mass").alias("_got"))
            new = levels.join(got, F.col("_s").eqNullSafe(F.col("_g"))).select(
                F.col("_s").alias("_l"), (F.col("_due") - F.col("_got")).alias("_new"))
            missed = materialize(missed.join(new, F.col("source").eqNullSafe(F.col("_l")), "left").select(
                "source", F.coalesce("_new", "_missed").alias("_missed")))
        above = share
    rows = docs.where(F.col("size") <= 0).select("source", "doc", "size", F.lit(0.0).alias("mass"))
    for x in settled:
        rows = rows.unionByName(x.select("source", "d.doc", F.col("d.size").cast("long").alias("size"), "d.mass"))
    return (rows.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
            .select("doc", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("_whole") + (F.col("mass") > 0).cast("long"))
                    .otherwise(0).alias("copies")))


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=(5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Copies of each document to take so that its source comes near its target.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` and ``copies``.  Documents whose source is null form a source of
    their own.  Rows that repeat an id are documents of their own.  An empty
    table gives an empty result.  Other columns are not read.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_s")
    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("_s"))).select(
        F.struct("doc_id").alias("doc"), F.xxhash64("doc_id", F.lit(seed)).alias("key"),
        "source", "size", "source_size", "target")
    return take_copies(joined, seed).select("doc.doc_id", "source", "size", "source_size", "target", "copies")
