"""Group documents whose sets of word shingles are nearly the same.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join finds every such link between different sets,
treating small and large sets apart:

* Small sets are linked when they share a subset of the size that the threshold
  asks for.  Each lists its subsets of those sizes, and equal subsets meet.
* Large sets have too many subsets.  They meet in inverted lists of single
  shingles instead.  A first round over short prefixes of all sets drops those
  that have too few shingles in common with any other.  For the rest, the
  rarest shingles serve as list entries, so that passages shared by many
  documents bring nobody together.  What meets is then compared in full.

The boundary lies where listing subsets would make more rows than the shingles.

Equal sets are merged at the start, so copies cost nothing later on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, rows_with
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mixed, shingle_set

#: Shingles are tested for being very common on about this many sets; they are if so many of those hold them.
COMMON_SAMPLE, COMMON_SETS = 2_000, 5
#: Sets are compared in blocks of at most about this many sets, or shingles in all.
BLOCK_SETS = 500
BLOCK_SHINGLES = 1_000_000


def shared_needed(a, b, percent: int):
    """Shingles that sets of sizes ``a`` and ``b`` must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set of ``n`` shingles can share with a linked one."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({shared_needed(n, m, percent) for m in partners if shared_needed(n, m, percent) <= min(n, m)})


@lru_cache
def boundary(percent: int) -> int:
    """Largest size of a small set: up to it, subsets make at most two rows per shingle."""
    n = 1
    while sum(comb(n + 1, c) for c in subset_sizes(n + 1, percent)) <= 2 * (n + 1):
        n += 1
    return n


def short_prefix(n, percent: int):
    """Of linked sets in one order, the first so many shingles have one in common."""
    return n - -(-percent * n // 100) + 1


def long_prefix(n, percent: int):
    """A third longer, so that linked sets have several in common."""
    return np.maximum(short_prefix(n, percent), -(-n * (100 - percent) * 4 // 300))


@lru_cache(100_000)
def least_common(n: int, percent: int) -> int:
    """Shingles in its long prefix that a set of ``n`` has in common with that of any linked set."""
    m = np.arange(-(-percent * n // 100), 100 * n // percent + 1)
    rest = np.maximum(n - long_prefix(n, percent), m - long_prefix(m, percent))
    return max(1, int((shared_needed(n, m, percent) - rest).min()))


def subsets(shingles: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Numbers and sizes of a small set's subsets."""
    values = [int(x) for x in mixed(shingles + np.uint64(1))]
    total, keys, sizes = sum(values), [], []
    for size in subset_sizes(len(values), percent):
        for left_out in combinations(values, len(values) - size):
            keys.append((total - sum(left_out) + size * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63))
            sizes.append(size)
    return keys, sizes


def _lists(parts: list) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate([np.asarray(p, np.int64) for p in parts]) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _short(x: np.ndarray) -> np.ndarray:
    """Shingles as numbers of 40 bits, for lists in which a mix-up only costs a comparison."""
    return (x >> np.uint64(24)).view(np.int64)


def _set_id(x: np.ndarray) -> bytes:
    """16 bytes that tell a set from all others."""
    return b"%d" % len(x) + x.sum().tobytes() + mixed(x).sum().tobytes()


def describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): a number for the row, the set's id and size, how
    many shingles its long prefix has in common with that of any linked set, and the subsets of a small set."""
    small = boundary(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch.column(1)]
            found = [subsets(x, percent) if 0 < len(x) <= small else ((), ()) for x in sets]
            node = np.arange(row, row + len(sets))
            row += len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(node), pa.array(map(_set_id, sets), pa.binary()),
                 pa.array(map(len, sets), pa.int64()),
                 pa.array([least_common(len(x), percent) if len(x) else 0 for x in sets], pa.int64()),
                 _lists([keys for keys, _ in found]),
                 _lists([sizes for _, sizes in found])],
                ["doc_id", "node", "set_id", "n", "least", "subsets", "sizes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, node long, set_id binary, n long, least long, "
                                "subsets array<long>, sizes array<long>")


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_id`` of every set that can be linked with a large one, and the long ``prefix`` of its shingles."""
    large = -(-percent * (boundary(percent) + 1) // 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for x in (shingle_set(text.as_py(), size) for text in batch.column(0)) if len(x) >= large]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_id, sets), pa.binary()),
                 _lists([_short(x[:int(long_prefix(len(x), percent))]) for x in sets])],
                ["set_id", "prefix"])

    return docs.select("text").mapInArrow(run, "set_id binary, prefix array<long>")


def small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets that share a subset of the needed size.

    Where any two holders of a subset are linked, both are linked with its
    smallest holder, so each holder is tested against that one only.
    """
    held = sets.select("node", "n", F.explode(F.arrays_zip("subsets", "sizes")).alias("s")).select(
        "node", "n", F.col("s.subsets").alias("key"), F.col("s.sizes").alias("size"))
    first = held.groupBy("key").agg(F.min(F.struct("n", "node")).alias("first"))
    return held.join(first, "key").where(
        (F.col("node") != F.col("first.node"))
        & ((100 + percent) * F.col("size") >= percent * (F.col("n") + F.col("first.n")))
    ).select(F.col("node").alias("a"), F.col("first.node").alias("b"))


def shared_entries(entries: DataFrame, common: DataFrame) -> DataFrame:
    """The ``entries`` (``node``, ``key``) whose key several nodes have, with the number of ``sets`` that have it.

    Keys that are very ``common`` are shared for certain.  They are dealt out at
    random and get the largest number, so that no task must hold all rows of one.
    There are at most :data:`COMMON_SAMPLE` / :data:`COMMON_SETS` sets' worth of them.
    """
    salted = entries.join(F.broadcast(common.select("key", F.lit(True).alias("often"))), "key", "left").withColumn(
        "salt", F.when(F.col("often"), F.pmod(F.xxhash64("node"), F.lit(4096))).otherwise(-1))
    sets = F.count("*").over(Window.partitionBy("key", "salt"))
    return (salted.withColumn("sets", F.when(F.col("salt") >= 0, F.lit((1 << 62))).otherwise(sets))
            .where("sets > 1").select("node", "key", "sets"))


def common_keys(entries: DataFrame) -> DataFrame:
    """Keys that occur repeatedly among the entries of a sample of sets."""
    return materialize(entries.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON_SETS).select("key"))


def likely_members(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Nodes of the sets whose prefix shares enough shingles with those of other sets."""
    step = max(1, sets.count() // COMMON_SAMPLE)
    sample = prefixes(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0), size, percent)
    common = common_keys(sample.dropDuplicates(["set_id"]).select(F.explode("prefix").alias("key")))
    prefix = prefixes(docs, size, percent).groupBy("set_id").agg(F.min("prefix").alias("prefix"))
    entries = prefix.join(sets.select("set_id", "node"), "set_id").select("node", F.explode("prefix").alias("key"))
    shared = shared_entries(entries, common).groupBy("node").agg(F.count("*").alias("common"))
    return shared.join(sets.select("node", "least"), "node").where("common >= least").select("node")


def full_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``node``, ``n`` and all ``shingles`` of the ``members`` (``doc_id``, ``set_id``, ``node``)."""
    texts = rows_with(docs, members, "doc_id").select("text", "node", "set_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for text, node, set_id in zip(*batch.columns, strict=True):
                x = shingle_set(text.as_py(), size)
                if _set_id(x) == set_id.as_py():  # else another row with the same document id
                    nodes.append(node.as_py())
                    sets.append(x.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(map(len, sets), pa.int64()), _lists(sets)],
                ["node", "n", "shingles"])

    return texts.mapInArrow(run, "node long, n long, shingles array<long>")


def meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all sets which meet in an inverted list of a rare shingle."""
    entries = sets.select("node", F.explode("shingles").alias("key")).withColumn("key", F.shiftrightunsigned("key", 24))
    sizes = materialize(sets.select("node", "n"))
    step = max(1, sizes.count() // COMMON_SAMPLE)
    common = common_keys(entries.where(F.pmod(F.xxhash64("node"), F.lit(step)) == 0))
    common = shared_entries(entries, common).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("sets", "key"))).alias("common")).join(sizes, "node")
    # Shingles of one set alone come first in the order from rare to frequent and need no list.
    prefix = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1 - (F.col("n") - F.size("common"))
    lists = common.where(prefix > 0).select(
        "node", F.explode(F.slice("common", F.lit(1), prefix.cast("int"))).alias("c")).select("node", "c.key")
    lists = materialize(lists)
    first = lists.groupBy("key").agg(F.min("node").alias("b"))
    return lists.join(first, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def link_block(shingles: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets, the first one that it is connected with by links."""
    n = np.array([len(x) for x in shingles])
    owner = np.repeat(np.arange(len(n)), n)
    _, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    again = count[column] > 1
    owner, column = owner[again], (np.cumsum(count > 1) - 1)[column[again]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(n), len(n)), np.float32)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(n), width), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    linked = 100 * common.astype(np.int64) >= percent * (n[:, None] + n[None, :] - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = np.arange(len(n))
    while True:
        lower = np.where(linked, label[None, :], len(n)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def large_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the large sets as the threshold asks.  Sets that meet are compared in blocks."""
    groups = connected_components(meetings(sets, percent))
    sets = sets.join(groups, "node")
    blocks = sets.groupBy("root").agg(F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES),
                                                 F.ceil(F.count("*") / BLOCK_SETS)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = sets.join(blocks, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         "node", "shingles")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        first = link_block(group["shingles"].tolist(), percent)
        nodes = group["node"].to_numpy()
        away = first != np.arange(len(first))
        return pd.DataFrame({"a": nodes[away], "b": nodes[first[away]]})

    return dealt.groupBy("root", "i", "j").applyInPandas(run, "a long, b long")


def near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """Group documents by links between their sets of ``size``-word shingles.

    Documents are linked from a Jaccard similarity of ``percent`` / 100 on.
    Letters A to Z count in lower case.  Returns for every row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that is reachable by
    links.  A text of fewer than ``size`` words is one shingle.  Null texts and
    texts without words have no shingles and are linked with nothing.  Rows
    that repeat an id are compared one by one.  Long texts that occur only in
    rows without an id are linked with nothing but their copies.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(describe(docs, size, percent))
    sets = materialize(rows.where("n > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node", "n", "least", "subsets", "sizes")).alias("s"),
        F.count("*").alias("copies")).select("set_id", "s.*", "copies").drop("unnamed"))
    members = materialize(sets.join(likely_members(docs, sets, size, percent), "node").select("doc_id", "set_id", "node"))
    large = materialize(full_sets(docs, members, size))
    groups = connected_components(small_links(sets, percent).union(large_links(large, percent)))
    named = sets.join(groups, "node", "left").where("copies > 1 or root is not null").select(
        "set_id", "doc_id", F.coalesce("root", "node").alias("root"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "root").select("set_id", "component_id")
    return rows.select("doc_id", "set_id", "n").join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
