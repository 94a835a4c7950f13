"""Prefix trie of conversations: which of them begin alike, and what sharing the beginnings saves.

Conversations that branch off from one another, are retried or share a system
prompt repeat their first turns.  The trie has a node for every distinct
sequence of first turns, so training can compute each shared beginning once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ScratchTables
from tidemark.llm.tree import subtree_totals
from tidemark.operators.ordered import scan

#: A conversation is numbered in stretches of this many turns, so a very long one has no task to itself.
STRETCH = 1 << 16
#: A beginning is known by this many sums of 36-bit numbers, one number for each turn and place.
SUMS = 4
#: Lists of ids are put together from stretches of so many id numbers (as a power of two).
ID_BITS = 12


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, ``depth``, its key, that of the beginning one
    turn shorter, and the ``chars`` of its last text."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1 << 63)).alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"), F.length(said[1]).alias("chars"))
    rows = scan(rows, ["conv_id"], ["turn", "a", "b"], {"depth": ("count", F.lit(1))}, STRETCH)
    parts = {f"h{i}": F.pmod(F.xxhash64(F.lit(i), "depth", "a", "b"), F.lit(1 << 36)) for i in range(SUMS)}
    rows = scan(rows.select("conv_id", "depth", "chars", *(e.alias(n) for n, e in parts.items())), ["conv_id"], ["depth"],
                {f"s{i}": ("sum", F.col(f"h{i}")) for i in range(SUMS)}, STRETCH)
    sums = [F.col(f"s{i}") for i in range(SUMS)]
    shorter = [F.col(f"s{i}") - F.col(f"h{i}") for i in range(SUMS)]
    return rows.select("conv_id", F.col("depth").cast("long").alias("depth"), _key(F.col("depth"), sums).alias("key"),
                       _key(F.col("depth") - 1, shorter).alias("parent_key"), F.col("chars").cast("long").alias("chars"))


def _key(depth, sums):
    return F.struct(*(F.xxhash64(F.lit(i), depth.cast("long"), *(s.cast("long") for s in sums)).alias(f"k{i}") for i in (1, 2)))


def id_list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv_id`` of every ``key`` in ascending order, joined by commas.

    Short stretches are put together first.  The hash then reads them one after
    the other, so a list of any length takes little memory.
    """
    lists = (ends.groupBy("key", F.shiftright("conv_id", ID_BITS).alias("stretch"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (k1, k2) == current:
                    digest.update(b"," + ids.encode())
                else:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (k1, k2), hashlib.sha256(ids.encode())
            yield _digests(done)
        if current:
            yield _digests([(*current, digest.hexdigest())])

    hashed = (lists.select("key.k1", "key.k2", "stretch", "ids").repartition("k1", "k2")
              .sortWithinPartitions("k1", "k2", "stretch").select("k1", "k2", "ids")
              .mapInArrow(run, "k1 long, k2 long, ends_sha256 string"))
    return hashed.select(F.struct("k1", "k2").alias("key"), "ends_sha256")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  Turns come in the order of ``turn``, null first; turns of one
    number come in an order that depends on their content alone, and repeated
    rows are repeated turns.  A null role or text equals an empty one.  Rows
    without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further ones (``conv_id``), which have no turns.

    A node is a distinct sequence of first turns; the top node has none.  Its
    members are the conversations that begin with it.  Returns for each node:

    * ``conv_id``, its smallest member, and ``depth``, which together name it;
      ``parent_conv_id`` names the node one turn shorter (null at the top);
    * ``n_convs`` members and ``n_children``;
    * ``n_leaves``, the nodes without children in its subtree, itself included;
    * ``saved_tokens``, the characters that its subtree need not repeat: those of
      each node's last text, for each member but one;
    * ``ends_sha256``, the SHA-256 of the ascending ids, joined by commas, of the
      members that end there.

    An empty table gives no rows.
    """
    tables = ScratchTables(turns.sparkSession, "prefix-trie")
    longer = tables.write("beginnings", beginnings(turns))
    ids = longer.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    nothing = _key(F.lit(0), [F.lit(0)] * SUMS)
    top = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("key"),
                     F.lit(None).cast("struct<k1:bigint,k2:bigint>").alias("parent_key"), F.lit(0).cast("long").alias("chars"))
    prefixes = longer.unionByName(top)
    nodes = tables.write("nodes", prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("parent_key").alias("parent_key"), F.min("chars").alias("chars"))
        .withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = tables.write("tree", nodes.join(parents, "parent_key", "left").drop("parent_key"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = subtree_totals(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"], tables)
    ends = id_list_hashes(prefixes.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key")))
    return nodes.join(totals, "node").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
