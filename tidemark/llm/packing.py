"""Pack tokenized documents into sequences of a fixed capacity.

This is the cutting-stock problem: sequences are the stock, pieces of
documents are the orders.  Only the histogram of piece lengths matters, and it
has a fixed number of classes, so the plan is made from a few hundred numbers
however large the corpus is:

1. Every document is tokenized once and cut into pieces of full capacity and a rest.
   Each piece gets a rank among the pieces of its length class.
2. Column generation finds patterns (how many pieces of which class share a
   sequence) and how often to use each.
3. Whole uses are given out; the few pieces that rounding leaves are packed
   largest first.  Ranges of ranks then tell every piece its sequence.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize

CAPACITY = 2048
END_ID = 1
#: Piece lengths are rounded up to this many classes of equal width.
CLASSES = 256
#: Column generation stops when the plan is proven to be this close to the best one.
GAP = 5e-4

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_encoders: dict = {}


def encoder(vocabulary: str):
    """A function from text to token ids for a file of ranked byte tokens; loaded once per process.

    Tokens that were added to the vocabulary, such as an end-of-text marker, are
    listed in the JSON file beside it, under ``added_tokens``.
    """
    if vocabulary not in _encoders:
        import tiktoken

        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as described:
            added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
        ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
        encoding = tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        _encoders[vocabulary] = partial(encoding.encode, allowed_special="all")
    return _encoders[vocabulary]


def cut(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and
    their length class with their rank in it among the pieces of the same task."""
    width = -(-capacity // CLASSES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            row, start, length, crc, total = [], array("q"), array("q"), array("q"), array("q")
            for i, text in enumerate(batch.column(1)):
                ids = array("I", encode(text.as_py() or ""))
                ids.append(end_id)
                data = memoryview(ids).cast("B")
                for at in range(0, len(ids), capacity):
                    row.append(i)
                    start.append(at)
                    length.append(min(capacity, len(ids) - at))
                    crc.append(zlib.crc32(data[4 * at:4 * (at + capacity)]))
                    total.append(len(ids))
            size_class = -(-np.frombuffer(length, np.int64) // width) if row else np.zeros(0, np.int64)
            rank = pd.Series(size_class).groupby(size_class).cumcount().to_numpy() + seen[size_class]
            seen += np.bincount(size_class, minlength=CLASSES + 1)
            longs = (pa.array(np.frombuffer(x, np.int64) if row else np.zeros(0, np.int64))
                     for x in (start, length, crc, total))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *longs, pa.array(size_class), pa.array(rank),
                 pa.array(np.full(len(row), task, np.int64))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "rank", "task"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                "size_class long, rank long, task long")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the dearest set of classes that fits, and how often it holds each."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for space in range(1, room + 1):
        n = fits[space]
        best[space] = best[space - 1]
        if n:
            worth = prices[:n] + best[space - sizes[:n]]
            k = int(worth.argmax())
            if worth[k] > best[space]:
                best[space], last[space] = worth[k], k
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] >= 0:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
        else:
            space -= 1
    return float(best[room]), pattern


def cutting_plan(counts: np.ndarray, room: int = CLASSES, gap: float = GAP) -> list[tuple[np.ndarray, int]]:
    """Patterns over the classes 1 to ``room`` and how often to use each, holding all ``counts`` pieces.

    ``counts[c]`` is the number of pieces of class ``c``; a sequence has room
    for classes that sum to ``room``.
    """
    sizes = np.flatnonzero(counts)
    if not len(sizes):
        return []
    wanted = counts[sizes].astype(float)
    # Start with patterns of one class each; ``inverse`` is that of the basis.
    patterns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, room)
        if worth <= 1 + gap:
            break
        uses, change = inverse @ wanted, inverse @ pattern
        steps = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        out = int(steps.argmin())
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        inverse -= np.outer(np.where(np.arange(len(sizes)) == out, 0, change), inverse[out])
    plan, left = [], counts[sizes].astype(np.int64)
    for k, uses in enumerate(np.floor(inverse @ wanted + 1e-6).astype(np.int64)):
        pattern = patterns[:, k].astype(np.int64)
        held = pattern > 0
        uses = min(int(uses), int((left[held] // pattern[held]).min()))
        if uses > 0:
            plan.append((pattern, uses))
            left -= uses * pattern
    while left.any():  # bounded by the number of patterns, not by the corpus
        pattern, space = np.zeros_like(left), room
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        uses = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, uses))
        left -= uses * pattern
    full = np.zeros((len(plan), room + 1), np.int64)
    full[:, sizes] = [p for p, _ in plan]
    return [(full[i], uses) for i, (_, uses) in enumerate(plan)]


def rank_ranges(plan: list[tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """For each class, rows (first rank, pieces per sequence, first sequence) of the ranges that patterns take."""
    ranges: dict[int, list] = {}
    sequence, taken = 0, np.zeros(CLASSES + 1, np.int64)
    for pattern, uses in plan:
        for c in np.flatnonzero(pattern):
            ranges.setdefault(int(c), []).append((taken[c], pattern[c], sequence))
        taken += pattern * uses
        sequence += uses
    return {c: np.array(rows, np.int64) for c, rows in ranges.items()}


def pack(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    A document's tokens are its text's ids and ``end_id``; a null text has that
    id alone.  ``vocabulary`` is a file of ranked byte tokens that every
    executor can read, with the JSON file of the same name beside it.  Returns a row per piece: ``doc_id``, ``start`` and
    ``length`` in the document's tokens, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` (from 0,
    without gaps) and ``offset`` in the sequence.  Repeated rows are packed
    one by one.  Other columns are not read.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = materialize(cut(rows, vocabulary, capacity, end_id))
    counts = pieces.groupBy("task", "size_class").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = np.zeros(CLASSES + 1, np.int64)
    for c, n in counts.groupBy("size_class").agg(F.sum("n")).collect():  # one row per class
        histogram[c] = n
    ranges = rank_ranges(cutting_plan(histogram))

    @F.pandas_udf("long")
    def sequence_of(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(rank), np.int64)
        classes, ranks = size_class.to_numpy(), rank.to_numpy()
        for c in np.unique(classes):
            here, table = classes == c, ranges[int(c)]
            row = table[np.searchsorted(table[:, 0], ranks[here], side="right") - 1]
            out[here] = row[:, 2] + (ranks[here] - row[:, 0]) // row[:, 1]
        return pd.Series(out)

    ranked = (pieces.join(counts.drop("n"), ["task", "size_class"])
              .withColumn("rank", F.col("rank") + F.col("before"))
              .withColumn("sequence_id", sequence_of("size_class", "rank")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
