"""Pack tokenized documents into few sequences, with a proof of how few there can be.

Pieces are dealt at random into groups of bounded size.  Each group packs its
own by best fit in order of decreasing length, and computes how many sequences
these lengths need at least.  The bound comes from dual feasible functions:
they replace lengths by others whose sum never exceeds one in a full sequence,
so that rounding their total up gives a valid bound.

A group that meets its bound is done.  Otherwise the documents in its sequences
with gaps go back, are dealt anew among the groups, and are packed again with
documents that they have not met before.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ScratchTables
from tidemark.llm.word_tokens import word_encoder

CAPACITY = 2048
END_ID = 0
#: A group packs about this many pieces.
GROUP = 1 << 16
#: The bound tries the rounding functions with up to so many steps.
STEPS = 64

PIECE = "piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of every document, each of full capacity but the last: ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary)
        for batch in batches:
            row, piece, start, length, crc = [], array("i"), array("q"), array("q"), array("q")
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                data = memoryview(ids).cast("B")
                for number, at in enumerate(range(0, len(ids), capacity)):
                    row.append(i)
                    piece.append(number)
                    start.append(at)
                    length.append(min(capacity, len(ids) - at))
                    crc.append(zlib.crc32(data[4 * at:4 * (at + capacity)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each piece where it leaves the least room: its sequence, its offset there, and each sequence's room.

    ``lengths`` must not increase.  The bits of a number tell which amounts of
    room occur, so the best sequence is found without a search.
    """
    sequence, offset, room = array("q"), array("q"), array("q")
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0
    for length in lengths.tolist():
        fitting = present >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                present ^= 1 << free
        else:
            free, at = capacity, len(room)
            room.append(capacity)
        sequence.append(at)
        offset.append(capacity - free)
        room[at] = free = free - length
        if free:
            with_room[free].append(at)
            present |= 1 << free
    return tuple(np.array(x, np.int64) for x in (sequence, offset, room))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold all ``lengths``.

    For every threshold t up to half the capacity, pieces longer than capacity - t
    count as full ones and those shorter than t as none.  The lengths between are
    kept, or rounded to k steps: to x (k + 1) / capacity, rounded down, k-ths of the
    capacity, unless that number is whole.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    # Totals over the lengths up to each one, so that any range takes one subtraction.
    pieces = np.concatenate([[0], np.cumsum(counts)])
    full = pieces[-1] - pieces[capacity - thresholds + 1]
    best = 0
    for k in range(1, STEPS + 1):
        steps, rest = np.divmod(sizes * (k + 1), capacity)
        for value in ([k * sizes] if k == 1 else []) + [np.where(rest == 0, k * sizes, steps * capacity)]:
            total = np.concatenate([[0], np.cumsum(counts * value)])
            between = total[capacity - thresholds + 1] - total[thresholds]
            best = max(best, int((-(-(between + full * k * capacity) // (k * capacity))).max()))
    return best


def pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one group.  Adds ``bin``, ``offset`` and ``settled``: whether the piece can stay where it is.

    The emptiest sequence never can: its documents may fill gaps elsewhere.
    """
    pieces = pieces.sort_by([("length", "descending"), ("row", "ascending")])
    lengths = pieces["length"].to_numpy()
    sequence, offset, room = best_fit(lengths, capacity)
    gap = len(room) - fewest_sequences(lengths, capacity)
    settled = np.full(len(room), True) if gap == 0 else room == 0
    settled[room.argmax()] = False
    return pieces.append_column("bin", pa.array(sequence)).append_column("offset", pa.array(offset)).append_column(
        "settled", pa.array(settled[sequence])).append_column("gap", pa.array(np.full(len(lengths), gap)))


def pack_best_fit(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = CAPACITY, end_id: int = END_ID, group: int = GROUP) -> DataFrame:
    """Place every document in one of as few sequences as possible; only longer ones are cut.

    A document's tokens are its text's ids and ``end_id``; a null text has that
    id alone.  ``vocabulary`` is a vocabulary file for ``tokenizers`` that every
    executor can read.  Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` and ``length`` in the document's tokens, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``sequence_id`` (a number without further
    meaning) and ``offset`` in the sequence, whose pieces follow each other
    without gaps.  Repeated rows and null ids are packed one by one.  Other
    columns are not read.  An empty table gives no rows.
    """
    tables = ScratchTables(docs.sparkSession, "best-fit")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = tables.write("pieces", cut(rows, vocabulary, capacity, end_id).withColumn("row", F.monotonically_increasing_id()))
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    whole = F.col("length") == capacity
    packed = pieces.where(whole).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).select(*result)

    left, least_gap, number = pieces.where(~whole), None, 0
    schema = (f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, {PIECE}, row long, dealt long, bin long, "
              "offset long, settled boolean, gap long")
    while n_left := left.count():
        number += 1
        groups = -(-n_left // group)
        dealt = F.pmod(F.xxhash64(F.lit(number), "row"), F.lit(groups))
        tried = tables.write(f"round-{number}", left.withColumn("dealt", dealt).groupBy("dealt").applyInArrow(
            lambda pieces: pack_group(pieces, capacity), schema))
        gap = tried.groupBy("dealt").agg(F.max("gap").alias("gap")).agg(F.sum("gap")).first()[0]
        # Dealing anew helps as long as the groups come nearer to their bounds.
        done = groups == 1 or (least_gap is not None and gap >= least_gap > 0)
        least_gap = gap
        placed = tried.withColumn("sequence_id", (F.lit(number << 24) + F.col("dealt")) * (1 << 24) + F.col("bin"))
        packed = packed.unionByName((placed if done else placed.where("settled")).select(*result))
        if done:
            break
        left = tried.where("not settled").select(*pieces.columns)
    return packed
