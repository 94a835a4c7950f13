"""Phrases whose words occur together far more often than apart, for each language.

Texts are split once into *shards* of about a million words.  A shard stores its
words as numbers of its own and counts them.  Words that are frequent in the
whole corpus get common numbers, which each shard's own are then translated to.
Phrases are counted in two passes over these numbers, pairs first: a longer phrase can only be
frequent if all its pairs are.  Every pass counts in quotient filters, one set
for each shard, which are merged part by part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import quotient
from tidemark.llm.common import ScratchTables

LONGEST = 4
#: A shard is closed when it holds so many words, or so many different ones.
SHARD_WORDS, SHARD_VOCABULARY = 1 << 20, 1 << 18
#: Texts are split into words in blocks of so many bytes.
BLOCK = 1 << 20
#: Merged filters hold about this many keys.
PART_KEYS = 1 << 20
#: Size of the bitmap of frequent pairs.  It is the same for every corpus; a fuller one only rules out less.
PAIR_BITS = 1 << 26

#: Letters A to Z become small, tabs become spaces, and marks that end a piece become line feeds.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if 10 <= b <= 13 or b in b".,;:!?" else b for b in range(256))

SHARD = "shard long, lang string, word string, code int, n long, codes binary"


class _Codes(dict):
    """Numbers of the words of one language in a shard, given at first sight.  A line feed is 0; what two
    spaces have between them is no word."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({b"": -1, b"\n": 0})
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        number = self[word] = next(self.numbers)
        return number


class _Shard:
    def __init__(self):
        self.numbers, self.languages = count(1), {}
        self.codes: list[np.ndarray] = []
        self.size = self.vocabulary = 0

    def add(self, lang: str, texts: list[str]) -> None:
        codes = self.languages.setdefault(lang, _Codes(self.numbers))
        data = ("\n".join(texts) + "\n").encode().translate(PLAIN)
        start = 0
        while start < len(data):
            end = data.find(b" ", start + BLOCK) + 1 or len(data)
            words = data[start:end].replace(b"\n", b" \n ").split(b" ")
            found = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
            self.codes.append(found[found >= 0])
            self.size += len(self.codes[-1])
            start = end
        self.vocabulary = sum(map(len, self.languages.values()))

    def rows(self, shard: int) -> pa.RecordBatch:
        """A row for each word, then one with all codes."""
        codes = np.concatenate(self.codes)
        times = np.bincount(codes, minlength=self.vocabulary + 1)
        lang, word, number = [], [], []
        for name, known in self.languages.items():
            items = [(w, c) for w, c in known.items() if c > 0]
            lang += [name] * len(items)
            word += [w for w, _ in items]
            number += [c for _, c in items]
        n = len(word)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard] * (n + 1), pa.int64()), pa.array([*lang, None], pa.string()),
             pa.array([*word, None], pa.binary()).cast(pa.string()), pa.array([*number, None], pa.int32()),
             pa.array([*times[number].tolist(), None] if n else [None], pa.int64()),
             pa.array([None] * n + [codes.tobytes()], pa.binary())],
            ["shard", "lang", "word", "code", "n", "codes"])


def split_words(texts: DataFrame) -> DataFrame:
    """Shards of the ``lang`` and ``text`` of all rows: their words with counts, and their texts as word codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers, shard = count(TaskContext.get().partitionId() << 32), _Shard()
        for batch in batches:
            waiting: dict[str, list[str]] = {}
            size = 0
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size > BLOCK:
                    for item in waiting.items():
                        shard.add(*item)
                    waiting, size = {}, 0
                    if shard.size > SHARD_WORDS or shard.vocabulary > SHARD_VOCABULARY:
                        yield shard.rows(next(numbers))
                        shard = _Shard()
            for item in waiting.items():
                shard.add(*item)
        if shard.size:
            yield shard.rows(next(numbers))

    return texts.select("lang", "text").mapInArrow(run, SHARD)


def numbered(rows: DataFrame, tables: ScratchTables, name: str) -> DataFrame:
    """Number the rows from 1 without gaps, in the column ``id``."""
    placed = tables.write(name, rows.withColumn("at", F.monotonically_increasing_id()))
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task of the table
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n_rows")).select(
        "part", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("before"))
    return placed.withColumn("part", part).join(before, "part").withColumn("id", place + F.col("before") + 1).drop("part", "before", "at")


def translate(shards: DataFrame, words: DataFrame) -> DataFrame:
    """The texts of every shard as common word numbers (``ids``, four bytes each).

    Breaks and rare words are 0; words that stand alone between them are left out.
    """
    known = shards.where("word is not null").join(words.select("lang", "word", "id"), ["lang", "word"]).select(F.col("shard").alias("of"), "code", "id")

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        codes = np.frombuffer(texts["codes"][0].as_py(), np.int32)
        ids = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
        ids[known["code"].to_numpy()] = known["id"].to_numpy()
        ids = np.concatenate([[0], ids[codes], [0]]).astype(np.uint32)
        inner = ids[1:-1]
        beside = (inner > 0) & ((ids[:-2] > 0) | (ids[2:] > 0))
        ids = np.where(beside, inner, np.uint32(0))
        ids = ids[(ids > 0) | np.concatenate([[False], ids[:-1] > 0])] if len(ids) else ids
        return pa.table({"ids": pa.array([ids.tobytes()], pa.binary()), "n": pa.array([len(ids)], pa.int64())})

    texts = shards.where("codes is not null").select("shard", "codes")
    return texts.groupBy("shard").cogroup(known.groupBy("of")).applyInArrow(run, "ids binary, n long")


def _pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bit of the bitmap for each pair of words."""
    return (quotient.scatter((first.astype(np.uint64) << np.uint64(32)) | second, np.zeros(1, np.uint64))
            >> np.uint64(64 - PAIR_BITS.bit_length() + 1)).astype(np.int64)


def count_phrases(texts: DataFrame, sizes: Sequence[int], least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of the given sizes that occur at least ``least`` times: ``words`` (their numbers) and ``n``.

    ``pairs`` is a bitmap that is sure to hold every frequent pair; phrases with others are passed over.
    """
    total = texts.agg(F.sum("n")).first()[0] or 0
    part_bits = max(3, (total // PART_KEYS).bit_length())
    frequent = texts.sparkSession.sparkContext.broadcast(pairs) if pairs is not None else None

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                ids = np.frombuffer(data.as_py(), np.uint32)
                joined = (ids[:-1] > 0) & (ids[1:] > 0)
                if frequent is not None:
                    place = _pair_places(ids[:-1], ids[1:])
                    joined &= (frequent.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
                firsts, seconds = [], []
                for size in sizes:
                    starts = np.ones(max(0, len(ids) - size + 1), bool)
                    for j in range(size - 1):
                        starts &= joined[j:j + len(starts)]
                    at = np.flatnonzero(starts)
                    words = [ids[at + j].astype(np.uint64) if j < size else np.zeros(len(at), np.uint64) for j in range(LONGEST)]
                    seconds.append(words[2] | (words[3] << np.uint64(32)))
                    firsts.append(quotient.scatter((words[0] << np.uint64(32)) | words[1], seconds[-1]))
                keys = quotient.count_keys(np.concatenate(firsts), np.concatenate(seconds))
                filters = quotient.encode(*keys, part_bits)
                if filters:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*filters), [pa.int32()] * 2 + [pa.binary()] * 5)],
                        [column.split()[0] for column in quotient.SCHEMA.split(", ")])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, size = None, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != part:
                    if waiting:
                        yield _frequent_phrases(waiting, least)
                    part, waiting, size = row[0], [], 0
                waiting.append(quotient.decode(*row, part_bits))
                size += len(waiting[-1][0])
                if size > 4 * PART_KEYS and len(waiting[0][0]) < size // 2:
                    waiting = [_merged(waiting)]
                    size = len(waiting[0][0])
        if waiting:
            yield _frequent_phrases(waiting, least)

    filters = texts.select("ids").mapInArrow(count_shard, quotient.SCHEMA)
    return (filters.repartition(1 << part_bits, "part").sortWithinPartitions("part")
            .mapInArrow(merge, "words array<long>, n long"))


def _merged(filters: list[tuple]) -> tuple:
    return quotient.count_keys(*(np.concatenate(column) for column in zip(*filters)))


def _frequent_phrases(filters: list[tuple], least: int) -> pa.RecordBatch:
    scattered, second, counts = _merged(filters)
    often = counts >= least
    scattered, second, counts = scattered[often], second[often], counts[often]
    first, low = quotient.restore(scattered, second), np.uint64(0xFFFFFFFF)
    words = np.stack([first >> np.uint64(32), first & low, second & low, second >> np.uint64(32)], axis=1).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum((words > 0).sum(axis=1))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), pa.array(words[words > 0])), pa.array(counts, pa.int64())], ["words", "n"])


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """The bitmap of frequent ``pairs``: its bytes, whatever the number of pairs."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().astype(np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(_pair_places(words[:, 0], words[:, 1]))], ["place"])

    bits = (pairs.select("words").mapInArrow(places, "place long")
            .groupBy(F.shiftright("place", 3).alias("byte"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("place").bitwiseAND(F.lit(7)).cast("int"))).cast("short").alias("bits"))
            .toArrow())
    bitmap = np.zeros(PAIR_BITS >> 3, np.uint8)
    bitmap[bits["byte"].to_numpy()] = bits["bits"].to_numpy().astype(np.uint8)
    return bitmap


def collocations(docs: DataFrame, *, least: int = 30, covered: int = 80, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Texts (null: empty) are taken in small letters (A to Z) and end a piece at
    ``.,;:!?`` and line ends; spaces and tabs separate words.  A phrase lies in
    one piece and occurs at least ``least`` times (``a``).  Cut in two, its
    parts occur ``l`` and ``r`` times, and its score is 2,000,000 a / (l + r), rounded down: the
    lowest over all cuts, of equal ones that after the fewest words.  Phrases
    that lie in a longer frequent one with at least ``covered`` percent of their
    occurrences are left out.

    Returns ``lang`` (null: ``und``), ``rank`` from 1 by score, ``a`` and the phrase's bytes,
    ``phrase``, ``a``, ``l``, ``r``, the number ``n`` of all words of the language, and
    ``score``.  Repeated rows count as often as they come; other columns are not
    read.  An empty table gives no rows.
    """
    tables = ScratchTables(docs.sparkSession, "collocations")
    shards = tables.write("shards", split_words(docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))), large_rows=True)
    vocabulary = tables.write("words", shards.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    words = tables.write("frequent-words", numbered(vocabulary.where(F.col("n") >= least), tables, "placed-words"))
    texts = tables.write("texts", translate(shards, words), large_rows=True)
    tables.remove("shards", "placed-words")
    pairs = tables.write("pairs", count_phrases(texts, [2], least))
    longer = tables.write("longer", count_phrases(texts, range(3, LONGEST + 1), least, pair_bitmap(pairs)))
    tables.remove("texts")
    phrases = pairs.unionByName(longer)

    size = F.size("words")
    inside = longer.select("n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda k: F.transform(
            F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("words", at, k))))).alias("words"))
    cover = inside.groupBy("words").agg(F.max("n").alias("longest"))
    kept = phrases.join(cover, "words", "left").where(
        F.col("longest").isNull() | (_exact("longest") * 100 < _exact("n") * covered)).select("words", F.col("n").alias("a"))

    counts = phrases.unionByName(words.select(F.array("id").alias("words"), "n"))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    cuts = cuts.withColumn("parts", _exact("l") + _exact("r")).withColumn("weight", _exact("a") * 2_000_000)
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(F.expr("weight div parts").alias("score"), "k", "l", "r")).alias("cut"))

    named = scored.join(words.select(F.col("id").alias("first"), "lang"), F.col("first") == F.col("words")[0]).select(
        "lang", "words", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Texts are looked up only for phrases that can be among the first; ties are settled by them.
    named = named.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place")
    spelled = named.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _exact(count: str):
    """A count as a decimal number: products may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")
