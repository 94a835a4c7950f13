"""Helpers shared by the corpus operators."""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, hadoop_fs, scratch_path

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the shared checkpoint folder and return the stored rows.

    Used where several later steps read the same narrow rows.  The copy is a
    reliable one: it outlives the executors that wrote it.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    while name in df.columns:
        name += "_"
    return name


def with_row_number(rows: DataFrame, name: str) -> DataFrame:
    """Give every row a number of its own, which stays the same however often the rows are read.

    Rows of Parquet files are known by their file and place in it, so that
    nothing is stored.  Other rows are computed once and stored with the number.
    """
    files = [path.rsplit("/", 1)[-1] for path in rows.inputFiles()]
    salt = next((s for s in range(100) if len({zlib.crc32(f"{s}{f}".encode()) for f in files}) == len(files)), None)
    if files and salt is not None:
        file = F.crc32(F.concat(F.lit(str(salt)), F.substring_index("_metadata.file_path", "/", -1)))
        try:
            return rows.select("*", (F.shiftleft(file, 31) + F.col("_metadata.row_index")).alias(name))
        except AnalysisException:  # not the plain rows of the files
            pass
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_draw(*cols: Column) -> Column:
    """A reproducible number in [0, 1) drawn from the given values."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)).cast("double") / float(1 << 52)


#: Size of the filter that :func:`marked_rows` uses.  Its table has at most a 64th of so many rows.
FILTER_BITS = 1 << 26


def marked_rows(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Add ``_maybe``: false for rows whose ``id_col`` is surely not among ``ids``.

    The ids are noted in a bitmap of fixed size, which every task can hold.  So
    the other rows, with their long texts, need not be shuffled to be told apart.
    """
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    noted = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(noted), "_word", "left")
            .withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits"))


def rows_with(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Inner join of ``rows`` with the much fewer ``ids``."""
    return marked_rows(rows, ids, id_col).where("_maybe").drop("_maybe").join(ids, id_col)


def rows_without(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The ``rows`` whose ``id_col`` is not among the much fewer ``ids``."""
    marked = marked_rows(rows, ids, id_col)
    return marked.where("not _maybe").drop("_maybe").unionByName(
        marked.where("_maybe").drop("_maybe").join(ids, id_col, "left_anti"))


class ScratchTables:
    """Parquet tables of one run, in a folder of their own below the shared checkpoint folder.

    Unlike :func:`materialize` they are compressed and stored by column, and a
    table that later steps no longer read can be removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, scratch_path(spark, name)

    def write(self, name: str, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Compute ``df`` once, store it as ``name`` and return the stored rows.

        Spark writes and reads a row group at a time.  With ``large_rows``, which take
        megabytes each, a group is closed at 8 MB and its size is checked after every row.
        """
        options = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1} if large_rows else {}
        df.write.options(compression="zstd", **options).parquet(f"{self.folder}/{name}")
        return self.read(name, df)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """The rows of a stored table, or of all tables in a folder of them, with the columns of ``like``."""
        reader = self.spark.read.schema(like.schema).option("recursiveFileLookup", "true")
        return reader.parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        """Remove tables that this object wrote."""
        for name in names:
            fs, path = hadoop_fs(self.spark, f"{self.folder}/{name}")
            fs.delete(path, True)
