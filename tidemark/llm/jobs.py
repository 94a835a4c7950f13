"""Corpus jobs over a folder of tables.  Each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import best_fit, collocations, mixing, neighbours, ngram_join, packing, passages, pii, quality, secrets, warc
from tidemark.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens.

    The vocabulary file is looked for in the folder that ``TOKENIZER_DIR`` names.
    """
    return packing.pack(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def best_fit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, whole wherever they fit, in as few sequences of 2,048 tokens as possible.

    The vocabulary file is looked for in the folder that ``TOKENIZER_DIR`` names.
    """
    return best_fit.pack_best_fit(read_table(spark, tables_dir, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept by its own text and its host's record."""
    return quality.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rejected")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, by known form and by how many owners hold them."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"),
                                 repository=F.concat_ws("/", "source", "lang"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(k) for k in secrets.BASE),
        F.sha2(F.coalesce(secrets.span_text(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(secrets.span_text(F.col("spans")), F.lit("")).alias("spans"), "n_live", "n_examples")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that each source comes near its target."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold, as read back from them."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nearly all their four-word shingles."""
    return ngram_join.near_copies(read_table(spark, tables_dir, "documents"), size=4, percent=85)


def private_texts(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for personal data.  Give a secret ``key`` for texts that leave the house."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that stand in several documents."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
