"""Quality rules for documents and for the hosts that they come from.

Every document is tested against simple text rules.  The rules' failures are
then counted per host.  The rate of a host with few documents says little, so
each rate is drawn towards the rates of all hosts: a beta distribution fitted
to them is the prior, and the host's own documents update it.  Hosts whose
expected failure rate is above a limit are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialize

#: Length in words of the windows in which repetition is looked for.
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: Failure rules by name, as SQL over the counts.  These reject a document by themselves.
BASE_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
#: The others only count against the host.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "5 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: A host is rejected when it is expected to fail one rule in more than this part of its documents.
HOST_LIMIT = 0.6

_STATS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _mixer(n: int) -> np.ndarray:
    """Odd 64-bit factors, one for each place in a window."""
    return np.random.default_rng(20).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a window of words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words))
    if len(number) > len(words) - window:  # a repeated window repeats each of its words
        return 0
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(31)
    keys = np.zeros(n, np.uint64)
    for j, factor in enumerate(_FACTORS if window == WINDOW else _mixer(window)):
        keys += ids[j:j + n] * factor
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += again
    edge[window:] -= again
    return int((np.cumsum(edge) > 0).sum())


_FACTORS = _mixer(WINDOW)


def text_stats(text: str | None) -> tuple[int, ...]:
    """Counts of one text, in the order of the columns that :func:`document_stats` adds."""
    data = (text or "").encode()
    words = data.split()  # bytes are split at the six ASCII white-space characters only
    if not words:
        return 0, 0, len(data) - len(data.translate(None, SYMBOLS)), 0, 0, 0
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode())
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return (len(words), chars, len(joined) - len(joined.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def document_stats(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``doc_id``, ``host`` and the counts of each whole text."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    fields = [f"{source.schema[c].name} {source.schema[c].dataType.simpleString()}" for c in ("doc_id", "host")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_stats(x.as_py()) for x in batch.column(2)]
            counts = np.array(rows, np.int64).reshape(-1, len(_STATS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c) for c in counts.T)], ["doc_id", "host", *_STATS])

    return source.mapInArrow(run, ", ".join(fields + [f"{c} long" for c in _STATS]))


def host_rates(stats: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Expected failure rate per host and rule: ``host``, ``n_docs`` and one column per rule.

    The prior's mean and spread are those of the hosts' own rates (method of
    moments, every host weighing the same).  Where all hosts fail alike, the
    prior has no finite weight and every host gets the common rate.
    """
    hosts = stats.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.sum(F.expr(r).cast("long")).alias(k) for k, r in rules.items()))
    hosts = materialize(hosts)
    rate = {k: F.col(k) / F.col("n_docs") for k in rules}
    moments = hosts.agg(F.avg(1 / F.col("n_docs")).alias("small"),
                        *(F.avg(r).alias(f"{k}_mean") for k, r in rate.items()),
                        *(F.var_pop(r).alias(f"{k}_var") for k, r in rate.items())).first()

    def shrunk(k: str) -> Column:
        mean, var = moments[f"{k}_mean"] or 0.0, moments[f"{k}_var"] or 0.0
        if not 0 < mean < 1:
            return F.lit(float(mean))
        noise = mean * (1 - mean) * moments["small"]  # what chance adds to the spread of the rates
        between = max(var - noise, 1e-6 * mean * (1 - mean))
        weight = max(mean * (1 - mean) / between - 1, 0.0)
        return (F.col(k) + weight * mean) / (F.col("n_docs") + weight)

    return hosts.select("host", "n_docs", *(shrunk(k).alias(k) for k in rules))


def judge(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          limit: float = HOST_LIMIT) -> DataFrame:
    """Verdict on every document, by its own text and by its host.

    Returns ``doc_id``, ``host``, the counts, ``base_failed``, ``host_rejected``
    and ``kept``.  A null text has no words and fails.  Documents without a
    host are judged by their text alone.  Repeated rows are judged one by one;
    other columns are not read; an empty table gives an empty result.
    """
    stats = materialize(document_stats(docs, id_col, text_col, host_col))
    rules = BASE_RULES | HOST_RULES
    rates = host_rates(stats, rules)
    bad = rates.where(F.greatest(*(F.col(k) for k in rules)) > limit).select("host", F.lit(True).alias("_bad"))
    base = F.greatest(*(F.coalesce(F.expr(r), F.lit(False)) for r in BASE_RULES.values()))
    return (stats.join(bad, "host", "left")
            .withColumn("base_failed", base)
            .withColumn("host_rejected", F.coalesce("_bad", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")).drop("_bad"))
