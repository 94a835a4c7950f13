"""Nearest neighbours by inner product, through learned partitions.

A neighbour graph over a bounded sample is divided into partitions of equal
size that cut few of its edges.  A small classifier learns from it in which
partitions a vector's neighbours lie.  It gives every vector its partition, and
sends a query to the few partitions that it finds most probable, where the
vectors are compared exactly.  How many those are is measured on held-out
vectors, so that the wanted part of the true neighbours is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize

#: Vectors that the partitions are learned from, at most.  All vectors are indexed.
SAMPLE = 10_000
#: Part of the true neighbours that the held-out vectors must find.
RECALL = 0.95
#: Vectors per partition that the number of partitions aims at, and most partitions.
PARTITION_ROWS = 600
MOST_PARTITIONS = 256
#: Vectors that are compared in one task at a time.
BLOCK_ROWS = 10_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    out = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1000):
        near = x[a:a + 1000] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a:a + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_partitions(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Divide the graph into ``parts`` (a power of two) of nearly equal size with few edges between them.

    Halving along the direction of largest spread gives the start.  Then rows
    move to where most of their neighbours are, as far as there is room.
    """
    part = np.zeros(len(x), np.int64)
    for _ in range(parts.bit_length() - 1):
        part *= 2
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = x[rows] - x[rows].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] += 1
    room = int(1.05 * len(x) / parts) + 1
    size = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        for column in graph.T:
            votes[np.arange(len(x)), part[column]] += 1
            np.add.at(votes, (column, part), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), part]
        best, moved = votes.argmax(axis=1), 0
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if size[best[i]] < room:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if moved < len(x) // 1000 + 1:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer: how probable a vector's neighbours are in each partition."""

    weights: list[np.ndarray]
    probes: int = 1

    def scores(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Partitions from the most to the least probable."""
        return np.argsort(-self.scores(x), axis=1, kind="stable")


def train_router(x: np.ndarray, wanted: np.ndarray, hidden: int = 128, epochs: int = 40) -> Router:
    """Fit the classifier to the distribution ``wanted`` of each row's neighbours over the partitions."""
    rng = np.random.default_rng(3)
    scale = 1 / max(float(np.sqrt((x ** 2).sum(axis=1).mean())), 1e-12)
    shapes = [(x.shape[1], hidden), (hidden,), (hidden, wanted.shape[1]), (wanted.shape[1],)]
    weights = [rng.normal(0, np.sqrt(2 / s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes]
    weights[0] *= np.sqrt(x.shape[1])
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 256):
            rows = order[a:a + 256]
            inputs, step = x[rows] * scale, step + 1
            layer = np.maximum(inputs @ weights[0] + weights[1], 0)
            out = layer @ weights[2] + weights[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (layer > 0)
            for i, slope in enumerate((inputs.T @ back, back.sum(axis=0), layer.T @ error, error.sum(axis=0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                weights[i] -= 0.002 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    weights[0] *= scale
    return Router(weights)


def learn_partitions(x: np.ndarray, parts: int, k: int, recall: float = RECALL) -> Router:
    """Partitions and router for a sample, with the number of partitions that a query must visit."""
    k = min(k, len(x) - 1)
    graph = neighbour_graph(x, k)
    part = balanced_partitions(x, graph, parts)
    wanted = np.zeros((len(x), parts))
    for column in graph.T:
        wanted[np.arange(len(x)), part[column]] += 1 / k
    tested = np.arange(len(x)) % 10 == 0
    router = train_router(x[~tested], wanted[~tested])
    place = np.argsort(router.ranked(x[tested]), axis=1)  # place of each partition in a query's ranking
    own = router.ranked(x)[:, 0]
    needed = np.take_along_axis(place, own[graph[tested]], axis=1)
    found = [(needed < m).mean() for m in range(1, parts + 1)]
    router.probes = int(np.argmax(np.array(found) >= recall)) + 1
    return router


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b`` in double precision, always summed in the same order."""
    return np.add.reduce(np.ascontiguousarray((a.astype(np.float64) * b.astype(np.float64)).T), axis=0)


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``rows`` of each query, other than itself, ties to the smaller id.

    Rows below a query's ``bound``, the score of its ``k``-th nearest so far, are left out.
    """
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(rows):
        return pd.DataFrame({n: [] for n in names}).astype({"query_id": "int64", "vec_id": "int64"})
    base, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
    out = []
    for a in range(0, len(queries), 500):
        part = queries.iloc[a:a + 500]
        q, own = np.stack(part["query"]).astype(np.float64), part["query_id"].to_numpy()
        near = q @ base.T
        keep = min(k + 1, len(ids))  # one more, as the query may be among them
        last = np.partition(near, len(ids) - keep, axis=1)[:, len(ids) - keep]
        last = np.maximum(last, part["bound"].fillna(-np.inf).to_numpy(np.float64))
        last = np.maximum(last, np.finfo(np.float64).min)
        i, j = np.nonzero(near >= (last - 1e-9 * (1 + np.abs(last)))[:, None])
        i, j = i[own[i] != ids[j]], j[own[i] != ids[j]]
        found = pd.DataFrame({"query_id": own[i], "vec_id": ids[j], "score": exact_scores(q[i], base[j])})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query_id").head(k))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, queries: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``queries`` holds, by inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  A row is no neighbour of its own.  Vectors that are null,
    zero, of another length than most, or that hold null or non-finite
    components take no part.  Rows that repeat an id and vector count once.
    Other columns are not read.

    Of equal vectors only the ``k`` + 1 with the smallest ids can be among the
    nearest, so the index holds no more of them.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), queries.alias("asked"))
    rows = rows.where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length[0] if length else 0))
    sample = [r[0] for r in rows.dropDuplicates(["vec_id", "vector"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()]
    parts = min(MOST_PARTITIONS, 1 << max(0, ((length[1] if length else 0) // PARTITION_ROWS).bit_length()))
    if len(sample) < 20 * parts or parts == 1:
        parts, router = 1, None
    else:
        router = learn_partitions(np.array(sample, np.float64), parts, k, recall)

    @F.pandas_udf("array<int>")
    def route(vector: pd.Series) -> pd.Series:
        if router is None or not len(vector):
            return pd.Series([[0]] * len(vector))
        return pd.Series(list(router.ranked(np.stack(vector).astype(np.float64))[:, :router.probes].astype(np.int32)))

    equal = Window.partitionBy("vector").orderBy("vec_id")
    indexed = (rows.select("vec_id", "vector").withColumn("_n", F.dense_rank().over(equal))
               .withColumn("_again", F.lag("vec_id").over(equal).eqNullSafe(F.col("vec_id")))
               .where((F.col("_n") <= k + 1) & ~F.col("_again"))
               .withColumn("part", route("vector")[0]).drop("_n", "_again"))
    indexed = materialize(indexed)
    blocks = indexed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = indexed.join(blocks, "part").select(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"), "vec_id", "vector")
    asked = materialize(
        rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        .dropDuplicates(["query_id"]).select("query_id", "query", F.posexplode(route("query")).alias("turn", "part")))

    def search(queries: DataFrame) -> DataFrame:
        sent = queries.join(blocks, "part").select(
            F.col("part").alias("to_part"), "query_id", "query", "bound",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("to_block"))
        return (sent.groupBy("to_part", "to_block").cogroup(placed.groupBy("part", "block"))
                .applyInPandas(lambda q, v: nearest_in_block(q, v, k), "query_id long, vec_id long, score double"))

    # The most probable partitions give a bound that few rows of the others reach.
    early = F.col("turn") < max(1, (router.probes if router else 1) // 16)
    first = materialize(search(asked.where(early).withColumn("bound", F.lit(None).cast("double"))))
    scores = F.sort_array(F.collect_list("score"), asc=False)  # at most k per block
    bounds = first.groupBy(F.col("query_id").alias("_query")).agg(F.get(scores, F.lit(k - 1)).alias("bound"))
    rest = asked.where(~early).join(bounds, F.col("query_id") == F.col("_query"), "left").drop("_query")
    found = first.union(search(rest))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
