"""Web archives by round trip, nearest neighbours by recall."""

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import neighbours, warc


def test_archive_round_trip(spark):
    long, short = "<p>ü</p>" * 40, "<p>x</p>"
    rows = [(5, "http://a/5", long), (2, "http://a/2 b", long), (9, None, long), (3, "http://a/3", short),
            (4, "http://a/4", short), (6, "http://a/6", None), (7, "http://a/7", ""), (8, "http://a/8", "\r\n\r\n" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2).withColumn("digest", F.lit(0))
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert set(got) == {r[0] for r in rows}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {5: 2, 9: 2}
    assert warc.archive_round_trip(pages.where("page_id < 0")).count() == 0


def test_pages_without_an_id_are_archived(spark):
    page = "made up " * 40
    pages = spark.createDataFrame([(None, "u", page), (None, "u", "short"), (4, "u", page)], "page_id long, url string, html string")
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect())
    assert got == [(0, 5, "response", None), (0, 320, "revisit", 4), (4, 320, "response", None)]


def test_damaged_archives_are_refused():
    record = warc.record_bytes("response", "<urn:page:1>", b"x" * 5000, {})
    assert [len(r.block) for r in warc.read_records(io.BytesIO(record * 3))] == [5000] * 3
    with pytest.raises(warc.ArchiveError, match="ends within"):
        list(warc.read_records(io.BytesIO(record + record[:-9])))
    wrong = warc.record_bytes("response", "<urn:page:1>", b"x", {"WARC-Block-Digest": "sha256:0"})
    assert len(list(warc.read_records(io.BytesIO(wrong)))) == 1  # the right digest replaces a given one


def _exact(x, ids, query, k):
    scores = x @ x[query]
    order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if i != query][:k]
    return [int(ids[i]) for i in order]


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = (centres[rng.integers(0, 30, 4000)] + 0.4 * rng.normal(size=(4000, 16))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = {}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = x.astype(float)
    found = [len(set(got[q]) & set(_exact(x, np.arange(4000), q, 20))) / 20 for q in range(0, 4000, 20)]
    assert np.mean(found) >= 0.9 and all(len(v) == 20 for v in got.values())


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100, [0.0, 0.0]), (101, None), (102, [nan, 1.0]), (103, [inf, 1.0]),
                                                   (104, [None, 1.0]), (105, [2.0, 1.0]), (106, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("part", F.lit("x"))
    got = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=3).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert got == {0: [(1, 105, 2.0), (2, 1, 1.0), (3, 2, 1.0)], 20: [(1, 105, 2.0), (2, 0, 1.0), (3, 1, 1.0)]}
    assert neighbours.nearest_neighbours(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_repeated_vectors_take_no_places(spark):
    x = np.random.default_rng(4).normal(size=(60, 4))
    x[10:40] = x[10]  # more equal vectors than neighbours
    once = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    again = once
    for _ in range(7):
        again = again.union(once)
    want, got = (sorted(neighbours.nearest_neighbours(t, F.col("vec_id") % 7 == 0, k=5).collect()) for t in (once, again))
    assert got == want and len(got) == 9 * 5
