"""Windowed aggregations as streams, on small made-up device events."""

import datetime as dt
import os
import time

SCHEMA = "seq long, key string, ts timestamp, n long, recv_ts timestamp"
BASE = dt.datetime(2022, 3, 1)


def _write(spark, folder, idx, seconds, start_seq):
    rows = [(start_seq + i, "k", BASE + dt.timedelta(seconds=s), 1, BASE + dt.timedelta(seconds=s))
            for i, s in enumerate(seconds)]
    path = f"{folder}/tmp-{idx}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    dest = f"{folder}/batch-{idx:03d}.parquet"
    os.rename(f"{path}/{part}", dest)
    os.utime(dest, (time.time() + idx, time.time() + idx))


def _feed(spark, tmp_dir):
    """Seconds 0, 1, 2, 3, 4, 9, 15 in two files, then a far-future event
    that moves the watermark past every window."""
    folder = f"{tmp_dir}/feed"
    os.makedirs(folder)
    _write(spark, folder, 0, [0, 1, 2, 3], 0)
    _write(spark, folder, 1, [4, 9, 15], 4)
    _write(spark, folder, 2, [100000], 7)
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "batch-*.parquet").parquet(folder))


def _late_feed(spark, tmp_dir):
    """Made-up events: after the clock has passed all windows, late ones and copies come."""
    feed = _feed(spark, tmp_dir)
    _write(spark, f"{tmp_dir}/feed", 3, [4, 9, 8, 2], 4)    # the first two are copies of seq 4 and 5
    _write(spark, f"{tmp_dir}/feed", 4, [9, 16], 20)
    _write(spark, f"{tmp_dir}/feed", 5, [200000], 30)
    return feed


#: Seconds 0, 1, 2, 3, 4 and late 2; 9 and late 8, 9; 15 and late 16.
LATE_CHUNKS = [(0, 0, 3, 3), (0, 1, 3, 3), (5, 0, 3, 3), (15, 0, 2, 2)]


def test_word_streams(spark, tmp_dir):
    import json

    from tidemark.streaming import words as ws
    schema = "seq long, value string, recv_ts timestamp"
    folder = f"{tmp_dir}/lines"
    os.makedirs(folder)
    for idx, rows in enumerate([[(0, "a b a", BASE)], [(1, "a", BASE + dt.timedelta(seconds=1))],
                                [(2, "z", BASE + dt.timedelta(seconds=60))]]):
        path = f"{folder}/tmp-{idx}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.startswith("part-")][0]
        os.rename(f"{path}/{part}", f"{folder}/batch-{idx:03d}.parquet")
        os.utime(f"{folder}/batch-{idx:03d}.parquet", (time.time() + idx, time.time() + idx))

    def stream():
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                .option("pathGlobFilter", "batch-*.parquet").parquet(folder))

    ws.running_word_totals(stream(), f"{tmp_dir}/rt", f"{tmp_dir}/ck1").awaitTermination()
    last = {}
    for r in sorted(spark.read.text(f"{tmp_dir}/rt/*").collect(), key=lambda r: r.value):
        j = json.loads(r.value)
        last[j["word"]] = max(last.get(j["word"], 0), j["count"])
    assert last == {"a": 3, "b": 1, "z": 1}
    ws.word_windows(stream(), f"{tmp_dir}/ww", f"{tmp_dir}/ck2").awaitTermination()
    got = sorted((json.loads(r.value)["word"], json.loads(r.value)["total"])
                 for r in spark.read.text(f"{tmp_dir}/ww").collect())
    assert got == [("a", 3), ("b", 1)]
