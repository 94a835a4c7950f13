"""Jobs that need what was known of a row before a change, against one-by-one replays."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import sequential
from tests.test_streaming import RECORD, T0, _stream
from tidemark.plans import alerting, changefeed, quotes
from tidemark.sources.tables import read_table
from tidemark.streaming import episodes

RULES = "rule_id int, tb string, field string, sign string, threshold double"
EPISODE = ["opened_seq", "rule_id", "tb", "row_key", "opened_ms", "closed_ms"]


@pytest.fixture(params=["tables", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "tables" else odd_dir


def test_alert_episodes(spark, folder):
    rules = [tuple(r) for r in read_table(spark, folder, "alert_rules").select("rule_id", "tb", "field", "sign", "threshold").collect()]
    got = [tuple(r) for r in alerting.alert_episodes_batch(spark, folder).select(*EPISODE).collect()]
    expected = sequential.alert_episodes(sequential.envelopes(folder), rules)
    assert len(got) == len(set(got)) and set(got) == expected and any(e[5] for e in expected)


def test_lost_changes(spark, folder):
    got = [tuple(r) for r in changefeed.lost_change_check(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == sequential.lost_changes(folder)


def test_quote_changes_with_fund_info(spark, folder):
    got = [tuple(r) for r in quotes.quote_changes_with_fund_info(spark, folder).collect()]
    expected = sequential.quotes_with_info(folder)
    assert len(got) == len(set(got)) and set(got) == expected and any(r[5] for r in expected)


def _tally(i, counts):
    return {"tally_id": i, "value": "x", "counts": counts}


#: Changes made up for the test: rows that cross two rules, a truncate, and copies that come late.
BATCHES = [
    [(1, "c", None, _tally(1, 12)), (2, "c", None, _tally(2, 3)), (3, "u", _tally(1, 12), _tally(1, 25))],
    [(4, "u", _tally(2, 3), _tally(2, 11)), (3, "u", _tally(1, 12), _tally(1, 25)), (5, "u", None, _tally(1, 15))],
    [(6, "t", None, None), (7, "c", None, _tally(2, 30))],
    [(4, "u", _tally(2, 3), _tally(2, 11)), (6, "t", None, None), (8, "d", _tally(2, 30), None), (9, "c", None, _tally(3, 21))],
]


def _feed(spark, folder, number, changes):
    rows = [(seq, "pg.public.tally", 0, seq, None, bytearray(json.dumps(
        {"op": op, "before": before, "after": after, "source": {"db": "d", "table": "tally", "ts_ms": 10 * seq}}).encode()), T0)
        for seq, op, before, after in changes]
    path = f"{folder}/tmp-{number}"
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(path)
    part = next(f for f in os.listdir(path) if f.startswith("part-"))
    os.rename(f"{path}/{part}", f"{folder}/batch-{number:03d}.parquet")
    os.utime(f"{folder}/batch-{number:03d}.parquet", (1e9 + number, 1e9 + number))


def test_episodes_stream_resumes_without_loss(spark, tmp_dir, monkeypatch):
    """The query stops after storing the reports of a batch, but before storing what it knows of the rows."""
    feed, out, checkpoint = f"{tmp_dir}/feed", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    os.makedirs(feed)
    rules = spark.createDataFrame([(1, "tally", "counts", "g", 10.0), (2, "tally", "counts", "g", 20.0)], RULES)
    for number, batch in enumerate(BATCHES):
        _feed(spark, feed, number, batch)
    append = episodes.LayeredTable.append
    stopped = []

    def stop_once(self, rows, batch_id, info=None):
        if self.root.endswith("/rows") and batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise RuntimeError("executor lost")
        return append(self, rows, batch_id, info)

    monkeypatch.setattr(episodes.LayeredTable, "append", stop_once)
    with pytest.raises(Exception):
        episodes.live_episodes(_stream(spark, feed), rules, out, checkpoint).awaitTermination()
    episodes.live_episodes(_stream(spark, feed), rules, out, checkpoint).awaitTermination()
    found = sorted(tuple(r) for r in episodes.read_episodes(spark, out).select("opened_seq", "rule_id", "row_key", "opened_ms", "closed_ms").collect())
    assert stopped == [1] and found == [
        (1, 1, "1", 10, 60), (3, 2, "1", 30, 50), (4, 1, "2", 40, 60), (7, 1, "2", 70, 80), (7, 2, "2", 70, 80),
        (9, 1, "3", 90, None), (9, 2, "3", 90, None)]
