"""A table of layers: what a small batch costs, copies of batches, sums and compaction."""

import os

from pyspark.sql import functions as F

from tidemark.sinks.layered import LayeredTable


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(top, f)) for top, _, files in os.walk(folder) for f in files)


def _rows(spark, start, n, batch):
    return spark.range(start, start + n).select("id", F.hash("id", F.lit(batch)).alias("value"), F.lit(batch).cast("long").alias("batch"))


def test_a_batch_costs_the_same_in_a_larger_table(spark, tmp_dir):
    written = []
    for size in (20_000, 200_000):
        root = f"{tmp_dir}/{size}"
        table = LayeredTable(spark, root, _rows(spark, 0, 1, 0).schema, ["id"], "batch")
        table.overwrite(_rows(spark, 0, size, -1))
        before = _bytes(root)
        assert table.append(_rows(spark, 500, 1000, 0), 0) and not table.append(_rows(spark, 0, 9, 0), 0)
        written.append(_bytes(root) - before)
        assert table.read().count() == size and table.read().where("batch = 0").count() == 1000
    assert max(written) < 1.1 * min(written)


def test_compaction_keeps_the_rows_and_removes_old_layers(spark, tmp_dir):
    table = LayeredTable(spark, f"{tmp_dir}/t", _rows(spark, 0, 1, 0).schema, ["id"], "batch")
    for batch in range(6):
        table.append(_rows(spark, 10 * batch, 20, batch), batch, {"last": batch})
        held = sorted(map(tuple, table.read().collect()))
        running = table.read()
        if table.compact(layers=2):
            assert sorted(map(tuple, running.collect())) == held  # a query that began before goes on
        assert sorted(map(tuple, table.read().collect())) == held and len(held) == 10 * batch + 20
    layers = [f for f in os.listdir(f"{tmp_dir}/t") if f.startswith("layer-")]
    assert len(layers) < 8 and table.manifest()["info"] == {"last": 5}
    assert table.read(spark.range(3)).count() == 3


def test_sums_over_layers(spark, tmp_dir):
    schema = "k string, total decimal(38,4), n long"
    rows = spark.createDataFrame([("a", None, 1), (None, None, 2)], schema).withColumn("total", F.lit("1.5").cast("decimal(38,4)"))
    table = LayeredTable(spark, f"{tmp_dir}/t", rows.schema, ["k"], sums=["total", "n"])
    assert table.read().count() == 0
    for batch in range(3):
        table.append(rows, batch)
    assert {(r.k, float(r.total), r.n) for r in table.read().collect()} == {("a", 4.5, 3), (None, 4.5, 6)}
