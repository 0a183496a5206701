"""Merged tables read like their whole history, from few folders."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from rivulet.streaming.merged import MergedTable, latest_rows


def test_reads_stay_small_and_right(spark, tmp_path):
    table = MergedTable(str(tmp_path / "t"), latest_rows(["k"]), fan_in=3)
    rng, want, history = random.Random(1), {}, []
    for epoch in range(20):
        rows = {f"k{rng.randrange(9)}": epoch * 10 + i for i in range(3)}
        table.add(spark.createDataFrame(list(rows.items()), "k string, v int"), epoch)
        want |= rows
        history.append(dict(want))
        assert {r.k: r.v for r in table.read(spark).collect()} == want
        assert len(table.parts(spark)) <= 6
    assert [(p.first, p.last) for p in table.parts(spark)] == [(0, 8), (9, 17), (18, 18), (19, 19)]
    assert {r.k: r.v for r in table.read(spark, 12).collect()} == history[12]


def test_repeated_micro_batches_and_half_written_folders(spark, tmp_path):
    root = tmp_path / "t"
    table = MergedTable(str(root), latest_rows(["k"]), fan_in=2)
    for epoch, value in enumerate([1, 2, 3, 4]):
        table.add(spark.createDataFrame([("a", value), (f"b{epoch}", 0)], "k string, v int"), epoch)
    before = sorted(table.read(spark).collect())
    (root / "_merged" / "0-3" / "_SUCCESS").unlink()
    assert sorted(table.read(spark).collect()) == before and table.parts(spark)[0].last == 1
    table.add(spark.createDataFrame([("a", 4), ("b3", 0)], "k string, v int"), 3)
    assert sorted(table.read(spark).collect()) == before and table.parts(spark)[0].last == 3


def test_superseded_folders_can_go(spark, tmp_path):
    table = MergedTable(str(tmp_path / "t"), latest_rows(["k"]), fan_in=2)
    for epoch in range(6):
        table.add(spark.createDataFrame([(f"k{epoch % 4}", epoch)], "k string, v int"), epoch)
    now, before = sorted(table.read(spark).collect()), sorted(table.read(spark, 4).collect())
    gone = table.superseded(spark)
    assert len(gone) >= 5
    for folder in gone:
        shutil.rmtree(folder)  # folders of this test
    assert sorted(table.read(spark).collect()) == now and sorted(table.read(spark, 4).collect()) == before


def test_sums_merge(spark, tmp_path):
    def add_up(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"), F.max("epoch").alias("epoch")).select("k", "n", "epoch")

    table = MergedTable(str(tmp_path / "t"), add_up, fan_in=2)
    assert table.read(spark) is None
    for epoch in range(9):
        table.add(spark.createDataFrame([("a", 1), (str(epoch % 2), epoch)], "k string, n long"), epoch)
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 9, "0": 20, "1": 16}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(name, "2")
    yield
    spark.conf.set(name, before)
