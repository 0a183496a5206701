"""Traded volumes count every trade, however late it lands."""

import random

import pytest
from helpers import assert_same, duck, spark_rows, tables_dir
from pyspark.sql import functions as F

from rivulet.plans import market
from rivulet.schemas import TRADES
from rivulet.sources.tables import read_table
from rivulet.streaming import volumes
from test_late_input import newest_first


def test_newest_trades_first(spark, tmp_path):
    trades = read_table(spark, tables_dir("odd"), "trades")
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    for piece in newest_first(trades, ["date", "time"]):
        piece.write.mode("append").parquet(inbox)
        volumes.start_trade_volumes(spark, inbox, out, ck).awaitTermination()
    assert_same(volumes.read_volumes(spark, out), duck(tables_dir("odd")), market.TRADE_VOLUMES_SQL)
    assert spark_rows(volumes.read_given_totals(spark, out)) == spark_rows(volumes.read_volumes(spark, out))


@pytest.mark.parametrize("seed", range(2))
def test_given_totals_follow_every_batch(spark, tmp_path, seed):
    """The trades are made up for the test; they join and extend sessions in any order."""
    rng = random.Random(seed)
    trades = [("A", "01/05/2026", f"10:{s // 60:02d}:{s % 60:02d}", 1.0, rng.randint(0, 9)) for s in rng.choices(range(90), k=60)]
    for epoch in range(5):
        volumes.process_batch(spark.createDataFrame(trades[epoch * 12 : epoch * 12 + 12], TRADES), epoch, str(tmp_path))
        so_far = market.volumes(market.second_totals(market.clean_trades(spark.createDataFrame(trades[: epoch * 12 + 12], TRADES))[0]))
        assert spark_rows(volumes.read_given_totals(spark, str(tmp_path))) == spark_rows(so_far)


def test_totals_and_trades_set_aside_account_for_every_trade(spark, tmp_path):
    trades = read_table(spark, tables_dir("odd"), "trades")
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    oldest, middle, newest = reversed(newest_first(market.clean_trades(trades)[0], ["trade_ts"]))
    pieces = [piece.drop("trade_ts") for piece in (oldest, newest, middle)] + [market.clean_trades(trades)[1]]
    for piece in pieces:
        piece.write.mode("append").parquet(inbox)
        volumes.start_trade_volumes(spark, inbox, out, ck, keep_open="10 minutes").awaitTermination()
    late, rejected = volumes.read_late_trades(spark, out), spark.read.parquet(f"{out}/rejects")
    counted = volumes.read_volumes(spark, out).groupBy("kind").agg(F.sum("trade_count").alias("n"), F.sum("volume_sum").alias("v"))
    sums = {r.kind: (r.n, r.v) for r in counted.collect()}
    assert late.count() > 0 and sums["tumbling"] == sums["session"]
    assert sums["tumbling"][0] + late.count() + rejected.count() == trades.count()
    whole = market.clean_trades(trades)[0].agg(F.sum("volume")).first()[0]
    assert sums["tumbling"][1] + late.agg(F.sum("volume")).first()[0] == whole
