"""Bulk iteration: seeds stepped by one until they reach ten."""

from pyspark.sql import functions as F

from rivulet.operators.iterate import iterate_until


def _step(df):
    return df.withColumn("n", F.col("n") + 1)


def _done():
    return F.col("n") >= 10


def test_rounds_until_ten(spark):
    seeds = spark.range(0, 6).select(F.col("id").alias("seed"), F.col("id").alias("n"))
    rows = {r["seed"]: (r["n"], r["rounds"], r["finished"]) for r in iterate_until(seeds, _step, _done, 20).collect()}
    assert rows == {s: (10, 10 - s, True) for s in range(6)}


def test_trace_has_every_step(spark):
    seeds = spark.range(0, 6).select(F.col("id").alias("seed"), F.col("id").alias("n"))
    assert iterate_until(seeds, _step, _done, 20, trace=True).count() == 45


def test_rounds_are_capped(spark):
    seeds = spark.createDataFrame([(11, 11)], "seed long, n long")
    never = iterate_until(seeds, _step, lambda: F.col("n") == 10, 3).collect()
    assert [(r["rounds"], r["finished"]) for r in never] == [(3, False)]
