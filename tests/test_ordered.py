"""The block-ordered running aggregate against a brute-force running computation,
with a hot key spread over many blocks, null keys and ties in the order."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordered import Running, running_frame


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        rows.append((key, rng.randint(0, 50), i, rng.randint(-20, 20)))
    return rows


def _brute(rows, exclusive):
    out = {}
    by_key = {}
    for key, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        seen = by_key.setdefault(key, [])
        window = seen if exclusive else seen + [v]
        out[i] = (
            sum(window) if window else None,
            len(window),
            min(window) if window else None,
            max(window) if window else None,
        )
        seen.append(v)
    return out


@pytest.mark.parametrize("blocks", [1, 3, 17])
@pytest.mark.parametrize("exclusive", [False, True])
def test_keyed_running_values(spark, blocks, exclusive):
    rows = _rows(blocks, 400)
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    got = running_frame(df, ["k"], ["t", "i"], [
        Running("s", "sum", F.col("v")), Running("n", "count", F.lit(1)),
        Running("lo", "min", F.col("v")), Running("hi", "max", F.col("v")),
    ], exclusive=exclusive, blocks=blocks)
    result = {r["i"]: (r["s"], r["n"], r["lo"], r["hi"]) for r in got.collect()}
    assert result == _brute(rows, exclusive)


@pytest.mark.parametrize("blocks", [1, 5, 13])
def test_unkeyed_running_max_before_each_row(spark, blocks):
    rows = _rows(100 + blocks, 300)
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    got = running_frame(df, [], ["t", "i"], [Running("m", "max", F.col("v"))], exclusive=True, blocks=blocks)
    result = {r["i"]: r["m"] for r in got.collect()}
    best, want = None, {}
    for _, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want[i] = best
        best = v if best is None else max(best, v)
    assert result == want


def test_running_struct_keeps_the_earliest_tie(spark):
    rows = [("k", 1, 0, 5), ("k", 2, 1, 3), ("k", 3, 2, 3), ("k", 4, 3, 9)]
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    got = running_frame(df, ["k"], ["t", "i"], [Running("low", "min", F.struct("v", "t", "i"))], blocks=3)
    lows = {r["i"]: r["low"]["i"] for r in got.collect()}
    assert lows == {0: 0, 1: 1, 2: 1, 3: 1}


@pytest.mark.parametrize("blocks", [1, 4, 19])
def test_running_changes_after_lag(spark, blocks):
    from rivulet.operators.ordered import order_blocks, with_running_after_lag

    rows = _rows(300 + blocks, 400)
    df = spark.createDataFrame(rows, "k string, t int, i int, v int").withColumn("c", F.pmod("v", F.lit(3)))
    blocked = order_blocks(df, ["k"], ["t", "i"], blocks)

    def changed(prev, cur):
        return F.when(prev.isNotNull() & (prev["c"] != cur["c"]), 1).otherwise(0)

    got = with_running_after_lag(blocked, ["k"], ["t", "i"], ["c"], changed, "sum", "n")
    result = {r["i"]: r["n"] for r in got.collect()}
    want, last, count = {}, {}, {}
    for key, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        c = v % 3
        if key in last and last[key] != c:
            count[key] = count.get(key, 0) + 1
        last[key] = c
        want[i] = count.get(key, 0)
    assert result == want


@pytest.mark.parametrize("blocks", [1, 6])
def test_session_starts_after_lag(spark, blocks):
    from rivulet.operators.ordered import order_blocks, with_running_after_lag

    rows = _rows(500 + blocks, 300)
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    blocked = order_blocks(df, [], ["t", "i"], blocks)

    def start(prev, cur):
        return F.when(prev.isNull() | (cur["t"] - prev["t"] > 1), cur["t"])

    got = with_running_after_lag(blocked, [], ["t", "i"], [], start, "max", "s")
    result = {r["i"]: r["s"] for r in got.collect()}
    want, prev, current = {}, None, None
    for _, t, i, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        if prev is None or t - prev > 1:
            current = t
        prev = t
        want[i] = current
    assert result == want


def test_block_count_follows_the_session_setting(spark):
    from rivulet.operators.ordered import BLOCKS_CONF, order_blocks

    df = spark.range(0, 100).select(F.lit("k").alias("k"), F.col("id").alias("t"))
    spark.conf.set(BLOCKS_CONF, "5")
    try:
        assert order_blocks(df, ["k"], ["t"]).select("_block").distinct().count() == 5
    finally:
        spark.conf.unset(BLOCKS_CONF)
