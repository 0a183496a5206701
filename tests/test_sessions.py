"""Sessions stitched from hours equal a walk over the sorted rows."""

import datetime as dt
import random

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F

from rivulet.operators.sessions import session_totals

START = dt.datetime(2026, 3, 2, 9, 58)


def walked(rows, gap):
    """Sessions as (key, first second, last second, total, count)."""
    out = []
    for key, second, value in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        if out and out[-1][0] == key and second - out[-1][2] <= gap:
            out[-1][2:] = [second, out[-1][3] + value, out[-1][4] + 1]
        else:
            out.append([key, second, second, value, 1])
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("gap,spread", [(1, 9000), (60, 30_000), (600, 40_000), (5000, 90_000), (7200, 200_000)])
def test_sessions_equal_a_walk(spark, gap, spread):
    rng = random.Random(gap)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(spread), rng.randint(-5, 9)) for _ in range(700)]
    df = spark.createDataFrame([(k, s, v) for k, s, v in rows], "k string, s long, v int").repartition(5)
    df = df.withColumn("at", F.timestamp_seconds(F.lit(int(START.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("s")))
    origin = F.lit(int(START.replace(tzinfo=dt.timezone.utc).timestamp()))
    for keys in (["k"], []):
        found = session_totals(df, keys, "at", gap, {"total": F.col("v"), "n": F.lit(1)})
        got = found.select(*keys, (F.unix_seconds("session_start") - origin), (F.unix_seconds("session_end") - gap - origin), "total", "n")
        want = walked([(k if keys else "", s, v) for k, s, v in rows], gap)
        assert spark_rows(got) == spark_rows(spark.createDataFrame([w if keys else w[1:] for w in want], got.schema))


def test_no_rows(spark):
    df = spark.createDataFrame([], "k string, at timestamp")
    assert session_totals(df, ["k"], "at", 1, {"n": F.lit(1)}).count() == 0
