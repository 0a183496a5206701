"""Graph search and text jobs against their reference SQL."""

import json

import pytest
from helpers import assert_same, duck, tables_dir

from rivulet.plans import graph as g
from rivulet.plans import text as t

CASES = [
    (g.friend_shortest_hops_job, g.FRIEND_SHORTEST_HOPS_SQL),
    (g.friends_of_friends_job, g.FRIENDS_OF_FRIENDS_SQL),
    (t.word_count_job, t.WORD_COUNT_SQL),
    (t.running_word_count_job, t.RUNNING_WORD_COUNT_SQL),
    (t.token_count_job, t.TOKEN_COUNT_SQL),
    (lambda s, d: t.csv_lines_to_json_job(s, d).drop("json"), t.CSV_LINES_TO_JSON_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_reference_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_csv_json_holds_the_fields(spark):
    rows = t.csv_lines_to_json_job(spark, tables_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert json.loads(r["json"]) == {f"field{i}": r[f"field{i}"] for i in range(1, 5)}


def test_graph_with_cycle_shortcut_and_unreachable_vertex(spark):
    # Made-up follows: a cycle, a shortcut, a self loop, a repeated pair and an unreachable pair.
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("x", "y"), ("a", "a"), ("a", "b")],
        "src string, dst string",
    )
    hops = {r["vertex"]: r["hops"] for r in g.shortest_hops(edges, "a", 10).collect()}
    assert hops == {"a": 0, "b": 1, "c": 1, "d": 2, "x": None, "y": None}
    assert {r["vertex"] for r in g.friends_of_friends(edges, "a").collect()} == {"d"}
    limited = {r["vertex"]: r["hops"] for r in g.shortest_hops(edges, "a", 1).collect()}
    assert limited["d"] is None


def test_token_rules(spark):
    # Made-up text: adjacent, leading and trailing spaces, a tab and a blank line.
    docs = spark.createDataFrame([(1, " a  b\tc  \n   \n\na")], "doc_id long, text string")
    counts = {r["token"]: r["count"] for r in t.token_count(docs).collect()}
    assert counts == {"": 2, "a": 2, "b\tc": 1}


def test_four_fields_equal_the_greedy_regex(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(7)
    # Made-up lines over a tiny alphabet, so commas, empty fields and short lines are common.
    lines = ["".join(rng.choice("ab,,\r") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    matched, *fields = t.four_fields(F.col("line"))
    mine = df.where(matched).select("line", *[f.alias(f"f{i}") for i, f in enumerate(fields, 1)])
    regex = df.where(F.col("line").rlike(t.CSV_FOUR_FIELDS)).select(
        "line", *[F.regexp_extract("line", t.CSV_FOUR_FIELDS, i).alias(f"f{i}") for i in range(1, 5)]
    )
    assert sorted(mine.collect()) == sorted(regex.collect())
    assert mine.count() > 100
