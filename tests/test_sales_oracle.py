"""Sales report and catalogue joins against their reference SQL."""

import contextlib
import io

import pytest
from helpers import assert_same, duck, tables_dir

from rivulet.plans import catalogue as j
from rivulet.plans import sales as s

CASES = [
    (s.line_totals_job, s.LINE_TOTALS_SQL),
    (s.enrich_order_items_job, s.ENRICH_ORDER_ITEMS_SQL),
    (s.category_sales_report_job, s.CATEGORY_SALES_REPORT_SQL),
    (j.items_products_inner_job, j.ITEMS_PRODUCTS_INNER_SQL),
    (j.items_products_left_job, j.ITEMS_PRODUCTS_LEFT_SQL),
    (j.items_products_right_job, j.ITEMS_PRODUCTS_RIGHT_SQL),
    (j.items_products_full_job, j.ITEMS_PRODUCTS_FULL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_reference_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle_hash", "merge", "none"])
@pytest.mark.parametrize("side", ["left", "right"])
def test_every_hint_gives_the_inner_join(spark, strategy, side):
    d = tables_dir("sf0.01")
    df = j.join_hinted_job(spark, d, strategy, side)
    assert_same(df, duck(d), j.JOIN_HINTED_SQL)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    "strategy,operator",
    [("broadcast", "BroadcastHashJoin"), ("shuffle_hash", "ShuffledHashJoin"), ("merge", "SortMergeJoin")],
)
def test_hint_is_honoured(spark, strategy, operator):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = j.join_hinted_job(spark, tables_dir("sf0.01"), strategy, "left")
        assert operator in _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_report_is_in_rank_order(spark):
    rows = s.category_sales_report_job(spark, tables_dir("sf0.01")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert sum(r["line_count"] for r in rows) > 0
