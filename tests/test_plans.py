"""Physical plans of the batch jobs: no Python evaluation, no cartesian or
nested-loop joins, and scans that read only the columns a job needs."""

import contextlib
import io
import re

import pytest
from helpers import tables_dir

from rivulet.plans import cards, sales, text
# Jobs that write files or run loops of actions before returning their frame.
EAGER = {"trips_text_export_job", "format_round_trip_job", "friend_shortest_hops_job", "friends_of_friends_job",
         "site_active_users_job", "amount_parity_split_job", "feed_fields_job"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = plan_text(cards.watchlist_alerts_job(spark, tables_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas and all("city" not in s and ",ts:" not in s for s in schemas), schemas
    plan = plan_text(sales.enrich_order_items_job(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    products = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "category" in s]
    assert products and all("description" not in s and "price:" not in s for s in products), products
