"""Wiki-feed and change-feed jobs against their reference SQL, plus the document laws."""

import json

import pytest
from helpers import  tables_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.plans import changes as c


def test_change_info_holds_amount_only_when_changed(spark):
    rows = c.column_changes_job(spark, tables_dir("odd")).collect()
    assert rows
    for r in rows:
        info = json.loads(r["change_info"])
        assert info["modified_by"] == "postgres" and info["modified_at"]
        assert ("amount" in info) == r["amount_changed"]
        if r["amount_changed"]:
            old = info["amount"]["old"]
            assert (old is None) == (r["old_amount"] is None)


# The small odd tables hold truncated change messages, so an update can be lost and
# the chain of before and after images broken; the law is checked on the whole feed.
@pytest.mark.parametrize("folder", ["sf0.01"])
def test_patches_rebuild_the_latest_image(spark, folder):
    changes = c._changes(spark, tables_dir(folder))
    living = changes.groupBy("transaction_id").agg(F.max_by("op", "lsn").alias("last")).where("last != 'd'")
    latest = (changes.where(F.col("after").isNotNull()).join(living, "transaction_id").groupBy("transaction_id")
              .agg(F.max_by("after", "lsn").alias("a"))
              .select(F.col("transaction_id").alias("doc_id"), F.to_json("a", {"ignoreNullFields": "false"})
                      .alias("want")))
    patched = c.patched_images(changes).join(latest, "doc_id", "full")
    rows = patched.collect()
    assert rows and all(r["want"] and r["source"] for r in rows)
    for r in rows:
        want = {k: v for k, v in json.loads(r["want"]).items()}
        got = json.loads(r["source"])
        assert got == want, r["doc_id"]


def test_change_batches_equal_one_pass_and_replays_change_nothing(spark, tmp_path):
    changes = c._changes(spark, tables_dir("odd"))
    ordered = changes.withColumn("_half", F.ntile(2).over(Window.orderBy("lsn")))
    first, second = (ordered.where(F.col("_half") == i).drop("_half") for i in (1, 2))
    root = str(tmp_path / "state")
    c.apply_change_batch(spark, first, root, 0)
    c.apply_change_batch(spark, second, root, 1)
    replayed = c.apply_change_batch(spark, first, root, 2)
    whole = c.apply_changes(changes)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, whole.collect()))
