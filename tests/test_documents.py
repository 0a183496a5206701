"""The document store: patches equal a walk over dictionaries, and gets open few files."""

import json
import random

from pyspark.sql import functions as F

from rivulet.operators.documents import field_entries, get_documents, patch_documents, requested_documents, source_json, write_documents

FIELDS = "fields array<struct<key string, value variant>>"


def entries(spark, rows):
    """Rows ``(doc_id, seq, {field: value})`` with their fields as stored entries."""
    df = spark.createDataFrame([(i, seq, json.dumps(fields)) for i, seq, fields in rows], "doc_id string, seq long, body string")
    pairs = F.map_entries(F.try_parse_json("body").cast("map<string,variant>"))
    return df.select("doc_id", "seq", pairs.alias("fields"))


def test_patches_equal_a_walk(spark):
    rng = random.Random(3)
    docs = [(f"d{i}", 0, {"a": i, "b": "x"} if i % 5 else {}) for i in range(20)]
    patches = [(f"d{rng.randrange(25)}", seq, {rng.choice("abc"): rng.choice([seq, None, "y"])} if seq % 7 else {}) for seq in range(1, 80)]
    want = {i: [dict(fields), 1] for i, _, fields in docs}
    for i, _, fields in patches:
        if i in want:
            want[i][0].update(fields)
            want[i][1] += 1
    store = entries(spark, docs).withColumn("version", F.lit(1).cast("long"))
    patched, missing = patch_documents(store, entries(spark, patches))
    got = {r.doc_id: [json.loads(r.source), r.version] for r in patched.select("doc_id", "version", source_json(F.col("fields")).alias("source")).collect()}
    assert got == want
    assert missing.count() == sum(i not in want for i, _, _ in patches) > 0


def test_gets_open_few_files(spark, tmp_path):
    docs = spark.range(5000).select(F.concat(F.lit("d"), "id").alias("doc_id"), F.lit(1).cast("long").alias("version"), "id")
    folder = str(tmp_path / "store")
    write_documents(docs.select("doc_id", "version", field_entries(["id"]).alias("fields")), folder, buckets=16)
    stored = spark.read.parquet(folder)
    assert len(stored.inputFiles()) == 16
    requests = spark.createDataFrame([("r1", "d7"), ("r2", "d7"), ("r3", "d4999"), ("r4", "none"), ("r5", None)], "request_id string, doc_id string")
    part = requested_documents(stored, requests.where("doc_id LIKE 'd%'"), 16)
    assert part.count() == 2 and part.select(F.input_file_name()).distinct().count() <= 2
    found = get_documents(requested_documents(stored, requests, 16), requests.withColumn("fields", F.lit(None).cast("array<string>")))
    assert {r.request_id: r.source and json.loads(r.source)["id"] for r in found.collect()} == {"r1": 7, "r2": 7, "r3": 4999, "r4": None, "r5": None}
    # Many requests are not pushed as a filter, but still read only their buckets.
    many = docs.where("id < 300").select("doc_id")
    assert requested_documents(stored, many, 16).join(many, "doc_id").count() == 300
