"""Sources and sinks: positional parsing, routed writes, topic options, bulk-index
lines and keyed records."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.columns import parse_delimited
from rivulet.plans import cards, records
from rivulet.sources import topics


def test_parse_delimited_binds_by_position(spark):
    # Made-up profit lines: a short line, a non-numeric field and padded numbers.
    lines = spark.createDataFrame([("01-06-2018,June,Category5,Bat,12",), ("02-06-2018,June",),
                                   ("03-06-2018,July,Category4,Ball,x",), ("04-06-2018,July,C,D, 7 ",)], "value string")
    fields = [("date", "string"), ("month", "string"), ("category", "string"), ("product", "string"),
              ("profit", "int")]
    rows = [tuple(r) for r in lines.select(*parse_delimited(F.col("value"), fields)).collect()]
    assert rows == [
        ("01-06-2018", "June", "Category5", "Bat", 12),
        ("02-06-2018", "June", None, None, None),
        ("03-06-2018", "July", "Category4", "Ball", None),
        ("04-06-2018", "July", "C", "D", 7),
    ]


def test_routes_written_to_their_own_folders(spark, tmp_path):
    # Made-up amounts, negative odd ones included.
    txns = spark.createDataFrame([(1, 4), (2, -3), (3, 7), (3, 7)], "line_no long, amount int")
    routes = cards.amount_parity_split(txns)
    out = str(tmp_path / "routes")
    cards.write_routes(routes, out)
    assert sorted(n for n in os.listdir(out) if n.startswith("route=")) == ["route=all", "route=even", "route=odd"]
    odd = spark.read.parquet(os.path.join(out, "route=odd"))
    assert sorted(r["line_no"] for r in odd.collect()) == [2, 3]


def test_topic_options():
    read = topics.topic_read_options("broker:9092", "shop_transactions")
    assert read == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "shop_transactions",
                    "startingOffsets": "earliest"}
    write = topics.topic_write_options("broker:9092", "parsed")
    assert write["kafka.acks"] == "all" and write["topic"] == "parsed"


def test_bulk_index_lines(spark):
    docs = spark.createDataFrame([("a", 1, None), ("b", 2, "x")], "id string, n int, s string")
    lines = [r["value"].split("\n") for r in topics.bulk_index_lines(docs, "idx", "id").collect()]
    for action, source in lines:
        meta = json.loads(action)["index"]
        assert meta["_index"] == "idx" and meta["_id"] in ("a", "b")
        assert "id" not in json.loads(source)
    appended = topics.bulk_index_raw(spark.createDataFrame([('{"k": 1}',)], "source string"), "idx").collect()
    assert json.loads(appended[0]["value"].split("\n")[0]) == {"index": {"_index": "idx"}}


def test_keyed_records_write_nulls(spark):
    df = spark.createDataFrame([("t1", None, 2.5)], "id string, name string, price double")
    record = topics.keyed_records(df, "id").collect()[0]
    assert record["key"] == "t1"
    assert json.loads(record["value"]) == {"id": "t1", "name": None, "price": 2.5}


def test_keyed_table_exists_before_the_first_batch(spark, tmp_path):
    from rivulet.streaming import jobs

    root = str(tmp_path / "table")
    jobs.ensure_keyed_table(spark, root, "k string, v int")
    jobs.ensure_keyed_table(spark, root, "k string, v int")
    assert jobs.read_keyed_table(spark, root, ["k"]).count() == 0
    jobs.write_keyed_batch(spark.createDataFrame([("a", 1)], "k string, v int"), 0, root)
    assert [tuple(r) for r in jobs.read_keyed_table(spark, root, ["k"]).collect()] == [("a", 1)]


def test_read_files_values_and_sequence_files(spark, tmp_path):
    from rivulet.sources import files

    # Made-up values: integers with a non-numeric entry and padding.
    spark.createDataFrame([("1",), (" 2",), ("x",)], "value string").coalesce(1).write.text(str(tmp_path / "nums"))
    assert sorted((r["value"] is None, r["value"]) for r in files.read_values(spark, str(tmp_path / "nums"), "int")
                  .collect()) == [(False, 1), (False, 2), (True, None)]
    pairs = spark.sparkContext.parallelize([("a", 1), ("b", 2)])
    pairs.saveAsSequenceFile(str(tmp_path / "seq"))
    back = files.read_sequence_file(spark, str(tmp_path / "seq"))
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", 2)]
    spark.createDataFrame([(1, "x")], "n int, s string").write.json(str(tmp_path / "json"))
    got = files.read_files(spark, str(tmp_path / "json"), "json", T.StructType([T.StructField("n", T.LongType())]))
    assert [tuple(r) for r in got.collect()] == [(1,)]


def test_database_statements():
    schema = T.StructType().add("day", "date").add("currency", "string").add("total", "decimal(18,2)")
    keys = ["day", "currency"]
    assert topics.create_table_statement("sales", schema, keys) == (
        "CREATE TABLE IF NOT EXISTS sales (day DATE, currency VARCHAR(255), total DECIMAL(18,2), PRIMARY KEY (day, currency))")
    assert topics.upsert_statement("sales", "new", keys, ["total"]) == (
        "INSERT INTO sales (day, currency, total) SELECT day, currency, total FROM new "
        "ON CONFLICT (day, currency) DO UPDATE SET total = EXCLUDED.total")


def test_index_is_created_once():
    assert topics.create_index_request("wiki", []) == ("PUT", "/wiki")
    assert topics.create_index_request("wiki", ["wiki"]) is None


def test_device_record_forms(spark):
    """The reading is made up for the test."""
    reading = ("freezer", 3, "17", "Frostline", "F-2", 4)
    readings = spark.createDataFrame([reading], "category string, homeId int, deviceId string, brand string, model string, level int")
    texts = {"brace": "{category:freezer,homeId: 3,deviceId: 17,brand: Frostline,model: F-2,level: 4}",
             "pipe": "category:freezer|homeId: 3|deviceId: 17|brand: Frostline|model: F-2|level: 4"}
    for style, value in texts.items():
        shaped = records.format_device_records(readings, style)
        assert shaped.first().value == value
        assert tuple(records.parse_device_records(shaped, style).first())[2:] == reading
