"""Streams that feed back, relay, or keep outside tables current; files of several schemas."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rivulet.sources import topics
from rivulet.sources.files import merged_schema, read_evolved
from rivulet.streaming import feedback, relay

NUMBERS = T.StructType([T.StructField("seed", T.LongType()), T.StructField("n", T.LongType())])


def test_every_seed_ends_once(spark, tmp_path):
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    spark.range(6).selectExpr("id AS seed", "id AS n").write.parquet(inbox)
    for turn in range(9):
        if turn == 3:  # new seeds join those under way; the last would never end
            spark.createDataFrame([(8, 8), (20, 20)], NUMBERS).write.mode("append").parquet(inbox)
        feedback.start_iteration(spark, inbox, NUMBERS, out, ck, lambda rows: rows.withColumn("n", F.col("n") + 1), lambda: F.col("n") == 6, 6).awaitTermination()
    ended = {r.seed: (r.n, r.rounds, r.finished) for r in feedback.read_finished(spark, out).collect()}
    assert feedback.read_finished(spark, out).count() == 8
    assert ended == {i: (6, 6 - i, True) for i in range(6)} | {8: (14, 6, False), 20: (26, 6, False)}


def test_database_statements_come_in_order(spark, monkeypatch):
    """No database runs here: the rows that would be staged are caught."""
    staged, ran = [], []
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.jdbc", lambda self, url, table, **_: staged.append(table))
    write = topics.database_tables("jdbc:none", ran.append)
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    write("t", ["k"], rows)
    write("t", ["k"], rows, rows.select("k"))
    assert [statement.split()[0] for statement in ran] == ["CREATE", "INSERT", "DROP", "INSERT", "DROP", "DELETE", "DROP"]
    assert len(staged) == 3 and all(name in statement for name, statement in zip(staged, [ran[1], ran[3], ran[5]]))


def test_files_of_several_schemas(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    spark.sql("SELECT 1 AS id, CAST(1.5 AS DECIMAL(4,1)) AS amount, CAST(2 AS FLOAT) AS rate").write.parquet(old)
    spark.sql("SELECT 5000000000 AS id, CAST(12345.67 AS DECIMAL(9,2)) AS amount, CAST(0.1 AS DOUBLE) AS rate, 'x' AS note").write.parquet(new)
    rows = read_evolved(spark, [old, new])
    assert rows.schema.simpleString() == "struct<id:bigint,amount:decimal(9,2),rate:double,note:string>"
    assert sorted((r.id, str(r.amount), r.rate, r.note) for r in rows.collect()) == [(1, "1.50", 2.0, None), (5000000000, "12345.67", 0.1, "x")]
    with pytest.raises(ValueError, match="no type holds both"):
        merged_schema([T.StructType([T.StructField("a", T.StringType())]), T.StructType([T.StructField("a", T.LongType())])])
