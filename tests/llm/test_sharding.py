import zlib
from collections import Counter

from rivulet.llm.sharding import document_shards, scatter, with_shards, write_shards


def check_deal(rows, n, shards):
    assert len(rows) == n
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "repeat('x', int(id % 7)) as text")
    first = with_shards(docs, 24, seed=3, bucket_records=90).collect()
    check_deal(first, 1000, 24)
    assert sorted(r.doc_id for r in first) == list(range(1000))
    again = with_shards(docs.repartition(5), 24, seed=3, bucket_records=90).collect()
    assert sorted(again) == sorted(first)
    assert sorted(with_shards(docs, 24, seed=4, bucket_records=90).collect()) != sorted(first)


def test_order_is_random(spark):
    docs = spark.range(20000).withColumnRenamed("id", "doc_id")
    rows = with_shards(docs, 10, bucket_records=500).collect()
    low = Counter(r.shard for r in rows if r.doc_id < 10000)
    assert all(850 < low[s] < 1150 for s in range(10))
    early = sum(r.doc_id < 10000 for r in rows if r.slot < 1000)
    assert 4600 < early < 5400


def test_nulls_repeats_clashes_and_empty_tables(spark):
    rows = [(None, None, "a", 1)] * 5 + [(1, "t", "b", 2)] * 4 + [(2, None, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SHARD string, _bucket int")
    out = with_shards(docs, 3).collect()
    check_deal(out, 10, 3)
    assert Counter(r["_bucket"] for r in out) == {1: 5, 2: 4, 3: 1}
    assert with_shards(docs.limit(0), 3).count() == 0


def test_records_without_ids_are_scattered(spark):
    docs = spark.range(1000).selectExpr("cast(null as long) as doc_id", "string(id) as text")
    sizes = Counter(r["bucket"] for r in scatter(docs, 10, 0, "bucket").collect())
    assert len(sizes) == 10 and max(sizes.values()) < 200
    check_deal(with_shards(docs, 7, bucket_records=100).collect(), 1000, 7)


def test_texts_are_shuffled_once(spark, capsys):
    docs = spark.range(1000).selectExpr("id as doc_id", "string(id) as text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as when the orders are too large to broadcast
    try:
        with_shards(docs, 24, bucket_records=90).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in step and "text#" in step for step in steps) == 1


def test_written_shards_keep_the_order(spark, tmp_path):
    docs = spark.range(100).selectExpr("id as doc_id")
    write_shards(docs, str(tmp_path / "out"), 4)
    for shard in range(4):
        files = list((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert len(files) == 1
        assert [r.slot for r in spark.read.parquet(str(files[0])).collect()] == list(range(25))


def test_document_places_come_from_written_shards(spark, tmp_path):
    docs = spark.range(50).selectExpr("id as doc_id", "if(id = 3, null, repeat('é', int(id))) as text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = document_shards(spark, str(tmp_path), 4)
    assert any("/shards-" in file for file in out.inputFiles())
    rows = out.collect()
    check_deal(rows, 50, 4)
    texts = {i: ("" if i == 3 else "é" * i).encode() for i in range(50)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
