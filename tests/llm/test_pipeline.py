import os

import corpus_pipeline


def test_stages_over_the_small_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "ids", "n_tokens"]
    kept = out.count()
    assert 0 < kept < docs.count()
    assert out.select("doc_id").distinct().count() == kept
    assert out.where("n_tokens < 50 or n_tokens != size(ids)").count() == 0


def test_stages_keep_the_columns(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.createDataFrame([(1, "x", "a", "b")], "doc_id long, text string, kept string, matches string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
        assert stage(spark, docs.limit(0), tables).count() == 0
