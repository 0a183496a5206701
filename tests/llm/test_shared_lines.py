import random
from collections import defaultdict

import pytest

from rivulet.llm.shared_lines import document_shared_lines, without_shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts, min_documents, min_chars, keep_first):
    """Text, number of lines and number of dropped lines by id."""
    places = defaultdict(list)
    for i in sorted(texts):
        for at, line in enumerate((texts[i] or "").split("\n")):
            places[line.translate(LOWER).strip(" \t\n\v\f\r")].append((i, at))
    gone = set()
    for key, found in places.items():
        if len(key) >= min_chars and len({i for i, _ in found}) >= min_documents:
            gone.update(found[keep_first:])
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = "\n".join(line for at, line in enumerate(lines) if (i, at) not in gone)
        dropped = sum((i, at) in gone for at in range(len(lines)))
        out[i] = (text if not dropped else kept, len(lines), dropped)
    return out


def made_up_texts(n, seed):
    """Texts from a few lines in different dress; one line stands in almost all."""
    rng = random.Random(seed)
    lines = ["", " ", "Menu", "menu\t", " MENU", "É", "é", "x", *[f"line {i}" for i in range(40)]]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 12)) + ["All rights reserved"] * rng.choice([1, 1, 0, 3])) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: "\n\n", n + 3: "\n".join(["line 1"] * 30_000 + ["own"])}


@pytest.mark.parametrize("min_documents,min_chars,keep_first", [(10, 1, False), (2, 5, False), (3, 0, True), (60, 1, True), (1, 1, True)])
def test_lines_equal_brute_force(spark, min_documents, min_chars, keep_first):
    texts = made_up_texts(300, min_documents)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    out = without_shared_lines(docs, min_documents, min_chars, keep_first).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out} == brute_force(texts, min_documents, min_chars, keep_first)


def test_small_batches_and_one_line_everywhere(spark):
    texts = {i: "common\n" + (f"pair {i // 2}" if i % 3 else "common") for i in range(2000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        for keep_first in (False, True):
            out = without_shared_lines(docs, 20, keep_first=keep_first).collect()
            assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out} == brute_force(texts, 20, 1, keep_first)
    finally:
        spark.conf.set(name, before)


def test_missing_ids_repeats_clashes_and_empty_tables(spark):
    rows = [(None, "a\nshared", 1)] * 3 + [(None, "b\nshared", 2), (1, "c\nshared", 3), (2, "c\nd", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Lines int").withColumn("_content", docs_number())
    out = without_shared_lines(docs, 3).collect()
    # The three equal rows are one document, so the line stands in three.
    assert sorted((r.text, r.n_lines, r.n_dropped, r["_content"]) for r in out) == [("a", 2, 1, 7)] * 3 + [("b", 2, 1, 7), ("c", 2, 1, 7), ("c\nd", 2, 0, 7)]
    assert without_shared_lines(docs.limit(0)).count() == 0


def docs_number():
    from pyspark.sql import functions as F

    return F.lit(7)


def test_digests_of_documents(spark, tmp_path):
    import hashlib

    texts = made_up_texts(100, 3)
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    want = {i: (n, gone, hashlib.sha256((text or "").encode()).hexdigest()) for i, (text, n, gone) in brute_force(texts, 10, 1, False).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in document_shared_lines(spark, str(tmp_path)).collect()} == want
