import random

from pyspark.sql import functions as F

from rivulet.llm.suffix_array import suffix_array
from rivulet.llm.suffix_dedup import CROWDED_BYTES, WINDOW, repeated_runs, shared_parts, without_repeats


def test_suffix_order():
    rng = random.Random(1)
    texts = [b"", b"a", b"banana", b"mississippi", b"ab" * 50, b"a" * 99, bytes(range(256)) * 2]
    texts += [bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randint(0, 40))) for _ in range(2000)]
    for text in texts:
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def brute(texts):
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - WINDOW + 1):
            window = text[i : i + WINDOW]
            if window in seen:
                gone[i : i + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text), sum(gone), sum(g and not p for g, p in zip(gone, b"\0" + gone)), kept))
    return out


def test_removal_equals_brute_force(spark):
    rng = random.Random(2)
    words = ["the", "cat", "é", "house", "of", "running", "\n"]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    texts = [None, "", "a" * 300, "a" * 250, "ab" * 99]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 80)))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 150)
            parts += [passage[cut : cut + rng.randint(80, 300)], "".join(rng.choices("xyz ", k=rng.randint(0, 20)))]
        texts.append("".join(parts))
    texts += texts[7:12]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    for i, wanted in enumerate(brute([(t or "").encode() for t in texts])):
        assert rows[i] == wanted, i


def test_lines_repeated_at_any_distance(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghij", k=size - 1)) + "\n" for size in (*range(58, 65), 100)]
    texts = [line * 6 for line in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute([t.encode() for t in texts])


def test_windows_around_a_string_that_stands_twice(spark):
    rng = random.Random(6)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))

    texts = []
    for _ in range(150):
        twice, between, after = letters(45), letters(rng.randint(1, 20)), letters(70)
        texts += [letters(30) + twice + between + twice + after, letters(30) + between[-5:] + twice + after, letters(70) + twice + letters(70)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute([t.encode() for t in texts])


def test_a_line_in_many_different_texts(spark):
    rng = random.Random(5)
    line = "".join(rng.choices("abcdefghij", k=70))
    around = ["".join(rng.choices("klmnopqrst", k=80)) for _ in range(2500)]
    texts = [a + line + b for a, b in zip(around, around[1:] + around[:1])] + [around[7] + line + around[9]] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    named = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), F.encode("text", "UTF-8").alias("text"))
    different = shared_parts(named).select("key", "part").distinct()
    assert different.groupBy("key").agg(F.sum(F.length("part")).alias("size")).agg(F.max("size")).first()[0] <= CROWDED_BYTES
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute([t.encode() for t in texts])


def test_common_passages_are_compared_in_few_pieces(spark):
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choices("klmnopqrst", k=n))

    passages = ["".join(rng.choices("abcdefghij", k=k)) for k in (95, 103, 240)]
    passages.append("-=" * 90)
    texts = [letters(rng.randint(60, 80)) + passages[i % 4][i % 3 :] + letters(rng.randint(0, 80)) for i in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    named = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), F.encode("text", "UTF-8").alias("text"))
    assert shared_parts(named).where("crowded").count() > len(texts) / 2
    assert repeated_runs(named).count() < 12 * len(texts)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute([t.encode() for t in texts])


def test_equal_documents_repeat_without_sending_text(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=k)) for k in (400, 99, 100)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    named = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), F.encode("text", "UTF-8").alias("text"))
    assert shared_parts(named).count() == 0
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute([t.encode() for t in texts])


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text = "".join(random.Random(3).choices("abcdef ", k=200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(docs).collect())
    assert rows == [(0, 200, 0), (1, 200, 200), (1, 200, 200), (2, 0, 0)]
    assert [r.n_removed for r in without_repeats(docs.where("doc_id = 1")).collect()] == [0, 0]
    assert without_repeats(docs.limit(0)).count() == 0
