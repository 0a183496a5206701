import os
import random

from tokenizers import Tokenizer

from rivulet.llm.token_counts import context_totals, length_at, length_histogram


def test_totals_equal_brute_force(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [None, "", " ", *["the cat " * rng.choice([1, 2, 3, 40, 3000]) + "sat" * rng.randint(0, 2) for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, documents int")
    library = Tokenizer.from_file(path)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    totals = context_totals(length_histogram(docs, path))
    rows = {r.n_tokens: r for r in totals.collect()}
    assert set(rows) == set(sizes)
    for n, row in rows.items():
        assert row.documents == sizes.count(n)
        assert row.documents_at_least == sum(s >= n for s in sizes)
        assert row.tokens_at_least == sum(s for s in sizes if s >= n)
        assert row.truncated_total == sum(min(s, n) for s in sizes)
        assert abs(row.share_within - sum(s <= n for s in sizes) / len(sizes)) < 1e-12
    assert length_at(totals, 0.5) == sorted(sizes)[(len(sizes) + 1) // 2 - 1]


def test_empty_table(spark, tokenizers_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    totals = context_totals(length_histogram(docs, os.path.join(tokenizers_dir, "word_bpe_49k.json")))
    assert totals.count() == 0 and length_at(totals, 0.5) is None
