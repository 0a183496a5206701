import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.bpe import BpeCodec, MergeTable, decoded, token_digests, with_tokens

# Invented texts with odd spacing, letters and special tokens.
ODD = [
    "", "  ", "aaaa aaaaaaaaaaaaaaa", "İΣΑΣ ΟΔΟΣ", "<|endoftext|> a<|startoftext|>b", "a b　c", "日本語 text 123 4५",
    "x\x1cy z\x85q", "'s don't WE'LL I'VE", "é ́a 🎉🎉", "﻿ab\x00c", "line\nline\r\nline\tend ", "word " * 3000, "ab" * 5000,
]


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


def random_texts(n):
    rng = random.Random(7)
    return ["".join(rng.choice("abcn th're<|>é 日İ́\n12!?") for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_ids_and_text_equal_the_library(path):
    library, codec = Tokenizer.from_file(path), BpeCodec(path)
    texts = ODD + random_texts(500)
    ids = codec.encode(pa.array(texts))
    for text, got, back in zip(texts, ids.to_pylist(), codec.decode(ids).to_pylist()):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert got == wanted, text[:80]
        assert back == library.decode(wanted, skip_special_tokens=False)


def test_merges_follow_rank_then_position():
    """Tokens made by one merge may start an earlier one, which then comes first."""
    vocab = {s: i for i, s in enumerate(["a", "b", "c", "bc", "abc", "abca", "ab"])}
    merges = [["b", "c"], ["abc", "a"], ["a", "bc"]]
    table = MergeTable(vocab, merges)
    assert table.at_once.tolist() == [True, True, False]
    flat, counts = table.merge(np.array([0, 1, 2, 0, 1, 2, 1]), np.array([6, 1]))
    assert counts.tolist() == [2, 1]
    assert flat.tolist() == [vocab["abca"], vocab["bc"], vocab["b"]]


def test_columns_nulls_and_clashing_names(spark, path):
    rows = [(1, "Hello there", "x"), (2, None, None), (None, "", "y"), (1, "Hello there", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS string")
    out = with_tokens(docs, path).withColumn("back", decoded(F.col("ids"), path))
    got = sorted((r.doc_id or 0, r.text or "", r.n_tokens, r.back) for r in out.collect())
    assert got == [(0, "", 0, ""), (1, "Hello there", 2, "hello</w> there</w>"), (1, "Hello there", 2, "hello</w> there</w>"), (2, "", 0, "")]
    assert [c.lower() for c in out.columns].count("n_tokens") == 1


def test_digests(spark, path):
    docs = spark.createDataFrame([(1, "Hello there"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.d for r in docs.select("doc_id", token_digests(F.col("text"), path).alias("d")).collect()}
    library = Tokenizer.from_file(path)
    for key, text in ((1, "Hello there"), (2, "")):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[key].n_tokens == len(ids)
        assert got[key].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[key].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert docs.limit(0).select(token_digests(F.col("text"), path)).count() == 0
