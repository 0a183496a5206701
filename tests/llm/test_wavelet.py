import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rivulet.llm.wavelet import ChunkEncoder, WaveletMatrix, read_token_digests, write_token_shards


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 7, 512, 513, 3000])
def test_matrix_answers_equal_brute_force(n):
    rng = np.random.default_rng(n)
    ids = rng.choice([0, 1, 5, 900, 50256], n).astype(np.uint16)
    built = WaveletMatrix.of(ids, 16)
    matrix = WaveletMatrix(n, built.planes, built.ranks)
    assert matrix.ids().tolist() == ids.tolist()
    for at in range(0, n, 97):
        assert matrix.access(at) == ids[at]
        assert matrix.count(5, at) == (ids[:at] == 5).sum()
    for value in (0, 900, 50256, 3, 70000):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places)
        for k in range(0, len(places), 41):
            assert matrix.find(value, k) == places[k]
        with pytest.raises(IndexError):
            matrix.find(value, len(places))


def test_ids_equal_the_library(path):
    """Invented texts with all kinds of spacing."""
    rng = random.Random(3)
    texts = ["", None, " ", " a b", "a b ", "a  b", "a \n b\nc d", "x  y", "<|endoftext|> a <|endoftext|>b", "I'll don't 's 12 é日本"]
    texts += ["".join(rng.choice("ab  \n\t'sé1<. \x1c\x85") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    ids, lengths = ChunkEncoder(path).encode(pa.array(texts))
    ends = np.cumsum(lengths)
    library = Tokenizer.from_file(path)
    for text, start, end in zip(texts, ends - lengths, ends):
        assert ids[start:end].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_round_trip_through_files(spark, path, tmp_path):
    rows = [(5, "five words stand in here"), (1, None), (3, "a\nb  c"), (2, ""), (4, "word " * 2000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string")
    write_token_shards(docs, str(tmp_path / "ids"), path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_digests(spark, str(tmp_path / "ids")).collect()}
    library, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_missing_and_repeated_ids_and_empty_tables(spark, path, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (1, "b c"), (1, "b c"), (None, "d")], "doc_id long, text string")
    write_token_shards(docs, str(tmp_path / "ids"), path)
    rows = sorted(read_token_digests(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (None, 2, 2), (1, 4, 3), (1, 7, 3)]
    write_token_shards(docs.limit(0), str(tmp_path / "none"), path)
    assert read_token_digests(spark, str(tmp_path / "none")).count() == 0
