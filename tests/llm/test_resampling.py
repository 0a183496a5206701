import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from rivulet.llm.resampling import checksums, features, ranked_documents, resampled

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature, buckets):
    return zlib.crc32(feature.encode()) % buckets


def brute_force(texts, target, percent, min_words, seed, buckets):
    s, t = (Counter(bucket(f, buckets) for text in part for f in text_features(text)[1]) for part in (texts.values(), target))
    n_s, n_t = sum(s.values()), sum(t.values())
    out, open_to = {}, []
    for i, text in texts.items():
        words, found = text_features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in (bucket(f, buckets) for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= min_words:
            open_to.append((-score, i))
    for rank, (_, i) in enumerate(sorted(open_to)[: percent * len(open_to) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["The", "cat", "été", "ÉTÉ", "a1", "日本", "x" * 3000, "y" * 1024, "don't", "--", "\x00", "[z]", "\n", "\x7f", *[f"w{i}" for i in range(60)]]
    return {i: " ".join(rng.choices(words, k=rng.randint(0, 60))) for i in range(n)} | {n: None, n + 1: "", n + 2: "!?", n + 3: "same " * 20_000}


def test_ranks_equal_brute_force(spark):
    texts, target = made_up_texts(200, 1), ["the cat w1 w2 w3", "w1 w2", None, ""]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for buckets in (10_000, 50):
        rows = ranked_documents(docs, aim, buckets=buckets).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rows} == brute_force(texts, target, 25, 20, 7, buckets)


def test_checksums_carry_on():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 9000).astype(np.uint8)
    starts, lengths = rng.integers(0, 5000, 500), rng.choice([0, 1, 2, 9, 1024, 1025, 3000], 500)
    before = rng.integers(0, 1 << 32, 500).astype(np.uint32)
    want = [zlib.crc32(data[s : s + n].tobytes(), int(b)) for s, n, b in zip(starts, lengths, before)]
    assert checksums(data, starts, lengths, before).tolist() == want


def test_features_keep_to_their_text():
    found = features(pa.array(["ab", "cd ef", None, "", "ab"]))
    assert found.words.tolist() == [1, 2, 0, 0, 1]
    assert sorted(zip(found.texts.tolist(), found.buckets.tolist())) == sorted(
        (i, bucket(f, 10_000)) for i, f in [(0, "ab"), (1, "cd"), (1, "ef"), (1, "cd ef"), (4, "ab")]
    )


def test_draw_prefers_texts_like_the_target(spark):
    rows = [(i, ("shell script loop " if i % 2 else "river bank stone ") * 10) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = resampled(docs, spark.createDataFrame([("a loop in a shell script",)] * 20, "text string"))
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 100 and sum(i % 2 for i in ids) > 60 and drawn.columns == docs.columns


def test_missing_ids_repeats_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text, 1.5)] * 4 + [(1, text, 0.5)] * 4, "doc_id long, text string, RANK double")
    aim = docs.select("text").limit(0)
    rows = ranked_documents(docs, aim, percent=50).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows) == [(0, 0)] * 4 + [(1, 0)] * 2 + [(1, 1), (1, 2)]
    assert ranked_documents(docs.limit(0), aim).count() == 0
    assert resampled(docs, aim, percent=50).columns == docs.columns
