import random
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from rivulet.llm.components import component_roots
from rivulet.llm.simhash import anchors, close_pairs, fingerprint, near_duplicates, without_near_duplicates

WORDS = [f"word{i}" for i in range(500)]


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", None, " \n", "One", "one TWO", "Éa b C d\te\n f", " ".join(WORDS), "a b c a b c"]:
        assert fingerprint(text) == brute_fingerprint(text)


def test_every_close_pair_shares_a_home():
    rng = random.Random(5)
    left = np.array([rng.getrandbits(64) for _ in range(3000)] + [0, 2**64 - 1], np.uint64)
    right = left.copy()
    for _ in range(2):
        right ^= np.array([1 << rng.randrange(64) for _ in left], np.uint64)
    flat, counts = anchors(left)
    _, right_counts = anchors(right)
    around = np.split(flat, np.cumsum(counts)[:-1])
    homes = anchors(right)[0][np.r_[0, np.cumsum(right_counts)[:-1]]]
    assert all(home in near for home, near in zip(homes, around))
    assert all(len(set(near)) == len(near) for near in around[:200])


def test_pairs_equal_brute_force(spark):
    rng = random.Random(6)
    prints = {0}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(6)} | {base}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = sorted(map(tuple, close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()))
    assert got == sorted((a, b) for a in signed for b in signed if a > b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_components(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1040)]
    root = {n: n for e in edges for n in e}
    for _ in range(60):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(map(tuple, component_roots(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {n: r for n, r in root.items() if n != r}
    assert component_roots(spark.createDataFrame([], "u long, v long")).count() == 0


def test_groups_of_documents(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choices(WORDS, k=300)) for _ in range(20)]
    texts = [(10 * i + k, base[i] + " end" * (k % 2)) for i in range(20) for k in range(4)] + [(900, None), (901, ""), (None, " "), (None, base[0]), (5, base[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, component_id string")
    rows = near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    prints = {i: brute_fingerprint(t) for i, t in texts if i is not None}
    group = {i: i for i in prints}
    for _ in range(5):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))
    assert without_near_duplicates(docs.limit(0)).count() == 0
