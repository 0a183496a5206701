import hashlib
import math
import random

import numpy as np
import pytest

from rivulet.llm.vector_codes import Codebook, nearest_entries, vector_codes, with_codes


def brute_force(rows, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    size = len(next(iter(points.values()))) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in points.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for v in cut.values():
                held.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for at, members in held.items():
                book[at] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([at for _, at in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def made_up_vectors(n, size, seed):
    """Clustered vectors with repeats and coarse components, so that distances tie."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    return [(i, [round(x + rng.gauss(0, 0.1), rng.choice([1, 6])) for x in rng.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("parts,entries", [(4, 12), (2, 40), (1, 3)])
def test_codes_equal_brute_force(spark, parts, entries):
    rows = made_up_vectors(150, 8, parts)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    coded, books = with_codes(vectors, parts=parts, entries=entries, rounds=3)
    want, want_books = brute_force(rows, parts, entries, 3)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == want
    assert [book.tolist() for book in books] == want_books


def test_rings_find_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-9, 9, (4000, 3)).astype(float), rng.integers(-9, 9, (70, 3)).astype(float)
    held = rng.integers(0, 70, 4000).astype(np.int32)
    found, errors = nearest_entries(points, held, Codebook(entries, np.ones(70, bool)))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (found == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
    # Where nothing moved, a second look changes nothing.
    again, same = nearest_entries(points, found, Codebook(entries, np.zeros(70, bool)))
    assert (again == found).all() and (same == errors).all()


def test_odd_vectors_and_clashing_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, 1.0], "a", 1), (1, [0.5, 1.0], "a", 1), (None, [0.1, -0.1], "b", 2), (2, None, "c", 3), (3, [nan, 1.0], "d", 4),
        (4, [inf, 1.0], "e", 5), (5, [None, 1.0], "f", 6), (6, [1.0, 2.0, 3.0], "g", 7), (7, [1e30, 0.0], "h", 8), (8, [], "i", 9),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Codes string, _point int")
    coded, books = with_codes(vectors, parts=2)
    out = coded.collect()
    assert sorted(r["_point"] for r in out) == [1, 1, 2, 8] and all(r.error == 0 for r in out)
    assert len(books) == 2 and len(books[0]) == 5 - 1
    empty, books = with_codes(vectors.limit(0))
    assert empty.count() == 0 and books == [] and "codes" in empty.columns


def test_label_errors_and_digest(spark, tmp_path):
    rows = [(i, i % 3 or None, v) for i, v in made_up_vectors(300, 8, 9)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    want, books = brute_force([(i, [float(np.float32(x)) for x in v]) for i, _, v in rows], 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = {i: label for i, label, _ in rows}
    out = vector_codes(spark, str(tmp_path)).collect()
    assert len(out) == 300
    for r in out:
        codes, error = want[r.vec_id]
        assert (r.code, r.error, r.codebooks_sha256) == ("".join(f"{c:02x}" for c in codes), error, digest)
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])
