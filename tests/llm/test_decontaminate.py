import random

import numpy as np

from rivulet.llm.decontaminate import PassageIndex, banded_alignment, normalized, with_matches, without_benchmark

LETTERS = "abcdefghijklmnop "


def phrase(rng, n):
    return "".join(rng.choice(LETTERS) for _ in range(n))


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "z", text[at] + "y"]) + text[at + 1 :]
    return text


def distance(pattern, text):
    """Fewest edits between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[-1] + 1))
    return min(row)


def test_alignment_equals_full_table():
    rng = random.Random(1)
    for _ in range(60):
        pattern = phrase(rng, 30).encode()
        text = (phrase(rng, rng.randint(0, 15)) + edited(rng, pattern.decode(), rng.randint(0, 5)) + phrase(rng, 9)).encode()
        got, end = banded_alignment(np.frombuffer(pattern, np.uint8), np.frombuffer(text, np.uint8), -31, len(text) + 62)
        assert got == distance(pattern, text)


def test_matches_equal_brute_force():
    rng = random.Random(2)
    passages = [(100 + i, phrase(rng, rng.choice([5, 9, 40, 120]))) for i in range(25)]
    index = PassageIndex(passages)
    texts = ["", "short"]
    for _ in range(60):
        item, passage = rng.choice(passages)
        texts.append(phrase(rng, rng.randint(0, 90)) + edited(rng, passage, rng.randint(0, len(passage) // 8)).upper() + phrase(rng, rng.randint(0, 60)))
    texts = [normalized(t) for t in texts]
    allowed = {item: int(k) for (item, _), k in zip(index.items, index.edits)} | {index.items[i][0]: 0 for i in index.short}
    for text, found in zip(texts, index.matches(texts)):
        wanted = {item for item, p in passages if distance(normalized(p), text) <= allowed[item]}
        assert {m.item_id for m in found} == wanted
        for m in found:
            assert 0 <= m.start <= m.end <= len(text)
            assert distance(text[m.start : m.end], normalized(dict(passages)[m.item_id])) <= 2 * m.edits


def test_short_passages_are_found_each_time():
    index = PassageIndex([(1, "short")])
    assert [(m.start, m.end) for m in index.matches([b"short then short"])[0]] == [(0, 5), (11, 16)]


def test_long_texts_and_repeated_rows(spark):
    rng = random.Random(4)
    passage = phrase(rng, 90)
    benchmark = spark.createDataFrame([(7, passage)] * 2, "item_id long, text string")
    docs = spark.createDataFrame([(1, phrase(rng, 400_000) + passage)] * 2, "doc_id long, text string")
    rows = with_matches(docs, benchmark).collect()
    assert len(rows) == 2 and all([tuple(m) for m in r.matches] == [(7, 400_000, 400_090, 0)] * 2 for r in rows)


def test_documents_nulls_and_clashing_names(spark):
    rng = random.Random(3)
    passage = phrase(rng, 100)
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, ""), (None, phrase(rng, 80))], "item_id long, text string")
    rows = [(1, "é " + passage.upper().replace(" ", "\n") + " x", "a"), (2, phrase(rng, 500), "b"), (3, None, "c"), (4, "", "d"), (None, passage, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, MATCHES string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in with_matches(docs, benchmark).collect()}
    assert found == {1: [(7, 3, 103, 0)], 2: [], 3: [], 4: [], None: [(7, 0, 100, 0)]}
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert without_benchmark(docs.limit(0), benchmark).count() == 0
    assert without_benchmark(docs, benchmark.limit(0)).count() == 5
