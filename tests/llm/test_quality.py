import re
from collections import Counter

from rivulet.llm.quality import COUNTS, with_quality

PLACES = "river harbour orchard library station market bridge valley garden museum".split()
CLEAN = " ".join(f"The {a} of {b}{i} was near that {b}." for i, (a, b) in enumerate(zip(PLACES, reversed(PLACES))))

# Invented texts: clean prose, junk and odd spacing.
TEXTS = {
    1: CLEAN, 2: None, 3: "", 4: " \t\n ", 5: "one two three one two three one two three", 6: CLEAN + "\n" + CLEAN + "\n \n ",
    7: CLEAN.replace(" ", "### "), 8: CLEAN.upper().replace(" ", "!! "), 9: " a a a a ", 10: "x\x0by\x0cz w\r\nsame\nsame\n same\n",
    11: "same line of words\n" * 200, 12: CLEAN * 40, 13: CLEAN,
}


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_brute_force(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in with_quality(docs).collect()}
    assert len(rows) == len(TEXTS)
    for key, text in TEXTS.items():
        counts = brute(text)
        assert [rows[key][c] for c in COUNTS] == counts, key
        assert rows[key].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_verdicts(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    kept = {r.doc_id for r in with_quality(docs).collect() if r.kept}
    assert kept == {1, 13}


def test_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, CLEAN, "mine", "extra")], "doc_id long, text string, KEPT string, _result string")
    row = with_quality(docs).collect()[0]
    assert row.kept is True and row["_result"] == "extra" and row.doc_id is None
    assert with_quality(docs.limit(0)).count() == 0
