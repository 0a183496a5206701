"""Quality rules over whole texts, compiled into one projection of built-in functions.

Each rule of the threshold table bounds one measure of a text: its word length,
symbols, different stop words, shouting and repeated lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents_table, with_fields

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: Frequent short words of English, French, Spanish and German running text.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "not", "of", "on", "or", "that", "the", "this", "to", "was", "were", "with",
    "au", "aux", "dans", "des", "du", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "como", "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "y",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
)

#: Measure, lowest and highest accepted value. A missing bound is None.
THRESHOLDS = (
    ("mean_word_chars", 3.0, 12.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.3),
    ("stop_words", 2, None),
    ("repeated_line_share", None, 0.4),
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(windows: Column) -> Column:
    """Number of words in windows of three that stand twice or more in the text.

    ``windows`` holds the hash of the window that begins at each word.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda x, j: (x["h"] == F.get(ordered, j - 1)["h"]) | (x["h"] == F.get(ordered, j + 1)["h"]))
        return F.sort_array(twins["i"])

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bound(bound(ordered, starts), covered)


def bound(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to an expression that needs it several times."""
    return F.transform(F.array(value), use)[0]


def measures(text: Column) -> Column:
    """Counts of a text as a struct; a null text counts as an empty one.

    Words are runs of characters other than ASCII white space. A line counts as
    repeated if it holds a word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        joined = F.array_join(words, "")
        marks = F.regexp_replace(joined, r"[^#*$%&|<>!]+", "")
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
        hashes = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
        )

        def repeats(windows: Column) -> Column:
            # A set of hashes shows without sorting that a text repeats no window.
            distinct = F.size(windows) == F.size(F.array_distinct(windows))
            return F.when(distinct, F.lit(0)).otherwise(repeated_words(windows))

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.length(F.replace(marks, F.lit("!"), F.lit(""))).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            bound(hashes, repeats).cast("long").alias("n_repeat_words"),
            bound(lines, F.size).cast("long").alias("n_lines"),
            (F.length(marks) - F.length(F.replace(marks, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("n_stop_words"),
        )

    return bound(F.array_remove(F.split(text, SPACE, -1), ""), counts)


def verdict(m: Column) -> Column:
    """Whether the counts of a text keep within every threshold."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    ratios = {
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "exclamations_per_word": m["n_exclamations"] / words,
        "stop_words": m["n_stop_words"],
        "repeated_line_share": m["n_dup_lines"] / lines,
    }
    tests = [ratios[name] >= low for name, low, _ in THRESHOLDS if low is not None]
    tests += [ratios[name] <= high for name, _, high in THRESHOLDS if high is not None]
    return reduce(lambda a, b: a & b, tests)


def with_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of its texts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with over half of their
    words in repeated windows; null and empty texts are among them. ``kept`` texts
    pass that and every threshold. Input columns of these names give way.
    """
    fields = [*COUNTS, "base_failed", "kept"]

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        return F.struct(*[m[name].alias(name) for name in COUNTS], failed.alias("base_failed"), (~failed & verdict(m)).alias("kept"))

    return with_fields(docs, bound(measures(F.col(text)), judged), fields)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return with_quality(documents_table(spark, tables_dir).select("doc_id", "text")).drop("text")
