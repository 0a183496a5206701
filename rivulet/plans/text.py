"""Line and token counts over document texts, and CSV-shaped lines as JSON.

Texts are split into lines at line feeds only; lines are numbered from 1 within
each document. Every document is processed whole.

Scale notes: counts are partial aggregations, so a line or token repeated
across the collection costs one partial row per task. The running count per
line text uses the block-ordered running aggregate, so a very common line is
split over many balanced blocks instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import Running, running_frame
from rivulet.sources.tables import ensure_parallel, read_table

# Four comma-separated non-empty fields; the greedy groups put extra commas in
# the first field. (?s) lets a field hold any character, line separators included.
CSV_FOUR_FIELDS = r"(?s)^(.+),(.+),(.+),(.+)$"
FIELD_LIMIT = 1024


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` for every line of every text."""
    return docs.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def kept_lines(docs: DataFrame, prefix: str) -> DataFrame:
    """Lines that start with ``prefix`` (case-sensitive, untrimmed)."""
    return document_lines(docs).where(F.col("line").startswith(prefix))


def word_count(docs: DataFrame, prefix: str = "N") -> DataFrame:
    """Per distinct kept line, the number of kept lines with exactly that text."""
    return kept_lines(docs, prefix).groupBy(F.col("line").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(docs: DataFrame, prefix: str = "N") -> DataFrame:
    """After every kept line, in (doc_id, line_no) order, the count of kept lines
    with the same text so far."""
    lines = kept_lines(docs, prefix).withColumnRenamed("line", "word")
    counted = running_frame(lines, ["word"], ["doc_id", "line_no"], [Running("running_count", "count", F.lit(1))])
    return counted.select("doc_id", "line_no", "word", F.col("running_count").cast("long").alias("running_count"))


def token_count(docs: DataFrame) -> DataFrame:
    """Every line with trailing spaces removed, split at each single space (empty
    tokens kept); a line that is empty after trimming gives no token."""
    trimmed = document_lines(docs).select(F.regexp_replace("line", r" +\z", "").alias("line"))
    tokens = trimmed.where(F.col("line") != "").select(F.explode(F.split("line", " ", -1)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def four_fields(line: Column) -> list[Column]:
    """The four fields of :data:`CSV_FOUR_FIELDS` without a backtracking regex.

    With the line split at every comma into parts 0..m, the greedy match puts
    the last field after the last comma that leaves it non-empty (comma k), the
    third field between the last comma before k that leaves it non-empty
    (comma j) and k, the second field likewise before j (comma i), and the rest
    in the first field. The line matches when the first field is non-empty."""
    parts = F.split(line, ",", -1)
    m = F.size(parts) - 1

    def part(index: Column) -> Column:
        return F.coalesce(F.get(parts, index), F.lit(""))

    k = F.when(part(m) != "", m).otherwise(m - 1)
    j = F.when(part(k - 1) != "", k - 1).otherwise(k - 2)
    i = F.when(part(j - 1) != "", j - 1).otherwise(j - 2)
    matched = (m >= 3) & (i >= 1) & ((i >= 2) | (part(F.lit(0)) != ""))

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(parts, start + 1, length), ",")

    fields = [joined(F.lit(0), i), joined(i, j - i), joined(j, k - j), joined(k, m - k + 1)]
    return [matched] + [F.substring(f, 1, FIELD_LIMIT) for f in fields]


def csv_lines_to_json(docs: DataFrame) -> DataFrame:
    """Lines with four comma-separated fields as JSON records; other lines are dropped."""
    lines = document_lines(docs).where(F.instr("line", ",") > 0)
    matched, *fields = four_fields(F.col("line"))
    out = lines.where(matched).select("doc_id", "line_no", *[f.alias(f"field{n}") for n, f in enumerate(fields, 1)])
    return out.withColumn("json", F.to_json(F.struct("field1", "field2", "field3", "field4")))


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallel(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every text line starting with N."""
    return word_count(_docs(spark, tables_dir), "N")


def running_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per line text after every kept line."""
    return running_word_count(_docs(spark, tables_dir), "N")


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every space-separated token."""
    return token_count(_docs(spark, tables_dir))


def csv_lines_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of four comma-separated fields as JSON records."""
    return csv_lines_to_json(_docs(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views.

_LINES = """
l AS (SELECT doc_id, generate_subscripts(string_split(text, chr(10)), 1)::INTEGER AS line_no,
             unnest(string_split(text, chr(10))) AS line FROM documents)"""

WORD_COUNT_SQL = f"""
WITH {_LINES}
SELECT line AS word, count(*) AS count FROM l WHERE starts_with(line, 'N') GROUP BY line
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH {_LINES}
SELECT doc_id, line_no, line AS word,
       count(*) OVER (PARTITION BY line ORDER BY doc_id, line_no ROWS UNBOUNDED PRECEDING) AS running_count
FROM l WHERE starts_with(line, 'N')
"""

TOKEN_COUNT_SQL = f"""
WITH {_LINES}, t AS (SELECT regexp_replace(line, ' +$', '') AS line FROM l)
SELECT token, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS token FROM t WHERE line <> '')
GROUP BY token
"""

CSV_LINES_TO_JSON_COLUMNS_SQL = f"""
WITH {_LINES},
m AS (SELECT doc_id, line_no, regexp_extract(line, '(?s)^(.+),(.+),(.+),(.+)$', ['a', 'b', 'c', 'd']) AS g
      FROM l WHERE regexp_matches(line, '(?s)^(.+),(.+),(.+),(.+)$'))
SELECT doc_id, line_no, substring(g.a, 1, 1024) AS field1, substring(g.b, 1, 1024) AS field2,
       substring(g.c, 1, 1024) AS field3, substring(g.d, 1, 1024) AS field4 FROM m
"""
