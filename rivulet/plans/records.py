"""Record shaping and parsing: keyed ``key:value`` lines, English posts, viewing
activity, and freezer readings in a brace form and a pipe form.

All of it is row-local column expressions (no shuffle), so these operators
scale with the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_SCHEMA = "text STRING, user STRUCT<lang: STRING>"

DEVICE_FIELDS = [("category", "string"), ("homeId", "int"), ("deviceId", "string"), ("brand", "string"),
                 ("model", "string"), ("level", "int")]


def parse_keyed_lines(lines: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Split ``key:value`` lines. The key is the text before the first colon, the
    value the text up to the next colon or the line end; nothing is trimmed.
    Lines with no colon, or with only colons after the first, come back as the
    second (rejected) frame."""
    line = F.col(text)
    rest = F.expr(f"substr(`{text}`, instr(`{text}`, ':') + 1)")
    ok = line.isNotNull() & (F.instr(line, ":") > 0) & ~rest.rlike(r"^:*\z")
    parsed = lines.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    accepted = (
        parsed.where("_ok")
        .withColumn("key", F.substring_index(line, ":", 1))
        .withColumn("value", F.substring_index(rest, ":", 1))
        .drop("_ok")
    )
    rejected = parsed.where(~F.col("_ok")).drop("_ok")
    return accepted, rejected


def english_posts(posts: DataFrame, post: str = "post") -> DataFrame:
    """Posts (JSON ``{text, user: {lang}}``) whose ``user.lang`` is exactly ``en`` and
    whose text is present, as ``(text, one)``; other posts are dropped without error."""
    parsed = posts.withColumn("_p", F.from_json(F.col(post), POST_SCHEMA))
    kept = parsed.where((F.col("_p.user.lang") == "en") & F.col("_p.text").isNotNull())
    return kept.withColumn("text", F.col("_p.text")).withColumn("one", F.lit(1)).drop("_p", post)


def play_events(activity: DataFrame, action: str = "PLAY") -> DataFrame:
    """Viewing-activity events with the given action (exact match)."""
    return activity.where(F.col("action") == action)


DEVICE_STYLES = {"brace": ("{", ",", "}"), "pipe": ("", "|", "")}


def _device_style(style: str) -> tuple[str, str, str]:
    if style not in DEVICE_STYLES:
        raise ValueError("style must be 'brace' or 'pipe'")
    return DEVICE_STYLES[style]


def format_device_records(readings: DataFrame, style: str) -> DataFrame:
    """Freezer readings as ``(key, value)`` keyed by device id: ``name: value`` pairs
    (the category without the blank), either in braces with commas between them
    (unquoted, not JSON) or with pipes between them."""
    start, between, end = _device_style(style)
    pairs = [F.concat(F.lit(f"{name}:" if name == "category" else f"{name}: "), F.coalesce(F.col(name).cast("string"), F.lit("")))
             for name, _ in DEVICE_FIELDS]
    value = F.concat(F.lit(start), F.concat_ws(between, *pairs), F.lit(end))
    return readings.select(F.col("deviceId").alias("key"), value.alias("value"))


def parse_device_records(records: DataFrame, style: str) -> DataFrame:
    """Read either record form back into typed fields beside the record's ``value``.
    Unreadable numbers are null, and so are all fields of a value of another form."""
    start, between, end = (re.escape(mark) for mark in _device_style(style))
    pattern = f"(?s)^{start}{between.join(f'{name}: ?(.*?)' for name, _ in DEVICE_FIELDS)}{end}\\z"
    fits = F.col("value").rlike(pattern)
    raw = [F.when(fits, F.regexp_extract("value", pattern, i + 1)) for i in range(len(DEVICE_FIELDS))]
    typed = [(r.try_cast(t) if t != "string" else r).alias(name) for r, (name, t) in zip(raw, DEVICE_FIELDS)]
    return records.select("key", "value", *typed)
