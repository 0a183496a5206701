"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

Every URL gives a few keys: its host and each parent domain, joined with the start
of its path. A Bloom filter sized by the list, cut into blocks of 64 bits so that a key
touches one block, drops nearly all keys that no rule lists; an exact hash join
then removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import fresh_name

#: Listed keys in a block on average, which lets about 1 in 500 other keys pass.
BLOCK_KEYS = 4
#: At most this many rows of 16 bytes are broadcast. Longer lists than 16 million rules let more keys pass to the exact join.
MOST_BLOCKS = 1 << 22
BITS_PER_KEY = 4

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def rules_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as rows of host, path (from its slash on) and verdict."""
    rules = list(rules) or [(None, None, None)]
    rows = [F.struct(*[F.lit(value).cast("string").alias(name) for name, value in zip(("host", "path", "verdict"), rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for a null URL or one without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path from there to ``?``, ``#`` or the end.
    """
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def key_hash(host: Column, path: Column) -> Column:
    return F.xxhash64(host, F.lit("\n"), path)


def block_count(keys: int) -> int:
    """Blocks for so many keys, a power of two."""
    return min(MOST_BLOCKS, 1 << (keys // BLOCK_KEYS).bit_length())


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def bits_of(key: Column) -> Column:
    """The bits that a key sets in its block, from parts of its hash that don't choose the block."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        shift = F.shiftrightunsigned(key, 24 + 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
    return mask


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the listed hosts and paths: one row per block in use."""
    keyed = listed.select(key_hash(F.col("host"), F.col("path")).alias("key"))
    return keyed.groupBy(block_of(F.col("key"), blocks).alias("block")).agg(F.bit_or(bits_of(F.col("key"))).alias("bits"))


def candidate_keys(sites: DataFrame, lengths: list[int]) -> DataFrame:
    """Host and each parent domain of every site, with each start of its path that a rule could list."""
    labels = F.split("host", "\\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    spread = sites.select("host", "path", F.explode(parents).alias("rule_host"), starts.alias("starts"))
    spread = spread.select("host", "path", "rule_host", F.explode("starts").alias("n"))
    return spread.select("host", "path", "rule_host", F.substring("path", F.lit(1), F.col("n")).alias("rule_path"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the host, path, winning rule and verdict of each URL.

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's; the longest wins, and of equally long ones the one with the longer host.
    A rule listed twice with different verdicts blocks. URLs that no rule fits, null
    ones among them, are allowed and have a null ``rule``. Input columns named
    ``host``, ``path``, ``rule`` or ``verdict`` give way. Rules without a host or
    path are ignored.
    """
    listed = rules.dropna(subset=["host", "path"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # Few distinct lengths: a path is as long as a URL at most.
    counts = listed.groupBy(F.length("path").alias("length")).count().collect()
    lengths, blocks = sorted(r["length"] for r in counts), block_count(sum(r["count"] for r in counts))
    host, path = host_and_path(F.col(url))
    held = fresh_name(pages, "site")
    judged = pages.withColumn(held, F.struct(host.alias("host"), path.alias("path")))
    sites = judged.select(F.col(held)["host"].alias("host"), F.col(held)["path"].alias("path")).distinct()
    keys = candidate_keys(sites, lengths).withColumn("key", key_hash(F.col("rule_host"), F.col("rule_path")))
    possible = (
        keys.withColumn("block", block_of(F.col("key"), blocks))
        .join(F.broadcast(bloom_filter(listed, blocks)), "block")
        .where(F.col("bits").bitwiseAND(bits_of(F.col("key"))) == bits_of(F.col("key")))
    )
    exact = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    name = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(name), F.length("rule_host"))
    won = possible.join(exact.hint("shuffle_hash"), ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(name.alias("rule"), "verdict"), order).alias("won")
    )
    won = won.select(F.struct("host", "path").alias(held), F.col("won")["rule"].alias("won_rule"), F.col("won")["verdict"].alias("won_verdict"))
    won = won.select(F.col(held), F.struct("won_rule", "won_verdict").alias(f"{held}_won"))
    out = judged.join(won, held, "left")
    result = {"host": F.col(held)["host"], "path": F.col(held)["path"], "rule": F.col(f"{held}_won")["won_rule"], "verdict": F.coalesce(F.col(f"{held}_won")["won_verdict"], F.lit("allow"))}
    return out.withColumns(result).drop(held, f"{held}_won")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules_table(spark)).select("page_id", "host", "path", "rule", "verdict")
