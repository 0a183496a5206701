import re

import pytest
from pyspark.sql import functions as F

from rivulet.llm.url_filter import RULES, bits_of, block_count, block_of, bloom_filter, judge_urls, key_hash, rules_table

URLS = [
    "http://www.example.com/en/1", "https://m.Example.COM/en/25#top", "http://example.com/en", "http://example.com", "https://a.net/es/1?x=/fr/",
    "https://net/fr/", "http://a.b.net/de/1", "HTTP://x.org/en/", "no scheme.com/en/", None, "", "http://", "http:///en/", "http://www.example.com?q=/en/",
    "x://y://z.com/", "http://notexample.com/en/2", "http://com./", "http://a.net/fr/\nb", "http://sub.www.example.com/en/9",
]


def brute(url, rules):
    if url is None or "://" not in url:
        host = path = ""
    else:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS * 2)], "page_id long, url string")
    more = [*RULES, ("a.b.net", "/de/1", "block"), ("org", "/e", "block")]
    for rules in (RULES, more):
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules_table(spark, rules)).collect()}
        assert len(got) == len(URLS) * 2
        for i, url in enumerate(URLS * 2):
            assert got[i] == brute(url, rules), url


@pytest.mark.parametrize("n", [5, 5000, 400_000])
def test_filter_holds_every_listed_key_and_few_others(spark, n):
    def keys(prefix):
        return spark.range(n).select(F.concat(F.lit(prefix), "id").alias("host"), F.lit("/").alias("path"))

    def passed(sites):
        hashed = sites.select(key_hash(F.col("host"), F.col("path")).alias("key")).withColumn("block", block_of(F.col("key"), blocks))
        return hashed.join(bloom_filter(keys("h"), blocks), "block").where(F.col("bits").bitwiseAND(bits_of(F.col("key"))) == bits_of(F.col("key"))).count()

    blocks = block_count(n)
    assert passed(keys("h")) == n and passed(keys("other")) <= 0.02 * n + 1


def test_long_urls_and_lists_without_rules(spark):
    long = "http://" + "a." * 200 + "net/fr/" + "x" * 100_000
    pages = spark.createDataFrame([(1, long)], "page_id long, url string")
    assert judge_urls(pages, rules_table(spark)).first()["rule"] == "net/fr/"
    assert judge_urls(pages, rules_table(spark, [])).first()["verdict"] == "allow"


def test_empty_tables_nulls_and_clashing_names(spark):
    pages = spark.createDataFrame([(None, "http://a.net/es/", "x", "y")], "page_id long, url string, HOST string, won string")
    row = judge_urls(pages, rules_table(spark)).collect()[0]
    assert (row.host, row.rule, row.verdict, row.won) == ("a.net", "net/es/", "block", "y")
    assert judge_urls(pages.limit(0), rules_table(spark)).count() == 0
    none = spark.createDataFrame([(None, "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages, none).collect()[0].verdict == "allow"
