"""Follows-graph search: shortest directed hop counts from one person, and the
people exactly two follow-steps away.

The search is a loop of DataFrame steps. Each round joins the vertices reached last
to their out-edges, removes those reached before and writes only the new ones. The
loop ends after ``max_iterations`` rounds or when no vertex is newly reached.

Scale notes: the edges are partitioned once, by source and a part of the target, and
stay where they are; a round moves only its new vertices. The out-edges of a hub (a
vertex with a large share of all edges) are thereby spread over several partitions,
to which each new vertex is sent. Repeated edges are removed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir
from rivulet.sources.tables import read_table

#: Parts that the out-edges of one vertex are spread over.
HUB_PARTS = 8


def partitioned_links(edges: DataFrame) -> DataFrame:
    """Distinct edges without self loops, stored in partitions by ``src`` and ``part``."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    placed = links.withColumn("part", F.pmod(F.xxhash64("dst"), F.lit(HUB_PARTS)).cast("int"))
    return placed.repartition("src", "part").dropDuplicates(["src", "part", "dst"]).checkpoint(eager=True)


def followed_by(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Targets of the edges that leave ``vertices``, each once."""
    sent = vertices.select(F.col("vertex").alias("src"), F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1))).alias("part"))
    return links.join(sent, ["src", "part"]).select(F.col("dst").alias("vertex")).distinct()


def shortest_hops(edges: DataFrame, source: str, max_iterations: int = 10) -> DataFrame:
    """One row per vertex (``src`` or ``dst``) with the least number of edges on a
    directed path from ``source``, or null when unreached within the limit."""
    links = partitioned_links(edges)
    new = edges.sparkSession.createDataFrame([(source, 0)], "vertex string, hops int")
    reached = new
    for hop in range(1, max_iterations + 1):
        new = followed_by(links, new).join(reached, "vertex", "left_anti").select("vertex", F.lit(hop).alias("hops")).checkpoint(eager=True)
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return vertices.join(reached, "vertex", "left").select("vertex", F.col("hops").cast("int").alias("hops"))


def friends_of_friends(edges: DataFrame, source: str) -> DataFrame:
    """Vertices whose shortest distance from ``source`` is exactly 2."""
    return shortest_hops(edges, source, 2).where(F.col("hops") == 2).select("vertex")


def friend_shortest_hops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest follow-hops from one person to everyone, within ten rounds."""
    return shortest_hops(read_table(spark, tables_dir, "friend_edges"), "tavi.rendel", 10)


def friends_of_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People exactly two follow-steps from one person."""
    return friends_of_friends(read_table(spark, tables_dir, "friend_edges"), "tavi.rendel")


# Reference SQL (DuckDB dialect): breadth-first search with a recursive query.
FRIEND_SHORTEST_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM friend_edges WHERE src <> dst),
walk(vertex, hops) AS (
  SELECT 'tavi.rendel', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.vertex WHERE w.hops < 10),
best AS (SELECT vertex, min(hops) AS hops FROM walk GROUP BY vertex),
v AS (SELECT src AS vertex FROM friend_edges UNION SELECT dst FROM friend_edges)
SELECT v.vertex, best.hops::INTEGER AS hops FROM v LEFT JOIN best ON v.vertex = best.vertex
"""

FRIENDS_OF_FRIENDS_SQL = f"""
WITH h AS ({FRIEND_SHORTEST_HOPS_SQL}) SELECT vertex FROM h WHERE hops = 2
"""
