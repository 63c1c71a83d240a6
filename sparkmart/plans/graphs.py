"""Link-graph queries over the clean post links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.graph import connected_components, pagerank
from sparkmart.plans.clean import clean_post_links
from sparkmart.sources.raw import RawTables

DUPLICATE_LINK_TYPE = 3


def duplicate_question_clusters(post_links: DataFrame) -> DataFrame:
    """Posts joined by duplicate links (undirected, through any path) grouped into clusters.

    One row per post in a cluster of two or more: the cluster id is its smallest post id.
    """
    dup = post_links.where(F.col("link_type_id") == DUPLICATE_LINK_TYPE)
    comp = connected_components(dup, "post_id", "related_post_id")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("post_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def run_duplicate_question_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return duplicate_question_clusters(clean_post_links(raw["postlinks"], raw["posts"]))


def post_link_rank(post_links: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of posts over the directed clean links.

    Every post at either end of a link is a node, including one whose only link points
    at itself (it then has no out-edge).
    """
    ends = post_links.select(F.col("post_id").alias("node")).unionByName(
        post_links.select(F.col("related_post_id").alias("node"))
    )
    ranks = pagerank(post_links, "post_id", "related_post_id", nodes=ends)
    return ranks.select(F.col("node").alias("post_id"), "rank")


def run_post_link_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return post_link_rank(clean_post_links(raw["postlinks"], raw["posts"]))


DUPLICATE_QUESTION_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT PostId AS a, RelatedPostId AS b FROM postlinks
  WHERE LinkTypeId = 3 AND PostId <> RelatedPostId
    AND PostId IN (SELECT Id FROM posts WHERE PostTypeId IN (1, 2))
    AND RelatedPostId IN (SELECT Id FROM posts WHERE PostTypeId IN (1, 2))
),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT a, b FROM u
  UNION
  SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other
),
c AS (SELECT node, least(node, min(other)) AS cluster_id FROM reach GROUP BY node)
SELECT node AS post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size FROM c
"""
