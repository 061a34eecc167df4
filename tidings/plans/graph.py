"""The retweet-and-quote graph between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.common import global_rank
from tidings.operators.graph import connected_components, core_numbers, label_propagation, pagerank
from tidings.operators.posts import distinct_posts
from tidings.operators.profiles import profile_snapshots
from tidings.sources.tables import read_raw_posts


def interaction_edges(raw: DataFrame) -> DataFrame:
    """``(src_user_id, dst_user_id, kind, post_id)``: one retweet and/or quote
    edge per distinct post whose author is known."""
    posts = distinct_posts(raw, ["user", "retweeted_status", "quoted_status"]).where(F.col("user.id").isNotNull())
    offers = F.array(
        F.struct(F.lit("retweet").alias("kind"), F.col("retweeted_status.user.id").alias("dst")),
        F.struct(F.lit("quote").alias("kind"), F.col("quoted_status.user.id").alias("dst")),
    )
    edges = posts.select(F.col("user.id").alias("src_user_id"), F.col("id").alias("post_id"), F.explode(offers).alias("e"))
    return edges.where(F.col("e.dst").isNotNull()).select(
        "src_user_id", F.col("e.dst").alias("dst_user_id"), F.col("e.kind").alias("kind"), "post_id"
    )


def retweet_edges(raw: DataFrame) -> DataFrame:
    """``(src_user_id, dst_user_id, kind, n_posts, first_post_id, last_post_id)``."""
    return interaction_edges(raw).groupBy("src_user_id", "dst_user_id", "kind").agg(
        F.count(F.lit(1)).alias("n_posts"), F.min("post_id").alias("first_post_id"), F.max("post_id").alias("last_post_id")
    )


def weighted_graph(raw: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` of both kinds together, self edges dropped."""
    e = interaction_edges(raw).where(F.col("src_user_id") != F.col("dst_user_id"))
    return e.groupBy(F.col("src_user_id").alias("src"), F.col("dst_user_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def all_users(raw: DataFrame) -> DataFrame:
    """``(node)``: every non-null user id in any role."""
    return profile_snapshots(raw).select(F.col("user_id").alias("node")).distinct()


def retweet_pagerank(raw: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(user_id, pagerank, rank)`` over users on some non-self edge."""
    scores = pagerank(weighted_graph(raw), damping=damping)
    ranked = global_rank(scores, [F.col("pagerank").desc(), F.col("node").asc()])
    return ranked.select(F.col("node").alias("user_id"), "pagerank", "rank")


def retweet_components(raw: DataFrame) -> DataFrame:
    """``(user_id, component_id, component_size)``; edges are undirected."""
    e = interaction_edges(raw).select(F.col("src_user_id").alias("src"), F.col("dst_user_id").alias("dst"))
    comps = connected_components(all_users(raw), e)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def community_label_propagation(raw: DataFrame) -> DataFrame:
    """``(user_id, community_id, community_size)``: communities of users on the
    weighted, undirected interaction graph by label propagation."""
    g = weighted_graph(raw)
    nodes = g.select(F.col("src").alias("node")).unionByName(g.select(F.col("dst").alias("node"))).distinct()
    labels = label_propagation(nodes, g)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("community_id"), "community_size"
    )


def user_core_numbers(raw: DataFrame) -> DataFrame:
    """``(user_id, n_neighbours, core_number)`` of users joined by a retweet or quote
    in either direction; every copy of a post counts."""
    others = F.explode(F.array("retweeted_status.user.id", "quoted_status.user.id"))
    pairs = raw.where(F.col("id").isNotNull()).select(F.col("user.id").alias("src"), others.alias("dst"))
    return core_numbers(pairs).withColumnRenamed("node", "user_id")


def retweet_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return retweet_edges(read_raw_posts(spark, root))


def retweet_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return retweet_pagerank(read_raw_posts(spark, root))


def retweet_components_job(spark: SparkSession, root: str) -> DataFrame:
    return retweet_components(read_raw_posts(spark, root))


def community_label_propagation_job(spark: SparkSession, root: str) -> DataFrame:
    return community_label_propagation(read_raw_posts(spark, root))


def user_core_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Cores over the main collection and the posts about consultation themes."""
    return user_core_numbers(read_raw_posts(spark, root).unionByName(read_raw_posts(spark, root, "theme_tweets")))
