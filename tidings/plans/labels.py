"""Crowd sentiment labels: consensus per post and agreement per labeler."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import read_table

SENTIMENTS = ("positive", "neutral", "negative")


def counted_votes(labels: DataFrame) -> DataFrame:
    """``(tweet_id, labeler, value)``: one vote per labeler and post, the latest
    (equal times: the greatest value); unknown values and nulls are ignored."""
    votes = labels.select(
        "tweet_id", "labeler", "labeled_at", F.lower(F.trim("sentiment")).alias("value")
    ).where(F.col("value").isin(*SENTIMENTS))
    latest = votes.groupBy("tweet_id", "labeler").agg(F.max(F.struct("labeled_at", "value")).alias("_v"))
    return latest.select("tweet_id", "labeler", F.col("_v.value").alias("value"))


def _majority(pos: Column, neu: Column, neg: Column) -> Column:
    """The value with strictly most votes, null on a tie for the most."""
    top = F.greatest(pos, neu, neg)
    n_top = (pos == top).cast("int") + (neu == top).cast("int") + (neg == top).cast("int")
    return (
        F.when((top <= 0) | (n_top > 1), F.lit(None).cast("string"))
        .when(pos == top, "positive")
        .when(neu == top, "neutral")
        .otherwise("negative")
    )


def label_consensus(labels: DataFrame) -> DataFrame:
    """``(tweet_id, n_votes, n_positive, n_neutral, n_negative, label, agreement)``."""
    votes = counted_votes(labels)
    tally = votes.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("n_votes"),
        *[F.count_if(F.col("value") == s).alias(f"n_{s}") for s in SENTIMENTS],
    )
    top = F.greatest("n_positive", "n_neutral", "n_negative")
    return tally.select(
        "tweet_id",
        "n_votes",
        "n_positive",
        "n_neutral",
        "n_negative",
        _majority(F.col("n_positive"), F.col("n_neutral"), F.col("n_negative")).alias("label"),
        (top / F.col("n_votes")).alias("agreement"),
    )


def labeler_agreement(labels: DataFrame) -> DataFrame:
    """``(labeler, n_votes, n_compared, n_agree, agreement_rate)``: each vote
    against the majority of the post's other labelers."""
    votes = counted_votes(labels)
    tally = votes.groupBy("tweet_id").agg(*[F.count_if(F.col("value") == s).alias(f"_t_{s}") for s in SENTIMENTS])
    joined = votes.join(tally, "tweet_id")
    others = {s: F.col(f"_t_{s}") - (F.col("value") == s).cast("long") for s in SENTIMENTS}
    consensus = _majority(others["positive"], others["neutral"], others["negative"])
    scored = joined.withColumn("_others", consensus)
    out = scored.groupBy("labeler").agg(
        F.count(F.lit(1)).alias("n_votes"),
        F.count_if(F.col("_others").isNotNull()).alias("n_compared"),
        F.count_if(F.col("_others") == F.col("value")).alias("n_agree"),
    )
    return out.withColumn("agreement_rate", F.when(F.col("n_compared") > 0, F.col("n_agree") / F.col("n_compared")))


def label_consensus_job(spark: SparkSession, root: str) -> DataFrame:
    return label_consensus(read_table(spark, root, "post_labels"))


def labeler_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return labeler_agreement(read_table(spark, root, "post_labels"))
