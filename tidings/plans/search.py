"""Full-text search in posts and speeches from a stored word index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.config import fresh_output_dir
from tidings.functions.text import words
from tidings.operators.common import global_rank
from tidings.plans.publish import clean_posts
from tidings.sources.files import scan_parquet, sink_parquet
from tidings.sources.tables import read_raw_posts, read_table

SEARCHES = ("digital currency privacy", "negative deposit rate", "mortgage housing prices")
# What is not a letter or digit at either end of a word.
EDGES = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"
# Folders of the index; a search opens only those of its words.
FOLDERS = 256


def search_words(text: Column | str) -> Column:
    """Lower-cased words without the signs around them."""
    return F.filter(F.transform(words(text), lambda w: F.regexp_replace(w, EDGES, "")), lambda w: w != "")


def folder_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def build_index(posts: DataFrame, speeches: DataFrame, path: str) -> None:
    """Write the index of the texts of ``posts`` (clean posts; retweets are left out)
    and ``speeches`` under ``path``.

    ``postings`` has one row per word and text, in one folder per group of words and
    ordered by word; a very common word fills several files.  ``speeches`` keeps
    the titles, numbered in the order in which equally good speeches are listed."""
    spark = posts.sparkSession
    order = ["title", "date", "contents", *[c for c in speeches.columns if c not in ("title", "date", "contents")]]
    numbered = global_rank(speeches.distinct(), [F.col(c) for c in order], "speech_no")
    sink_parquet(numbered.select("speech_no", "title", "contents"), path, "speeches")
    texts = posts.where("kind != 'retweet'").select("tweet_id", F.lit(None).cast("long").alias("speech_no"), search_words("full_text").alias("_words"))
    spoken = scan_parquet(spark, path, "speeches").select(F.lit(None).cast("long").alias("tweet_id"), "speech_no", search_words("contents").alias("_words"))
    each = texts.unionByName(spoken).where(F.size("_words") > 0).select("tweet_id", "speech_no", F.size("_words").alias("length"), F.explode("_words").alias("word"))
    # a text's words are counted where the text is read
    postings = each.groupBy("word", "tweet_id", "speech_no", "length").agg(F.count(F.lit(1)).alias("n")).withColumn("folder", folder_of(F.col("word")))
    postings.hint("rebalance", "folder").sortWithinPartitions("folder", "word").write.mode("overwrite").partitionBy("folder").parquet(f"{path}/postings")
    sizes = texts.unionByName(spoken).where(F.size("_words") > 0)
    sink_parquet(sizes.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("_words")).alias("mean_length")), path, "totals")


def search_texts(spark: SparkSession, path: str, searches: Sequence[str] = SEARCHES, k: int = 20) -> DataFrame:
    """``(search, rank, source, tweet_id, title, score)``: the ``k`` best texts for
    each search by BM25 (saturation 1.2, length weight 0.75).

    Only postings of the searches' words are read.  Equal scores, rounded to six
    decimals, list posts first by id, then speeches."""
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = asked.select("search", F.explode(F.array_distinct(search_words("search"))).alias("word"))
    # the words of a few searches, to name the folders and words to read
    found = [r.word for r in wanted.select("word").distinct().collect()]
    folders = [r[0] for r in spark.createDataFrame([(w,) for w in found], "word string").select(folder_of(F.col("word"))).distinct().collect()]
    postings = scan_parquet(spark, path, "postings").where(F.col("folder").isin(folders) & F.col("word").isin(found))
    totals = scan_parquet(spark, path, "totals").first()
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("_held"))
    rarity = F.log1p((F.lit(totals.texts) - F.col("_held") + 0.5) / (F.col("_held") + 0.5))
    saturated = F.col("n") * 2.2 / (F.col("n") + 0.3 + 0.9 * F.col("length") / F.lit(totals.mean_length))
    weights = wanted.join(held, "word").select("word", "search", rarity.alias("_rarity"))
    scores = (
        postings.join(F.broadcast(weights), "word")
        .groupBy("search", "tweet_id", "speech_no")
        .agg(F.round(F.sum(F.col("_rarity") * saturated), 6).alias("score"))
        .where(F.col("score") > 0)
    )
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.col("speech_no").isNotNull(), "tweet_id", "speech_no")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    source = F.when(F.col("speech_no").isNull(), "post").otherwise("speech")
    titles = scan_parquet(spark, path, "speeches").select("speech_no", "title")
    return ranked.join(titles, "speech_no", "left").select("search", "rank", source.alias("source"), "tweet_id", "title", "score")


def search_texts_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Index posts and speeches and answer the standing searches."""
    path = f"{out_dir or fresh_output_dir(spark, 'search_texts')}/text_index"
    build_index(clean_posts(read_raw_posts(spark, root)), read_table(spark, root, "speeches"), path)
    return search_texts(spark, path)
