"""Models over posts and users, trained and applied with ``pyspark.ml``:
sentiment classification, topics and user segments.  Features come from Spark expressions; fitting is distributed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import fresh_output_dir
from tidings.functions.text import full_text, words
from tidings.operators.posts import distinct_posts, english, with_post_time
from tidings.operators.words import stopword_list, without_stopwords
from tidings.plans.etl import build_users
from tidings.plans.labels import label_consensus
from tidings.sources.tables import read_raw_posts, read_table

HOLDOUT_MODULUS = 5
LABELS = ["negative", "neutral", "positive"]


def _post_words(raw: DataFrame) -> DataFrame:
    """``(tweet_id, tokens)``: words of each distinct post's full text."""
    posts = distinct_posts(raw, ["extended_tweet", "retweeted_status"])
    return posts.select(F.col("id").alias("tweet_id"), words(full_text()).alias("tokens"), "lang", "retweeted_status", "created_at")


def labelled_posts(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """``(tweet_id, tokens, label, is_test)`` for posts with a consensus label."""
    consensus = label_consensus(labels).where(F.col("label").isNotNull()).select("tweet_id", "label")
    data = consensus.join(_post_words(raw).select("tweet_id", "tokens"), "tweet_id")
    return data.withColumn("is_test", F.pmod(F.col("tweet_id"), F.lit(HOLDOUT_MODULUS)) == 0)


def sentiment_pipeline() -> Pipeline:
    """Hashed term frequencies, IDF weighting, multinomial logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial", regParam=0.02, maxIter=100),
        ]
    )


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Apply all stages but the first, which only numbers the known labels."""
    return PipelineModel(model.stages[1:]).transform(posts)


def sentiment_train(raw: DataFrame, labels: DataFrame, model_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Fit on labelled posts whose id is not a multiple of 5, report held-out
    ``(n_train, n_test, accuracy, baseline_accuracy)`` and save the model."""
    data = labelled_posts(raw, labels)
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    model = sentiment_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    predicted = predict(model, test)
    idx = model.stages[0].labels
    mapping = F.array(*[F.lit(x) for x in idx])
    predicted = predicted.withColumn("_pred", F.element_at(mapping, F.col("prediction").cast("int") + 1))
    counts = test.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    base = counts.agg(F.max("_n").alias("_m"), F.sum("_n").alias("_t"))
    acc = predicted.agg(F.avg((F.col("_pred") == F.col("label")).cast("double")).alias("accuracy"))
    sizes = data.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    # three one-row aggregates, read back as scalars for the report row
    n = sizes.first()
    a = acc.first()
    b = base.first()
    spark = raw.sparkSession
    report = spark.createDataFrame(
        [(n.n_train, n.n_test, a.accuracy, (b._m / b._t) if b and b._t else None)],
        "n_train bigint, n_test bigint, accuracy double, baseline_accuracy double",
    )
    return report, model


def sentiment_score(raw: DataFrame, model: PipelineModel, lang: str = "en") -> DataFrame:
    """``(tweet_id, label, p_label, day)`` for every distinct English original post."""
    posts = _post_words(raw.where((F.col("lang") == lang) & F.col("retweeted_status").isNull()))
    scored = predict(model, posts)
    idx = model.stages[0].labels
    mapping = F.array(*[F.lit(x) for x in idx])
    probs = vector_to_array("probability")
    out = scored.select(
        "tweet_id",
        "created_at",
        F.element_at(mapping, F.col("prediction").cast("int") + 1).alias("label"),
        F.array_max(probs).alias("p_label"),
    )
    return with_post_time(out).select("tweet_id", "label", "p_label", "day")


def daily_sentiment_index(scored: DataFrame) -> DataFrame:
    """``(day, n_posts, share_positive, share_negative, index)``."""
    dated = scored.where(F.col("day").isNotNull())
    daily = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg((F.col("label") == "positive").cast("double")).alias("share_positive"),
        F.avg((F.col("label") == "negative").cast("double")).alias("share_negative"),
    )
    return daily.withColumn("index", F.col("share_positive") - F.col("share_negative"))


def topic_model(raw: DataFrame, stop_words: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """LDA topics of English posts: ``(tweet_id, topic, topic_mixture)``.  Words
    are hashed to a fixed number of features, so rare ones count as well."""
    stops = stopword_list(stop_words)
    posts = distinct_posts(english(raw), ["extended_tweet"]).select(
        F.col("id").alias("tweet_id"), without_stopwords(words(full_text()), stops).alias("tokens")
    ).where(F.size("tokens") > 0)
    vectors = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14).transform(posts)
    lda = LDA(k=k, maxIter=20, seed=seed, optimizer="online").fit(vectors)
    mix = lda.transform(vectors).select("tweet_id", vector_to_array("topicDistribution").alias("topic_mixture"))
    mix = mix.withColumn("topic", F.array_position("topic_mixture", F.array_max("topic_mixture")).cast("int") - 1)
    return mix.select("tweet_id", "topic", "topic_mixture")


def user_segments(raw: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """``(user_id, segment, n_posts, followers, english_share, n_langs,
    retweet_share)``: k-means on scaled activity, reach and language mix."""
    posts = distinct_posts(raw, ["user", "retweeted_status"]).where(F.col("user.id").isNotNull())
    per_user = posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(F.coalesce(F.col("lang") == "en", F.lit(False)).cast("double")).alias("english_share"),
        F.count_distinct(F.lower(F.trim("lang"))).alias("n_langs"),
        F.avg(F.col("retweeted_status").isNotNull().cast("double")).alias("retweet_share"),
    )
    followers = build_users(raw).select("user_id", F.coalesce("user_followers_count", F.lit(0)).alias("followers"))
    feats = per_user.join(followers, "user_id", "left").fillna({"followers": 0})
    feats = feats.withColumn("_lp", F.log1p("n_posts")).withColumn("_lf", F.log1p("followers"))
    assembled = VectorAssembler(
        inputCols=["_lp", "_lf", "english_share", "n_langs", "retweet_share"], outputCol="_raw"
    ).transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    out = model.transform(scaled)
    return out.select(
        "user_id", F.col("segment").cast("int").alias("segment"), "n_posts", "followers", "english_share", "n_langs", "retweet_share"
    )


# -- jobs ---------------------------------------------------------------------


def sentiment_train_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_output_dir(spark, "sentiment_train")
    report, _ = sentiment_train(read_raw_posts(spark, root), read_table(spark, root, "post_labels"), f"{out_dir}/sentiment_model")
    return report


def sentiment_score_posts_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    raw = read_raw_posts(spark, root)
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        _, model = sentiment_train(raw, read_table(spark, root, "post_labels"))
    return sentiment_score(raw, model).drop("day")


def daily_sentiment_index_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    raw = read_raw_posts(spark, root)
    model = PipelineModel.load(model_path) if model_path else sentiment_train(raw, read_table(spark, root, "post_labels"))[1]
    return daily_sentiment_index(sentiment_score(raw, model))


def topic_model_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return topic_model(read_raw_posts(spark, root), read_table(spark, root, "stop_words"))


def user_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return user_segments(read_raw_posts(spark, root))
