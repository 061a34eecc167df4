"""Upserts are idempotent and an interrupted incremental ingest ends like a
full rebuild."""

from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import rows_of
from tidings.operators.posts import flatten_posts
from tidings.operators.upsert import live_rows, upsert
from tidings.plans.etl import build_users
from tidings.plans.merges import current_posts, drop_post_versions, incremental_ingest, merge_posts, raw_post_versions, current_users
from tidings.sources.tables import read_raw_posts, read_table


def test_incremental_ingest_resumes_after_a_stop(spark, tmp_out):
    raw = read_raw_posts(spark, data_dir("sf0.001"))
    assert incremental_ingest(spark, raw, tmp_out, max_batches=3) == 3
    incremental_ingest(spark, raw, tmp_out)
    assert incremental_ingest(spark, raw, tmp_out) == 0
    users = current_users(spark, f"{tmp_out}/Users")
    cols = users.columns
    assert rows_of(users, cols) == rows_of(build_users(raw), cols)
    tweets = spark.read.parquet(f"{tmp_out}/Tweets").drop("batch_id")
    assert rows_of(tweets, tweets.columns) == rows_of(flatten_posts(raw, keep=("source_file",)), tweets.columns)


def test_a_small_change_leaves_other_folders_of_posts_alone(spark, tmp_out):
    path = f"{tmp_out}/posts"
    raw = read_raw_posts(spark, data_dir("sf0.001"))
    versions = raw_post_versions(raw)
    merge_posts(spark, path, versions)

    def files():
        return {str(f.relative_to(path)) for f in Path(path).rglob("*.parquet")}

    before = files()
    newest = versions.agg({"tweet_id": "max"}).first()[0]
    deletes = spark.createDataFrame([(newest,)], "tweet_id bigint")
    merge_posts(spark, path, versions.where(F.col("tweet_id") == newest), deletes)
    changed = {name.split("/")[0] for name in before ^ files()}
    assert len(changed) == 1 < len({name.split("/")[0] for name in before})
    assert current_posts(spark, path).where(F.col("tweet_id") == newest).count() == 0


def test_post_upsert_is_idempotent(spark, tmp_out):
    root = data_dir("sf0.001")
    path = f"{tmp_out}/posts"
    merge_posts(spark, path, raw_post_versions(read_raw_posts(spark, root)))
    versions, deletes = drop_post_versions(read_table(spark, root, "tweet_lines"))
    merge_posts(spark, path, versions, deletes)
    first = rows_of(current_posts(spark, path), ["tweet_id", "tweet_text", "user_id"])
    merge_posts(spark, path, versions, deletes)
    assert rows_of(current_posts(spark, path), ["tweet_id", "tweet_text", "user_id"]) == first
    deleted = {r.tweet_id for r in deletes.collect()}
    assert not deleted & {r[0] for r in first}


def test_upsert_keeps_the_least_value_and_takes_tables_without_it(spark, tmp_out):
    path = f"{tmp_out}/t"

    def rows(*found):
        return spark.createDataFrame(found, "key int, first int, n int").select("key", "first", F.struct("n").alias("_order"))

    upsert(spark, path, rows((1, 0, 5), (2, 0, 5)).drop("first"), "key", "_order", n_buckets=2)
    upsert(spark, path, rows((1, 3, 6), (3, 3, 6)), "key", "_order", n_buckets=2, least="first")
    upsert(spark, path, rows((1, 4, 7), (3, 4, 5), (4, 4, 1)), "key", "_order", n_buckets=2, least="first")
    stored = live_rows(spark.read.option("mergeSchema", True).parquet(path))
    assert sorted((r.key, r.first, r._order.n) for r in stored.select("key", F.col("first"), "_order").collect()) == [(1, None, 7), (2, None, 5), (3, 3, 6), (4, 4, 1)]
