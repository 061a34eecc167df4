"""Jobs whose work must not grow faster than their input."""

import random

from pyspark.sql import functions as F

from tidings.operators import graph
from tidings.operators.common import saved
from tidings.operators.upsert import live_rows, upsert
from tidings.schemas import RAW_POST_SCHEMA
from tidings.sources.lines import classify_lines, parse_post_lines


def _raw(posts):
    have = set(posts.columns)
    columns = [(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_POST_SCHEMA.fields]
    return posts.select(*columns, F.lit("drop/2021-01-04/a.json").alias("source_file"))


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    nodes = spark.range(1, 41).withColumnRenamed("id", "node")
    edges = nodes.where("node < 40").select(F.col("node").alias("src"), (F.col("node") + 1).alias("dst"), F.lit(1.0).alias("weight"))
    labels = graph.label_propagation(nodes, edges)
    assert labels.count() == 40
    assert int(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 1 << 40


def test_core_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df)

    monkeypatch.setattr(graph, "saved", noted)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src bigint, dst bigint")
    assert {tuple(r) for r in graph.core_numbers(edges).collect()} == {(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 1, 1)}
    assert len(plans) > 2 and not any("BroadcastHashJoin" in p for p in plans)


def test_an_upsert_computes_its_rows_once(spark, tmp_out):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(x):
        seen.add(1)
        return x

    def rows(first, version):
        order = F.struct(F.lit(version).alias("v"))
        return spark.range(first, first + 20).select(F.col("id").alias("key"), F.lit(version).alias("value"), order.alias("_order"))

    upsert(spark, f"{tmp_out}/t", rows(0, 1), "key", "_order", n_buckets=4)
    upsert(spark, f"{tmp_out}/t", rows(10, 2).withColumn("key", counted("key")), "key", "_order", n_buckets=4)
    assert seen.value == 20
    stored = {(r.key, r.value) for r in live_rows(spark.read.parquet(f"{tmp_out}/t")).collect()}
    assert stored == {(k, 1 if k < 10 else 2) for k in range(30)}


def test_rows_saved_by_a_column_are_read_by_its_value(spark):
    rows = spark.sql("SELECT id, IF(id % 3 = 0, NULL, date_add(DATE'2021-01-04', CAST(id % 3 AS INT) * 7)) AS week FROM range(30)")
    stored = saved(rows, by="week")
    assert stored.where("week IS NULL").count() == 10 and set(stored.collect()) == set(rows.select(*stored.columns).collect())
    assert len(stored.where("week = DATE'2021-01-11'").select(F.input_file_name()).distinct().collect()) == 1


def test_a_line_is_parsed_once_for_all_rules(spark):
    # lines made up for the test
    lines = spark.createDataFrame([('{"id": 1, "text": "a"}',), ('{"limit": {}}',), ('{"id": 2}{}',), (" ",), (None,)], "line string")
    posts = parse_post_lines(classify_lines(lines))
    assert [(r.id, r.text) for r in posts.collect()] == [(1, "a")]
    plan = posts._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
    # in a list and in an object
    assert plan.count("parsejson") == 2
    assert classify_lines(lines).count() == 5
