"""Which copy of a post counts, stop words, ids, communities and the quality gate."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from tidings.functions.ids import is_invalid_id
from tidings.operators.graph import connected_components, label_propagation
from tidings.operators.quality import QualityGateError, enforce


def test_two_to_the_63_is_no_64_bit_id(spark):
    df = spark.createDataFrame([(2.0**63,), (-(2.0**63),), (7.0,)], "x double")
    assert [r[0] for r in df.select(is_invalid_id(F.col("x"), DoubleType())).collect()] == [True, False, False]


def test_hub_shares_a_community_with_its_retweeters(spark):
    edges = spark.createDataFrame([(i, 100, 1) for i in range(7)] + [(200, 201, 3)], "src long, dst long, weight long")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = {r.node: r.label for r in label_propagation(nodes, edges).collect()}
    assert len({labels[i] for i in (*range(7), 100)}) == 1
    assert labels[200] == labels[201] != labels[100]


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(42).select(F.col("id").alias("node"))
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(got.values()) == {0, 41} and got[41] == 41


def test_failed_checks_end_the_job(spark):
    report = spark.createDataFrame([("Users", "required_column", "user_id", False)], "table_name string, check_name string, column_name string, passed boolean")
    with pytest.raises(QualityGateError, match="Users.user_id"):
        enforce(report)
