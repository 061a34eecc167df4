"""Audit of a folder of stored tables as it stands.  Nothing is rebuilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.quality import check_id_columns, check_required_columns, enforce
from tidings.schemas import REQUIRED_COLUMNS
from tidings.sources.files import sink_parquet
from tidings.sources.tables import read_if_present

USER_REFERENCES = ("user_id", "retweeted_user_id", "quoted_user_id")


def column_or_null(table: DataFrame, name: str) -> Column:
    """A column as text, null throughout if the table lacks it."""
    return F.col(name).cast("string") if name in table.columns else F.lit(None).cast("string")


def unknown_users(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """``(column_name, n_bad)``: rows of ``tweets`` whose non-null user id has no
    row in ``users``.  Rows are counted per id first, so a busy account is one
    row in the join."""
    references = F.array(*[F.struct(F.lit(c).alias("column_name"), column_or_null(tweets, c).alias("id")) for c in USER_REFERENCES])
    used = tweets.select(F.explode(references).alias("r")).groupBy("r.column_name", "r.id").agg(F.count(F.lit(1)).alias("n"))
    known = users.select(column_or_null(users, "user_id").alias("id")).distinct().withColumn("known", F.lit(True))
    bad = F.col("id").isNotNull() & F.col("known").isNull()
    return used.join(known, "id", "left").groupBy("column_name").agg(F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("n_bad"))


def repeated_ids(users: DataFrame) -> DataFrame:
    """``n_bad``: rows of ``users`` whose id is null or also stands in another row."""
    rows = users.select(column_or_null(users, "user_id").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return rows.agg(F.sum(F.when(F.col("id").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("n_bad"))


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, check_name, column_name, n_bad, passed)`` for the tables
    under ``folder``: required columns, valid post and author ids, users known
    for every id in ``Tweets``, and unique ids in ``Users``.

    A missing table lacks all its columns and has no rows to find fault with."""
    found = {name: read_if_present(spark, f"{folder}/{name}", merge_columns=True) for name in REQUIRED_COLUMNS}
    tables = {name: spark.range(0).drop("id") if table is None else table for name, table in found.items()}
    tweets, users = tables["Tweets"], tables["Users"]

    columns = check_required_columns(spark, tables, REQUIRED_COLUMNS).select(
        "table_name", F.lit("required_column").alias("check_name"), "column_name", (~F.col("passed")).cast("long").alias("n_bad")
    )
    ids = check_id_columns(tweets).select(
        F.lit("Tweets").alias("table_name"), F.lit("valid_id").alias("check_name"), "column_name", (F.col("n_null") + F.col("n_invalid")).alias("n_bad")
    )
    # an empty table has no reference to count, but still its checks
    references = spark.createDataFrame([(c,) for c in USER_REFERENCES], "column_name string")
    known = references.join(unknown_users(tweets, users), "column_name", "left").select(
        F.lit("Tweets").alias("table_name"), F.lit("known_user").alias("check_name"), "column_name", "n_bad"
    )
    unique = repeated_ids(users).select(
        F.lit("Users").alias("table_name"), F.lit("unique_id").alias("check_name"), F.lit("user_id").alias("column_name"), "n_bad"
    )
    report = columns.unionByName(ids).unionByName(known).unionByName(unique)
    report = report.withColumn("n_bad", F.coalesce("n_bad", F.lit(0)).cast("long"))
    return report.withColumn("passed", F.col("n_bad") == 0)


def audit_stored_tables(spark: SparkSession, folder: str, out_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Audit ``folder``, write the report to ``audit_report`` under ``out_dir``
    and return it as written.

    The run then fails (:class:`~tidings.operators.quality.QualityGateError`) if
    a check failed, unless only the report is asked for."""
    report = spark.read.parquet(sink_parquet(audit_tables(spark, folder), out_dir, "audit_report"))
    if raise_on_failure:
        enforce(report)
    return report
