"""Access to the input tables of a data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.schemas import RAW_POST_SCHEMA


def table_path(root: str, name: str) -> str:
    root = root[:-1] if root.endswith("/") else root
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, merge_columns: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet.  Any other
    trouble with it is an error.  ``merge_columns`` looks into all files, which may
    differ in columns, instead of one."""
    try:
        return spark.read.option("mergeSchema", merge_columns).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_raw_posts(spark: SparkSession, root: str, name: str = "tweet_raw") -> DataFrame:
    """Raw post records of table ``name`` with the declared nested schema plus
    ``source_file``.  Fields missing from the stored file come back as null."""
    df = read_table(spark, root, name)
    present = set(df.columns)
    cols = []
    for field in RAW_POST_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.append(F.col("source_file") if "source_file" in present else F.lit(None).cast("string").alias("source_file"))
    return df.select(*cols)
