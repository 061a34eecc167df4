"""File scans and sinks (JSON lines, CSV, Parquet, text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.schemas import RAW_POST_SCHEMA


def scan_json(spark: SparkSession, directory: str, schema: StructType | None = RAW_POST_SCHEMA) -> DataFrame:
    """Read every ``*.json`` file of ``directory`` as JSON lines, permissively.

    With the default declared schema nothing is inferred and a broken line
    becomes a row of nulls with the raw text in ``_corrupt_record``.  Pass
    ``schema=None`` to infer.  ``source_file`` carries each row's file path.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    directory = directory[:-1] if directory.endswith("/") else directory
    df = reader.json(f"{directory}/*.json")
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated file with a header; every column is a string."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def scan_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read a delimited file with a header, quoted fields that may hold the
    separator, doubled quotes and line breaks.  Columns are selected by name
    by the caller, so the file's column order does not matter."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def scan_parquet(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a stored table by name."""
    root = root[:-1] if root.endswith("/") else root
    return spark.read.parquet(f"{root}/{table}")


def sink_parquet(df: DataFrame, root: str, table: str, partition_by: str | None = None) -> str:
    """Replace the whole table ``root/table``; returns its path.

    With ``partition_by`` the table has one folder per value of that column.
    A value with many rows is written by several tasks."""
    root = root[:-1] if root.endswith("/") else root
    path = f"{root}/{table}"
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            partition_by
        ).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def sink_csv(df: DataFrame, path: str) -> str:
    """Write CSV with a header, replacing the old output.  Values keep their
    surrounding spaces; quotes are doubled so the file reads back unchanged."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def sink_text(df: DataFrame, path: str, order: list[Column | str], columns: list[str]) -> str:
    """Write a small ranked result as one UTF-8 text file, one tab-separated
    line per row in ``order``.  Only for results already reduced to a bounded
    size (a top-k list): it runs in a single task."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .select(line)
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )
    return path
