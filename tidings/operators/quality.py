"""Data-quality checks that produce report DataFrames instead of stopping at
the first failed assertion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.ids import is_invalid_id


class QualityGateError(RuntimeError):
    """Raised when a quality report has a failed check."""


def check_required_columns(spark: SparkSession, tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """``(table_name, column_name, passed)`` per table and required column.

    Presence is an exact, case-sensitive name match; order, types and extra
    columns do not matter.  Only schemas are read, never rows.
    """
    rows = []
    for table, columns in required.items():
        present = set(tables[table].columns) if table in tables else set()
        rows.extend((table, c, c in present) for c in columns)
    return spark.createDataFrame(rows, "table_name string, column_name string, passed boolean")


def check_id_columns(df: DataFrame, cols: tuple[str, ...] = ("tweet_id", "user_id")) -> DataFrame:
    """``(column_name, n_rows, n_null, n_invalid, passed)`` per id column in one
    scan.  ``n_invalid`` counts non-null values that are not whole numbers in
    the signed 64-bit range; nulls are counted apart."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        if c in types:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
            aggs.append(F.count_if(is_invalid_id(F.col(c), types[c])).alias(f"{c}__invalid"))
        else:
            # a missing column counts as all-null
            aggs.append(F.count(F.lit(1)).alias(f"{c}__null"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__invalid"))
    totals = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").cast("long").alias("n_null"),
                    F.col(f"{c}__invalid").cast("long").alias("n_invalid"),
                )
                for c in cols
            ]
        )
    )
    out = totals.select(F.col("n_rows").cast("long").alias("n_rows"), per_column.alias("c"))
    return out.select(
        "c.column_name",
        "n_rows",
        "c.n_null",
        "c.n_invalid",
        ((F.col("c.n_null") + F.col("c.n_invalid")) == 0).alias("passed"),
    )


def gate_report(required_report: DataFrame, id_report: DataFrame, id_table: str = "Tweets") -> DataFrame:
    """One report ``(table_name, check_name, column_name, passed)`` of all checks."""
    required = required_report.select(
        "table_name", F.lit("required_column").alias("check_name"), "column_name", "passed"
    )
    ids = id_report.select(F.lit(id_table).alias("table_name"), F.lit("valid_id").alias("check_name"), "column_name", "passed")
    return required.unionByName(ids)


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` naming every failed check."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name} ({r.check_name})" for r in failed)
        raise QualityGateError(f"quality checks failed: {names}")
