"""Quality checks on the stored tables ``Tweets``, ``Users`` and ``Events`` of a folder.

Nothing is rebuilt: the checks see the tables as they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.config import fresh_output_dir
from tidings.operators.quality import check_id_columns, check_required_columns, enforce, gate_report
from tidings.schemas import REQUIRED_COLUMNS
from tidings.sources.files import sink_parquet
from tidings.sources.tables import read_if_present


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables present in ``folder``, each with the columns of all its files."""
    found = {name: read_if_present(spark, f"{folder}/{name}", merge_columns=True) for name in REQUIRED_COLUMNS}
    return {name: table for name, table in found.items() if table is not None}


def check_required_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which required columns the stored tables have.  Only file schemas are read."""
    return check_required_columns(spark, stored_tables(spark, folder), REQUIRED_COLUMNS)


def check_id_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null and invalid values of ``tweet_id`` and ``user_id`` in the stored ``Tweets``."""
    return check_id_columns(stored_tables(spark, folder)["Tweets"])


def quality_gate_job(spark: SparkSession, folder: str, out_dir: str | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Run every check, write the report, and return it as written.

    The job then fails (:class:`QualityGateError`) when any check failed, unless
    only the report is asked for; the report is always written first."""
    tables = stored_tables(spark, folder)
    report = gate_report(check_required_columns(spark, tables, REQUIRED_COLUMNS), check_id_columns(tables.get("Tweets", spark.range(0))))
    written = spark.read.parquet(sink_parquet(report, out_dir or fresh_output_dir(spark, "quality_gate"), "quality_report"))
    if raise_on_failure:
        enforce(written)
    return written
