"""Readers and writers.  Every path is a Hadoop-compatible URI (local,
HDFS, s3a://, ...); nothing here assumes a local disk."""

from tidings.sources.files import (
    scan_csv,
    scan_delimited,
    scan_json,
    scan_parquet,
    sink_csv,
    sink_parquet,
    sink_text,
)
from tidings.sources.lines import classify_lines, parse_post_lines
from tidings.sources.tables import read_table

__all__ = [
    "classify_lines",
    "parse_post_lines",
    "read_table",
    "scan_csv",
    "scan_delimited",
    "scan_json",
    "scan_parquet",
    "sink_csv",
    "sink_parquet",
    "sink_text",
]
