"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, root)`` and returns a table; what one stage
keeps is written as Parquet and read again as the next one's documents.  All
but the last return documents with the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.llm.language import fit_languages, identify_languages
from tidings.llm.lines import dedup_lines
from tidings.llm.mixing import mixed_documents
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.packing import pack_documents
from tidings.llm.queries import MIX_SHARE, MOST_REPEATS, SOURCE_WEIGHTS, default_tokenizer
from tidings.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those far from every language in ``lang``."""
    rows = docs.select("text", F.struct("*").alias("_row"))
    return identify_languages(rows, fit_languages(docs)).where("language.accepted").select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many documents share out of all but one.  No document is dropped."""
    new = {"doc_id": "doc_id", "text": "kept"}
    cleaned = dedup_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("_length", F.length("kept").cast(docs.schema["n_chars"].dataType))
        new["n_chars"] = "_length"
    return cleaned.select(*[F.col(new.get(c, f"row.{c}")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near duplicates, keep the row with the smallest id.  Ids may be missing or
    shared by different texts, so rows are told apart by a number of their own."""
    folder = f"{ensure_checkpoint_dir(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_member"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("_first")
    chosen = rows.select("doc_id", "_row").join(classes, F.col("_row") == F.col("_member")).groupBy("class_id").agg(first)
    return rows.join(chosen.select(F.col("_first._row").alias("_kept")), F.col("_row") == F.col("_kept"), "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its weight."""
    return mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
