"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns one row per document, page or vector with
short digests of texts instead of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.filter_audit import audit_filters
from tidings.llm.fingerprints import edited_fingerprints
from tidings.llm.language import fit_languages, identify_languages
from tidings.llm.lines import dedup_lines
from tidings.llm.mixing import mix_sources
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.neighbours import nearest_vectors
from tidings.llm.packing import pack_documents
from tidings.llm.page_text import extract_articles
from tidings.llm.ranked_search import rank_documents
from tidings.llm.sharding import shard_documents
from tidings.llm.substrings import remove_repeated_passages
from tidings.llm.urls import Rule, filter_urls
from tidings.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url.  The number in a page's path is the document
    it shows, whose labels tell whether the page is good."""
    labels = read_table(spark, root, "labels").select(
        F.col("doc_id").alias("_doc"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")
    )
    shown = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?([0-9]+)", 1).try_cast("long")
    pages = read_table(spark, root, "pages").select("page_id", "url", shown.alias("_shown"))
    return filter_urls(pages.join(labels, F.col("_shown") == F.col("_doc"), "left"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document for a mix of one and a half times the corpus."""
    return mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that five or more share."""
    kept = dedup_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, and how like it is to an edited version and to the next one."""
    return edited_fingerprints(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, in each order in which they can run."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(read_table(spark, root, "pages"))
