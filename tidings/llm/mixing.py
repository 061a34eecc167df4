"""Mixing sources to target weights with hash-threshold histograms.

Which documents a source contributes is decided by a hash of their id: those
below a threshold are taken once more than the others.  The threshold comes
from a histogram of words by hash bucket; only the bucket that holds the budget
border is refined, so no documents are sorted and larger budgets take a
superset of what smaller ones take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
HASH_BITS = 63
# Bits of the hash that are left below each refinement step; the last is exact.
STEPS = (51, 39, 27, 0)
# Up to so many sources, their limits are sent to every task, which keeps the
# documents of a large source spread out; beyond it Spark picks the join.
SENT_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (source, source_size).  ``share`` times
    all words are split by weight, the weights repeating over the sources in
    code-point order with the null source last.  No source gives more than
    ``most_repeats`` times its size; what it can't give goes to the others by
    weight.  With sources ordered by size over weight that is one threshold:
    those before it give all they can, the rest get the same words per weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(most_repeats))
    by_room = Window.orderBy(F.col("_most") / F.col("_weight"), "_place")
    everything = Window.partitionBy()
    level = (F.col("_budget") - F.sum("_most").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_most")) / (
        F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    )
    first_open = F.min(F.when(F.col("_level") <= F.col("_most") / F.col("_weight"), F.struct(F.col("_most") / F.col("_weight"), "_place", "_level")))
    return (
        sizes.withColumns({"_place": place, "_weight": weight, "_most": most})
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", level)
        .withColumn("_open", first_open.over(everything)["_level"])
        .select("source", "source_size", F.coalesce(F.least("_most", F.col("_open") * F.col("_weight")), "_most").alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: float = 2.0) -> DataFrame:
    """How many words of each document a weighted mix takes, repeats counted.

    Returns doc_id, size, source_size, target and taken, one row per row of
    ``docs`` (doc_id, text, source).  Each source's ``taken`` adds up to its
    target, rounded down: whole repeats of all its documents, one more of those
    below the hash threshold, and a part of the one at the threshold.  A null
    text has no words, a null source is a source of its own, and rows that
    share an id get equal shares.  The choice depends on ids only, so reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id").bitwiseAND(F.lit(2**HASH_BITS - 1)).alias("_hash"),
    ).checkpoint()
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    repeats = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = plan.withColumn("_repeats", repeats).checkpoint()
    per_source = F.broadcast if plan.count() <= SENT_SOURCES else lambda table: table
    edge = plan.select(
        F.col("source").alias("_source"),
        F.floor(F.col("target") - F.col("_repeats") * F.col("source_size")).alias("_need"),
        F.lit(0).cast("long").alias("_edge"),
    )
    above = HASH_BITS
    for step in STEPS:
        inside = sized.join(
            per_source(edge), F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("_hash", above) == F.col("_edge"))
        )
        buckets = inside.groupBy("_source", F.shiftright("_hash", step).alias("_bucket")).agg(
            F.max("_need").alias("_need"), F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows")
        )
        upto = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket"))
        edge = (
            buckets.withColumn("_upto", upto)
            .where(F.col("_upto") >= F.col("_need"))
            .groupBy("_source")
            .agg(F.min(F.struct("_bucket", (F.col("_need") - F.col("_upto") + F.col("_words")).alias("_need"), "_rows")).alias("_b"))
            .select("_source", F.col("_b._bucket").alias("_edge"), F.col("_b._need").alias("_need"), F.col("_b._rows").alias("_rows"))
        )
        above = step
    limits = plan.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_name"), "source_size", "target", "_repeats", "_edge", "_need", "_rows"
    )
    once_more = (
        F.when(F.col("_hash") < F.col("_edge"), F.col("size"))
        .when(F.col("_hash") == F.col("_edge"), F.least("size", F.floor(F.col("_need") / F.col("_rows"))))
        .otherwise(F.lit(0))
    )
    return sized.join(per_source(limits), F.col("source").eqNullSafe(F.col("_name"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("_repeats") * F.col("size") + once_more).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: float = 2.0) -> DataFrame:
    """The documents of the mix, with their own columns: each is repeated as
    often as the mix takes it, a part counting as the nearest whole number.
    Documents without words are kept once.  Rows without an id are kept once too."""
    taken = mix_sources(docs, weights, share, most_repeats)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(F.lit(1))
    times = taken.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.max(copies).cast("int").alias("_times"))
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.struct("*").alias("_row")).join(times, F.col("doc_id") == F.col("_id"))
    mixed = rows.select("_row", F.explode(F.expr("array_repeat(1, _times)"))).select("_row.*")
    return mixed.unionByName(docs.where("doc_id IS NULL"))
