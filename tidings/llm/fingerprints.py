"""Document fingerprints by consistent weighted sampling.

A document is a bag of weighted terms: its words with their counts.  Each of a
fixed number of samples draws, for every term, gamma-distributed values from a
hash of term and sample, turns them and the weight into a score, and keeps the
term with the lowest.  Two documents agree in a sample with a chance equal to
their generalised Jaccard similarity.  Everything is built-in column functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.operators.common import global_rank

SAMPLES = 24
# Gamma(2, 1) values at evenly spaced chances, read by bits of a hash.
CHANCE_BITS = 9
# A sample keeps the score's leading bits above those of the sampled term and
# weight, so the lowest score is the minimum of one integer.
TERM_BITS = 20
DIGITS = TERM_BITS // 4
# Odd, so that the steps of a term's weight have different bits.
STEP_BITS = 0x9E375


def gamma_quantiles(chances: np.ndarray) -> np.ndarray:
    """Where the distribution function of gamma(2, 1), 1 - (1 + x) exp(-x), reaches each chance."""
    low, high = np.zeros_like(chances), np.full_like(chances, 50.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < chances
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def sample_score(term: Column, ln_weight: Column, sample: int, gamma: Column, ln_gamma: Column, slope: Column) -> Column:
    """One consistent weighted sample of a term: its score, and bits of the term and
    its rounded weight, in one integer.

    With r and c gamma(2, 1) and b uniform, all fixed by term and sample, the
    weight is rounded down to t steps of r in log space, shifted by b, and the
    score is ln c - r (t - b + 1)."""
    bits = F.xxhash64(term, F.lit(sample))

    def part(place: int, width: int) -> Column:
        return F.shiftrightunsigned(bits, place).bitwiseAND(F.lit((1 << width) - 1))

    r = F.get(gamma, part(0, CHANCE_BITS).cast("int"))
    b = part(9, 12) * F.lit(2.0**-12)
    place = part(21, CHANCE_BITS).cast("int")
    ln_c = F.get(ln_gamma, place) + F.get(slope, place) * part(30, 14)
    steps = F.floor(ln_weight / r + b)
    score = ln_c - r * (steps - b + F.lit(1.0))
    # scores stay within a few hundred for any count a document can hold
    scaled = ((score + F.lit(1024.0)) * F.lit(float(1 << 32))).cast("long")
    return F.shiftleft(scaled, TERM_BITS).bitwiseOR((part(44, TERM_BITS) + steps * STEP_BITS).bitwiseAND(F.lit((1 << TERM_BITS) - 1)))


def lowest_samples() -> list[Column]:
    """The minimum of each sample over the terms of a group."""
    n = 1 << CHANCE_BITS
    gamma = gamma_quantiles((np.arange(n) + 0.5) / n)
    # c is read between two entries, as its smallest values decide
    edges = np.log(gamma_quantiles(np.append((np.arange(n) + 1e-4) / n, 1 - 1e-6)))
    tables = F.lit(gamma), F.lit(edges[:-1]), F.lit(np.diff(edges) / (1 << 14))
    return [F.min(sample_score(F.col("term"), F.col("ln_weight"), k, *tables)).alias(f"_{k}") for k in range(SAMPLES)]


def weighted_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct word of each row's ``text``: ``keys``, term and the
    logarithm of its count.  A text without words has the empty word."""
    hashes = F.sort_array(F.transform(F.split("text", r"\s+"), lambda word: F.xxhash64(word)))
    borders = F.expr("filter(sequence(0, size(_s)), i -> i = 0 or i = size(_s) or _s[i] != _s[i - 1])")
    return (
        texts.select(*keys, hashes.alias("_s"))
        .select(*keys, "_s", borders.alias("_b"))
        .select(*keys, "_s", "_b", F.explode(F.expr("sequence(0, size(_b) - 2)")).alias("_i"))
        .select(*keys, F.expr("_s[_b[_i]]").alias("term"), F.ln(F.expr("cast(_b[_i + 1] - _b[_i] as double)")).alias("ln_weight"))
    )


def fingerprints(texts: DataFrame, keys: list[str], carried: list[str] | None = None) -> DataFrame:
    """``keys``, ``fingerprint`` and the ``carried`` number columns for each row
    of ``texts``, which ``keys`` tell apart.

    A fingerprint is a string of five hexadecimal digits per sample.  Equal
    texts have equal fingerprints; a text without words has that of the empty
    word."""
    carried = carried or []
    digits = [F.lpad(F.hex(F.col(f"_{k}").bitwiseAND(F.lit((1 << TERM_BITS) - 1))), DIGITS, "0") for k in range(SAMPLES)]
    lowest = weighted_terms(texts, keys + carried).groupBy(*keys).agg(*lowest_samples(), *[F.max(c).alias(c) for c in carried])
    return lowest.select(*keys, *carried, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of samples in which two fingerprints agree, an estimate of the
    generalised Jaccard similarity of their word counts."""
    same = [(F.substring(one, DIGITS * k + 1, DIGITS) == F.substring(other, DIGITS * k + 1, DIGITS)).cast("int") for k in range(SAMPLES)]
    return sum(same[1:], same[0]) / F.lit(float(SAMPLES))


def next_documents(docs: DataFrame) -> DataFrame:
    """For each doc_id of ``docs`` (doc_id, n_chars) the next larger one, after
    the last the first, and a quarter of the document's characters."""
    ranked = global_rank(docs.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars")), [F.col("doc_id")], "place")
    following = ranked.select(F.col("doc_id").alias("next_id"), F.col("place").alias("_place"))
    last = ranked.agg(F.max("place").alias("_last"))
    return (
        ranked.crossJoin(F.broadcast(last))  # one row
        .join(following, F.col("place") % F.col("_last") + 1 == F.col("_place"))
        .select("doc_id", "next_id", F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and an edited version.

    The edit replaces the last quarter of the characters by the start of the
    next document.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited text) and near_next
    (likeness to the next document).  A null text is empty.  Of rows that share
    an id, the smallest text and fingerprint stand for the next document."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = next_documents(docs.select("doc_id", F.length("text").alias("n_chars"))).checkpoint()
    # named so that both joins read the texts from one exchange
    owners = following.select(F.col("doc_id").alias("_owner"), "next_id", "quarter")
    heads = (
        docs.join(owners, F.col("doc_id") == F.col("next_id"))
        .groupBy(F.col("_owner"))
        .agg(F.min(F.substring(F.col("text"), F.lit(1), F.col("quarter"))).alias("_head"))
    )
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("_head"), F.lit(1), quarter))
    # the digest travels as four numbers, which aggregate without sorting
    digest = [F.conv(F.substring("_sha", 16 * i + 1, 16), 16, -10).cast("long").alias(f"_d{i}") for i in range(4)]
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text")), F.struct(F.lit(1).alias("version"), F.col("_edited").alias("text")))
    texts = (
        docs.join(heads, F.col("doc_id") == F.col("_owner"))
        .select("doc_id", F.monotonically_increasing_id().alias("_row"), n.cast("long").alias("n_chars"), "text", edited.alias("_edited"))
        .withColumn("_sha", F.sha2("_edited", 256))
        .select("doc_id", "_row", "n_chars", *digest, F.explode(versions).alias("_v"))
        .select("doc_id", "_row", "n_chars", *[f"_d{i}" for i in range(4)], "_v.version", "_v.text")
    )
    numbers = ["n_chars", *[f"_d{i}" for i in range(4)]]
    by_version = fingerprints(texts, ["doc_id", "_row", "version"], numbers)
    both = (
        by_version.groupBy("doc_id", "_row")
        .agg(
            *[F.max(c).alias(c) for c in numbers],
            F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
        )
        .checkpoint()
    )
    after = (
        following.select("doc_id", "next_id")
        .join(both.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("_next")), "next_id")
        .select("doc_id", "_next")
    )
    return both.join(after, "doc_id").select(
        "doc_id",
        "n_chars",
        F.lower(F.concat(*[F.lpad(F.hex(f"_d{i}"), 16, "0") for i in range(4)])).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )
