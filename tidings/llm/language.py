"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter n-gram weights (square root of the count
times the n-gram's rarity) of length one.  Each language is described by a few
clustered centroids; the closest one by cosine decides, and texts far from
every centroid are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.llm.arrays import BYTE_CODES, STEP, slices, text_buffer

DIMENSIONS = 4096
ORDERS = (1, 2, 3)
ROWS_AT_ONCE = 512
UNKNOWN = "und"
# ASCII bytes that are no letters count as spaces.
AS_LETTERS = np.arange(256, dtype=np.uint8)
AS_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each, length one), their languages, the n-gram
    rarities and the lowest cosine accepted per centroid."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    least: np.ndarray


def ngram_roots(texts: pa.Array) -> np.ndarray:
    """Square roots of hashed n-gram counts, one row per text."""
    raw, starts = text_buffer(pc.utf8_lower(texts.fill_null("")))
    letters = AS_LETTERS[raw]
    n_rows, size = len(starts) - 1, len(letters)
    row = np.repeat(np.arange(n_rows, dtype=np.int32) * DIMENSIONS, np.diff(starts))
    blank = letters == 32
    counts = np.zeros(n_rows * DIMENSIONS, np.int64)
    code = np.zeros(size, np.uint64)
    for k in range(1, max(ORDERS) + 1):
        n = size - k + 1
        if n <= 0:
            break
        code = code[:n] * STEP + BYTE_CODES[letters[k - 1 :]]
        if k in ORDERS:
            # within one text, and without runs of blanks
            inside = (row[:n] == row[k - 1 :]) & ~(blank[:n] & blank[min(1, k - 1) : min(1, k - 1) + n])
            counts += np.bincount(row[:n][inside] + (code[inside] >> np.uint64(52)).astype(np.int64), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32)).reshape(n_rows, DIMENSIONS)


def unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; returns unit centroids and each vector's centroid.
    Starts from far-apart vectors, so equal input gives equal clusters."""
    chosen = [int((vectors @ unit(vectors.mean(0, keepdims=True)).T).argmax())]
    near = vectors @ vectors[chosen[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        owner = (vectors @ centroids.T).argmax(1)
        moved = unit(np.stack([vectors[owner == i].sum(0) if (owner == i).any() else centroids[i] for i in range(len(centroids))]))
        if np.allclose(moved, centroids, atol=1e-6):
            break
        centroids = moved
    return centroids, (vectors @ centroids.T).argmax(1)


def fit_languages(labelled: DataFrame, rows_per_language: int = 1500, clusters: int = 4, slack: float = 0.25) -> LanguageModel:
    """Learn centroids from ``labelled`` (doc_id, text, lang).

    About ``rows_per_language`` rows of each language, chosen by a hash of the
    id, are used; rows without text or language are left out.  A centroid
    accepts texts down to ``slack`` times the cosine that 99 in 100 of its own
    texts reach."""
    ensure_checkpoint_dir(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    counts = labelled.groupBy(F.col("lang").alias("_lang")).agg((F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # one row per language, fewer than the model itself has, so the texts needn't move
    sample = labelled.join(F.broadcast(counts), F.col("lang") == F.col("_lang")).where(draw < F.col("_share")).select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", most_rows=ROWS_AT_ONCE):
            rows = [r.astype(np.float16).tobytes() for r in ngram_roots(part.column(0))]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], names=["lang", "roots"])

    seen = sample.mapInArrow(vectors, "lang string, roots binary").checkpoint()

    def stack(rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(rows["roots"]), np.float16).reshape(len(rows), DIMENSIONS).astype(np.float32)

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        held = (stack(rows) > 0).mean(0).astype(np.float32)
        return pd.DataFrame({"held": [held.tobytes()]})

    held = [np.frombuffer(r.held, np.float32) for r in seen.groupBy("lang").applyInPandas(share, "held binary").collect()]
    if not held:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0, np.float32))
    rarity = np.log((1 + 1e-3) / (np.mean(held, axis=0) + 1e-3)).astype(np.float32) + np.float32(0.1)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        points = unit(stack(rows.sort_values("roots", kind="stable")) * rarity)
        centres, owner = cluster(points, clusters)
        reach = (points * centres[owner]).sum(1)
        least = [slack * float(np.quantile(reach[owner == i], 0.01)) if (owner == i).any() else 1.0 for i in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "least": least})

    found = sorted(seen.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, least double").collect())
    return LanguageModel(
        [r.lang for r in found],
        np.stack([np.frombuffer(r.centre, np.float32) for r in found]),
        rarity,
        np.array([r.least for r in found], np.float32),
    )


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (with a ``text``) plus lang_pred, score and accepted, inside one
    struct column ``language``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  Texts that
    are null or have no letter are ``und`` with score 0 and are not accepted;
    others get the nearest language even if they are too far to be accepted."""
    languages = model.languages

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.large_string())
        names, scores, accepted = [], [], []
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        for part in slices(iter([batch]), "text", most_rows=ROWS_AT_ONCE):
            close = unit(ngram_roots(part.column(0)) * model.rarity) @ model.centroids.T
            best = close.argmax(1)
            score = close[np.arange(len(best)), best]
            names += [languages[i] for i in best]
            scores.append(np.clip(score, 0, 1).astype(np.float64))
            accepted.append(score >= model.least[best])
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores or [np.zeros(0)]), "accepted": np.concatenate(accepted or [np.zeros(0, bool)])})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not languages:
        return docs.withColumn("language", unknown)
    return docs.withColumn("language", F.when(has_letters(F.col("text")), nearest(F.coalesce("text", F.lit("")))).otherwise(unknown))
