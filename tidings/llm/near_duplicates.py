"""Near-duplicate documents by BagMinHash signatures, bands and exact checks.

A document is a bag of word shingles.  Every shingle starts Poisson processes
over its weight, cut into levels 0-1, 1-2, 2-4, 4-8 and so on; points beyond
the shingle's weight don't count.  Each point falls into one register of the
signature, which keeps its earliest point.  Two signatures agree in a register
with a chance equal to the weighted Jaccard similarity of the bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.llm.arrays import STEP, mix, slices
from tidings.llm.shingles import MOST_ROWS, Bags, shingle_bags
from tidings.operators.common import saved
from tidings.operators.graph import connected_components

BANDS, BAND_ROWS = 21, 6
REGISTERS = BANDS * BAND_ROWS
# Pairs whose signatures agree less than this far below the wanted similarity
# aren't compared: over three standard errors of the estimate.
MARGIN = 0.12
# Documents of a bucket compared with each other at once, and the most shingles they have on average.
BLOCK, BLOCK_SHINGLES = 500, 1 << 22
# Ids of documents in shared buckets are sent to every task up to this number (8 MB).
FEW_IDS = 1 << 20
# Shingles that come to one task.
SHARD_BYTES = 1 << 26
SIGNATURES = "doc_id bigint, a bigint, b bigint, size bigint, bands array<bigint>, registers binary"


def earliest_points(bags: Bags) -> np.ndarray:
    """Identity of the earliest point in each register, one row per text.
    Rows of texts without shingles are all ones."""
    weight = np.bincount(bags.rows, bags.counts, bags.n_rows)
    levels = np.where(bags.counts > 1, np.ceil(np.log2(np.maximum(bags.counts, 1))).astype(np.int64) + 1, 1)
    element = np.repeat(np.arange(len(levels)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.where(level == 0, 1, low)
    row, inside = bags.rows[element], bags.counts[element] - low
    code = mix(bags.hashes[element] * STEP + level.astype(np.uint64))
    registers = np.full(bags.n_rows * REGISTERS, np.uint64(2**64 - 1))
    # so much time fills nearly every signature; where it doesn't, it is doubled
    horizon = REGISTERS * (np.log(REGISTERS) + 2.5) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        active = np.flatnonzero(open_rows[row])
        time, draw = np.zeros(len(active)), code[active]
        while len(active):
            draw = mix(draw + STEP)
            time = time - np.log(((draw >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32) / width[active]
            going = time <= horizon[row[active]]
            active, time, draw = active[going], time[going], draw[going]
            point = mix(draw ^ STEP)
            counts = (point >> np.uint64(40)).astype(np.int64) % width[active] < inside[active]
            register = row[active] * REGISTERS + (point & np.uint64(0xFFFF)).astype(np.int64) % REGISTERS
            earliest = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | mix(point) >> np.uint64(32)
            np.minimum.at(registers, register[counts], earliest[counts])
        open_rows &= (registers.reshape(-1, REGISTERS) == np.uint64(2**64 - 1)).any(1)
        horizon = horizon * 2
    return (registers & np.uint64(0xFFFFFFFF)).reshape(-1, REGISTERS)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: a 128-bit sum over its bag (equal for equal bags), its size, a hash
    of each band of registers, and one byte per register."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", most_rows=MOST_ROWS):
            bags = shingle_bags(part.column(1))
            points = earliest_points(bags)
            code = np.full((len(points), BANDS), STEP)
            for i in range(BAND_ROWS):
                code = mix(code * STEP + points[:, i::BAND_ROWS])
            code ^= np.arange(BANDS, dtype=np.uint64) * STEP
            some = np.bincount(bags.rows, minlength=bags.n_rows) > 0
            sums = []
            for seed in (1, 2):
                value = mix(mix(bags.hashes + np.uint64(seed)) * STEP + bags.counts.astype(np.uint64))
                total = np.zeros(bags.n_rows, np.uint64)
                if len(value):
                    total[some] = np.add.reduceat(value, np.flatnonzero(np.append(True, np.diff(bags.rows) > 0)))
                sums.append(pa.array(total.view(np.int64), mask=~some))
            bands = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(some * BANDS)).astype(np.int32), pa.array(code[some].ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *sums, pa.array(np.bincount(bags.rows, bags.counts, bags.n_rows).astype(np.int64)), bands, pa.array([p.tobytes() for p in points.astype(np.uint8)], pa.binary())],
                names=["doc_id", "a", "b", "size", "bands", "registers"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURES)


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``: 32 bits for each shingle and
    repeat of it, so that common bits count the overlap of two bags."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", most_rows=MOST_ROWS):
            bags = shingle_bags(part.column(1))
            which = np.repeat(np.arange(len(bags.counts)), bags.counts)
            again = np.arange(len(which)) - np.repeat(np.cumsum(bags.counts) - bags.counts, bags.counts)
            codes = (mix(bags.hashes[which] + again.astype(np.uint64) * STEP) >> np.uint64(32)).astype(np.uint32)
            ends = np.searchsorted(bags.rows[which], np.arange(bags.n_rows + 1)).tolist()
            sets = pa.array([codes[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["doc_id", "shingles"])

    few = ids.count() <= FEW_IDS
    wanted = docs.join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("_id"), "left_semi")
    return wanted.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id bigint, shingles binary")


def confirmed_links(rows: pd.DataFrame, similarity: float) -> list[tuple[int, int]]:
    """Links between documents of different classes among ``rows`` (doc_id, class_id,
    asks, registers, shingles) that really are ``similarity`` alike.

    Every document that ``asks`` is compared with all others whose signature looks
    similar enough, unless a link found before has joined their classes."""
    ids, asks = rows["doc_id"].to_numpy(), rows["asks"].to_numpy()
    _, group = np.unique(rows["class_id"].to_numpy(), return_inverse=True)
    registers = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(-1, REGISTERS)
    links, codes, sizes = [], None, None
    for i in np.flatnonzero(asks):
        near = np.flatnonzero(group != group[i])
        near = near[(registers[near] == registers[i]).mean(1) >= similarity - MARGIN]
        if not len(near):
            continue
        if codes is None:
            sizes = rows["shingles"].str.len().to_numpy() // 4
            values, codes = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint32), return_inverse=True)
            starts, held = np.cumsum(sizes) - sizes, np.zeros(len(values), bool)
        mine = codes[starts[i] : starts[i] + sizes[i]]
        held[mine] = True
        common = np.array([np.count_nonzero(held[codes[starts[j] : starts[j] + sizes[j]]]) for j in near])
        held[mine] = False
        for j in near[common >= similarity * (sizes[i] + sizes[near] - common)]:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def compare_cells(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (one, other) found within each cell of ``placed`` (doc_id, class_id, asks,
    cell).  A document comes to its cells with its signature and shingles, and only
    links leave them."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pair for _, cell in rows.groupby("cell", sort=False) for pair in confirmed_links(cell, similarity)]
        return pd.DataFrame(found, columns=["one", "other"], dtype=np.int64)

    content = sets.select(F.col("doc_id").alias("_id"), "registers", "shingles")
    whole = placed.join(content, F.col("doc_id") == F.col("_id")).drop("_id")
    size = placed.join(sets.select(F.col("doc_id").alias("_id"), F.octet_length("shingles").alias("_size")), F.col("doc_id") == F.col("_id"))
    total = size.agg(F.sum("_size")).first()[0] or 0
    shards = max(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_BYTES))
    return whole.groupBy(F.pmod(F.xxhash64("cell"), F.lit(shards)).alias("_shard")).applyInPandas(link, "one bigint, other bigint").distinct()


def shared_buckets(bags: DataFrame) -> DataFrame:
    """(doc_id, band, n, blocks): the buckets with more than one of ``bags``, their size
    and the number of blocks to cut them into.  Of buckets with the same documents one is left."""
    keyed = bags.select("doc_id", "size", F.explode("bands").alias("band"))
    members = F.bit_xor(F.xxhash64("doc_id")).alias("_members")
    buckets = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("_total"), members).where(F.col("n") > 1)
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("_total") / BLOCK_SHINGLES)).cast("int")
    single = buckets.groupBy("n", "_total", "_members").agg(F.min("band").alias("_band")).select("_band", "n", blocks.alias("blocks"))
    return keyed.join(single, F.col("band") == F.col("_band")).select("doc_id", "band", "n", "blocks")


def links_within_blocks(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the documents of each block.  About a hundred documents of a
    larger bucket are in all of its blocks and join them."""
    own = F.pmod(F.xxhash64("doc_id", "band"), "blocks").cast("int")
    in_all = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < 100)
    block = F.explode(F.when(in_all, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)))
    placed = buckets.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("asks"), "band", block.alias("_block"))
    return compare_cells(placed.withColumn("cell", F.xxhash64("band", "_block")).drop("band", "_block"), sets, similarity)


def links_between_classes(buckets: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents of a bucket that are still in different ``classes``.

    Every document outside a bucket's largest class asks the whole bucket, a block
    of each at a time.  Buckets of one block have been compared already."""
    split = buckets.where("blocks > 1").join(classes, F.col("doc_id") == F.col("node"), "left")
    keyed = split.select("doc_id", "band", "n", "blocks", F.coalesce("component", "doc_id").alias("class_id"))
    sizes = keyed.groupBy("band", "class_id").agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.groupBy(F.col("band").alias("_band")).agg(F.max(F.struct("_n", "class_id")).alias("_largest"))
    rows = F.ceil((F.col("n") - F.col("_largest._n")) * F.col("blocks") / F.col("n")).cast("int")
    own_row, own_column = (F.pmod(F.xxhash64("doc_id", "band"), n).cast("int") for n in (rows, F.col("blocks")))

    def cell(row: Column, column: Column, asks: bool) -> Column:
        return F.struct(F.xxhash64("band", row, column).alias("cell"), F.lit(asks).alias("asks"))

    asked = F.transform(F.sequence(F.lit(0), rows - 1), lambda row: cell(row, own_column, False))
    asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda column: cell(own_row, column, True))
    cells = F.when(F.col("class_id") == F.col("_largest.class_id"), asked).otherwise(F.concat(asked, asking))
    placed = keyed.join(largest, F.col("band") == F.col("_band")).where(F.col("n") > F.col("_largest._n"))
    return compare_cells(placed.select("doc_id", "class_id", F.inline(cells)), sets, similarity)


def linked_classes(bags: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of all ``bags`` (doc_id, bands, registers, size) that a chain
    of similar pairs joins to others.

    Blocks of each bucket are compared within, which joins most documents.  Then
    those outside a bucket's largest class are compared with all of the bucket."""
    buckets = saved(shared_buckets(bags))
    texts = shingle_sets(docs, buckets.select(F.col("doc_id").alias("_id")).distinct())
    sets = saved(texts.join(bags.select(F.col("doc_id").alias("_id"), "registers"), F.col("doc_id") == F.col("_id")).drop("_id"))

    def classes(links: DataFrame) -> DataFrame:
        ends = links.select(F.explode(F.array("one", "other")).alias("node"))
        return saved(connected_components(ends, links.select(F.col("one").alias("src"), F.col("other").alias("dst"))))

    links = saved(links_within_blocks(buckets, sets, similarity))
    found = classes(links)
    more = saved(links_between_classes(buckets, found, sets, similarity))
    return found if more.isEmpty() else classes(links.unionByName(more))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of each document of ``docs`` (doc_id, text): (doc_id, class_id).

    Documents are in one class if a chain of pairs of at least ``similarity``
    (weighted Jaccard of five-word shingles) joins them; the smallest id names
    it.  Equal bags are always together.  A null text, or one without words, is
    alone.  Rows that share an id share a class.  A row without an id belongs to
    the class of its copies with one, and joins no others."""
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    bags = (
        signed.where(F.col("a").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("a", "b")
        .agg(F.min(F.struct("doc_id", "size", "bands", "registers")).alias("_first"))
        .select("a", "b", "_first.*")
        .checkpoint()
    )
    classes = linked_classes(bags.select("doc_id", "size", "bands", "registers"), docs.select("doc_id", "text"), similarity)
    named = bags.select("a", "b", F.col("doc_id").alias("_first")).join(
        classes.select(F.col("node").alias("_first"), "component"), "_first", "left"
    )
    copies = named.select(F.col("a").alias("_a"), F.col("b").alias("_b"), F.coalesce("component", "_first").alias("_class"))
    return (
        signed.join(copies, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")), "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("_class", "doc_id")).alias("class_id"))
    )
