"""The article of every web page, by wrapper induction over the pages of its host.

The trees of a host's pages are aligned and merged into one wrapper, whose nodes
are slots.  A text that fills its slot on nearly all pages belongs to the
template; what varies is content, unless the page's markup puts it beside the
article (menus, adverts, comments) or the slot holds little but links.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.llm.markup import Node, align, article_blocks, merge, parse, read_tree, write_tree
from tidings.llm.urls import url_host

# A text is part of the template if it is in its slot beside this many different
# stories and on this share of the pages that have the slot.
LEAST_STORIES, TEMPLATE_SHARE = 5, 0.9
# Outside a marked article, slots with this share of their characters in links are menus.
LINK_SHARE = 0.7
# Trees merged by one task at a time.
TREES = 5000
# Wrappers of all hosts together are sent to every task up to this size in characters.
SENT_WHOLE = 1 << 26
SHAPES = "host string, story bigint, tree string, blocks array<struct<node:int,digest:bigint,size:bigint,linked:bigint>>"


def digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def page_shapes(pages: DataFrame) -> DataFrame:
    """Tree and digests of the texts of every page; ``story`` stands for its longest text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html")):
                page = parse(source.as_py() or "")
                if page.blocks:
                    tree = write_tree(page.root)
                    place = places(page.root)
                    blocks = [{"node": place[n], "digest": digest(t), "size": len(t), "linked": a} for n, t, a in page.blocks]
                    story = digest(max((t for _, t, _ in page.blocks), key=len))
                    rows.append({"host": host, "story": story, "tree": tree, "blocks": blocks})
            yield pa.RecordBatch.from_pylist(rows, SHAPES_ARROW)

    return pages.select("host", "html").mapInArrow(describe, SHAPES)


BLOCK_ARROW = pa.struct([("node", pa.int32()), ("digest", pa.int64()), ("size", pa.int64()), ("linked", pa.int64())])
SHAPES_ARROW = pa.schema([("host", pa.string()), ("story", pa.int64()), ("tree", pa.string()), ("blocks", pa.list_(BLOCK_ARROW))])


def places(root: Node) -> dict[Node, int]:
    """Number of each node in the order in which a tree is written."""
    found, open_ = {}, [root]
    while open_:
        node = open_.pop()
        found[node] = len(found)
        open_ += reversed(node.children)
    return found


@lru_cache(1 << 12)
def slots_of(wrapper: str, tree: str) -> dict[int, int]:
    """Slot in ``wrapper`` of each node of ``tree``."""
    return {b.number: a.number for a, b in align(read_tree(wrapper), read_tree(tree))}


def merge_trees(rows: pd.DataFrame) -> pd.DataFrame:
    trees = sorted(rows["tree"], key=lambda t: (-len(t), t))
    wrapper = read_tree(trees[0])
    for tree in trees[1:]:
        merge(wrapper, read_tree(tree))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "tree": [write_tree(wrapper)]})


def host_wrappers(shapes: DataFrame) -> DataFrame:
    """One wrapper per host: its distinct trees merged in groups of bounded size, then the groups' results."""
    trees = shapes.select("host", "tree").distinct().checkpoint()
    groups = -(-trees.count() // TREES) or 1
    partial = trees.groupBy("host", F.pmod(F.xxhash64("tree"), F.lit(groups)).alias("_group")).applyInPandas(
        merge_trees, "host string, tree string"
    )
    return partial.groupBy("host").applyInPandas(merge_trees, "host string, tree string").withColumnRenamed("tree", "wrapper").checkpoint()


def with_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Attach its host's row of ``wrappers`` to each of ``rows``."""
    columns = [c for c in wrappers.columns if c != "host"]
    size = wrappers.agg(F.sum(F.length(F.to_json(F.struct(*columns))))).first()[0] or 0
    other = wrappers.withColumnRenamed("host", "_host")
    return rows.join(F.broadcast(other) if size <= SENT_WHOLE else other, F.col("host") == F.col("_host"), "left").drop("_host")


def template_texts(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Per host the texts of its template, as (slot, digest), and its slots full of links."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for wrapper, tree, blocks in zip(*(batch.column(c).to_pylist() for c in ("wrapper", "tree", "blocks"))):
                slot = slots_of(wrapper, tree)
                slots.append([{**b, "node": slot.get(b["node"], -1)} for b in blocks])
            columns = [batch.column("host"), batch.column("story"), pa.array(slots, pa.list_(BLOCK_ARROW))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "story", "blocks"])

    schema = SHAPES.replace("tree string, ", "")
    texts = with_wrappers(shapes, wrappers).mapInArrow(place, schema).select("host", "story", F.inline("blocks")).where("node >= 0")
    # a slot's stories are counted without a group that holds all rows of a host
    seen = texts.groupBy("host", "node", "digest", "story").agg(F.sum("size").alias("size"), F.sum("linked").alias("linked")).checkpoint()
    stories = seen.select("host", "node", "story").distinct().groupBy("host", "node").agg(F.count("story").alias("_all"))
    same = seen.groupBy("host", "node", "digest").agg(F.count("story").alias("_n")).where(F.col("_n") >= LEAST_STORIES)
    fixed = (
        same.join(stories, ["host", "node"])
        .where(F.col("_n") >= TEMPLATE_SHARE * F.col("_all"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.array("node", "digest"))).alias("fixed"))
    )
    menus = (
        seen.groupBy("host", "node")
        .agg(F.sum("size").alias("_size"), F.sum("linked").alias("_linked"))
        .where(F.col("_linked") >= LINK_SHARE * F.col("_size"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("node")).alias("menus"))
    )
    model = F.to_json(F.struct("fixed", "menus")).alias("template")
    return wrappers.join(fixed, "host", "left").join(menus, "host", "left").select("host", "wrapper", model)


@lru_cache(1 << 10)
def read_template(template: str) -> tuple[set[tuple[int, int]], set[int]]:
    found = json.loads(template)
    return {(n, d) for n, d in found.get("fixed", [])}, set(found.get("menus", []))


def main_text(source: str, wrapper: str | None, template: str | None) -> str:
    """The article of one page; blocks in order, one space between them."""
    page = parse(source)
    blocks, marked = article_blocks(page)
    if wrapper and blocks:
        fixed, menus = read_template(template)
        if fixed or (menus and not marked):
            tree = write_tree(page.root)
            slot, place = slots_of(wrapper, tree), places(page.root)
            slots = [slot.get(place[n], -1) for n, _, _ in blocks]
            blocks = [b for s, b in zip(slots, blocks) if (s, digest(b[1])) not in fixed and (marked or s not in menus)]
    return " ".join(t for _, t, _ in blocks)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html) as page_id, url, text and n_chars.

    A null or empty page has an empty text.  Repeated rows each come back and
    count as one story when the template is learned, as do copies of one text
    on many pages.  Pages without a host are taken as one host's."""
    folder = f"{ensure_checkpoint_dir(pages.sparkSession)}/page-shapes-{uuid.uuid4().hex}"
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    page_shapes(rows).write.parquet(folder)
    shapes = pages.sparkSession.read.parquet(folder)
    templates = template_texts(shapes, host_wrappers(shapes)).checkpoint()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c) for c in ("html", "wrapper", "template"))
            texts = [main_text(h.as_py() or "", w.as_py(), t.as_py()) for h, w, t in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = with_wrappers(rows, templates).mapInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
