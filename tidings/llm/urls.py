"""URL filters: curated rules first, then a tree of path templates per host.

The tree describes a host's paths level by level.  Segments that many URLs
share stay as they are, all others become a wildcard.  Sibling branches whose
labelled pages are bad about equally often are merged, and a template is rejected
if too few of its labelled pages are good, smoothed towards the overall share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == F.lit(r.host)) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def path_templates(pages: DataFrame, depth: int, least_share: float, least_rows: int) -> DataFrame:
    """Give each row of ``pages`` (host, path, good) its template.

    A segment stays if at least ``least_rows`` URLs and ``least_share`` of
    those below the same node have it.  Segments deeper than ``depth`` are one
    wildcard together."""
    segments = F.split(F.regexp_replace("path", "/+$", ""), "/", depth + 1)
    tree = pages.withColumn("_segments", segments).withColumn("template", F.col("host"))
    for level in range(2, depth + 2):
        # the part before the first slash is empty; the last part holds all deeper segments
        tree = tree.withColumn("_segment", F.try_element_at("_segments", F.lit(level)))
        seen = tree.where(F.col("_segment").isNotNull()).groupBy("template", "_segment").agg(F.count(F.lit(1)).alias("_n"))
        below = seen.groupBy("template").agg(F.sum("_n").alias("_all"))
        fixed = (
            seen.where(F.col("_n") >= least_rows)
            .join(below, "template")
            .where(F.col("_n") >= least_share * F.col("_all"))
            .select(F.col("template").alias("_node"), F.col("_segment").alias("_fixed"))
        )
        step = F.when(F.col("_fixed").isNotNull(), F.concat(F.lit("/"), F.col("_segment"))).when(F.col("_segment").isNotNull(), F.lit("/*"))
        tree = (
            tree.join(fixed, (F.col("template") == F.col("_node")) & (F.col("_segment") == F.col("_fixed")), "left")
            .withColumn("template", F.concat("template", F.coalesce(step, F.lit(""))))
            .drop("_node", "_fixed")
        )
    return tree.drop("_segments", "_segment")


def judge_templates(labelled: DataFrame, least_purity: float, weight: float, alike: float) -> DataFrame:
    """Verdict of each (host, template) from the labels of its pages.

    ``weight`` pages with the overall share of good ones are added to each
    count.  Templates below the same node are merged if they differ from all of
    these together by at most ``alike`` standard errors; others stand alone."""
    counts = labelled.groupBy("host", "template").agg(F.count("good").alias("_n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("_good"))
    overall = F.coalesce(F.sum("_good") / F.nullif(F.sum("_n"), F.lit(0)), F.lit(1.0)).alias("_prior")
    counts = counts.crossJoin(F.broadcast(counts.agg(overall)))  # one row

    def purity(good: Column, n: Column) -> Column:
        return (good + weight * F.col("_prior")) / (n + weight)

    siblings = Window.partitionBy("host", "_parent")
    all_n, all_purity = F.sum("_n").over(siblings), purity(F.sum("_good").over(siblings), F.sum("_n").over(siblings))
    error = F.sqrt(all_purity * (1 - all_purity) * (1 / (F.col("_n") + weight) + 1 / (all_n + weight)))
    alone = F.abs(purity(F.col("_good"), F.col("_n")) - all_purity) > alike * error
    branch = Window.partitionBy("host", "_parent", "_alone")
    return (
        counts.withColumn("_parent", F.regexp_replace("template", "/[^/]*$", ""))
        .withColumn("_alone", F.when(alone, F.col("template")))
        .withColumn("purity", purity(F.sum("_good").over(branch), F.sum("_n").over(branch)))
        .select("host", "template", "purity", F.when(F.col("purity") >= least_purity, "allow").otherwise("block").alias("verdict"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    depth: int = 4,
    least_share: float = 0.02,
    least_rows: int = 5,
    least_purity: float = 0.5,
    weight: float = 10.0,
    alike: float = 2.0,
) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, good).

    ``good`` is true, false or null for pages without a label.  Returns page_id,
    host, path, rule, verdict, and the template with its purity.  A null url, or
    one without ``://``, has an empty host and path.  Without any labels every
    template is allowed.  Repeated rows are judged alike."""
    ensure_checkpoint_dir(pages.sparkSession)
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    tree = path_templates(split, depth, least_share, least_rows).checkpoint()
    judged = judge_templates(tree, least_purity, weight, alike).select(
        F.col("host").alias("_host"), F.col("template").alias("_template"), "purity", F.col("verdict").alias("_verdict")
    )
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (
        tree.join(judged, (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")))
        .withColumn("_rule", rule)
        .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", "_verdict").alias("verdict"), "template", "purity")
    )
