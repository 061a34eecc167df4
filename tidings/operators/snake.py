"""Laying out a table by two columns at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_number(column: Column, borders: list) -> Column:
    """How many of the sorted ``borders`` are below ``column``, found by halving; 0 for null."""
    if not borders:
        return F.lit(0)
    middle = len(borders) // 2
    above = F.lit(middle + 1) + strip_number(column, borders[middle + 1 :])
    return F.when(column > borders[middle], above).otherwise(strip_number(column, borders[:middle]))


def snake_ordered(df: DataFrame, one: str, other: str, rows_per_part: int) -> DataFrame:
    """``df`` in partitions of about ``rows_per_part`` rows, each with a small range
    of ``one`` and of ``other`` (whole numbers).

    The rows follow a winding path: ``one`` is cut into as many strips of equally
    many rows as each strip gets partitions, and ``other`` rises in every second
    strip and falls in those between.  So a partition that reaches into the next
    strip still has neighbouring values.  A value of ``one`` with very many rows
    fills several partitions."""
    n = df.count()
    parts = max(1, -(-n // rows_per_part))
    strips = math.isqrt(parts)
    shares = [i / strips for i in range(1, strips)]
    borders = (df.agg(F.percentile_approx(one, shares, 100 * strips)).first()[0] if shares else None) or []
    strip = strip_number(F.col(one), sorted(set(borders)))
    turned = F.when(F.col("_strip") % 2 == 0, F.col(other)).otherwise(F.bitwise_not(other))
    placed = df.withColumn("_strip", strip).withColumn("_turned", turned)
    return placed.repartitionByRange(parts, "_strip", "_turned", one).sortWithinPartitions("_strip", "_turned", one).drop("_strip", "_turned")
