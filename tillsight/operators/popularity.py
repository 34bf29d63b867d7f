"""Line counts per value and the most frequent value.

Counting is a two-phase hash aggregate (partial counts before the shuffle), so a
value holding a large share of the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(lines: DataFrame, column: str, count_name: str = "items_sold") -> DataFrame:
    """One row per non-null value of ``column`` with the number of lines holding it."""
    return (lines.where(F.col(column).isNotNull())
                 .groupBy(column)
                 .agg(F.count(F.lit(1)).alias(count_name)))


def top_by_count(counts: DataFrame, column: str, count_name: str = "items_sold") -> DataFrame:
    """The row with the largest count; ties go to the smallest value in binary order.

    A single global ``min`` over ``(-count, value)`` keeps one candidate per
    partition before the final merge. No row when ``counts`` is empty.
    """
    best = F.min(F.struct((-F.col(count_name)).alias("neg"), F.col(column).alias("key")))
    return (counts.agg(best.alias("best"))
                  .where(F.col("best").isNotNull())
                  .select(F.col("best.key").alias(column),
                          (-F.col("best.neg")).alias(count_name)))


def item_counts(lines: DataFrame) -> DataFrame:
    """Lines per item text as stored (case, spaces and Unicode form distinguish)."""
    return value_counts(lines, "item")


def location_counts(lines: DataFrame) -> DataFrame:
    """Lines per location text as stored."""
    return value_counts(lines, "location")


def most_popular_item(lines: DataFrame) -> DataFrame:
    """The item on the most lines, with that count as ``items_sold``."""
    return top_by_count(item_counts(lines), "item")


def busiest_location(lines: DataFrame) -> DataFrame:
    """The location with the most lines, with that count as ``items_sold``."""
    return top_by_count(location_counts(lines), "location")
