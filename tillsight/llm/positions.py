"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, group: list[str], order: list[str], name: str,
                   pieces: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever share of all rows it holds.

    A group is dealt into ``pieces`` by a hash of its ``order`` columns. Rows are
    numbered within their piece, and the piece's start comes from the counts of
    the group's earlier pieces, so no task ever sorts a whole group. The order is
    by piece, then by ``order``; it is the same on every run when ``order``
    tells the rows apart. Null group values form one group.
    """
    piece, start, row = f"{name}_piece", f"{name}_start", f"{name}_row"
    dealt = rows.withColumn(piece, F.pmod(F.xxhash64(*order), F.lit(pieces)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, piece]
    starts = (dealt.groupBy(*keys).agg(F.count("*").alias(start))
              .withColumn(start, F.coalesce(F.sum(start).over(earlier), F.lit(0))))
    own = Window.partitionBy(*keys).orderBy(*order)
    numbered = dealt.withColumn(row, F.row_number().over(own) - 1).alias("rows")
    starts = starts.alias("starts")
    same = [F.col(f"rows.`{k}`").eqNullSafe(F.col(f"starts.`{k}`")) for k in keys]
    joined = numbered.join(starts, same, "inner")
    return joined.select(*[F.col(f"rows.`{c}`") for c in rows.columns],
                         (F.col(f"starts.`{start}`") + F.col(f"rows.`{row}`")).cast("long").alias(name))
