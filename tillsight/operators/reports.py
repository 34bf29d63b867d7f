"""One-row reports that combine single-row answers.

Each part is a one-row aggregate; they are stacked with ``unionByName`` and
folded by a global aggregate, which keeps the plan free of cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import baskets, popularity, shifts, traffic


def combine_one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into one row (absent parts give nulls)."""
    columns = [c for p in parts for c in p.columns]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def _busiest_and_runs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The busiest store (all lines) and the hourly leader runs (timed lines) from one aggregate.

    Lines are counted per (location, hour of day), lines without a time in the
    null hour. Both answers read that same aggregate, so Spark reuses its
    shuffle and scans the lines once. The null hour sorts first and ``min`` and
    ``max`` skip it, so it only ever forms a run of its own, which is dropped
    once the runs are grouped (a filter there cannot reach the scan).
    """
    per_hour = (lines.where(F.col("location").isNotNull())
                     .groupBy("location", F.hour("ts").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("items_sold")))
    totals = per_hour.groupBy("location").agg(F.sum("items_sold").cast("bigint").alias("items_sold"))
    best = popularity.top_by_count(totals, "location")
    runs = traffic.leader_runs(traffic.hourly_leader(per_hour)).where(F.col("start_hour").isNotNull())
    return best, traffic.runs_text(runs)


def busy_hours_report(lines: DataFrame) -> DataFrame:
    """Busiest location overall and the ``'start-end location'`` runs of hourly leaders."""
    best, runs = _busiest_and_runs(lines)
    return combine_one_row(best.select(F.col("location").alias("busiest_location"), "items_sold"), runs)


def sales_questions_report(lines: DataFrame, combo_location: str = "State Street", combo_month: int = 4) -> DataFrame:
    """The four sales questions answered in one row.

    Top item, busiest location and its hourly leader runs, combo meals at one
    location in one month, and the long-shift figures.
    """
    top = popularity.most_popular_item(lines).select(F.col("item").alias("top_item"),
                                                     F.col("items_sold").alias("top_item_lines"))
    best, runs = _busiest_and_runs(lines)
    best = best.select(F.col("location").alias("busiest_location"), F.col("items_sold").alias("busiest_location_lines"))
    runs = runs.select(F.col("runs").alias("leader_runs"))
    combos = baskets.combo_total(lines, combo_location, combo_month) \
        .select(F.col("combos").alias("combos_state_street_april"))
    figures = shifts.shift_figures(shifts.shift_stats(lines)).drop("histogram")
    return combine_one_row(top, best, runs, combos, figures)
