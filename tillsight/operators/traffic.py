"""Hour-of-day traffic per location: counts, peaks, leaders and leader runs.

The counts are a two-phase aggregate over the lines. Everything after them works
on at most 24 rows per partition key (one per hour of day), so the ordered
windows in ``leader_runs`` and ``leader_change_points`` are bounded by
construction, even when they have no partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import folded_text

DEFAULT_CHART_LOCATIONS = ("Central", "North", "South")


def hourly_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(hour, location, items_sold)``: lines per hour of day and location, dates pooled.

    ``by`` adds leading grouping columns that must already exist on ``lines``
    (for example ``sale_date`` to keep dates apart).
    """
    return (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
                 .groupBy(*by, F.hour("ts").alias("hour"), "location")
                 .agg(F.count(F.lit(1)).alias("items_sold")))


def hourly_matrix(counts: DataFrame, locations: Sequence[str] = DEFAULT_CHART_LOCATIONS) -> DataFrame:
    """Wide chart table: one row per hour present, one column per listed location.

    Listing the pivot values avoids the extra job Spark runs to discover them. A
    location without lines in an hour stays null rather than 0.
    """
    return counts.groupBy("hour").pivot("location", list(locations)).agg(F.sum("items_sold"))


def hourly_peak(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Largest per-location count in each hour."""
    return counts.groupBy(*by, "hour").agg(F.max("items_sold").alias("peak_items_sold"))


def hourly_leader(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One leader per hour: most lines, ties to the smallest location text."""
    best = F.min(F.struct((-F.col("items_sold")).alias("neg"), F.col("location").alias("location")))
    return (counts.groupBy(*by, "hour").agg(best.alias("best"))
                  .select(*by, "hour", F.col("best.location").alias("location"),
                          (-F.col("best.neg")).alias("items_sold")))


def hourly_leaders_with_ties(counts: DataFrame) -> DataFrame:
    """Every location whose count equals the peak of the same hour; ties kept.

    The peak is taken within each hour (a window over at most one row per
    location), so another hour's peak never promotes a location that lost its
    own hour, and the counts are computed once.
    """
    peak = F.max("items_sold").over(Window.partitionBy("hour"))
    return (counts.withColumn("peak", peak).where(F.col("items_sold") == F.col("peak"))
                  .select("hour", "location", "items_sold"))


def _ordered(by: Sequence[str]):
    return Window.partitionBy(*by).orderBy("hour") if by else Window.orderBy("hour")


def leader_runs(leaders: DataFrame, by: Sequence[str] = (), measure: str | None = None) -> DataFrame:
    """Collapse hourly leaders into runs ``(start_hour, end_hour, location)``.

    A run is a maximal sequence of present hours with the same leader; hours with
    no lines are absent from ``leaders`` and so never break a run. With
    ``measure`` the run also sums that column.
    """
    w = _ordered(by)
    changed = (~F.lag("location").over(w).eqNullSafe(F.col("location"))).cast("int")
    run_id = F.sum("changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    aggs = [F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour")]
    if measure:
        aggs.append(F.sum(measure).alias(measure))
    return (leaders.withColumn("changed", changed)
                   .withColumn("run_id", run_id)
                   .groupBy(*by, "run_id", "location")
                   .agg(*aggs)
                   .select(*by, "start_hour", "end_hour", "location", *([measure] if measure else [])))


def leader_change_points(leaders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hours where a leader run starts or ends: first and last hour, and leader changes."""
    w = _ordered(by)
    marked = leaders.select(*by, "hour", "location",
                            F.lag("location").over(w).alias("prev"), F.lead("location").over(w).alias("next"),
                            F.lag("hour").over(w).isNull().alias("is_first"),
                            F.lead("hour").over(w).isNull().alias("is_last"))
    keep = (F.col("is_first") | F.col("is_last") | ~F.col("prev").eqNullSafe(F.col("location"))
            | ~F.col("next").eqNullSafe(F.col("location")))
    return marked.where(keep).select(*by, "hour", "location")


def runs_text(runs: DataFrame) -> DataFrame:
    """One row, one column ``runs``: ``'start-end location'`` per run in start order, or null.

    The runs table holds at most 24 rows, so gathering it into one row is bounded.
    """
    entry = F.struct("start_hour", "end_hour", "location")
    text = F.array_join(
        F.transform(F.array_sort(F.collect_list(entry)),
                    lambda r: F.format_string("%d-%d %s", r["start_hour"], r["end_hour"], r["location"])),
        ", ")
    return runs.agg(F.when(F.count(F.lit(1)) > 0, text).alias("runs"))


def time_parts(lines: DataFrame) -> DataFrame:
    """The seven till columns plus ``sale_date, hour, month, time_text, minute_of_day``.

    All added columns are null when ``ts`` is null; seconds play no part in
    ``minute_of_day``.
    """
    ts = F.col("ts")
    return lines.select("ts", "location", "item_id", "employee_id", "employee_name", "item", "price",
                        F.to_date(ts).alias("sale_date"), F.hour(ts).alias("hour"), F.month(ts).alias("month"),
                        F.date_format(ts, "HH:mm:ss").alias("time_text"),
                        (F.hour(ts) * 60 + F.minute(ts)).alias("minute_of_day"))


def daily_hourly_leaders(lines: DataFrame) -> DataFrame:
    """Leader runs within each sale date, with the leader's lines summed over the run."""
    dated = lines.where(F.col("ts").isNotNull()).withColumn("sale_date", F.to_date("ts"))
    leaders = hourly_leader(hourly_counts(dated, by=["sale_date"]), by=["sale_date"])
    return leader_runs(leaders, by=["sale_date"], measure="items_sold")


def folded_hourly_counts(counts: DataFrame) -> DataFrame:
    """Hourly counts with store spellings folded onto each store's main spelling.

    Spellings that differ only by case or spacing share a key; the main
    spelling is the key's most frequent one over all hours (ties to the
    smallest text). Both come from windows over the counts partitioned by the
    key, at most 24 rows per spelling, so the lines are scanned once and
    no count is joined back to itself.
    """
    key = Window.partitionBy("location_key")
    n_lines = F.sum("items_sold").over(Window.partitionBy("location_key", "location"))
    main = F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("location").alias("text"))).over(key)
    return (counts.withColumn("location_key", folded_text("location"))
                  .withColumn("n_lines", n_lines)
                  .withColumn("main_location", main["text"])
                  .groupBy("hour", F.col("main_location").alias("location"))
                  .agg(F.sum("items_sold").cast("bigint").alias("items_sold")))


def canonical_busiest_hours(lines: DataFrame) -> DataFrame:
    """Runs of hours led by one store, after folding store spellings, with the leader's lines per run."""
    leaders = hourly_leader(folded_hourly_counts(hourly_counts(lines)))
    return leader_runs(leaders, measure="items_sold")
