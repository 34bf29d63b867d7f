"""Employee shifts reconstructed from sale times.

A shift is one employee's lines on one calendar date (a shift past midnight
splits in two; names play no part, so namesakes stay apart). Gaps between
consecutive lines come from an ordered window, but the window runs over the
*distinct* sale times of a shift, not over raw lines: lines are first counted per
``(employee_id, shift_date, ts)`` with map-side partial counts. On the
quarter-hour grid a shift then holds at most 96 window rows however many lines
share a time, so a till that books everything under one employee id cannot pile
up an unbounded window partition. Lines sharing a time have a gap of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import seconds_between
from tillsight.schema import SHIFT_KEYS

EIGHT_HOURS_S = 8 * 3600
NINE_HOURS_S = 9 * 3600
# Copies of one sale time are generated in chunks of this size, so no single
# array grows with the number of copies.
_COPY_CHUNK = 1024


def shift_lines(lines: DataFrame) -> DataFrame:
    """``employee_id, shift_date, ts`` of lines with both an employee and a time."""
    return (lines.where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull())
                 .select("employee_id", F.to_date("ts").alias("shift_date"), "ts"))


def shift_times(lines: DataFrame) -> DataFrame:
    """Distinct sale times per shift: ``n_same`` lines at ``ts`` and ``prev_gap_s``.

    ``prev_gap_s`` is the whole seconds since the previous distinct time of the
    shift, null for its first time.
    """
    w = Window.partitionBy(*SHIFT_KEYS).orderBy("ts")
    return (shift_lines(lines)
            .groupBy(*SHIFT_KEYS, "ts").agg(F.count(F.lit(1)).alias("n_same"))
            .withColumn("prev_gap_s", seconds_between(F.lag("ts").over(w), F.col("ts"))))


def long_break_of(gap: Column, minutes: int = 15) -> Column:
    """The gap when its whole minutes exceed ``minutes`` (960 s or more by default), else 0."""
    return F.when(F.floor(gap / 60) > F.lit(minutes), gap).otherwise(F.lit(0)).cast("bigint")


def transaction_gaps(lines: DataFrame) -> DataFrame:
    """One row per line: ``employee_id, shift_date, ts, gap_s``.

    The first line of a time carries the gap from the previous time (null for
    the shift's first line); the other lines at the same time get 0.
    """
    times = shift_times(lines)
    chunks = F.sequence(F.lit(0), F.floor((F.col("n_same") - 1) / _COPY_CHUNK))
    copies = (times.select(*SHIFT_KEYS, "ts", "n_same", "prev_gap_s", F.explode(chunks).alias("chunk"))
                   .select(*SHIFT_KEYS, "ts", "prev_gap_s", "chunk",
                           F.explode(F.sequence(
                               F.lit(1),
                               F.least(F.lit(_COPY_CHUNK), F.col("n_same") - F.col("chunk") * _COPY_CHUNK)))
                            .alias("copy")))
    first_copy = (F.col("chunk") == 0) & (F.col("copy") == 1)
    return copies.select(*SHIFT_KEYS, "ts",
                         F.when(first_copy, F.col("prev_gap_s")).otherwise(F.lit(0)).cast("bigint").alias("gap_s"))


def flag_long_breaks(gaps: DataFrame, minutes: int = 15) -> DataFrame:
    """Adds ``long_break_s``: the gap when longer than ``minutes`` whole minutes, else 0."""
    return gaps.withColumn("long_break_s", long_break_of(F.col("gap_s"), minutes))


def shift_spans(lines: DataFrame) -> DataFrame:
    """Per shift: ``first_ts``, ``last_ts`` and ``span_s`` (whole seconds)."""
    return (shift_lines(lines).groupBy(*SHIFT_KEYS)
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("span_s", seconds_between("first_ts", "last_ts")))


def shift_stats(lines: DataFrame, minutes: int = 15) -> DataFrame:
    """Per shift: span, ``longest_gap_s``, ``idle_s`` (sum of long breaks), ``n_long_breaks``.

    The window and this aggregate share their partitioning, so the plan has one
    shuffle for the time counts and one for the shift.
    """
    times = shift_times(lines)
    gap = F.greatest(F.col("prev_gap_s"), F.when(F.col("n_same") > 1, F.lit(0)))
    brk = long_break_of(F.col("prev_gap_s"), minutes)
    return (times.groupBy(*SHIFT_KEYS)
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max(gap).cast("bigint").alias("longest_gap_s"),
                 F.sum(brk).cast("bigint").alias("idle_s"),
                 F.count_if(brk > 0).alias("n_long_breaks"))
            .select(*SHIFT_KEYS, "first_ts", "last_ts",
                    seconds_between("first_ts", "last_ts").alias("span_s"),
                    "longest_gap_s", "idle_s", "n_long_breaks"))


def active_time(stats: DataFrame) -> DataFrame:
    """``span_s``, ``idle_s`` and ``active_s = span_s - idle_s`` per shift."""
    return stats.select(*SHIFT_KEYS, "span_s", "idle_s", (F.col("span_s") - F.col("idle_s")).alias("active_s"))


def long_shifts(stats: DataFrame, hours: float = 8) -> DataFrame:
    """Shifts strictly longer than ``hours``."""
    return stats.where(F.col("span_s") > F.lit(hours * 3600))


def average_long_break(stats: DataFrame) -> DataFrame:
    """Mean long break per shift in seconds, 0.0 when the shift has none."""
    avg = F.coalesce(F.try_divide(F.col("idle_s").cast("double"), F.col("n_long_breaks")), F.lit(0.0))
    return stats.select(*SHIFT_KEYS, avg.alias("avg_long_break_s"))


def long_shift_counts(stats: DataFrame) -> DataFrame:
    """One row: shifts over eight and over nine hours."""
    return stats.agg(F.count_if(F.col("span_s") > EIGHT_HOURS_S).alias("shifts_over_8h"),
                     F.count_if(F.col("span_s") > NINE_HOURS_S).alias("shifts_over_9h"))


def max_active_hours(stats: DataFrame) -> DataFrame:
    """One row: the most active hours among shifts over eight hours (null when none)."""
    active = F.when(F.col("span_s") > EIGHT_HOURS_S, F.col("span_s") - F.col("idle_s"))
    return stats.agg((F.max(active) / F.lit(3600.0)).alias("max_active_hours"))


def min_longest_gap(stats: DataFrame) -> DataFrame:
    """One row: the smallest longest gap in whole minutes among shifts over eight hours."""
    gap = F.when(F.col("span_s") > EIGHT_HOURS_S, F.col("longest_gap_s"))
    return stats.agg(F.floor(F.min(gap) / 60).cast("bigint").alias("min_longest_gap_min"))


def hardest_shifts(stats: DataFrame) -> DataFrame:
    """Long shifts whose longest gap, in whole minutes, equals the smallest among long shifts.

    The minimum is a one-row aggregate, so the semi join on it is an equi-join
    against a side of exactly one row.
    """
    long = long_shifts(stats, 8).withColumn("gap_min", F.floor(F.col("longest_gap_s") / 60).cast("bigint"))
    smallest = min_longest_gap(stats).withColumnRenamed("min_longest_gap_min", "gap_min")
    return long.join(F.broadcast(smallest), "gap_min", "left_semi").drop("gap_min")


def shift_length_histogram(stats: DataFrame, hours: float = 9) -> DataFrame:
    """``(hours, instances)`` of shifts longer than ``hours``, lengths rounded to 0.01 h."""
    return (stats.where(F.col("span_s") > F.lit(hours * 3600))
                 .groupBy(F.round(F.col("span_s") / F.lit(3600.0), 2).alias("hours"))
                 .agg(F.count(F.lit(1)).alias("instances"))
                 .orderBy("hours"))


def shift_figures(stats: DataFrame) -> DataFrame:
    """One row with every long-shift figure and the histogram text, from one pass.

    Shifts are first grouped by their rounded length (at most 2,401 values in a
    day), then folded into one row, so the histogram needs no join.
    """
    over8 = F.col("span_s") > EIGHT_HOURS_S
    over9 = F.col("span_s") > NINE_HOURS_S
    by_length = (stats.groupBy(F.round(F.col("span_s") / F.lit(3600.0), 2).alias("hours"))
                      .agg(F.count_if(over8).alias("n8"), F.count_if(over9).alias("n9"),
                           F.max(F.when(over8, F.col("span_s") - F.col("idle_s"))).alias("active"),
                           F.min(F.when(over8, F.col("longest_gap_s"))).alias("gap")))
    entries = F.array_sort(F.collect_list(F.when(F.col("n9") > 0, F.struct("hours", "n9"))))
    text = F.array_join(F.transform(entries, lambda e: F.concat(e["hours"].cast("string"), F.lit(": "),
                                                                 e["n9"].cast("string"))), ", ")
    return by_length.agg(
        F.coalesce(F.sum("n8"), F.lit(0)).cast("bigint").alias("shifts_over_8h"),
        F.coalesce(F.sum("n9"), F.lit(0)).cast("bigint").alias("shifts_over_9h"),
        (F.max("active") / F.lit(3600.0)).alias("max_active_hours"),
        F.floor(F.min("gap") / 60).cast("bigint").alias("min_longest_gap_min"),
        F.when(F.size(entries) > 0, text).alias("histogram"))


def shift_metrics(stats: DataFrame) -> DataFrame:
    """The four long-shift figures as ``(metric, value)`` rows, from a single aggregate."""
    figures = shift_figures(stats)
    return figures.select(F.expr(
        "stack(4, 'shifts_over_8h', CAST(shifts_over_8h AS DOUBLE), "
        "'shifts_over_9h', CAST(shifts_over_9h AS DOUBLE), "
        "'max_active_hours', max_active_hours, "
        "'min_longest_gap_min', CAST(min_longest_gap_min AS DOUBLE)) AS (metric, value)"))


def shift_report(stats: DataFrame) -> DataFrame:
    """One row of shift findings with three evidence flags.

    With no shift over eight hours there is no evidence and every flag is false.
    Otherwise: a shift over nine hours, more than eight active hours, and a long
    shift without a gap of an hour or more.
    """
    f = shift_figures(stats)
    evidence = F.col("shifts_over_8h") > 0
    return f.select("shifts_over_8h", "shifts_over_9h", "max_active_hours", "min_longest_gap_min", "histogram",
                    evidence.alias("any_evidence"),
                    (evidence & (F.col("shifts_over_9h") > 0)).alias("over_9h_found"),
                    (evidence & F.coalesce(F.col("max_active_hours") > 8, F.lit(False))).alias("active_over_8h"),
                    (evidence & F.coalesce(F.col("min_longest_gap_min") < 60, F.lit(False))).alias("no_hour_break"))


def employee_shift_summary(stats: DataFrame) -> DataFrame:
    """Per employee: shifts, long shifts, active hours and the longest span in hours."""
    return (stats.groupBy("employee_id")
                 .agg(F.count(F.lit(1)).alias("n_shifts"),
                      F.count_if(F.col("span_s") > EIGHT_HOURS_S).alias("n_long_shifts"),
                      (F.sum(F.col("span_s") - F.col("idle_s")) / F.lit(3600.0)).alias("active_hours"),
                      (F.max("span_s") / F.lit(3600.0)).alias("max_span_hours")))


def overnight_shift_splits(spans: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Pairs of shifts on consecutive dates that the midnight split cut from one stretch.

    Each shift is set beside the employee's previous shift by a window over the
    spans (one row per employee and date, so a partition holds one row per
    working day, not per line); a pair counts when the previous shift is on the
    day before. Reading the spans once keeps it to one scan of the lines.
    """
    w = Window.partitionBy("employee_id").orderBy("shift_date")
    paired = spans.select("employee_id", "shift_date", "first_ts", "last_ts",
                          F.lag("shift_date").over(w).alias("first_date"),
                          F.lag("first_ts").over(w).alias("a_first"), F.lag("last_ts").over(w).alias("a_last"))
    gap = seconds_between("a_last", "first_ts")
    return (paired.where((F.col("first_date") == F.date_sub("shift_date", 1)) & (gap <= F.lit(max_gap_s)))
                  .select("employee_id", "first_date", gap.alias("gap_s"),
                          seconds_between("a_first", "last_ts").alias("combined_span_s")))
