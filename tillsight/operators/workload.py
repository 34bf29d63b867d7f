"""Weekly workload of employees, with work past midnight kept whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import seconds_between
from tillsight.operators.shifts import EIGHT_HOURS_S, long_break_of


def work_stretches(lines: DataFrame, rest_hours: float = 6) -> DataFrame:
    """Runs of an employee's sale times less than ``rest_hours`` apart, whatever the date or store.

    Returns ``employee_id, first_ts, last_ts, span_s`` and ``idle_s``, the time in long breaks.
    """
    by_time = Window.partitionBy("employee_id").orderBy("ts")
    times = (lines.where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull())
                  .select("employee_id", "ts").distinct()
                  .withColumn("gap_s", seconds_between(F.lag("ts").over(by_time), F.col("ts"))))
    within = F.coalesce(F.col("gap_s") < F.lit(rest_hours * 3600), F.lit(False))
    numbered = times.withColumn("within", within).withColumn("stretch", F.count_if(~F.col("within")).over(by_time))
    return (numbered.groupBy("employee_id", "stretch")
                    .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                         F.sum(F.when(F.col("within"), long_break_of(F.col("gap_s"))).otherwise(0)).alias("idle_s"))
                    .select("employee_id", "first_ts", "last_ts", seconds_between("first_ts", "last_ts").alias("span_s"),
                            "idle_s"))


def weekly_workload(lines: DataFrame, rest_hours: float = 6) -> DataFrame:
    """Per employee and week (its Monday): stretches, long ones, active and longest hours, and the shortest rest.

    A stretch belongs to the week in which it begins. Rest counts from the employee's previous stretch in any
    week and is null without one.
    """
    rest = seconds_between(F.lag("last_ts").over(Window.partitionBy("employee_id").orderBy("first_ts")), F.col("first_ts"))
    return (work_stretches(lines, rest_hours).withColumn("rest_s", rest)
            .groupBy("employee_id", F.trunc(F.to_date("first_ts"), "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_stretches"),
                 F.count_if(F.col("span_s") > EIGHT_HOURS_S).alias("n_over_8h"),
                 (F.sum(F.col("span_s") - F.col("idle_s")) / F.lit(3600.0)).alias("active_hours"),
                 (F.max("span_s") / F.lit(3600.0)).alias("longest_hours"),
                 (F.min("rest_s") / F.lit(3600.0)).alias("shortest_rest_hours")))
