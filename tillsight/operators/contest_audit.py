"""Reported contest scores beside what the tills show for the same agents and weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.leaderboard import CONTEST_KEYS, SCORE_KEYS, podium, ranked_podium

TILL_METRICS = ["units", "revenue"]


def contest_monday(code: Column) -> Column:
    """The Monday of the ISO week that a code such as ``2024-W07`` names; null if there is no such week."""
    parts = [F.regexp_extract(code, r"^([0-9]{4})-W([0-9]{2})\z", i).try_cast("int") for i in (1, 2)]
    first = F.trunc(F.make_date(parts[0], F.lit(1), F.lit(4)), "week")
    monday = F.date_add(first, (parts[1] - 1) * 7)
    return F.when((parts[1] >= 1) & (F.extract(F.lit("yearofweek"), monday) == parts[0]), monday)


def contest_score_audit(latest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per latest score in units or revenue: reported and till value, their difference and the medal of each.

    An agent's till value is the number of lines, or their summed prices in cents, that the agent rang in the
    contest's week: 0 without lines, null when the code names no week.
    """
    weekly = (lines.where(F.col("ts").isNotNull() & F.col("employee_id").isNotNull())
                   .groupBy(F.col("employee_id").alias("agent_id"), F.trunc(F.to_date("ts"), "week").alias("monday"))
                   .agg(F.count(F.lit(1)).alias("units"), F.sum(F.col("price").cast("decimal(38,9)")).alias("revenue")))
    till = F.when(F.col("metric") == "units", F.col("units")).otherwise(F.round("revenue", 2)).cast("double")
    audited = (latest.where(F.col("metric").isin(TILL_METRICS)).withColumn("monday", contest_monday(F.col("contest_code")))
                     .join(weekly, ["agent_id", "monday"], "left")
                     .select(*SCORE_KEYS, F.col("value").alias("reported"),
                             F.when(F.col("monday").isNotNull(), F.coalesce(till, F.lit(0.0))).alias("till_value")))
    reported = podium(latest).select(*SCORE_KEYS, F.col("medal").alias("reported_medal"))
    earned = (ranked_podium(audited.where(F.col("till_value").isNotNull()), CONTEST_KEYS, "till_value")
              .select(*SCORE_KEYS, F.col("medal").alias("till_medal")))
    return (audited.join(reported, SCORE_KEYS, "left").join(earned, SCORE_KEYS, "left")
                   .select(*SCORE_KEYS, "reported", "till_value",
                           (F.col("reported") - F.col("till_value")).alias("difference"), "reported_medal", "till_medal"))
