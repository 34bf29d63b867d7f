"""Contest leaderboards: latest scores, podium medals, podium bars and medal tables.

Ranks come from ``rank()`` filtered to the top three, which Spark turns into a
per-partition group limit before the shuffle, so a contest that draws a large
share of the reports only ships its local top candidates (ties included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import medal, month_start

CONTEST_KEYS = ["contest_code", "metric"]
SCORE_KEYS = ["contest_code", "metric", "agent_id"]


def latest_agent_scores(scores: DataFrame) -> DataFrame:
    """One row per (contest, metric, agent): the latest report and how many reports there were.

    "Latest" is the largest ``(reported_at, score_id)``; corrections replace
    earlier reports. A single aggregate over a struct keeps it one shuffle with
    map-side combining.
    """
    latest = F.max(F.struct("reported_at", "score_id", "agent_name", "value"))
    return (scores.groupBy(*SCORE_KEYS)
                  .agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_reports"))
                  .select(*SCORE_KEYS, F.col("latest.score_id").alias("score_id"),
                          F.col("latest.agent_name").alias("agent_name"), F.col("latest.value").alias("value"),
                          "n_reports"))


def ranked_podium(entrants: DataFrame, group: Sequence[str], value: str, places: int = 3) -> DataFrame:
    """Entrants with ``rank`` (1 + number strictly better) up to ``places`` and their medal."""
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return (entrants.withColumn("rank", F.rank().over(w))
                    .where(F.col("rank") <= places)
                    .withColumn("medal", medal("rank")))


def podium(latest: DataFrame) -> DataFrame:
    """Gold, silver and bronze per contest and metric; ties share a medal and skip ranks."""
    entrants = latest.where(F.col("value").isNotNull())
    return (ranked_podium(entrants, CONTEST_KEYS, "value")
            .select(*CONTEST_KEYS, "agent_id", "agent_name", "value", "rank", "medal"))


def podium_slots(medals: DataFrame) -> DataFrame:
    """At most three bars per contest and metric, shown in the order 2, 1, 3.

    Positions follow value descending then agent id; entrants past the third
    position share the third bar. At most three bars per group, and only the
    third can hold several tied entrants.
    """
    w = Window.partitionBy(*CONTEST_KEYS).orderBy(F.desc("value"), F.asc("agent_id"))
    slotted = medals.withColumn("slot", F.least(F.row_number().over(w), F.lit(3)))
    display = F.when(F.col("slot") == 2, 1).when(F.col("slot") == 1, 2).otherwise(3)
    return (slotted.groupBy(*CONTEST_KEYS, "slot")
                   .agg(F.first("medal").alias("medal"), F.max("value").alias("value"),
                        F.array_sort(F.collect_list("agent_id")).alias("agent_ids"))
                   .select(*CONTEST_KEYS, "slot", display.alias("display_order"), "medal", "value", "agent_ids"))


def medal_table(medals: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medals per agent."""
    return (medals.groupBy("agent_id")
                  .agg(F.count_if(F.col("medal") == "gold").alias("gold"),
                       F.count_if(F.col("medal") == "silver").alias("silver"),
                       F.count_if(F.col("medal") == "bronze").alias("bronze"),
                       F.count(F.lit(1)).alias("total")))


def employee_sales_podium(lines: DataFrame) -> DataFrame:
    """Monthly top three employees by lines sold, with tied medals."""
    per_month = (lines.where(F.col("ts").isNotNull() & F.col("employee_id").isNotNull())
                      .groupBy(month_start("ts").alias("month_start"), "employee_id")
                      .agg(F.count(F.lit(1)).alias("items_sold")))
    return (ranked_podium(per_month, ["month_start"], "items_sold")
            .select("month_start", "employee_id", "items_sold", "rank", "medal"))
