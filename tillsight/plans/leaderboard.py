"""Contest leaderboards over ``agent_scores`` and monthly sales podiums over ``pos_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import leaderboard
from tillsight.sources.tables import agent_scores, pos_lines, written


def latest_agent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each agent's latest score per contest and metric as the current-scores table."""
    return written(leaderboard.latest_agent_scores(agent_scores(spark, data_dir)), "current-scores")


def podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals per contest and metric."""
    return leaderboard.podium(leaderboard.latest_agent_scores(agent_scores(spark, data_dir)))


def podium_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Podium bars per contest and metric."""
    return leaderboard.podium_slots(podium(spark, data_dir))


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals per agent."""
    return leaderboard.medal_table(podium(spark, data_dir))


def employee_sales_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top three employees by lines sold."""
    return leaderboard.employee_sales_podium(pos_lines(spark, data_dir))


# Reference SQL (DuckDB).

_LATEST = """
latest AS (SELECT contest_code, metric, agent_id, score_id, agent_name, value, n_reports FROM
             (SELECT *, row_number() OVER (PARTITION BY contest_code, metric, agent_id
                                           ORDER BY reported_at DESC, score_id DESC) AS rn,
                     COUNT(*) OVER (PARTITION BY contest_code, metric, agent_id) AS n_reports
              FROM agent_scores) WHERE rn = 1),
pod AS (SELECT * FROM (SELECT contest_code, metric, agent_id, agent_name, value,
                              CAST(rank() OVER (PARTITION BY contest_code, metric ORDER BY value DESC) AS INTEGER) AS rank
                       FROM latest WHERE value IS NOT NULL) WHERE rank <= 3),
medals AS (SELECT *, CASE rank WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' ELSE 'bronze' END AS medal FROM pod)
"""

LATEST_AGENT_SCORES_SQL = "WITH " + _LATEST + " SELECT * FROM latest"

PODIUM_SQL = "WITH " + _LATEST + " SELECT * FROM medals"

PODIUM_SLOTS_SQL = "WITH " + _LATEST + """,
s AS (SELECT *, CAST(least(row_number() OVER (PARTITION BY contest_code, metric ORDER BY value DESC, agent_id), 3)
                   AS INTEGER) AS pos
      FROM medals)
SELECT contest_code, metric, pos AS slot,
       CAST(CASE pos WHEN 2 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS INTEGER) AS display_order,
       MIN(medal) AS medal, MAX(value) AS value, list_sort(list(agent_id)) AS agent_ids
FROM s GROUP BY contest_code, metric, pos
"""

MEDAL_TABLE_SQL = "WITH " + _LATEST + """
SELECT agent_id, COUNT(*) FILTER (WHERE medal = 'gold') AS gold, COUNT(*) FILTER (WHERE medal = 'silver') AS silver,
       COUNT(*) FILTER (WHERE medal = 'bronze') AS bronze, COUNT(*) AS total
FROM medals GROUP BY agent_id
"""

EMPLOYEE_SALES_PODIUM_SQL = """
SELECT *, CASE rank WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' ELSE 'bronze' END AS medal FROM (
  SELECT month_start, employee_id, items_sold,
         CAST(rank() OVER (PARTITION BY month_start ORDER BY items_sold DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, employee_id, COUNT(*) AS items_sold
        FROM pos_lines WHERE ts IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""
