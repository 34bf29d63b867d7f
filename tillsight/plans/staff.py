"""Checks on people's work: weekly workload, and contest scores against the till."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import contest_audit, leaderboard, workload
from tillsight.sources.tables import agent_scores, pos_lines


def employee_weekly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who works too long in a week, and with how little rest."""
    return workload.weekly_workload(pos_lines(spark, data_dir))


def contest_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported units and revenue of every contest beside the till's figures, with the medals of both."""
    return contest_audit.contest_score_audit(leaderboard.latest_agent_scores(agent_scores(spark, data_dir)),
                                             pos_lines(spark, data_dir))


# Reference SQL (DuckDB).

EMPLOYEE_WEEKLY_WORKLOAD_SQL = """
WITH t AS (SELECT DISTINCT employee_id, ts FROM pos_lines WHERE ts IS NOT NULL AND employee_id IS NOT NULL),
g AS (SELECT *, date_sub('second', lag(ts) OVER (PARTITION BY employee_id ORDER BY ts), ts) AS gap FROM t),
n AS (SELECT *, SUM(CASE WHEN gap < 21600 THEN 0 ELSE 1 END) OVER (PARTITION BY employee_id ORDER BY ts) AS k FROM g),
s AS (SELECT employee_id, k, MIN(ts) AS a, MAX(ts) AS b, COALESCE(SUM(gap) FILTER (WHERE gap BETWEEN 960 AND 21599), 0) AS idle
      FROM n GROUP BY 1, 2),
r AS (SELECT *, date_sub('second', a, b) AS span,
             date_sub('second', lag(b) OVER (PARTITION BY employee_id ORDER BY a), a) AS rest FROM s)
SELECT employee_id, CAST(date_trunc('week', a) AS DATE) AS week_start, COUNT(*) AS n_stretches,
       COUNT(*) FILTER (WHERE span > 28800) AS n_over_8h, CAST(SUM(span - idle) AS DOUBLE) / 3600 AS active_hours,
       CAST(MAX(span) AS DOUBLE) / 3600 AS longest_hours, CAST(MIN(rest) AS DOUBLE) / 3600 AS shortest_rest_hours
FROM r GROUP BY 1, 2
"""

CONTEST_SCORE_AUDIT_SQL = """
WITH latest AS (SELECT contest_code, metric, agent_id, value FROM agent_scores WHERE metric IN ('units', 'revenue')
                QUALIFY row_number() OVER (PARTITION BY contest_code, metric, agent_id
                                           ORDER BY reported_at DESC, score_id DESC) = 1),
t AS (SELECT employee_id, strftime(ts, '%G-W%V') AS code, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(38, 9))) AS revenue
      FROM pos_lines WHERE ts IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2),
weeks AS (SELECT DISTINCT strftime(d, '%G-W%V') AS code
          FROM (SELECT unnest(generate_series(DATE '2000-01-03', DATE '2049-12-27', INTERVAL 7 DAY)) AS d)),
v AS (SELECT l.*, CASE WHEN w.code IS NOT NULL THEN CAST(COALESCE(CASE metric WHEN 'units' THEN n ELSE round(revenue, 2) END, 0)
                                                         AS DOUBLE) END AS till
      FROM latest l LEFT JOIN weeks w ON w.code = contest_code LEFT JOIN t ON t.code = contest_code AND employee_id = agent_id),
r AS (SELECT *, rank() OVER (PARTITION BY contest_code, metric ORDER BY value DESC NULLS LAST) AS a,
             rank() OVER (PARTITION BY contest_code, metric ORDER BY till DESC NULLS LAST) AS b FROM v)
SELECT contest_code, metric, agent_id, value AS reported, till AS till_value, value - till AS difference,
       CASE WHEN value IS NOT NULL THEN ['gold', 'silver', 'bronze'][a] END AS reported_medal,
       CASE WHEN till IS NOT NULL THEN ['gold', 'silver', 'bronze'][b] END AS till_medal
FROM r
"""
