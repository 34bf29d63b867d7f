"""One-row reports over ``pos_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import reports
from tillsight.plans.shifts import _GAPS
from tillsight.sources.tables import pos_lines


def busy_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest location and the runs of hours each location led."""
    return reports.busy_hours_report(pos_lines(spark, data_dir))


def sales_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top item, busiest location and leader runs, State Street combos in April, long shifts."""
    return reports.sales_questions_report(pos_lines(spark, data_dir))


_RUNS = """
hc AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, location, COUNT(*) AS n
       FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2),
leaders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, location) AS rn FROM hc)
            WHERE rn = 1),
flagged AS (SELECT *, CASE WHEN lag(location) OVER (ORDER BY hour) IS NOT DISTINCT FROM location
                           THEN 0 ELSE 1 END AS chg FROM leaders),
runs AS (SELECT MIN(hour) AS s, MAX(hour) AS e, location FROM
           (SELECT *, SUM(chg) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
            FROM flagged) GROUP BY run_id, location),
rt AS (SELECT string_agg(CAST(s AS VARCHAR) || '-' || CAST(e AS VARCHAR) || ' ' || location, ', ' ORDER BY s) AS runs
       FROM runs),
best AS (SELECT location, COUNT(*) AS n FROM pos_lines WHERE location IS NOT NULL
         GROUP BY location ORDER BY n DESC, location LIMIT 1)
"""

BUSY_HOURS_REPORT_SQL = "WITH " + _RUNS + """
SELECT (SELECT location FROM best) AS busiest_location, (SELECT n FROM best) AS items_sold, rt.runs FROM rt
"""

SALES_QUESTIONS_REPORT_SQL = "WITH " + _RUNS + "," + _GAPS + """,
top AS (SELECT item, COUNT(*) AS n FROM pos_lines WHERE item IS NOT NULL GROUP BY item ORDER BY n DESC, item LIMIT 1),
b AS (SELECT least(COUNT(*) FILTER (WHERE item_id = 1), COUNT(*) FILTER (WHERE item_id = 2),
                   COUNT(*) FILTER (WHERE item_id IN (3, 4))) AS combos
      FROM pos_lines WHERE location = 'State Street' AND month(ts) = 4 AND employee_id IS NOT NULL
      GROUP BY ts, location, employee_id)
SELECT (SELECT item FROM top) AS top_item, (SELECT n FROM top) AS top_item_lines,
       (SELECT location FROM best) AS busiest_location, (SELECT n FROM best) AS busiest_location_lines,
       (SELECT runs FROM rt) AS leader_runs,
       (SELECT CAST(COALESCE(SUM(combos), 0) AS BIGINT) FROM b) AS combos_state_street_april,
       COUNT(*) FILTER (WHERE span_s > 28800) AS shifts_over_8h,
       COUNT(*) FILTER (WHERE span_s > 32400) AS shifts_over_9h,
       MAX(span_s - idle_s) FILTER (WHERE span_s > 28800) / 3600.0 AS max_active_hours,
       CAST(floor(MIN(longest_gap_s) FILTER (WHERE span_s > 28800) / 60) AS BIGINT) AS min_longest_gap_min
FROM s
"""
