"""The four sales questions as Spark SQL agree with the DataFrame jobs; plans stay JVM-side."""

import re

import pytest

from tillsight.operators import baskets, leaderboard, popularity, shifts
from tillsight.plans import approx, leaderboard as leaderboard_jobs, quality, reports, sales
from tillsight.plans import shifts as shift_jobs
from tillsight.sources.sale_tables import run_sql

TOP_ITEM = """
WITH c AS (SELECT item, COUNT(*) AS items_sold FROM pos_lines WHERE item IS NOT NULL GROUP BY item)
SELECT item, items_sold FROM c ORDER BY items_sold DESC, item LIMIT 1
"""

COMBOS = """
WITH lines AS (SELECT ts, location, employee_id,
                      CASE item_id WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 WHEN 4 THEN 3 END AS category
               FROM pos_lines WHERE location = 'State Street' AND month(ts) = 4 AND employee_id IS NOT NULL),
     b AS (SELECT least(count_if(category = 1), count_if(category = 2), count_if(category = 3)) AS combos
           FROM lines GROUP BY ts, location, employee_id)
SELECT CAST(COALESCE(SUM(combos), 0) AS BIGINT) AS combos FROM b
"""

LONG_SHIFTS = """
WITH g AS (SELECT employee_id, to_date(ts) AS d, ts,
                  timestampdiff(SECOND, lag(ts) OVER (PARTITION BY employee_id, to_date(ts) ORDER BY ts), ts) AS gap
           FROM pos_lines WHERE employee_id IS NOT NULL AND ts IS NOT NULL),
     s AS (SELECT employee_id, d, timestampdiff(SECOND, MIN(ts), MAX(ts)) AS span_s FROM g GROUP BY employee_id, d)
SELECT count_if(span_s > 28800) AS shifts_over_8h, count_if(span_s > 32400) AS shifts_over_9h FROM s
"""


@pytest.fixture(scope="module")
def pos(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pos_lines.parquet")


def test_sql_and_dataframe_agree(spark, pos):
    views = {"pos_lines": pos}
    assert run_sql(spark, TOP_ITEM, views).collect() == popularity.most_popular_item(pos).collect()
    assert run_sql(spark, COMBOS, views).collect() == baskets.combo_total(pos).collect()
    assert run_sql(spark, LONG_SHIFTS, views).collect() == shifts.long_shift_counts(shifts.shift_stats(pos)).collect()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [sales.most_popular_item, sales.combo_totals_by_location_month, shift_jobs.shift_report,
                                 quality.daily_location_sales, leaderboard_jobs.podium_slots, reports.sales_questions_report,
                                 approx.approx_basket_size_quantiles])
def test_no_python_stage(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_plan_shapes(spark, pos, data_root):
    assert len(re.findall(r"Exchange", _plan(shifts.shift_stats(pos)))) == 2
    explained = baskets.filter_location_month(pos)._jdf.queryExecution().toString()
    assert "EqualTo(location,State Street)" in explained
    pruned = popularity.most_popular_item(pos)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<item:string>" in pruned
    medals = leaderboard.podium(leaderboard.latest_agent_scores(
        spark.read.parquet(f"{data_root}/sf0.01/agent_scores.parquet")))
    assert "WindowGroupLimit" in medals._jdf.queryExecution().toString()
