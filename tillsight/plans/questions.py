"""Checks and audit views over ``query_drafts``, and chart suggestions for sales results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import answers, questions, summaries
from tillsight.session import scratch_path
from tillsight.sources.tables import pos_lines, query_drafts, written


def read_only_draft_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every draft is a single read-only query."""
    return questions.read_only_check(query_drafts(spark, data_dir))


def draft_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafts and the last draft per question."""
    return questions.draft_attempt_summary(query_drafts(spark, data_dir))


def question_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, per question, the outcome and accepted SQL of its last attempt as an audit table."""
    return written(questions.question_answer_log(query_drafts(spark, data_dir)), "answer-log")


def chart_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile and readiness of the daily store sales result."""
    return questions.chart_readiness(summaries.daily_location_sales(pos_lines(spark, data_dir)))


def suggest_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart suggestions for the daily store sales result."""
    return questions.suggest_charts(chart_readiness(spark, data_dir))


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data that answers each recorded question, from its first draft that works."""
    questions.register_transactions_view(pos_lines(spark, data_dir))
    found = answers.question_answers(query_drafts(spark, data_dir), scratch_path(spark, "draft-answers"))
    return written(found, "question-answers")


# Reference SQL (DuckDB).

_NORMALIZED = r"""
n AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(sql_text, '^\s+|\s+$', '', 'g'), ';$', ''),
                               '^\s+|\s+$', '', 'g') AS s FROM query_drafts),
c AS (SELECT *, COALESCE(regexp_matches(s, '^(?i)(select|with)\s') AND NOT contains(s, ';'), false) AS accepted FROM n)
"""

READ_ONLY_DRAFT_CHECK_SQL = "WITH " + _NORMALIZED + " SELECT draft_id, question_id, attempt, accepted FROM c"

DRAFT_ATTEMPT_SUMMARY_SQL = """
SELECT question_id, arg_max(question, (attempt, draft_id)) AS question, COUNT(*) AS n_attempts,
       arg_max(draft_id, (attempt, draft_id)) AS last_draft_id, MIN(drafted_at) AS first_drafted_at,
       MAX(drafted_at) AS last_drafted_at
FROM query_drafts GROUP BY question_id
"""

QUESTION_ANSWER_LOG_SQL = "WITH " + _NORMALIZED + """,
l AS (SELECT question_id, COUNT(*) AS n_attempts, MAX(attempt) AS last_attempt,
             arg_max(accepted, (attempt, draft_id)) AS acc, arg_max(sql_text, (attempt, draft_id)) AS sql_text
      FROM c GROUP BY question_id)
SELECT question_id, n_attempts, last_attempt, CASE WHEN acc THEN 'accepted' ELSE 'refused' END AS outcome,
       CASE WHEN acc THEN sql_text END AS sql_text FROM l
"""

_DAILY = """
d AS (SELECT CAST(ts AS DATE) AS sale_date, location, COUNT(*) AS n_lines,
             COUNT(DISTINCT CASE WHEN employee_id IS NOT NULL THEN (ts, employee_id) END) AS n_baskets,
             COALESCE(CAST(SUM(CAST(price AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS revenue, COUNT(DISTINCT employee_id) AS n_employees
      FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2),
prof AS (
  SELECT 'sale_date' AS column_name, 'date' AS type_name, 'dimension' AS role, COUNT(*) AS n_rows,
         COUNT(sale_date) AS n_non_null, COUNT(DISTINCT sale_date) AS n_distinct FROM d UNION ALL
  SELECT 'location', 'string', 'dimension', COUNT(*), COUNT(location), COUNT(DISTINCT location) FROM d UNION ALL
  SELECT 'n_lines', 'bigint', 'measure', COUNT(*), COUNT(n_lines), COUNT(DISTINCT n_lines) FROM d UNION ALL
  SELECT 'n_baskets', 'bigint', 'measure', COUNT(*), COUNT(n_baskets), COUNT(DISTINCT n_baskets) FROM d UNION ALL
  SELECT 'revenue', 'double', 'measure', COUNT(*), COUNT(revenue), COUNT(DISTINCT revenue) FROM d UNION ALL
  SELECT 'n_employees', 'bigint', 'measure', COUNT(*), COUNT(n_employees), COUNT(DISTINCT n_employees) FROM d),
ready AS (SELECT *, n_rows >= 2 AS ready FROM prof)
"""

CHART_READINESS_SQL = "WITH " + _DAILY + " SELECT * FROM ready"

SUGGEST_CHARTS_SQL = "WITH " + _DAILY + """
SELECT CASE WHEN x.type_name IN ('date', 'timestamp', 'timestamp_ntz') THEN 'line' ELSE 'bar' END AS chart,
       x.column_name AS x, y.column_name AS y
FROM ready x JOIN ready y ON x.role = 'dimension' AND y.role = 'measure'
WHERE x.ready AND (x.type_name IN ('date', 'timestamp', 'timestamp_ntz')
                   OR (x.type_name = 'string' AND x.n_distinct BETWEEN 2 AND 50))
"""
