"""Shift reconstruction, long-shift figures and their reports over ``pos_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import shifts
from tillsight.sources.tables import pos_lines


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.shift_stats(pos_lines(spark, data_dir))


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the employee's previous line that day, per line."""
    return shifts.transaction_gaps(pos_lines(spark, data_dir))


def flag_long_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line gap with its long-break seconds."""
    return shifts.flag_long_breaks(shifts.transaction_gaps(pos_lines(spark, data_dir)))


def shift_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale and span of every shift."""
    return shifts.shift_spans(pos_lines(spark, data_dir))


def shift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, longest gap, idle time and long breaks of every shift."""
    return _stats(spark, data_dir)


def active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active seconds of every shift."""
    return shifts.active_time(_stats(spark, data_dir))


def long_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts over eight hours."""
    return shifts.long_shifts(_stats(spark, data_dir))


def average_long_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean long break of every shift."""
    return shifts.average_long_break(_stats(spark, data_dir))


def long_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts over eight and nine hours."""
    return shifts.long_shift_counts(_stats(spark, data_dir))


def max_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most active hours in a shift over eight hours."""
    return shifts.max_active_hours(_stats(spark, data_dir))


def min_longest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest longest gap among shifts over eight hours."""
    return shifts.min_longest_gap(_stats(spark, data_dir))


def hardest_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long shifts with the shortest longest break."""
    return shifts.hardest_shifts(_stats(spark, data_dir))


def shift_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts over nine hours per length."""
    return shifts.shift_length_histogram(_stats(spark, data_dir))


def shift_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four long-shift figures as rows."""
    return shifts.shift_metrics(_stats(spark, data_dir))


def shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row shift findings."""
    return shifts.shift_report(_stats(spark, data_dir))


def employee_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts, long shifts and hours per employee."""
    return shifts.employee_shift_summary(_stats(spark, data_dir))


def overnight_shift_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts cut in two by midnight."""
    return shifts.overnight_shift_splits(shifts.shift_spans(pos_lines(spark, data_dir)))


# Reference SQL (DuckDB). Gaps use a per-line window, the textbook formulation.

_GAPS = """
g AS (SELECT employee_id, CAST(ts AS DATE) AS shift_date, ts,
             date_sub('second', lag(ts) OVER (PARTITION BY employee_id, CAST(ts AS DATE) ORDER BY ts), ts) AS gap_s
      FROM pos_lines WHERE employee_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN floor(gap_s / 60) > 15 THEN gap_s ELSE 0 END AS long_break_s FROM g),
s AS (SELECT employee_id, shift_date, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
             date_sub('second', MIN(ts), MAX(ts)) AS span_s, MAX(gap_s) AS longest_gap_s,
             CAST(SUM(long_break_s) AS BIGINT) AS idle_s, COUNT(*) FILTER (WHERE long_break_s > 0) AS n_long_breaks
      FROM f GROUP BY employee_id, shift_date)
"""

TRANSACTION_GAPS_SQL = "WITH " + _GAPS + " SELECT * FROM g"

FLAG_LONG_BREAKS_SQL = "WITH " + _GAPS + " SELECT * FROM f"

SHIFT_SPANS_SQL = """
SELECT employee_id, CAST(ts AS DATE) AS shift_date, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       date_sub('second', MIN(ts), MAX(ts)) AS span_s
FROM pos_lines WHERE employee_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

SHIFT_STATS_SQL = "WITH " + _GAPS + " SELECT * FROM s"

ACTIVE_TIME_SQL = "WITH " + _GAPS + " SELECT employee_id, shift_date, span_s, idle_s, span_s - idle_s AS active_s FROM s"

LONG_SHIFTS_SQL = "WITH " + _GAPS + " SELECT * FROM s WHERE span_s > 28800"

AVERAGE_LONG_BREAK_SQL = "WITH " + _GAPS + """
SELECT employee_id, shift_date,
       CASE WHEN n_long_breaks = 0 THEN 0.0 ELSE idle_s / n_long_breaks END AS avg_long_break_s FROM s
"""

LONG_SHIFT_COUNTS_SQL = "WITH " + _GAPS + """
SELECT COUNT(*) FILTER (WHERE span_s > 28800) AS shifts_over_8h,
       COUNT(*) FILTER (WHERE span_s > 32400) AS shifts_over_9h FROM s
"""

MAX_ACTIVE_HOURS_SQL = "WITH " + _GAPS + """
SELECT MAX(span_s - idle_s) / 3600.0 AS max_active_hours FROM s WHERE span_s > 28800
"""

MIN_LONGEST_GAP_SQL = "WITH " + _GAPS + """
SELECT CAST(floor(MIN(longest_gap_s) / 60) AS BIGINT) AS min_longest_gap_min FROM s WHERE span_s > 28800
"""

HARDEST_SHIFTS_SQL = "WITH " + _GAPS + """
SELECT * FROM s WHERE span_s > 28800 AND floor(longest_gap_s / 60) =
  (SELECT floor(MIN(longest_gap_s) / 60) FROM s WHERE span_s > 28800)
"""

SHIFT_LENGTH_HISTOGRAM_SQL = "WITH " + _GAPS + """
SELECT round(span_s / 3600.0, 2) AS hours, COUNT(*) AS instances FROM s WHERE span_s > 32400 GROUP BY 1 ORDER BY 1
"""

SHIFT_METRICS_SQL = "WITH " + _GAPS + """,
m AS (SELECT CAST(COUNT(*) FILTER (WHERE span_s > 28800) AS DOUBLE) AS a,
             CAST(COUNT(*) FILTER (WHERE span_s > 32400) AS DOUBLE) AS b,
             MAX(span_s - idle_s) FILTER (WHERE span_s > 28800) / 3600.0 AS c,
             CAST(floor(MIN(longest_gap_s) FILTER (WHERE span_s > 28800) / 60) AS DOUBLE) AS d FROM s)
SELECT 'shifts_over_8h' AS metric, a AS value FROM m UNION ALL
SELECT 'shifts_over_9h', b FROM m UNION ALL
SELECT 'max_active_hours', c FROM m UNION ALL
SELECT 'min_longest_gap_min', d FROM m
"""

SHIFT_REPORT_SQL = "WITH " + _GAPS + """,
m AS (SELECT COUNT(*) FILTER (WHERE span_s > 28800) AS shifts_over_8h,
             COUNT(*) FILTER (WHERE span_s > 32400) AS shifts_over_9h,
             MAX(span_s - idle_s) FILTER (WHERE span_s > 28800) / 3600.0 AS max_active_hours,
             CAST(floor(MIN(longest_gap_s) FILTER (WHERE span_s > 28800) / 60) AS BIGINT) AS min_longest_gap_min
      FROM s),
h AS (SELECT string_agg(CAST(hours AS VARCHAR) || ': ' || CAST(instances AS VARCHAR), ', ' ORDER BY hours) AS histogram
      FROM (SELECT round(span_s / 3600.0, 2) AS hours, COUNT(*) AS instances FROM s WHERE span_s > 32400 GROUP BY 1))
SELECT m.*, h.histogram, shifts_over_8h > 0 AS any_evidence,
       shifts_over_8h > 0 AND shifts_over_9h > 0 AS over_9h_found,
       shifts_over_8h > 0 AND COALESCE(max_active_hours > 8, false) AS active_over_8h,
       shifts_over_8h > 0 AND COALESCE(min_longest_gap_min < 60, false) AS no_hour_break
FROM m, h
"""

EMPLOYEE_SHIFT_SUMMARY_SQL = "WITH " + _GAPS + """
SELECT employee_id, COUNT(*) AS n_shifts, COUNT(*) FILTER (WHERE span_s > 28800) AS n_long_shifts,
       SUM(span_s - idle_s) / 3600.0 AS active_hours, MAX(span_s) / 3600.0 AS max_span_hours
FROM s GROUP BY employee_id
"""

OVERNIGHT_SHIFT_SPLITS_SQL = """
WITH sp AS (SELECT employee_id, CAST(ts AS DATE) AS shift_date, MIN(ts) AS first_ts, MAX(ts) AS last_ts
            FROM pos_lines WHERE employee_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT a.employee_id, a.shift_date AS first_date, date_sub('second', a.last_ts, b.first_ts) AS gap_s,
       date_sub('second', a.first_ts, b.last_ts) AS combined_span_s
FROM sp a JOIN sp b ON a.employee_id = b.employee_id AND b.shift_date = a.shift_date + 1
WHERE date_sub('second', a.last_ts, b.first_ts) <= 3600
"""
