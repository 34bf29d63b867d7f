"""Streaming jobs over the tables of a data folder, each read as a stream of the files that it holds.

Every job processes what has landed, then stops, and returns the table that the stream keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.ingest import INGEST_POS_CSV_SQL
from tillsight.plans.leaderboard import LATEST_AGENT_SCORES_SQL
from tillsight.session import scratch_path
from tillsight.streaming import csv_stream, sale_streams, score_stream


def _table(data_dir: str, name: str) -> str:
    # A pattern, as a stream can't start from the path of a single file.
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _run_sale_streams(spark: SparkSession, data_dir: str, *outputs: str) -> str:
    out = scratch_path(spark, "sale_streams")
    sale_streams.start_sale_line_streams(spark, _table(data_dir, "pos_lines"), out, f"{out}/_checkpoint",
                                         outputs=outputs).awaitTermination()
    return out


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late sale lines routed by the stream."""
    return sale_streams.read_late_rows(spark, _run_sale_streams(spark, data_dir, "late_rows"))


def stream_hourly_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time sale lines per clock hour and store, counted by the stream; late ones go to a table beside it."""
    return sale_streams.read_hourly_counts(spark, _run_sale_streams(spark, data_dir, "hourly_counts", "late_rows"))


def stream_basket_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combo meals per store and day from the stream."""
    return sale_streams.read_basket_combos(spark, _run_sale_streams(spark, data_dir, "basket_counts"))


def stream_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work sessions per employee from the stream."""
    return sale_streams.read_sessions(spark, _run_sale_streams(spark, data_dir, "sessions"))


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and refunded lines per store and hour, with alerts; late lines go to a table beside it."""
    return sale_streams.read_refund_alerts(spark, _run_sale_streams(spark, data_dir, "refunds", "late_rows"))


def stream_pos_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till CSV lines ingested by the stream; invalid ones go to the quarantine table beside it."""
    out = scratch_path(spark, "csv_stream")
    csv_stream.start_csv_ingest(spark, _table(data_dir, "pos_csv_rows"), out, f"{out}/_checkpoint").awaitTermination()
    return csv_stream.read_ingested(spark, out)


def stream_agent_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-scores table kept by the stream."""
    out = scratch_path(spark, "score_stream")
    score_stream.start_score_upserts(spark, _table(data_dir, "agent_scores"), out, f"{out}/_checkpoint").awaitTermination()
    return score_stream.read_current_scores(spark, out)


# Reference SQL (DuckDB) for the final state of each stream.

STREAM_LATE_ROWS_SQL = """
SELECT *, date_sub('second', ts, ingested_at) AS delay_s FROM pos_lines
WHERE ts IS NOT NULL AND ingested_at > ts + INTERVAL 2 HOUR
"""

_ON_TIME = "ts IS NOT NULL AND NOT (ingested_at > ts + INTERVAL 2 HOUR)"

STREAM_HOURLY_LOCATION_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, location, COUNT(*) AS items_sold FROM pos_lines
WHERE {_ON_TIME} AND location IS NOT NULL GROUP BY 1, 2
"""

STREAM_BASKET_COMBOS_SQL = f"""
WITH b AS (SELECT ts, location, employee_id,
                  least(COUNT(*) FILTER (WHERE item_id = 1), COUNT(*) FILTER (WHERE item_id = 2),
                        COUNT(*) FILTER (WHERE item_id IN (3, 4))) AS combos
           FROM pos_lines WHERE {_ON_TIME} AND location IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(ts AS DATE) AS sale_date, location, CAST(SUM(combos) AS BIGINT) AS combos FROM b GROUP BY 1, 2
"""

STREAM_SHIFT_SESSIONS_SQL = f"""
WITH r AS (SELECT employee_id, ts FROM pos_lines WHERE {_ON_TIME} AND employee_id IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 900 SECOND THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY employee_id ORDER BY ts)),
n AS (SELECT *, SUM(s) OVER (PARTITION BY employee_id ORDER BY ts, s DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM m)
SELECT employee_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_lines FROM n GROUP BY employee_id, k
"""

STREAM_REFUND_ALERTS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, location,
       COUNT(*) FILTER (WHERE price = 0) AS n_zero, COUNT(*) FILTER (WHERE price < 0) AS n_negative,
       CAST(SUM(CAST(CASE WHEN price < 0 THEN price ELSE 0.0 END AS DECIMAL(38, 9))) AS DOUBLE) AS refund_amount,
       COUNT(*) >= 2 AS alert
FROM pos_lines WHERE {_ON_TIME} AND location IS NOT NULL AND price <= 0 GROUP BY 1, 2
"""

STREAM_POS_CSV_INGEST_SQL = INGEST_POS_CSV_SQL

STREAM_AGENT_SCORE_UPSERT_SQL = LATEST_AGENT_SCORES_SQL
