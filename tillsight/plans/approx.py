"""Approximate dashboards and identity clusters over ``pos_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import approx, identity
from tillsight.sources.tables import pos_lines


def approx_employees_by_location_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated staff per store and day."""
    return approx.approx_employees_by_location_day(pos_lines(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket-size quantiles per store."""
    return approx.approx_basket_size_quantiles(pos_lines(spark, data_dir))


def approx_shift_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift-span quantiles per month."""
    return approx.approx_shift_span_quantiles(pos_lines(spark, data_dir))


def approx_top_items_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least five percent of a store's lines."""
    return approx.approx_top_items_by_location(pos_lines(spark, data_dir))


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and names linked through shared sale lines."""
    return identity.identity_clusters(spark, pos_lines(spark, data_dir))


# Reference SQL (DuckDB) where the answer is exact.

APPROX_TOP_ITEMS_BY_LOCATION_SQL = """
WITH c AS (SELECT location, item, COUNT(*) AS est_lines FROM pos_lines
           WHERE location IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2),
t AS (SELECT location, SUM(est_lines) AS n FROM c GROUP BY 1)
SELECT c.location, c.item, c.est_lines FROM c JOIN t USING (location) WHERE c.est_lines >= t.n * 0.05
"""

EMPLOYEE_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS i, employee_name AS n FROM pos_lines
                     WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL),
ids AS (SELECT DISTINCT employee_id AS i FROM pos_lines WHERE employee_id IS NOT NULL),
reach(i, j) AS (SELECT i, i FROM ids
                UNION
                SELECT r.i, e2.i FROM reach r JOIN e e1 ON e1.i = r.j JOIN e e2 ON e2.n = e1.n),
lab AS (SELECT i, MIN(j) AS c FROM reach GROUP BY i),
nl AS (SELECT e.n, MIN(lab.c) AS c FROM e JOIN lab USING (i) GROUP BY e.n)
SELECT lab.i AS employee_id, lab.c AS cluster_id,
       (SELECT COUNT(*) FROM lab l2 WHERE l2.c = lab.c) AS cluster_ids,
       (SELECT COUNT(*) FROM nl WHERE nl.c = lab.c) AS cluster_names
FROM lab
"""
