"""Item popularity, location traffic by hour and combo meals over ``pos_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import baskets, forecast, itemsets, popularity, traffic
from tillsight.sources.tables import menu_items, pos_lines


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines per item text."""
    return popularity.item_counts(pos_lines(spark, data_dir))


def employee_combo_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of an employee's baskets that complete a combo, per month."""
    return baskets.employee_combo_rate(pos_lines(spark, data_dir))


def combo_meal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items that at least one basket in a hundred holds together."""
    return itemsets.combo_meal_candidates(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines per store for the next four weeks, and for the last four as a backtest."""
    return forecast.store_demand_forecast(pos_lines(spark, data_dir))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines per location text."""
    return popularity.location_counts(pos_lines(spark, data_dir))


def most_popular_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item on the most lines."""
    return popularity.most_popular_item(pos_lines(spark, data_dir))


def busiest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location with the most lines."""
    return popularity.busiest_location(pos_lines(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour of day and location."""
    return traffic.hourly_counts(pos_lines(spark, data_dir))


def hourly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-location chart table for Central, North and South."""
    return traffic.hourly_matrix(traffic.hourly_counts(pos_lines(spark, data_dir)))


def hourly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest per-location count in each hour."""
    return traffic.hourly_peak(traffic.hourly_counts(pos_lines(spark, data_dir)))


def hourly_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """One busiest location per hour."""
    return traffic.hourly_leader(traffic.hourly_counts(pos_lines(spark, data_dir)))


def hourly_leaders_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location reaching its hour's peak."""
    return traffic.hourly_leaders_with_ties(traffic.hourly_counts(pos_lines(spark, data_dir)))


def leader_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours led by one location."""
    return traffic.leader_runs(traffic.hourly_leader(traffic.hourly_counts(pos_lines(spark, data_dir))))


def canonical_busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours led by one store, with store spellings folded."""
    return traffic.canonical_busiest_hours(pos_lines(spark, data_dir))


def leader_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where a leader run starts or ends."""
    return traffic.leader_change_points(traffic.hourly_leader(traffic.hourly_counts(pos_lines(spark, data_dir))))


def daily_hourly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader runs within each date."""
    return traffic.daily_hourly_leaders(pos_lines(spark, data_dir))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its calendar parts."""
    return traffic.time_parts(pos_lines(spark, data_dir))


def categorize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its combo category."""
    return baskets.categorize_items(pos_lines(spark, data_dir))


def filter_location_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """State Street lines in April of any year."""
    return baskets.filter_location_month(pos_lines(spark, data_dir))


def basket_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per basket and combo category."""
    return baskets.basket_category_counts(pos_lines(spark, data_dir))


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories held and scarcest category count per basket."""
    return baskets.basket_summary(pos_lines(spark, data_dir))


def complete_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets with a burger, a fry and a beverage."""
    return baskets.complete_baskets(baskets.basket_summary(pos_lines(spark, data_dir)))


def combo_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combo meals at State Street in April."""
    return baskets.combo_total(pos_lines(spark, data_dir))


def combo_totals_by_location_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combo meals for every location and month."""
    return baskets.combo_totals_by_location_month(pos_lines(spark, data_dir))


def near_combo_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets one category short of a combo, per store and month."""
    return baskets.near_combo_baskets(pos_lines(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per basket size."""
    return baskets.basket_size_distribution(pos_lines(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.

ITEM_COUNTS_SQL = """
SELECT item, COUNT(*) AS items_sold FROM pos_lines WHERE item IS NOT NULL GROUP BY item
"""

LOCATION_COUNTS_SQL = """
SELECT location, COUNT(*) AS items_sold FROM pos_lines WHERE location IS NOT NULL GROUP BY location
"""

MOST_POPULAR_ITEM_SQL = """
SELECT item, COUNT(*) AS items_sold FROM pos_lines WHERE item IS NOT NULL
GROUP BY item ORDER BY items_sold DESC, item LIMIT 1
"""

BUSIEST_LOCATION_SQL = """
SELECT location, COUNT(*) AS items_sold FROM pos_lines WHERE location IS NOT NULL
GROUP BY location ORDER BY items_sold DESC, location LIMIT 1
"""

_HOURLY = """
hc AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, location, COUNT(*) AS items_sold
       FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2)
"""

_LEADERS = _HOURLY + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY items_sold DESC, location) AS rn FROM hc),
leaders AS (SELECT hour, location, items_sold FROM ranked WHERE rn = 1)
"""

HOURLY_COUNTS_SQL = "WITH " + _HOURLY + " SELECT * FROM hc"

HOURLY_MATRIX_SQL = "WITH " + _HOURLY + """
SELECT hour,
       CAST(SUM(CASE WHEN location = 'Central' THEN items_sold END) AS BIGINT) AS "Central",
       CAST(SUM(CASE WHEN location = 'North' THEN items_sold END) AS BIGINT) AS "North",
       CAST(SUM(CASE WHEN location = 'South' THEN items_sold END) AS BIGINT) AS "South"
FROM hc GROUP BY hour
"""

HOURLY_PEAK_SQL = "WITH " + _HOURLY + " SELECT hour, MAX(items_sold) AS peak_items_sold FROM hc GROUP BY hour"

HOURLY_LEADER_SQL = "WITH " + _LEADERS + " SELECT * FROM leaders"

HOURLY_LEADERS_WITH_TIES_SQL = "WITH " + _HOURLY + """
SELECT hour, location, items_sold FROM
  (SELECT *, MAX(items_sold) OVER (PARTITION BY hour) AS peak FROM hc) WHERE items_sold = peak
"""

LEADER_RUNS_SQL = "WITH " + _LEADERS + """,
flagged AS (SELECT *, CASE WHEN lag(location) OVER (ORDER BY hour) IS NOT DISTINCT FROM location
                           THEN 0 ELSE 1 END AS chg FROM leaders),
runs AS (SELECT *, SUM(chg) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
         FROM flagged)
SELECT MIN(hour) AS start_hour, MAX(hour) AS end_hour, location FROM runs GROUP BY run_id, location
"""

LEADER_CHANGE_POINTS_SQL = "WITH " + _LEADERS + """
SELECT hour, location FROM (
  SELECT hour, location, lag(location) OVER (ORDER BY hour) AS p, lead(location) OVER (ORDER BY hour) AS n,
         lag(hour) OVER (ORDER BY hour) AS ph, lead(hour) OVER (ORDER BY hour) AS nh FROM leaders)
WHERE ph IS NULL OR nh IS NULL OR p IS DISTINCT FROM location OR n IS DISTINCT FROM location
"""

DAILY_HOURLY_LEADERS_SQL = """
WITH hc AS (SELECT CAST(ts AS DATE) AS sale_date, CAST(hour(ts) AS INTEGER) AS hour, location, COUNT(*) AS n
            FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2, 3),
leaders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_date, hour ORDER BY n DESC, location) AS rn
                           FROM hc) WHERE rn = 1),
flagged AS (SELECT *, CASE WHEN lag(location) OVER (PARTITION BY sale_date ORDER BY hour) IS NOT DISTINCT FROM location
                           THEN 0 ELSE 1 END AS chg FROM leaders),
runs AS (SELECT *, SUM(chg) OVER (PARTITION BY sale_date ORDER BY hour
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM flagged)
SELECT sale_date, MIN(hour) AS start_hour, MAX(hour) AS end_hour, location, CAST(SUM(n) AS BIGINT) AS items_sold
FROM runs GROUP BY sale_date, run_id, location
"""

TIME_PARTS_SQL = """
SELECT ts, location, item_id, employee_id, employee_name, item, price,
       CAST(ts AS DATE) AS sale_date, CAST(hour(ts) AS INTEGER) AS hour, CAST(month(ts) AS INTEGER) AS month,
       strftime(ts, '%H:%M:%S') AS time_text, CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day
FROM pos_lines
"""

_CATEGORY = "CASE item_id WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 WHEN 4 THEN 3 END"

CATEGORIZE_ITEMS_SQL = f"""
SELECT ts, location, item_id, employee_id, CAST({_CATEGORY} AS BIGINT) AS category FROM pos_lines
"""

FILTER_LOCATION_MONTH_SQL = """
SELECT * FROM pos_lines WHERE location = 'State Street' AND month(ts) = 4
"""

_BASKET_CATS = f"""
bc AS (SELECT ts, location, employee_id, CAST({_CATEGORY} AS BIGINT) AS category, COUNT(*) AS n_lines
       FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL AND employee_id IS NOT NULL
         AND {_CATEGORY} IS NOT NULL
       GROUP BY 1, 2, 3, 4)
"""

BASKET_CATEGORY_COUNTS_SQL = "WITH " + _BASKET_CATS + " SELECT * FROM bc"

BASKET_SUMMARY_SQL = "WITH " + _BASKET_CATS + """
SELECT ts, location, employee_id, COUNT(*) AS n_categories, MIN(n_lines) AS min_items
FROM bc GROUP BY 1, 2, 3
"""

COMPLETE_BASKETS_SQL = "WITH " + _BASKET_CATS + """
SELECT * FROM (SELECT ts, location, employee_id, COUNT(*) AS n_categories, MIN(n_lines) AS min_items
               FROM bc GROUP BY 1, 2, 3) WHERE n_categories = 3
"""

COMBO_TOTAL_SQL = f"""
WITH b AS (SELECT ts, location, employee_id,
                  least(COUNT(*) FILTER (WHERE {_CATEGORY} = 1), COUNT(*) FILTER (WHERE {_CATEGORY} = 2),
                        COUNT(*) FILTER (WHERE {_CATEGORY} = 3)) AS combos
           FROM pos_lines
           WHERE location = 'State Street' AND month(ts) = 4 AND employee_id IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT CAST(COALESCE(SUM(combos), 0) AS BIGINT) AS combos FROM b
"""

COMBO_TOTALS_BY_LOCATION_MONTH_SQL = f"""
WITH b AS (SELECT ts, location, employee_id,
                  CASE WHEN employee_id IS NULL THEN 0 ELSE
                  least(COUNT(*) FILTER (WHERE {_CATEGORY} = 1), COUNT(*) FILTER (WHERE {_CATEGORY} = 2),
                        COUNT(*) FILTER (WHERE {_CATEGORY} = 3)) END AS combos
           FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT location, CAST(month(ts) AS INTEGER) AS month, CAST(SUM(combos) AS BIGINT) AS combos FROM b GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT n_lines, COUNT(*) AS n_baskets FROM
  (SELECT COUNT(*) AS n_lines FROM pos_lines
   WHERE ts IS NOT NULL AND location IS NOT NULL AND employee_id IS NOT NULL GROUP BY ts, location, employee_id)
GROUP BY n_lines
"""

CANONICAL_BUSIEST_HOURS_SQL = r"""
WITH hc AS (SELECT hour(ts) AS hour, location, COUNT(*) AS n FROM pos_lines
            WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2),
pt AS (SELECT lower(regexp_replace(trim(location), '\s+', ' ', 'g')) AS k, location, SUM(n) AS n_lines FROM hc GROUP BY 1, 2),
pk AS (SELECT k, arg_min(location, (-n_lines, location)) AS main_location FROM pt GROUP BY 1),
f AS (SELECT hc.hour, pk.main_location AS location, SUM(hc.n) AS items_sold
      FROM hc JOIN pt USING (location) JOIN pk USING (k) GROUP BY 1, 2),
l AS (SELECT hour, arg_min(location, (-items_sold, location)) AS location, MAX(items_sold) AS items_sold FROM f GROUP BY 1),
c AS (SELECT *, CASE WHEN lag(location) OVER (ORDER BY hour) IS NOT DISTINCT FROM location THEN 0 ELSE 1 END AS changed FROM l),
r AS (SELECT *, SUM(changed) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM c)
SELECT MIN(hour) AS start_hour, MAX(hour) AS end_hour, location, CAST(SUM(items_sold) AS BIGINT) AS items_sold
FROM r GROUP BY run_id, location
"""

NEAR_COMBO_BASKETS_SQL = f"""
WITH b AS (SELECT ts, location, employee_id, COUNT(*) FILTER (WHERE {_CATEGORY} = 1) AS c1,
                  COUNT(*) FILTER (WHERE {_CATEGORY} = 2) AS c2, COUNT(*) FILTER (WHERE {_CATEGORY} = 3) AS c3
           FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT *, CAST(c1 > 0 AS INTEGER) + CAST(c2 > 0 AS INTEGER) + CAST(c3 > 0 AS INTEGER) = 2 AS near FROM b)
SELECT location, CAST(date_trunc('month', ts) AS DATE) AS month_start, COUNT(*) AS n_baskets,
       COUNT(*) FILTER (WHERE near) AS n_near_combo, COUNT(*) FILTER (WHERE near AND c1 = 0) AS missing_burger,
       COUNT(*) FILTER (WHERE near AND c2 = 0) AS missing_fry, COUNT(*) FILTER (WHERE near AND c3 = 0) AS missing_beverage
FROM n GROUP BY 1, 2
"""

EMPLOYEE_COMBO_RATE_SQL = f"""
WITH b AS (SELECT ts, location, employee_id, COUNT(DISTINCT {_CATEGORY}) = 3 AS complete FROM pos_lines
           WHERE ts IS NOT NULL AND location IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT employee_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, COUNT(*) AS n_baskets,
       COUNT(*) FILTER (WHERE complete) AS n_combo_baskets, COUNT(*) FILTER (WHERE complete) / COUNT(*) AS combo_rate
FROM b GROUP BY 1, 2
"""

COMBO_MEAL_CANDIDATES_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT ts, location, employee_id, item_id FROM pos_lines
  WHERE ts IS NOT NULL AND location IS NOT NULL AND employee_id IS NOT NULL AND item_id IN (SELECT item_id FROM menu_items)),
b AS (SELECT list_sort(list(item_id)) AS items FROM l GROUP BY ts, location, employee_id),
k AS (SELECT items, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT SUM(n) AS total FROM k),
g AS (SELECT [i.item_id] AS item_ids, items, n FROM k, UNNEST(items) AS i(item_id)
      UNION ALL
      SELECT list_append(item_ids, i.item_id), items, n FROM g, UNNEST(items) AS i(item_id) WHERE i.item_id > item_ids[-1]),
s AS (SELECT item_ids, CAST(SUM(n) AS BIGINT) AS n_baskets, SUM(n) / ANY_VALUE(total) AS support FROM g, t GROUP BY 1),
p AS (SELECT s.item_ids, s.n_baskets, s.support, list(m.item ORDER BY m.item_id) AS items, product(o.support) AS expected
      FROM s, UNNEST(s.item_ids) AS i(item_id) JOIN s o ON o.item_ids = [i.item_id] JOIN menu_items m ON m.item_id = i.item_id
      WHERE len(s.item_ids) > 1 AND s.support >= 0.01 GROUP BY 1, 2, 3)
SELECT item_ids, items, n_baskets, support, support / expected AS lift FROM p
"""
