"""Load checks and sales summaries over ``pos_lines`` and ``menu_items``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import quality, summaries
from tillsight.sources.tables import menu_items, pos_lines


def pos_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and distinct counts of every sale-line column."""
    return quality.pos_column_profile(pos_lines(spark, data_dir))


def item_mix_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each menu group in a store's sales per daypart, to plan menus by time of day."""
    return summaries.item_mix_by_daypart(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a store sold far less or more than usual, to spot lost or doubled till files."""
    return summaries.unusual_store_days(pos_lines(spark, data_dir))


def off_grid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines off the quarter-hour grid."""
    return quality.off_grid_lines(pos_lines(spark, data_dir))


def unknown_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a missing or unknown item id."""
    return quality.unknown_item_lines(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def item_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt texts that differ from the menu name."""
    return quality.item_text_mismatches(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def namesake_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several employee ids."""
    return quality.namesake_employees(pos_lines(spark, data_dir))


def repeated_pos_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated sale lines."""
    return quality.repeated_pos_rows(pos_lines(spark, data_dir))


def reloaded_till_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till files loaded on several dates, with reloaded and unmatched rows."""
    return quality.reloaded_till_files(pos_lines(spark, data_dir))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows per arrival date."""
    return quality.late_arrival_summary(pos_lines(spark, data_dir))


def refunds_by_location_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and refunded lines per store and month."""
    return quality.refunds_by_location_month(pos_lines(spark, data_dir))


def employee_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and refunded lines per employee and month, with their share of the lines."""
    return quality.employee_refund_rates(pos_lines(spark, data_dir))


def off_menu_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales outside an item's menu dates."""
    return quality.off_menu_sales(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def staffing_by_location_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and lines per store and hour of day."""
    return summaries.staffing_by_location_hour(pos_lines(spark, data_dir))


def daily_location_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines, baskets, revenue and staff per store."""
    return summaries.daily_location_sales(pos_lines(spark, data_dir))


def item_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines and revenue per menu item."""
    return summaries.item_revenue_by_month(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store names written in several ways."""
    return quality.location_variants(pos_lines(spark, data_dir))


def canonical_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per store with spelling variants folded together."""
    return quality.canonical_location_counts(pos_lines(spark, data_dir))


def menu_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and rank per menu item."""
    return quality.menu_item_popularity(pos_lines(spark, data_dir), menu_items(spark, data_dir))


def employee_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each employee id's name, with its folded form and the main spelling."""
    return quality.employee_name_spellings(pos_lines(spark, data_dir))


def basket_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets charged differently from the list prices of their items."""
    return quality.basket_price_check(pos_lines(spark, data_dir), menu_items(spark, data_dir))


# Reference SQL (DuckDB).

POS_COLUMN_PROFILE_SQL = """
WITH t AS (SELECT * FROM pos_lines)
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
    f"COUNT(DISTINCT {c}) AS n_distinct FROM t"
    for c in ["ts", "location", "item_id", "employee_id", "employee_name", "item", "price",
              "source_file", "ingested_at"]) + ")"

OFF_GRID_LINES_SQL = """
SELECT ts, location, employee_id, source_file,
       date_trunc('hour', ts) + INTERVAL 1 MINUTE * (15 * CAST(floor(minute(ts) / 15) AS INTEGER)) AS grid_ts
FROM pos_lines
WHERE ts IS NOT NULL AND (minute(ts) % 15 <> 0 OR microsecond(ts) <> 0)
"""

UNKNOWN_ITEM_LINES_SQL = """
SELECT item_id, COUNT(*) AS n_lines, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM pos_lines
WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM menu_items)
GROUP BY item_id
"""

ITEM_TEXT_MISMATCHES_SQL = """
SELECT p.item_id, p.item, m.item AS menu_item, COUNT(*) AS n_lines
FROM pos_lines p JOIN menu_items m ON p.item_id = m.item_id
WHERE p.item IS NOT NULL AND p.item <> m.item
GROUP BY 1, 2, 3
"""

NAMESAKE_EMPLOYEES_SQL = """
SELECT employee_name, COUNT(*) AS n_ids, list_sort(list(employee_id)) AS employee_ids FROM
  (SELECT DISTINCT employee_name, employee_id FROM pos_lines
   WHERE employee_name IS NOT NULL AND employee_id IS NOT NULL)
GROUP BY employee_name HAVING COUNT(*) >= 2
"""

REPEATED_POS_ROWS_SQL = """
SELECT ts, location, item_id, employee_id, employee_name, item, price, source_file, ingested_at,
       COUNT(*) AS n_copies
FROM pos_lines GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ARRIVAL_SUMMARY_SQL = """
SELECT CAST(ingested_at AS DATE) AS ingest_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND ingested_at > ts + INTERVAL 2 HOUR) AS n_late,
       MAX(date_sub('second', ts, ingested_at)) AS max_delay_s
FROM pos_lines GROUP BY 1
"""

REFUNDS_BY_LOCATION_MONTH_SQL = """
SELECT location, CAST(date_trunc('month', ts) AS DATE) AS month_start,
       COUNT(*) FILTER (WHERE price = 0) AS n_zero, COUNT(*) FILTER (WHERE price < 0) AS n_negative,
       CAST(SUM(CAST(CASE WHEN price < 0 THEN price ELSE 0.0 END AS DECIMAL(38, 9))) AS DOUBLE) AS refund_amount
FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE price <= 0) > 0
"""

OFF_MENU_SALES_SQL = """
SELECT p.item_id, p.location, COUNT(*) AS n_lines, MIN(p.ts) AS first_ts, MAX(p.ts) AS last_ts
FROM pos_lines p JOIN menu_items m ON p.item_id = m.item_id
WHERE p.ts IS NOT NULL
  AND (CAST(p.ts AS DATE) < m.introduced_on OR (m.retired_on IS NOT NULL AND CAST(p.ts AS DATE) > m.retired_on))
GROUP BY 1, 2
"""

DAILY_LOCATION_SALES_SQL = """
SELECT CAST(ts AS DATE) AS sale_date, location, COUNT(*) AS n_lines,
       COUNT(DISTINCT CASE WHEN employee_id IS NOT NULL THEN (ts, employee_id) END) AS n_baskets,
       COALESCE(CAST(SUM(CAST(price AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS revenue, COUNT(DISTINCT employee_id) AS n_employees
FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2
"""

ITEM_REVENUE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, item_id, COUNT(*) AS n_lines,
                  COALESCE(CAST(SUM(CAST(price AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS revenue
           FROM pos_lines WHERE ts IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2)
SELECT m.month_start, m.item_id, mi.item, mi.menu_group, m.n_lines, m.revenue
FROM m LEFT JOIN menu_items mi ON m.item_id = mi.item_id
"""

_VARIANTS = r"""
pt AS (SELECT lower(regexp_replace(trim(location), '\s+', ' ', 'g')) AS location_key, location, COUNT(*) AS n_lines
       FROM pos_lines WHERE location IS NOT NULL GROUP BY 1, 2),
pk AS (SELECT location_key, COUNT(*) AS n_spellings, SUM(n_lines) AS items_sold,
              arg_min(location, (-n_lines, location)) AS canonical_location FROM pt GROUP BY 1)
"""

LOCATION_VARIANTS_SQL = "WITH " + _VARIANTS + """
SELECT pt.location_key, pt.location, pk.canonical_location, pt.n_lines FROM pt JOIN pk USING (location_key)
WHERE pk.n_spellings > 1
"""

CANONICAL_LOCATION_COUNTS_SQL = "WITH " + _VARIANTS + """
SELECT canonical_location AS location, CAST(items_sold AS BIGINT) AS items_sold, n_spellings FROM pk
"""

MENU_ITEM_POPULARITY_SQL = """
WITH p AS (SELECT item_id, COUNT(*) AS n_lines, COALESCE(CAST(SUM(CAST(price AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS revenue
           FROM pos_lines WHERE item_id IS NOT NULL GROUP BY 1)
SELECT p.item_id, m.item, m.menu_group, p.n_lines, p.revenue,
       CAST(rank() OVER (ORDER BY p.n_lines DESC) AS INTEGER) AS rank
FROM p JOIN menu_items m USING (item_id)
"""

EMPLOYEE_NAME_SPELLINGS_SQL = r"""
WITH pt AS (SELECT employee_id, employee_name, COUNT(*) AS n_lines FROM pos_lines
            WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(employee_name)), '\s+', ' ', 'g')) AS name_key FROM pt),
pid AS (SELECT employee_id, arg_min(employee_name, (-n_lines, employee_name)) AS main_name,
               COUNT(*) AS n_spellings, COUNT(DISTINCT name_key) AS n_keys FROM k GROUP BY 1)
SELECT k.employee_id, k.employee_name, k.name_key, k.n_lines, pid.main_name, pid.n_spellings, pid.n_keys
FROM k JOIN pid USING (employee_id)
"""

BASKET_PRICE_CHECK_SQL = """
WITH b AS (SELECT p.ts, p.location, p.employee_id, COUNT(*) AS n_lines,
                  COUNT(*) FILTER (WHERE p.price IS NULL OR m.base_price IS NULL) AS n_unpriced,
                  SUM(CAST(p.price AS DECIMAL(38, 9))) AS charged, SUM(CAST(m.base_price AS DECIMAL(38, 9))) AS list,
                  COUNT(*) FILTER (WHERE p.price <> m.base_price) AS n_off_price
           FROM pos_lines p LEFT JOIN menu_items m ON p.item_id = m.item_id
           WHERE p.ts IS NOT NULL AND p.location IS NOT NULL AND p.employee_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT ts, location, employee_id, n_lines, CAST(charged AS DOUBLE) AS charged_total, CAST(list AS DOUBLE) AS list_total,
       CAST(charged - list AS DOUBLE) AS difference, n_off_price
FROM b WHERE n_unpriced = 0 AND charged <> list
"""

EMPLOYEE_REFUND_RATES_SQL = """
SELECT employee_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE price = 0) AS n_zero, COUNT(*) FILTER (WHERE price < 0) AS n_negative,
       CAST(SUM(CAST(CASE WHEN price < 0 THEN price ELSE 0.0 END AS DECIMAL(38, 9))) AS DOUBLE) AS refund_amount,
       COUNT(*) FILTER (WHERE price <= 0) / COUNT(*) AS refund_share
FROM pos_lines WHERE ts IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2
"""

RELOADED_TILL_FILES_SQL = """
WITH d AS (SELECT source_file, CAST(ingested_at AS DATE) AS load_date, ts, location, item_id, employee_id,
                  employee_name, item, price FROM pos_lines),
pl AS (SELECT source_file, load_date, COUNT(*) AS n FROM d GROUP BY 1, 2),
pf AS (SELECT source_file, COUNT(*) AS n_loads, MIN(load_date) AS first_load_date, MAX(load_date) AS last_load_date,
              arg_min(n, load_date) AS first_rows, SUM(n) - arg_min(n, load_date) AS reloaded_rows
       FROM pl GROUP BY 1 HAVING COUNT(*) > 1),
f AS (SELECT DISTINCT d.source_file, ts, location, item_id, employee_id, employee_name, item, price
      FROM d JOIN pf ON d.source_file = pf.source_file AND d.load_date = pf.first_load_date),
l AS (SELECT d.* FROM d JOIN pf ON d.source_file = pf.source_file AND d.load_date > pf.first_load_date),
u AS (SELECT l.source_file, COUNT(*) AS n FROM l
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.source_file = l.source_file AND f.ts IS NOT DISTINCT FROM l.ts
                        AND f.location IS NOT DISTINCT FROM l.location AND f.item_id IS NOT DISTINCT FROM l.item_id
                        AND f.employee_id IS NOT DISTINCT FROM l.employee_id
                        AND f.employee_name IS NOT DISTINCT FROM l.employee_name
                        AND f.item IS NOT DISTINCT FROM l.item AND f.price IS NOT DISTINCT FROM l.price)
      GROUP BY 1)
SELECT pf.source_file, n_loads, first_load_date, last_load_date, first_rows, reloaded_rows,
       COALESCE(u.n, 0) AS n_unmatched
FROM pf LEFT JOIN u USING (source_file)
"""

STAFFING_BY_LOCATION_HOUR_SQL = """
WITH e AS (SELECT location, CAST(ts AS DATE) AS d, hour(ts) AS h, employee_id, COUNT(*) AS n FROM pos_lines
           WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2, 3, 4),
dh AS (SELECT location, d, h, COUNT(employee_id) AS n_staff, SUM(n) AS n FROM e GROUP BY 1, 2, 3)
SELECT location, h AS hour, COUNT(*) AS n_days, SUM(n_staff) AS staff_hours, SUM(n) AS n_lines,
       SUM(n_staff) / COUNT(*) AS avg_staff,
       CASE WHEN SUM(n_staff) > 0 THEN SUM(n) / SUM(n_staff) END AS lines_per_staff_hour
FROM dh GROUP BY 1, 2
"""

ITEM_MIX_BY_DAYPART_SQL = """
WITH c AS (SELECT location, menu_group,
                  CASE WHEN hour(ts) < 6 OR hour(ts) >= 21 THEN 'late' WHEN hour(ts) < 11 THEN 'breakfast'
                       WHEN hour(ts) < 16 THEN 'lunch' ELSE 'dinner' END AS daypart, COUNT(*) AS n_lines
           FROM pos_lines JOIN menu_items USING (item_id) WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY ALL)
SELECT location, daypart, menu_group, n_lines, n_lines / SUM(n_lines) OVER (PARTITION BY location, daypart) AS share FROM c
"""

UNUSUAL_STORE_DAYS_SQL = r"""
WITH s AS (SELECT location, lower(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS store, CAST(ts AS DATE) AS d
           FROM pos_lines WHERE ts IS NOT NULL AND location IS NOT NULL),
     names AS (SELECT store, location FROM (SELECT store, location, COUNT(*) AS n FROM s GROUP BY ALL)
               QUALIFY row_number() OVER (PARTITION BY store ORDER BY n DESC, location) = 1),
     days AS (SELECT store, unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY))::DATE AS d FROM s GROUP BY store),
     n AS (SELECT days.store, days.d, COUNT(s.store) AS n_lines FROM days LEFT JOIN s ON s.store = days.store AND s.d = days.d
           GROUP BY ALL),
     u AS (SELECT *, median(n_lines) OVER (PARTITION BY store, dayofweek(d)) AS usual_lines FROM n)
SELECT location, d AS sale_date, n_lines, usual_lines, CASE WHEN n_lines * 2 < usual_lines THEN 'low' ELSE 'high' END AS kind
FROM u JOIN names USING (store) WHERE n_lines * 2 < usual_lines OR n_lines > 2 * usual_lines
"""
