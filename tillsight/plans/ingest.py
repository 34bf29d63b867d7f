"""Landing till CSV text and loading sale lines into tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.main_names import uniform_names
from tillsight.schema import TRANSACTION_COLUMNS
from tillsight.session import scratch_path
from tillsight.sources import csv_lines, sale_tables
from tillsight.sources.tables import menu_items, pos_csv_rows, pos_lines, published


def ingest_pos_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land till CSV lines, invalid ones set aside, and read the sale lines back."""
    return csv_lines.valid_sale_lines(_landed(spark, data_dir))


def pos_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land till CSV lines, invalid ones set aside, and read those back."""
    return csv_lines.quarantined_lines(_landed(spark, data_dir))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    path, classified = scratch_path(spark, "landed"), csv_lines.classify_lines(pos_csv_rows(spark, data_dir))
    csv_lines.write_landing(classified, path)
    return spark.read.schema(classified.schema).parquet(path)  # a status without lines has no partition


def load_pos_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new sale-lines table, append ``pos_lines`` by position and read it back."""
    table = f"sale_lines_{uuid.uuid4().hex[:12]}"
    sale_tables.create_transactions_table(spark, table, scratch_path(spark, table))
    sale_tables.load_transactions(pos_lines(spark, data_dir).select(*TRANSACTION_COLUMNS), table, mode="append")
    return sale_tables.scan_table(spark, table)


def load_pos_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each till file of ``pos_lines`` once into a new load-once table and read it back."""
    return sale_tables.load_files_once(spark, pos_lines(spark, data_dir),
                                       scratch_path(spark, "load_once"), run_id="initial")


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sale lines, loaded and newly landed, under uniform names, published as ``clean_sales``.

    Both sources are written before they are read here, so the counts behind the names cost no second load. CSV lines
    that fail validation stay in the quarantine table.
    """
    landed = ingest_pos_csv(spark, data_dir).withColumnRenamed("file_name", "source_file")
    columns = ["ts", "location", "item_id", "employee_id", "employee_name", "item", "price", "source_file"]
    lines = load_pos_files_once(spark, data_dir).select(*columns).unionByName(landed.select(*columns))
    return published(uniform_names(lines, menu_items(spark, data_dir)), "clean_sales")


# Reference SQL (DuckDB).

_CSV = r"""
c AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS clean FROM pos_csv_rows),
s AS (SELECT *, regexp_extract_all(clean || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw FROM c
      WHERE clean <> '' AND clean <> 'DateTime,Location,ItemID,Transaction EmployeeID,Employee Name,Item,Price'),
u AS (SELECT *, list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                             THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
      FROM s),
v AS (SELECT *, CASE
        WHEN len(raw) <> 7 OR array_to_string(raw, ',') <> clean THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                  AND COALESCE(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%d %H:%M'))
                      IS NOT NULL) THEN 'bad_timestamp'
        WHEN NOT (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL))
             THEN 'bad_item_id'
        WHEN NOT (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL))
             THEN 'bad_employee_id'
        WHEN NOT (f[7] = '' OR (regexp_full_match(f[7], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                AND try_cast(f[7] AS DOUBLE) IS NOT NULL)) THEN 'bad_price'
      END AS reason FROM u)
"""

INGEST_POS_CSV_SQL = "WITH " + _CSV + """
SELECT file_name, line_no,
       COALESCE(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%d %H:%M')) AS ts,
       nullif(f[2], '') AS location, CAST(nullif(f[3], '') AS BIGINT) AS item_id,
       CAST(nullif(f[4], '') AS BIGINT) AS employee_id, nullif(f[5], '') AS employee_name,
       nullif(f[6], '') AS item, CAST(nullif(f[7], '') AS DOUBLE) AS price
FROM v WHERE reason IS NULL
"""

POS_CSV_QUARANTINE_SQL = "WITH " + _CSV + """
SELECT file_name, line_no, line, reason FROM v WHERE reason IS NOT NULL
"""

LOAD_POS_TABLE_SQL = """
SELECT ts, location, item_id, employee_id, employee_name, item, price FROM pos_lines
"""

LOAD_POS_FILES_ONCE_SQL = """
SELECT p.* FROM pos_lines p
JOIN (SELECT source_file, MIN(CAST(ingested_at AS DATE)) AS d FROM pos_lines GROUP BY 1) f
  ON p.source_file = f.source_file AND CAST(p.ingested_at AS DATE) = f.d
"""

CLEAN_SALES_TABLE_SQL = "WITH " + _CSV + f""",
l AS (SELECT ts, location, item_id, employee_id, employee_name, item, price, source_file FROM ({LOAD_POS_FILES_ONCE_SQL})
      UNION ALL
      SELECT COALESCE(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%d %H:%M')), nullif(f[2], ''),
             CAST(nullif(f[3], '') AS BIGINT), CAST(nullif(f[4], '') AS BIGINT), nullif(f[5], ''), nullif(f[6], ''),
             CAST(nullif(f[7], '') AS DOUBLE), file_name FROM v WHERE reason IS NULL),
k AS (SELECT location, lower(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS key, COUNT(*) AS n FROM l
      WHERE location IS NOT NULL GROUP BY 1, 2),
n AS (SELECT location, first_value(location) OVER (PARTITION BY key ORDER BY n DESC, encode(location)) AS store FROM k),
e AS (SELECT employee_id, employee_name AS main_name FROM l WHERE employee_name IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY COUNT(*) DESC, encode(employee_name)) = 1)
SELECT l.ts, n.store AS location, l.item_id, l.employee_id,
       CASE WHEN l.employee_id IS NULL THEN l.employee_name ELSE e.main_name END AS employee_name,
       COALESCE(m.item, l.item) AS item, l.price, l.source_file
FROM l LEFT JOIN n ON l.location = n.location LEFT JOIN e ON l.employee_id = e.employee_id
LEFT JOIN menu_items m ON l.item_id = m.item_id
"""
