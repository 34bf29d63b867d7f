"""The sale-lines table: create, load by position, read back, and load each till file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.schema import POS_LINE_COLUMNS, POS_LINE_SCHEMA, TRANSACTION_COLUMNS
from tillsight.sources.tables import path_exists, written

TRANSACTION_DDL = ("ts TIMESTAMP_NTZ, location STRING, item_id BIGINT, employee_id BIGINT, "
                   "employee_name STRING, item STRING, price DOUBLE")


def create_transactions_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the seven-column sale-lines table as Parquet when it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({TRANSACTION_DDL}) USING parquet{where}")


def load_transactions(df: DataFrame, table: str, mode: str = "append") -> None:
    """Insert rows into the table by column position; ``append`` twice doubles the rows."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    if len(df.columns) != len(TRANSACTION_COLUMNS):
        raise ValueError(f"the table has {len(TRANSACTION_COLUMNS)} columns, the rows have {len(df.columns)}")
    df.write.insertInto(table, overwrite=(mode == "overwrite"))


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the whole table back."""
    return spark.table(table)


def first_load_dates(lines: DataFrame) -> DataFrame:
    """``source_file, load_date, n_rows``: each till file's earliest ingest date and its rows of that date."""
    return (lines.where(F.col("source_file").isNotNull() & F.col("ingested_at").isNotNull())
                 .groupBy("source_file", F.to_date("ingested_at").alias("load_date"))
                 .agg(F.count(F.lit(1)).alias("n_rows"))
                 .groupBy("source_file")
                 .agg(F.min("load_date").alias("load_date"), F.min_by("n_rows", "load_date").alias("n_rows")))


def first_loads(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows of each till file's first load: those ingested on the file's earliest ingest date.

    Later reloads of a file are left out; repeats within the first load stay.
    The per-file earliest date is a small aggregate joined back on the file
    name, so a very large file is never gathered into one window partition.
    ``files`` limits the rows to some files, given as by :func:`first_load_dates`.
    """
    files = first_load_dates(lines) if files is None else files
    return (lines.withColumn("load_date", F.to_date("ingested_at"))
                 .join(files, ["source_file", "load_date"], "left_semi")
                 .select(*POS_LINE_COLUMNS))


def _ledger_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_loaded_files"


def _data_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/lines"


def _read_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded files by run. Run names are text, whatever they look like: 007 is not 7."""
    return spark.read.schema("source_file STRING, load_date DATE, n_rows BIGINT, run_id STRING").parquet(
        _ledger_path(table_path))


def _read_runs(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(StructType([*POS_LINE_SCHEMA, StructField("run_id", StringType())])).parquet(
        _data_path(table_path))


def read_loaded_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a load-once table: those that the ledger names by run and file."""
    if not path_exists(spark, _ledger_path(table_path)):
        return spark.createDataFrame([], POS_LINE_SCHEMA)
    ledger = _read_ledger(spark, table_path).select("run_id", "source_file").distinct()
    return _read_runs(spark, table_path).join(ledger, ["run_id", "source_file"], "left_semi").select(*POS_LINE_COLUMNS)


def load_files_once(spark: SparkSession, lines: DataFrame, table_path: str, run_id: str) -> DataFrame:
    """Append the first loads of till files not loaded before, so each file lands once.

    The run writes its rows under ``run_id`` and then records its files in the
    ledger; readers only see runs present in the ledger. Restarting a run with
    the same ``run_id`` after a stop rewrites that run's rows, so nothing is
    duplicated, and files recorded by other runs are skipped.
    """
    ledger_path = _ledger_path(table_path)
    files = first_load_dates(lines)
    if path_exists(spark, ledger_path):
        done = _read_ledger(spark, table_path).where(F.col("run_id") != F.lit(run_id))
        files = files.join(done, "source_file", "left_anti")
    # The list of new files is small next to their lines. Written, it is made once, serves as this run's
    # part of the ledger, and doesn't depend on the ledger folder that this run writes to.
    files = written(files, "new-files")
    if files.isEmpty():  # what an earlier start of this run left behind was loaded by another run since
        return read_loaded_lines(spark, table_path)
    for rows, path in ((first_loads(lines, files), _data_path(table_path)), (files, ledger_path)):  # the ledger last
        (rows.withColumn("run_id", F.lit(run_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id").parquet(path))
    return read_loaded_lines(spark, table_path)


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a SQL query (chained CTEs welcome) after registering ``views`` as temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
