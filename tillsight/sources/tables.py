"""Read the Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a new version of a table under the shared scratch folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def published(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a new version of a table and point the view ``name`` at it.

    Readers of the view see the old version until the new one is complete, and a job that is run again replaces it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; columns and filters prune at the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_lines")


def menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu_items")


def agent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_scores")


def employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_records")


def model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def query_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_drafts")


def pos_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_csv_rows")
