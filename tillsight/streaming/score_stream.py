"""Streaming upsert of contest score reports into the current-scores table.

Each batch merges its reports with the stored rows of the contests that it touches and writes those
contests anew. A small version table then names, for each contest, the batch that holds its current rows.
A batch builds on the version before it, so a replay gives the same table, and readers see a batch's rows
only once its version is written. "Latest" is the largest ``(reported_at, score_id)``, whatever order
reports arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType)

from tillsight.operators.leaderboard import SCORE_KEYS
from tillsight.sources.tables import path_exists
from tillsight.streaming.batches import start, stream_files, write_batch

SCORE_SCHEMA = StructType([
    StructField("score_id", LongType()), StructField("contest_code", StringType()), StructField("metric", StringType()),
    StructField("agent_id", LongType()), StructField("agent_name", StringType()), StructField("value", DoubleType()),
    StructField("reported_at", TimestampNTZType())])

STORED = ("contest_code string, metric string, agent_id bigint, reported_at timestamp_ntz, score_id bigint, "
          "agent_name string, value double, n_reports bigint, batch_id bigint")
VERSIONS = "contest_code string, stored_in bigint, batch_id bigint"


def _fold(reports: DataFrame) -> DataFrame:
    latest = F.max(F.struct("reported_at", "score_id", "agent_name", "value"))
    return (reports.groupBy(*SCORE_KEYS).agg(latest.alias("l"), F.sum("n_reports").cast("bigint").alias("n_reports"))
                   .select(*SCORE_KEYS, "l.reported_at", "l.score_id", "l.agent_name", "l.value", "n_reports"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The batch that holds each contest's current rows, as of the last batch or the last one before ``before``."""
    versions = _read(spark, f"{out}/versions", VERSIONS)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).select(F.col("contest_code").alias("contest"), "stored_in")


def _stored(spark: SparkSession, out: str, version: DataFrame) -> DataFrame:
    rows = _read(spark, f"{out}/current_scores", STORED)
    return rows.join(version, F.col("contest_code").eqNullSafe(F.col("contest"))
                     & (F.col("batch_id") == F.col("stored_in")), "left_semi").drop("batch_id")


def score_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _version(spark, out, before=batch_id)
        touched = batch.select(F.col("contest_code").alias("touched")).distinct()
        known = _stored(spark, out, before).join(touched, F.col("contest_code").eqNullSafe(F.col("touched")), "left_semi")
        reports = batch.withColumn("n_reports", F.lit(1).cast("bigint"))
        write_batch(_fold(reports.select(*known.columns).unionByName(known)), f"{out}/current_scores", batch_id)

        now = (_read(spark, f"{out}/current_scores", STORED).where(F.col("batch_id") == batch_id)
               .select("contest_code", F.col("batch_id").alias("stored_in")).distinct())
        others = before.join(now, F.col("contest").eqNullSafe(F.col("contest_code")), "left_anti")
        write_batch(others.toDF("contest_code", "stored_in").unionByName(now).coalesce(1), f"{out}/versions", batch_id)
    return handle


def start_score_upserts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream score report files from ``source`` into the current-scores table."""
    return start(stream_files(spark, source, SCORE_SCHEMA, max_files_per_batch), score_handler(out),
                 checkpoint, available_now)


def read_current_scores(spark: SparkSession, out: str) -> DataFrame:
    """The current-scores table: one row per key with its latest report and report count."""
    return _stored(spark, out, _version(spark, out)).select(
        "contest_code", "metric", "agent_id", "score_id", "agent_name", "value", "n_reports")
