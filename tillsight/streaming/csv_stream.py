"""Streaming ingest of landed till CSV lines with validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillsight.schema import TRANSACTION_SCHEMA
from tillsight.sources.csv_lines import classify_lines, quarantined_lines, valid_sale_lines
from tillsight.streaming.batches import read_batches, start, stream_files, write_batch

LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                          StructField("line", StringType())])
SALE_LINE_SCHEMA = StructType(LINE_SCHEMA.fields[:2] + TRANSACTION_SCHEMA.fields)
QUARANTINE_SCHEMA = StructType(LINE_SCHEMA.fields + [StructField("reason", StringType())])


def csv_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            write_batch(valid_sale_lines(classified), f"{out}/sale_lines", batch_id)
            write_batch(quarantined_lines(classified), f"{out}/quarantine", batch_id)
        finally:
            classified.unpersist()
    return handle


def start_csv_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream landed CSV line files (``file_name, line_no, line``) into sale lines and quarantine."""
    stream = stream_files(spark, source, LINE_SCHEMA, max_files_per_batch)
    return start(stream, csv_handler(out), checkpoint, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/sale_lines", SALE_LINE_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
