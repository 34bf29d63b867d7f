"""Idempotent per-batch output folders and reading them back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsight.sources.tables import path_exists


BATCH_BYTES = 64 << 30


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder; a replay rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch folders under ``path`` (empty when none yet), without the batch id."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_files(spark: SparkSession, source: str, schema: StructType, max_files_per_batch: int | None = None,
                 max_batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files landing in ``source``, read with a declared schema.

    Batches are sized by bytes, so their number follows the data and not the number of files, unless
    ``max_files_per_batch`` is given.
    """
    limit = (("maxFilesPerTrigger", max_files_per_batch) if max_files_per_batch
             else ("maxBytesPerTrigger", max_batch_bytes))
    return spark.readStream.schema(schema).option(limit[0], str(limit[1])).parquet(source)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on each micro-batch; ``available_now`` processes what has landed, then stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
