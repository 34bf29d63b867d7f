"""Streaming jobs over landed sale lines: late routing, hourly counts, basket combos, work sessions, refund alerts.

A row is late when it arrives more than two hours after its sale time. Late
rows are routed to their own table and left out of the counts, combos and
sessions. The rule looks at each row alone, so it gives the same answer
whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from tillsight.functions import seconds_between
from tillsight.operators.baskets import _category_count_columns
from tillsight.operators.quality import is_late
from tillsight.schema import BASKET_KEYS, COMBO_CATEGORIES, POS_LINE_COLUMNS, POS_LINE_SCHEMA
from tillsight.streaming.batches import read_batches, start, stream_files, write_batch

SESSION_GAP_S = 900
REFUND_ALERT_LINES = 2

LATE_SCHEMA = StructType(POS_LINE_SCHEMA.fields + [StructField("delay_s", LongType())])
HOURLY_SCHEMA = StructType([StructField("window_start", TimestampNTZType()), StructField("location", StringType()),
                            StructField("items_sold", LongType())])
BASKET_SCHEMA = StructType([StructField("ts", TimestampNTZType()), StructField("location", StringType()),
                            StructField("employee_id", LongType())]
                           + [StructField(f"n_cat_{c}", LongType()) for c in sorted(set(COMBO_CATEGORIES.values()))])
REFUND_SCHEMA = StructType([StructField("window_start", TimestampNTZType()), StructField("location", StringType()),
                            StructField("n_zero", LongType()), StructField("n_negative", LongType()),
                            StructField("refund_amount", DecimalType(38, 9))])
SESSION_SCHEMA = StructType([StructField("employee_id", LongType()), StructField("session_start", TimestampNTZType()),
                             StructField("session_end", TimestampNTZType()), StructField("n_lines", LongType())])


def late_rows(lines: DataFrame) -> DataFrame:
    """Rows arriving more than two hours after their sale time, with the delay in seconds."""
    return lines.where(is_late()).select(*POS_LINE_COLUMNS, seconds_between("ts", "ingested_at").alias("delay_s"))


def on_time(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("ts").isNotNull() & ~is_late())


def hour_start(ts) -> F.Column:
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_partials(lines: DataFrame) -> DataFrame:
    return (on_time(lines).where(F.col("location").isNotNull())
            .groupBy(hour_start("ts").alias("window_start"), "location")
            .agg(F.count(F.lit(1)).alias("items_sold")))


def basket_partials(lines: DataFrame) -> DataFrame:
    return (on_time(lines).where(F.col("location").isNotNull() & F.col("employee_id").isNotNull())
            .groupBy(*BASKET_KEYS).agg(*_category_count_columns(COMBO_CATEGORIES)))


def refund_partials(lines: DataFrame) -> DataFrame:
    """Free and refunded on-time lines of one batch per clock hour and store; the amount stays exact."""
    price = F.col("price")
    return (on_time(lines).where(F.col("location").isNotNull() & (price <= 0))
            .groupBy(hour_start("ts").alias("window_start"), "location")
            .agg(F.count_if(price == 0).alias("n_zero"), F.count_if(price < 0).alias("n_negative"),
                 F.sum(F.when(price < 0, price).otherwise(F.lit(0.0)).cast("decimal(38,9)")).alias("refund_amount")))


def session_intervals(lines: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions within one batch: rows of an employee at most ``gap_s`` apart.

    Lines are first counted per distinct time, so the ordered window runs over
    distinct times only.
    """
    times = (on_time(lines).where(F.col("employee_id").isNotNull())
             .groupBy("employee_id", "ts").agg(F.count(F.lit(1)).alias("n")))
    return merge_intervals(times.select("employee_id", F.col("ts").alias("session_start"),
                                        F.col("ts").alias("session_end"), F.col("n").alias("n_lines")), gap_s)


def merge_intervals(intervals: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Merge an employee's intervals that overlap or lie at most ``gap_s`` apart into sessions."""
    w = Window.partitionBy("employee_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("session_start") > reach + F.make_dt_interval(secs=F.lit(gap_s))),
                    1).otherwise(0)
    marked = intervals.withColumn("new_session", starts)
    numbered = marked.withColumn("session_no", F.sum("new_session").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("employee_id", "session_no")
                    .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                         F.sum("n_lines").cast("bigint").alias("n_lines"))
                    .select("employee_id", "session_start", "session_end", "n_lines"))


SALE_OUTPUTS = {"late_rows": late_rows, "hourly_counts": hourly_partials, "basket_counts": basket_partials,
                "sessions": session_intervals, "refunds": refund_partials}


def sale_line_handler(out: str, outputs=tuple(SALE_OUTPUTS)):
    """foreachBatch handler writing the chosen outputs (late rows, hourly, basket and session partials)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name in outputs:
                write_batch(SALE_OUTPUTS[name](batch), f"{out}/{name}", batch_id)
        finally:
            batch.unpersist()
    return handle


def start_sale_line_streams(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_batch: int | None = None, available_now: bool = True,
                            outputs=tuple(SALE_OUTPUTS)) -> StreamingQuery:
    """Stream landed sale-line files from ``source`` into the chosen output tables under ``out``.

    ``outputs`` picks among ``late_rows``, ``hourly_counts``, ``basket_counts``,
    ``sessions`` and ``refunds``; one query per set of outputs shares a single read of each file.
    """
    stream = stream_files(spark, source, POS_LINE_SCHEMA, max_files_per_batch)
    return start(stream, sale_line_handler(out, tuple(outputs)), checkpoint, available_now)


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/late_rows", LATE_SCHEMA)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, f"{out}/hourly_counts", HOURLY_SCHEMA)
            .groupBy("window_start", "location").agg(F.sum("items_sold").cast("bigint").alias("items_sold")))


def read_basket_combos(spark: SparkSession, out: str) -> DataFrame:
    cats = sorted(set(COMBO_CATEGORIES.values()))
    baskets = (read_batches(spark, f"{out}/basket_counts", BASKET_SCHEMA)
               .groupBy(*BASKET_KEYS).agg(*[F.sum(f"n_cat_{c}").alias(f"n_cat_{c}") for c in cats]))
    combos = F.least(*[F.col(f"n_cat_{c}") for c in cats])
    return (baskets.groupBy(F.to_date("ts").alias("sale_date"), "location")
                   .agg(F.sum(combos).cast("bigint").alias("combos")))


def read_sessions(spark: SparkSession, out: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    return merge_intervals(read_batches(spark, f"{out}/sessions", SESSION_SCHEMA), gap_s)


def read_refund_alerts(spark: SparkSession, out: str, min_lines: int = REFUND_ALERT_LINES) -> DataFrame:
    """Free and refunded lines per store and clock hour so far; ``alert`` when they reach ``min_lines``."""
    return (read_batches(spark, f"{out}/refunds", REFUND_SCHEMA)
            .groupBy("window_start", "location")
            .agg(F.sum("n_zero").cast("bigint").alias("n_zero"), F.sum("n_negative").cast("bigint").alias("n_negative"),
                 F.sum("refund_amount").cast("double").alias("refund_amount"))
            .withColumn("alert", (F.col("n_zero") + F.col("n_negative")) >= F.lit(min_lines)))
