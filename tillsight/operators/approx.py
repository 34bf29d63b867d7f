"""Approximate answers for dashboards: distinct staff counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch; both merge map-side, so a store holding a large share of
the lines still ships one small sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import month_start
from tillsight.operators.baskets import basket_sizes
from tillsight.operators.shifts import shift_spans

# Log2 of the distinct-count sketch's registers. Small groups are counted almost exactly, and a
# sketch stays below 16 KB whatever the data size.
SKETCH_LOG2 = 14
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_employees_by_location_day(lines: DataFrame, registers_log2: int = SKETCH_LOG2) -> DataFrame:
    """Estimated distinct employees per (sale_date, location)."""
    return (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull() & F.col("employee_id").isNotNull())
                 .groupBy(F.to_date("ts").alias("sale_date"), "location")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", registers_log2)).alias("n_employees")))


def approx_basket_size_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile basket size (lines) per location."""
    q = F.percentile_approx("n_lines", [0.5, 0.9, 0.99], accuracy)
    return (basket_sizes(lines).groupBy("location").agg(q.alias("q"))
            .select("location", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_shift_span_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact shift count and approximate median and 90th percentile span per month."""
    q = F.percentile_approx("span_s", [0.5, 0.9], accuracy)
    return (shift_spans(lines).groupBy(month_start("shift_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_shifts"), q.alias("q"))
            .select("month_start", "n_shifts", F.col("q")[0].alias("p50_span_s"), F.col("q")[1].alias("p90_span_s")))


def approx_top_items_by_location(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """Items holding at least ``share`` of a location's lines, with their line counts.

    Counts per (location, item) are grouped with map-side partial counts, so the
    shuffle carries at most one row per pair and partition; that is smaller
    than a frequency sketch per location would be, and the counts are exact,
    well inside the allowed estimate error. Store totals are a window over
    those counts, one row per item text, so the lines are scanned once.
    """
    counts = (lines.where(F.col("location").isNotNull() & F.col("item").isNotNull())
                   .groupBy("location", "item").agg(F.count(F.lit(1)).alias("est_lines")))
    n = F.sum("est_lines").over(Window.partitionBy("location"))
    return (counts.withColumn("n", n)
                  .where(F.col("est_lines") >= F.col("n") * F.lit(share))
                  .select("location", "item", "est_lines"))
