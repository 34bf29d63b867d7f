"""Daily sale lines of each store for the coming weeks, with a backtest on the latest ones.

A store's forecast for a date is its mean daily lines on that weekday, in which older dates may count less.
How fast they fade is chosen by the error over the four weeks before the period, so a chain with steady sales is
forecast from its whole history and one whose sales move from its recent weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.main_names import store_names
from tillsight.sources.tables import written

#: Weeks after which a date counts half; None: all dates count alike. The first one wins ties.
HALF_LIVES = (None, 26, 8)
FORECAST_DDL = "period STRING, location STRING, sale_date DATE, forecast_lines DOUBLE, actual_lines BIGINT"


def daily_store_lines(lines: DataFrame) -> DataFrame:
    """``location, sale_date, n_lines`` for every store and date with a line, under the store's main spelling."""
    placed = lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
    daily = placed.groupBy("location", F.to_date("ts").alias("sale_date")).agg(F.count(F.lit(1)).alias("n_lines"))
    return (daily.join(store_names(placed), "location").groupBy(F.col("store").alias("location"), "sale_date")
                 .agg(F.sum("n_lines").alias("n_lines")))


def _weight(days_before: int, half_life: int | None) -> float:
    return 1.0 if half_life is None else 0.5 ** (days_before / 7 / half_life)


def _weekday_means(daily: DataFrame, first: dt.date, start: dt.date, half_lives: tuple[int | None, ...]) -> DataFrame:
    """``location, weekday, means``: a weighted mean for each half-life, over all dates from ``first`` until ``start``.

    Dates without lines count as 0, so only the sum of the weights must know them, and that follows from the calendar.
    """
    before = [first + dt.timedelta(days=i) for i in range((start - first).days)]
    age = F.date_diff(F.lit(start), F.col("sale_date"))

    def mean(half_life: int | None) -> Column:
        totals = {}
        for day in before:
            totals[day.weekday()] = totals.get(day.weekday(), 0.0) + _weight((start - day).days, half_life)
        total = F.create_map(*[F.lit(v) for pair in totals.items() for v in pair])[F.col("weekday")]
        weight = F.lit(1.0) if half_life is None else F.pow(F.lit(0.5), age / (7.0 * half_life))
        return F.sum(F.col("n_lines") * weight) / F.any_value(total)

    return (daily.where(F.col("sale_date") < F.lit(start)).withColumn("weekday", F.weekday("sale_date"))
                 .groupBy("location", "weekday").agg(F.array(*[mean(h) for h in half_lives]).alias("means")))


def store_demand_forecast(lines: DataFrame, days: int = 28, half_lives: tuple[int | None, ...] = HALF_LIVES) -> DataFrame:
    """Forecast each store's daily lines for the last ``days`` dates (``backtest``) and the next ones (``plan``).

    Either period is forecast only from lines dated before it, for every store that has one. A store that never sold
    on a weekday is forecast 0 for it. ``actual_lines`` is null in the plan. Without dated lines there are no rows.
    """
    spark = lines.sparkSession
    daily = written(daily_store_lines(lines), "daily-store-lines")
    first, last = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:
        return spark.createDataFrame([], FORECAST_DDL)
    starts = {"trial": last - dt.timedelta(days=2 * days - 1), "backtest": last - dt.timedelta(days=days - 1),
              "plan": last + dt.timedelta(days=1)}
    opened = daily.groupBy("location").agg(F.min("sale_date").alias("first_sale"))
    periods = []
    for period, start in starts.items():
        if start <= first:
            continue  # nothing to forecast from
        dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
        periods.append(opened.where(F.col("first_sale") < F.lit(start))
                             .select(F.lit(period).alias("period"), "location", F.explode(dates).alias("sale_date"))
                             .withColumn("weekday", F.weekday("sale_date"))
                             .join(_weekday_means(daily, first, start, half_lives), ["location", "weekday"], "left"))
    rows = periods[0]
    for more in periods[1:]:
        rows = rows.unionByName(more)
    actual = F.when(F.col("period") != "plan", F.coalesce("n_lines", F.lit(0)))
    rows = written(rows.join(daily, ["location", "sale_date"], "left").select(
        "period", "location", "sale_date", actual.alias("actual_lines"),
        F.coalesce("means", F.array(*[F.lit(0.0)] * len(half_lives))).alias("means")), "store-forecasts")

    errors = {r["period"]: list(r)[1:] for r in rows.where("period != 'plan'").groupBy("period").agg(
        *[F.sum((F.col("means")[i] - F.col("actual_lines")) ** 2) for i in range(len(half_lives))]).collect()}
    chosen = F.lit(0)
    for period, trial in (("backtest", "trial"), ("plan", "backtest")):
        own = errors.get(trial, [0.0])
        chosen = F.when(F.col("period") == period, own.index(min(own))).otherwise(chosen)
    return rows.where("period != 'trial'").select(
        "period", "location", "sale_date", F.get("means", chosen).alias("forecast_lines"), "actual_lines")
