"""Daily store, hourly staffing and monthly item sales summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import exact_sum, folded_text, month_start


def daily_location_sales(lines: DataFrame) -> DataFrame:
    """Per (sale_date, location): lines, baskets, revenue and employees on duty.

    Three grouping steps replace three distinct counts: lines fold to baskets
    ``(date, location, employee, ts)``, baskets to employees, employees to the
    store-day. Each step combines map-side, so each shuffle carries fewer rows
    than the last and a busy store is spread over many tasks until the end.
    """
    base = lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
    per_basket = (base.groupBy(F.to_date("ts").alias("sale_date"), "location", "employee_id", "ts")
                      .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(38,9)")).alias("rev")))
    per_employee = (per_basket.groupBy("sale_date", "location", "employee_id")
                              .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"),
                                   F.count(F.lit(1)).alias("baskets")))
    return (per_employee.groupBy("sale_date", "location")
                        .agg(F.sum("n").cast("bigint").alias("n_lines"),
                             F.coalesce(F.sum(F.when(F.col("employee_id").isNotNull(), F.col("baskets"))),
                                        F.lit(0)).cast("bigint").alias("n_baskets"),
                             F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("revenue"),
                             F.count("employee_id").alias("n_employees")))


def staffing_by_location_hour(lines: DataFrame) -> DataFrame:
    """Per (location, hour of day): days with lines, staff-hours, lines, average staff and lines per staff-hour.

    Staff in a date-hour are the distinct employees who rang a line at the
    store in it. Lines fold to (store, date, hour, employee), those to the
    date-hour and those to the hour of day, each step combining map-side. A
    date-hour whose lines have no employee adds lines but no staff.
    """
    per_employee = (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
                         .groupBy("location", F.to_date("ts").alias("sale_date"), F.hour("ts").alias("hour"),
                                  "employee_id")
                         .agg(F.count(F.lit(1)).alias("n")))
    per_date_hour = (per_employee.groupBy("location", "sale_date", "hour")
                                 .agg(F.count("employee_id").alias("n_staff"), F.sum("n").alias("n")))
    staff_hours = F.sum("n_staff").cast("bigint")
    return (per_date_hour.groupBy("location", "hour")
                         .agg(F.count(F.lit(1)).alias("n_days"), staff_hours.alias("staff_hours"),
                              F.sum("n").cast("bigint").alias("n_lines"))
                         .withColumn("avg_staff", F.col("staff_hours") / F.col("n_days"))
                         .withColumn("lines_per_staff_hour", F.try_divide(F.col("n_lines"), F.col("staff_hours"))))


def item_revenue_by_month(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Per (month_start, item_id): lines and revenue, named and grouped from the menu.

    Aggregates first and joins the small result to the menu.
    """
    monthly = (lines.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
                    .groupBy(month_start("ts").alias("month_start"), "item_id")
                    .agg(F.count(F.lit(1)).alias("n_lines"),
                         F.coalesce(exact_sum("price"), F.lit(0.0)).alias("revenue")))
    return (monthly.join(menu.select("item_id", "item", "menu_group"), "item_id", "left")
                   .select("month_start", "item_id", "item", "menu_group", "n_lines", "revenue"))


# First hour of each daypart, in the order of the day; the last one runs past midnight.
DAYPARTS = {"breakfast": 6, "lunch": 11, "dinner": 16, "late": 21}


def item_mix_by_daypart(lines: DataFrame, menu: DataFrame, dayparts: dict[str, int] = DAYPARTS) -> DataFrame:
    """Lines of each menu group per store and daypart, and their share of the store's daypart.

    Lines are counted per store, hour and item before the menu is joined.
    """
    part, *later = dayparts
    daypart = F.when(F.col("hour") < dayparts[part], [part, *later][-1])
    for name in reversed(later):
        daypart = daypart.when(F.col("hour") >= dayparts[name], name)
    counts = (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
              .groupBy("location", F.hour("ts").alias("hour"), "item_id").agg(F.count(F.lit(1)).alias("n")))
    groups = (counts.join(menu.select("item_id", "menu_group"), "item_id")
              .groupBy("location", daypart.otherwise(part).alias("daypart"), "menu_group")
              .agg(F.sum("n").alias("n_lines")))
    whole = Window.partitionBy("location", "daypart")
    return groups.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(whole))


def unusual_store_days(lines: DataFrame) -> DataFrame:
    """Days on which a store sold under half or over twice the lines usual for it on that weekday.

    Spellings of a store that differ in case or white space count as one. Days without lines count
    as zero from the store's first day to its last.
    """
    spelled = (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
               .groupBy("location", F.to_date("ts").alias("sale_date")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("store", folded_text("location")))
    totals = spelled.groupBy("store", "location").agg(F.sum("n").alias("n"))
    names = totals.groupBy("store").agg(F.min_by("location", F.struct(-F.col("n"), F.col("location"))).alias("name"))
    days = spelled.groupBy("store", "sale_date").agg(F.sum("n").alias("n_lines"))
    span = days.groupBy("store").agg(F.explode(F.sequence(F.min("sale_date"), F.max("sale_date"))).alias("sale_date"))
    filled = span.join(days, ["store", "sale_date"], "left").na.fill(0, ["n_lines"])
    usual = F.median("n_lines").over(Window.partitionBy("store", F.dayofweek("sale_date")))
    kind = F.when(F.col("n_lines") * 2 < F.col("usual_lines"), "low").when(F.col("n_lines") > F.col("usual_lines") * 2, "high")
    return (filled.withColumn("usual_lines", usual).withColumn("kind", kind).where(F.col("kind").isNotNull())
            .join(names, "store").select(F.col("name").alias("location"), "sale_date", "n_lines", "usual_lines", "kind"))
