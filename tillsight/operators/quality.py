"""Checks on loaded sale lines: profiles, off-grid times, unknown items, repeats, late arrivals.

Joins against the menu run after the sale lines are pre-aggregated to one row
per distinct key, so the join input is small whatever the table size; the menu
side is a fixed-size table that Spark broadcasts by its measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import exact_sum, folded_text, month_start, nfc_text, quarter_hour_floor, seconds_between
from tillsight.schema import BASKET_KEYS, POS_LINE_COLUMNS, TRANSACTION_COLUMNS

LATE_AFTER_HOURS = 2


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_null, n_distinct``.

    Each column is grouped by itself: it is read alone and combined before the shuffle, where one
    aggregate of all distinct counts would copy every row once per column.
    """
    parts = [df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                    F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                    F.count("v").alias("n_distinct")).select(F.lit(c).alias("column_name"), "*")
             for c in columns or df.columns]
    return reduce(DataFrame.unionByName, parts)


def pos_column_profile(lines: DataFrame) -> DataFrame:
    """Null and distinct counts of the nine sale-line columns."""
    return column_profile(lines, POS_LINE_COLUMNS)


def off_grid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose time is off the quarter-hour grid, with the grid time below it."""
    grid = quarter_hour_floor("ts")
    return (lines.where(F.col("ts").isNotNull())
                 .select("ts", "location", "employee_id", "source_file", grid.alias("grid_ts"))
                 .where(F.col("ts") != F.col("grid_ts")))


def unknown_item_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines per item id that is null or not on the menu, with first and last sale."""
    per_id = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                          F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_id.join(menu.select("item_id"), "item_id", "left_anti")


def item_text_mismatches(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Receipt texts that differ from the menu name of their item id (exact comparison)."""
    pairs = (lines.where(F.col("item_id").isNotNull() & F.col("item").isNotNull())
                  .groupBy("item_id", "item").agg(F.count(F.lit(1)).alias("n_lines")))
    names = menu.select("item_id", F.col("item").alias("menu_item"))
    return (pairs.join(names, "item_id")
                 .where(F.col("item") != F.col("menu_item"))
                 .select("item_id", "item", "menu_item", "n_lines"))


def namesake_employees(lines: DataFrame) -> DataFrame:
    """Names (as stored) used by two or more employee ids, with the ids ascending."""
    pairs = (lines.where(F.col("employee_id").isNotNull() & F.col("employee_name").isNotNull())
                  .select("employee_name", "employee_id").distinct())
    return (pairs.groupBy("employee_name")
                 .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("employee_id")).alias("employee_ids"))
                 .where(F.col("n_ids") >= 2))


def repeated_pos_rows(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in all nine columns (null equals null), with their size.

    Few lines have a copy, so they are shuffled before they are counted: counting where they are read would hold
    nearly all lines of a file in memory.
    """
    return (lines.repartition(*POS_LINE_COLUMNS).groupBy(*POS_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
                 .where(F.col("n_copies") > 1))


def reloaded_till_files(lines: DataFrame) -> DataFrame:
    """Till files loaded on more than one arrival date, with the size of each side and unmatched rows.

    A load is a file's rows that arrived on one date. ``n_unmatched`` counts
    rows of later loads with no equal row (the seven till columns, null equal
    to null) in the first load, so zero means the file was loaded again as it
    was. Only reloaded files, found from a one-row-per-file summary, reach the
    comparison: one grouping by file and till columns (where nulls group
    together) counts each distinct row in the first and in later loads.
    """
    dated = lines.select("source_file", F.to_date("ingested_at").alias("load_date"), *TRANSACTION_COLUMNS)
    per_load = dated.groupBy("source_file", "load_date").agg(F.count(F.lit(1)).alias("n_rows"))
    per_file = (per_load.groupBy("source_file")
                        .agg(F.count(F.lit(1)).alias("n_loads"), F.min("load_date").alias("first_load_date"),
                             F.max("load_date").alias("last_load_date"),
                             F.min_by("n_rows", "load_date").alias("first_rows"), F.sum("n_rows").alias("all_rows"))
                        .where(F.col("n_loads") > 1))
    stats = ["source_file", "n_loads", "first_load_date", "last_load_date", "first_rows", "all_rows"]
    first = F.col("load_date") == F.col("first_load_date")
    per_row = (dated.join(per_file, "source_file")
                    .groupBy(*stats, *TRANSACTION_COLUMNS)
                    .agg(F.count_if(first).alias("in_first"), F.count_if(~first).alias("in_later")))
    unmatched = F.sum(F.when(F.col("in_first") == 0, F.col("in_later")).otherwise(F.lit(0)))
    return (per_row.groupBy(*stats).agg(unmatched.cast("bigint").alias("n_unmatched"))
                   .select("source_file", "n_loads", "first_load_date", "last_load_date", "first_rows",
                           (F.col("all_rows") - F.col("first_rows")).alias("reloaded_rows"), "n_unmatched"))


def is_late(ts="ts", ingested_at="ingested_at", hours: int = LATE_AFTER_HOURS):
    """True when the row arrived more than ``hours`` after its sale time (exact to the microsecond)."""
    return F.col(ts).isNotNull() & (F.col(ingested_at) > F.col(ts) + F.make_dt_interval(hours=F.lit(hours)))


def late_arrival_summary(lines: DataFrame) -> DataFrame:
    """Per arrival date: rows, rows over two hours late and the largest delay in seconds."""
    return (lines.groupBy(F.to_date("ingested_at").alias("ingest_date"))
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(is_late()).alias("n_late"),
                      F.max(seconds_between("ts", "ingested_at")).alias("max_delay_s")))


def refunds_by_location_month(lines: DataFrame) -> DataFrame:
    """Free and refunded lines per location and month, with the refunded amount."""
    price = F.col("price")
    return (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull() & price.isNotNull())
                 .groupBy("location", month_start("ts").alias("month_start"))
                 .agg(F.count_if(price == 0).alias("n_zero"), F.count_if(price < 0).alias("n_negative"),
                      exact_sum(F.when(price < 0, price).otherwise(F.lit(0.0))).alias("refund_amount"))
                 .where((F.col("n_zero") + F.col("n_negative")) > 0))


def employee_refund_rates(lines: DataFrame) -> DataFrame:
    """Per employee and month: lines, free and refunded lines, refunded amount and their share of the lines.

    Every employee-month with lines is listed, so the share has its
    denominator; a line without a price counts as a line but neither free nor
    refunded.
    """
    price = F.col("price")
    n_refund = F.count_if(price <= 0)
    return (lines.where(F.col("ts").isNotNull() & F.col("employee_id").isNotNull())
                 .groupBy("employee_id", month_start("ts").alias("month_start"))
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(price == 0).alias("n_zero"),
                      F.count_if(price < 0).alias("n_negative"),
                      exact_sum(F.when(price < 0, price).otherwise(F.lit(0.0))).alias("refund_amount"),
                      (n_refund / F.count(F.lit(1))).alias("refund_share")))


def off_menu_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales of menu items before their introduction or after their retirement.

    Lines are first reduced to one row per (item, location, date), then matched
    against the menu dates.
    """
    daily = (lines.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
                  .groupBy("item_id", "location", F.to_date("ts").alias("sale_date"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")))
    dates = menu.select("item_id", "introduced_on", "retired_on")
    off = (F.col("sale_date") < F.col("introduced_on")) | (
        F.col("retired_on").isNotNull() & (F.col("sale_date") > F.col("retired_on")))
    return (daily.join(dates, "item_id").where(off)
                 .groupBy("item_id", "location")
                 .agg(F.sum("n").cast("bigint").alias("n_lines"), F.min("lo").alias("first_ts"),
                      F.max("hi").alias("last_ts")))


def location_key(location) -> F.Column:
    """Store name folded for matching: trimmed, inner spaces collapsed, lower case."""
    return folded_text(location)


def location_variants(lines: DataFrame) -> DataFrame:
    """Store spellings that fold to the same key, with lines per spelling and the key's main spelling.

    Only keys written in more than one way are listed. The main spelling is the
    most frequent one (ties to the smallest text). Windows over the per-spelling
    counts, one row per spelling, keep it to one scan of the lines.
    """
    per_text = (lines.where(F.col("location").isNotNull())
                     .groupBy(location_key("location").alias("location_key"), "location")
                     .agg(F.count(F.lit(1)).alias("n_lines")))
    key = Window.partitionBy("location_key")
    best = F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("location").alias("text"))).over(key)
    return (per_text.withColumn("n_spellings", F.count(F.lit(1)).over(key))
                    .where(F.col("n_spellings") > 1)
                    .select("location_key", "location", best["text"].alias("canonical_location"), "n_lines"))


def canonical_location_counts(lines: DataFrame) -> DataFrame:
    """Lines per store after folding case and spacing variants onto the main spelling."""
    per_text = (lines.where(F.col("location").isNotNull())
                     .groupBy(location_key("location").alias("location_key"), "location")
                     .agg(F.count(F.lit(1)).alias("n_lines")))
    best = F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("location").alias("text")))
    return (per_text.groupBy("location_key")
                    .agg(best.alias("best"), F.sum("n_lines").cast("bigint").alias("items_sold"),
                         F.count(F.lit(1)).alias("n_spellings"))
                    .select(F.col("best.text").alias("location"), "items_sold", "n_spellings"))


def menu_item_popularity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines and revenue per menu item id with its menu name, whatever the receipt text says.

    ``rank`` orders items by lines (1 + items with strictly more lines).
    """
    per_id = (lines.where(F.col("item_id").isNotNull())
                   .groupBy("item_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                           F.coalesce(exact_sum("price"), F.lit(0.0)).alias("revenue")))
    named = per_id.join(menu.select("item_id", "item", "menu_group"), "item_id")
    return (named.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n_lines"))))
                 .select("item_id", "item", "menu_group", "n_lines", "revenue", "rank"))


def employee_name_spellings(lines: DataFrame) -> DataFrame:
    """Every stored spelling of each employee id's name, with lines per spelling.

    ``name_key`` folds Unicode form (NFC), spacing and case; ``main_name`` is the
    id's most frequent spelling (ties to the smallest text), the candidate for
    the directory name. ``n_keys`` above one means the id was typed as names
    that differ by more than form, spacing or case. Lines are first counted per
    (id, spelling), so the text helper and the per-id step see one row per
    spelling, however many lines an id has; the per-id figures are windows
    over those rows, so the lines are scanned once.
    """
    per_text = (lines.where(F.col("employee_id").isNotNull() & F.col("employee_name").isNotNull())
                     .groupBy("employee_id", "employee_name").agg(F.count(F.lit(1)).alias("n_lines"))
                     .withColumn("name_key", folded_text(nfc_text("employee_name"))))
    by_id = Window.partitionBy("employee_id")
    best = F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("employee_name").alias("text"))).over(by_id)
    return per_text.select("employee_id", "employee_name", "name_key", "n_lines", best["text"].alias("main_name"),
                           F.count(F.lit(1)).over(by_id).alias("n_spellings"),
                           F.size(F.collect_set("name_key").over(by_id)).cast("bigint").alias("n_keys"))


def basket_price_check(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Baskets whose charged total differs from the list prices of their items.

    A basket is checked only when every line has a price and a menu item id;
    baskets with unknown items or missing prices are left to the load checks.
    Totals are exact decimal sums, so a basket differs only when a charged
    price really differs from the list price (promotion, refund or a mistyped
    price); ``n_off_price`` counts those lines. The menu is a fixed-size table
    joined map-side, so lines shuffle once, on the basket key.
    """
    dec = "decimal(38,9)"
    priced = (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull() & F.col("employee_id").isNotNull())
                   .select(*BASKET_KEYS, "item_id", "price")
                   .join(menu.select("item_id", "base_price"), "item_id", "left"))
    price, listed = F.col("price"), F.col("base_price")
    per_basket = (priced.groupBy(*BASKET_KEYS)
                        .agg(F.count(F.lit(1)).alias("n_lines"),
                             F.count_if(price.isNull() | listed.isNull()).alias("n_unpriced"),
                             F.sum(price.cast(dec)).alias("charged"), F.sum(listed.cast(dec)).alias("list"),
                             F.count_if(price != listed).alias("n_off_price")))
    return (per_basket.where((F.col("n_unpriced") == 0) & (F.col("charged") != F.col("list")))
                      .select(*BASKET_KEYS, "n_lines", F.col("charged").cast("double").alias("charged_total"),
                              F.col("list").cast("double").alias("list_total"),
                              (F.col("charged") - F.col("list")).cast("double").alias("difference"),
                              "n_off_price"))
