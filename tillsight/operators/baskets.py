"""Baskets and combo meals.

A basket is the lines one employee rang at one location at one time. A combo is
one burger, one fry and one beverage (drink and shake pooled), so a basket holds
as many combos as its scarcest category. Baskets are grouped once with one
conditional count per category, a single shuffle with map-side partial counts;
basket keys are fine-grained, so a busy store spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import month_start
from tillsight.schema import BASKET_KEYS, COMBO_CATEGORIES, COMBO_CATEGORY_NAMES


def category_of(item_id: Column, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> Column:
    """Combo category of an item id; null for a null id or an id not in ``mapping``."""
    expr = None
    for item, category in mapping.items():
        expr = (F.when(item_id == F.lit(item), F.lit(category)) if expr is None
                else expr.when(item_id == F.lit(item), F.lit(category)))
    return expr.cast("bigint")


def categorize_items(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> DataFrame:
    """``ts, location, item_id, employee_id, category`` for every line."""
    return lines.select("ts", "location", "item_id", "employee_id",
                        category_of(F.col("item_id"), mapping).alias("category"))


def filter_location_month(lines: DataFrame, location: str = "State Street", month: int = 4,
                          year: int | None = None) -> DataFrame:
    """Lines of one location (exact text) in one calendar month, of any year unless ``year``.

    The location equality reaches the Parquet scan. With a year the month
    becomes a timestamp range, which also prunes row groups.
    """
    cond = F.col("location") == F.lit(location)
    if year is None:
        cond = cond & (F.month("ts") == F.lit(month))
    else:
        start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        cond = cond & (F.col("ts") >= start) & (F.col("ts") < F.add_months(F.to_date(start), 1).cast("timestamp_ntz"))
    return lines.where(cond & F.col("ts").isNotNull())


def _basket_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull()
                       & F.col("employee_id").isNotNull())


def basket_category_counts(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> DataFrame:
    """Lines per basket and category; uncategorized lines are ignored."""
    return (_basket_lines(lines)
            .select(*BASKET_KEYS, category_of(F.col("item_id"), mapping).alias("category"))
            .where(F.col("category").isNotNull())
            .groupBy(*BASKET_KEYS, "category")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def _category_count_columns(mapping: Mapping[int, int]) -> list[Column]:
    category = category_of(F.col("item_id"), mapping)
    return [F.count_if(category == F.lit(c)).alias(f"n_cat_{c}") for c in sorted(set(mapping.values()))]


def basket_summary(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> DataFrame:
    """Per basket with a categorized line: ``n_categories`` and ``min_items``.

    Computed in one grouping with one conditional count per category rather
    than grouping by category first and again by basket.
    """
    cats = sorted(set(mapping.values()))
    counts = [F.col(f"n_cat_{c}") for c in cats]
    n_categories = sum((F.when(c > 0, 1).otherwise(0) for c in counts), F.lit(0)).cast("bigint")
    min_items = F.least(*[F.when(c > 0, c) for c in counts]) if len(counts) > 1 else F.when(counts[0] > 0, counts[0])
    return (_basket_lines(lines)
            .groupBy(*BASKET_KEYS)
            .agg(*_category_count_columns(mapping))
            .select(*BASKET_KEYS, n_categories.alias("n_categories"), min_items.alias("min_items"))
            .where(F.col("n_categories") > 0))


def complete_baskets(summary: DataFrame, n_required: int = 3) -> DataFrame:
    """Baskets holding every required category."""
    return summary.where(F.col("n_categories") == F.lit(n_required))


def basket_combos(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Per basket: ``combos``, the smallest category count (0 when a category is missing).

    ``keep`` names extra columns that are constant within a basket (derived from
    the basket keys, such as ``month``) to carry along.
    """
    cats = sorted(set(mapping.values()))
    combos = F.least(*[F.col(f"n_cat_{c}") for c in cats]) if len(cats) > 1 else F.col(f"n_cat_{cats[0]}")
    return (_basket_lines(lines)
            .groupBy(*BASKET_KEYS, *keep)
            .agg(*_category_count_columns(mapping))
            .select(*BASKET_KEYS, *keep, combos.cast("bigint").alias("combos")))


def combo_total(lines: DataFrame, location: str = "State Street", month: int = 4,
                year: int | None = None, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> DataFrame:
    """One row, ``combos``: combo meals at one location in one month (0 when none)."""
    baskets = basket_combos(filter_location_month(lines, location, month, year), mapping)
    return baskets.agg(F.coalesce(F.sum("combos"), F.lit(0)).cast("bigint").alias("combos"))


def combo_totals_by_location_month(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> DataFrame:
    """Combo meals for every (location, month of ts) with a line; months of all years pool.

    Lines without an employee still mark their (location, month) as present
    but belong to no basket, so they add 0.
    """
    cats = sorted(set(mapping.values()))
    combos = F.least(*[F.col(f"n_cat_{c}") for c in cats]) if len(cats) > 1 else F.col(f"n_cat_{cats[0]}")
    per_basket = (lines.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
                       .groupBy(*BASKET_KEYS)
                       .agg(*_category_count_columns(mapping))
                       .select("location", F.month("ts").alias("month"),
                               F.when(F.col("employee_id").isNotNull(), combos).otherwise(0).alias("combos")))
    return (per_basket.groupBy("location", "month")
                      .agg(F.sum("combos").cast("bigint").alias("combos")))


def near_combo_baskets(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES,
                       names: Mapping[int, str] = COMBO_CATEGORY_NAMES) -> DataFrame:
    """Per location and calendar month: baskets, baskets one category short of a combo, and which one.

    A near-combo basket holds exactly two of the three combo categories;
    ``missing_<category>`` counts those lacking that category. Categories are
    counted per basket in one grouping, then baskets per store and month.
    """
    cats = sorted(set(mapping.values()))
    present = {c: F.col(f"n_cat_{c}") > 0 for c in cats}
    near = sum((p.cast("int") for p in present.values()), F.lit(0)) == len(cats) - 1
    per_basket = (_basket_lines(lines).groupBy(*BASKET_KEYS).agg(*_category_count_columns(mapping))
                  .withColumn("near", near))
    missing = [F.count_if(F.col("near") & ~present[c]).alias(f"missing_{names[c]}") for c in cats]
    return (per_basket.groupBy("location", month_start("ts").alias("month_start"))
                      .agg(F.count(F.lit(1)).alias("n_baskets"), F.count_if("near").alias("n_near_combo"), *missing))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """``(n_lines, n_baskets)``: how many baskets have each number of lines."""
    return (_basket_lines(lines).groupBy(*BASKET_KEYS).agg(F.count(F.lit(1)).alias("n_lines"))
            .groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_baskets")))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """``(location, n_lines)`` per basket; the input of basket-size quantiles."""
    return _basket_lines(lines).groupBy(*BASKET_KEYS).agg(F.count(F.lit(1)).alias("n_lines")) \
        .select("location", "n_lines")


def employee_combo_rate(lines: DataFrame, mapping: Mapping[int, int] = COMBO_CATEGORIES) -> DataFrame:
    """Per employee and month: baskets, those that complete a combo, and their share."""
    complete = F.lit(True)
    for c in sorted(set(mapping.values())):
        complete = complete & (F.col(f"n_cat_{c}") > 0)
    per_basket = (_basket_lines(lines).groupBy(*BASKET_KEYS).agg(*_category_count_columns(mapping))
                  .withColumn("complete", complete))
    return (per_basket.groupBy("employee_id", month_start("ts").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_baskets"), F.count_if("complete").alias("n_combo_baskets"))
            .withColumn("combo_rate", F.col("n_combo_baskets") / F.col("n_baskets")))
