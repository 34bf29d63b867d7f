"""One name for each store and employee, from the spellings that the tills recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import folded_text
from tillsight.sources.tables import written


def _most_frequent(text: str) -> Column:
    """Of counted texts the one on the most lines, as field ``text``; ties go to the smallest in binary order."""
    return F.min(F.struct((-F.col("n_lines")).alias("fewer"), F.col(text).alias("text")))


def text_counts(lines: DataFrame) -> DataFrame:
    """``location, employee_id, employee_name, n_lines``: lines per location text, and lines per name of each employee id.

    One pass counts both. A row has nulls in the columns that it doesn't count by, so there are as many rows as
    location texts and employee names together, not one for each pair.
    """
    names = ["employee_id", "employee_name"]
    return lines.groupingSets([["location"], names], "location", *names).agg(F.count(F.lit(1)).alias("n_lines"))


def store_names(lines: DataFrame, n_lines: str = "1") -> DataFrame:
    """``location, store``: for each location text the spelling that most lines of that store carry.

    Texts that differ only in case or white space are one store. Lines are counted per text first, so the
    choice among spellings sees one row for each. ``n_lines`` is how many lines a row stands for.
    """
    per_text = lines.where(F.col("location").isNotNull()).groupBy("location").agg(F.sum(F.expr(n_lines)).alias("n_lines"))
    best = _most_frequent("location").over(Window.partitionBy(folded_text("location")))
    return per_text.select("location", best["text"].alias("store"))


def employee_names(lines: DataFrame, n_lines: str = "1") -> DataFrame:
    """``employee_id, main_name``: the name on most lines of each employee id that has one, as stored.

    ``n_lines`` is how many lines a row stands for.
    """
    return (lines.where(F.col("employee_id").isNotNull() & F.col("employee_name").isNotNull())
                 .groupBy("employee_id", "employee_name").agg(F.sum(F.expr(n_lines)).alias("n_lines"))
                 .groupBy("employee_id").agg(_most_frequent("employee_name")["text"].alias("main_name")))


def uniform_names(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Sale lines with one spelling for each store, menu item and employee; no line is dropped or added.

    An item is named as on the menu. A line without an employee id, or with an item id that isn't on the menu, keeps
    its text. An employee without any recorded name has none.

    The counts behind the names are written first: the lines are read once for them, and Spark knows how small they
    are, so it can send the names to the lines instead of shuffling every line by store and by employee.
    """
    counts = written(text_counts(lines), "text-counts")
    named = (lines.join(store_names(counts, "n_lines"), "location", "left")
                  .join(employee_names(counts, "n_lines"), "employee_id", "left")
                  .join(menu.select("item_id", F.col("item").alias("menu_name")), "item_id", "left"))
    columns = {"location": F.col("store"), "item": F.coalesce("menu_name", "item"),
               "employee_name": F.when(F.col("employee_id").isNull(), F.col("employee_name")).otherwise(F.col("main_name"))}
    return named.select(*[columns.get(c, F.col(c)).alias(c) for c in lines.columns])
