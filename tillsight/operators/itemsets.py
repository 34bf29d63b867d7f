"""Menu items that customers buy together: frequent itemsets of any size.

Baskets are first reduced to the distinct sets of items in them, each with its number of baskets: a chain sells
billions of baskets but few kinds of them. Itemsets then grow item by item. Every subset of a frequent set is
frequent too, so each step only extends the sets that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.schema import BASKET_KEYS
from tillsight.sources.tables import written

ITEMSET_DDL = "item_ids ARRAY<BIGINT>, items ARRAY<STRING>, n_baskets BIGINT, support DOUBLE, lift DOUBLE"


def basket_kinds(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """``items, n_baskets``: each distinct set of menu items found in a basket, ascending, and how often it occurs."""
    keyed = lines.select(*BASKET_KEYS, "item_id").dropna()
    return (keyed.join(menu.select("item_id"), "item_id", "left_semi")
                 .groupBy(*BASKET_KEYS).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
                 .groupBy("items").agg(F.count(F.lit(1)).alias("n_baskets")))


def combo_meal_candidates(lines: DataFrame, menu: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of two or more menu items that at least ``min_support`` of the baskets hold.

    ``support`` is that share and ``lift`` the support divided by what it would be if the items were bought
    independently: candidates for a combo meal have a lift well above 1. Baskets without a menu item don't count, nor
    do quantities within a basket. Only the frequent single items come to the Spark driver; there are at most the mean
    basket size divided by ``min_support`` of them.
    """
    if not min_support > 0:
        raise ValueError("min_support must be positive")
    spark = lines.sparkSession
    kinds = written(basket_kinds(lines, menu), "basket-kinds")
    total = kinds.agg(F.sum("n_baskets")).first()[0]
    if not total:
        return spark.createDataFrame([], ITEMSET_DDL)
    frequent = F.col("n_baskets") / total >= min_support
    single = (kinds.select(F.explode("items").alias("item_id"), "n_baskets").groupBy("item_id")
                   .agg(F.sum("n_baskets").alias("n_baskets")).where(frequent)
                   .join(menu.select("item_id", "item"), "item_id").orderBy("item_id").collect())
    if not single:
        return spark.createDataFrame([], ITEMSET_DDL)
    names = F.create_map(*[F.lit(v) for r in single for v in (r["item_id"], r["item"])])
    shares = F.create_map(*[F.lit(v) for r in single for v in (r["item_id"], r["n_baskets"] / total)])

    kept = F.array_intersect("items", F.array(*[F.lit(r["item_id"]) for r in single]))
    sets = (kinds.select(kept.alias("rest"), "n_baskets").groupBy("rest").agg(F.sum("n_baskets").alias("n_baskets"))
                 .select(F.array().cast("array<bigint>").alias("item_ids"), "rest", "n_baskets"))
    found = spark.createDataFrame([], "item_ids ARRAY<BIGINT>, n_baskets BIGINT")
    for size in range(1, len(single) + 1):
        # Each set takes in one more of its basket's later items, so that no set is counted twice.
        grown = sets.select("item_ids", "n_baskets", "rest", F.posexplode("rest").alias("at", "item_id")).select(
            F.concat("item_ids", F.array("item_id")).alias("item_ids"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n_baskets")
        if size > 1:
            level = written(grown.groupBy("item_ids").agg(F.sum("n_baskets").alias("n_baskets")).where(frequent), "itemsets")
            if level.isEmpty():
                break
            found = found.unionByName(level)
            grown = grown.join(level.select("item_ids"), "item_ids", "left_semi")
        sets = written(grown.where(F.size("rest") > 0), "open-itemsets")
    support = F.col("n_baskets") / total
    expected = F.aggregate("item_ids", F.lit(1.0), lambda share, i: share * shares[i])
    return found.select("item_ids", F.transform("item_ids", lambda i: names[i]).alias("items"), "n_baskets",
                        support.alias("support"), (support / expected).alias("lift"))
