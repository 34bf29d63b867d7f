"""Connected components of graphs of any shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node of an edge list the smallest node that it reaches.

    Returns ``node`` and ``component``. Both ends must have the same, orderable type; edges with a
    null end are left out, and an edge from a node to itself names a component of one.

    Every round hangs each node's larger neighbours, then its smaller ones, under the smallest of
    them. Paths shrink by a constant factor or better, so the rounds follow the logarithm of the
    longest path. A node with very many neighbours is reduced to a minimum before any shuffle, and the
    joins back can be split where a node is hot. Each round is checkpointed to the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    stars, before = pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m")).select("of", F.least("of", "m").alias("m"))
        large = both.where("v > u").join(least, F.col("u") == F.col("of")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("of")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        stars = small.select("col.*").where("u != v").distinct().checkpoint()
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return nodes.join(stars, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("v", "node").alias("component"))
