"""Employee identity clusters: ids and names linked through shared sale lines.

The clusters are the connected components of the graph of employee ids and names, over links of
any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.components import connected_components


def identity_clusters(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``employee_id, cluster_id, cluster_ids, cluster_names`` per distinct employee id.

    ``cluster_id`` is the smallest id of the component. Ids never seen with a
    name form clusters of their own with no names.
    """
    seen = lines.where(F.col("employee_id").isNotNull()).select("employee_id", "employee_name").distinct()
    # Ids sort before names, so a component is named by its smallest id.
    an_id = F.struct(F.lit(0).alias("kind"), F.col("employee_id").alias("id"), F.lit("").alias("name"))
    a_name = F.struct(F.lit(1).alias("kind"), F.lit(0).cast("long").alias("id"), F.col("employee_name").alias("name"))
    edges = seen.select(an_id.alias("a"), F.when(F.col("employee_name").isNull(), an_id).otherwise(a_name).alias("b"))
    nodes = connected_components(edges).select("node.*", F.col("component.id").alias("cluster_id"))
    sizes = nodes.groupBy("cluster_id").agg(F.count_if(F.col("kind") == 0).alias("cluster_ids"),
                                            F.count_if(F.col("kind") == 1).alias("cluster_names"))
    return (nodes.where("kind = 0").join(sizes, "cluster_id")
            .select(F.col("id").alias("employee_id"), "cluster_id", "cluster_ids", "cluster_names"))
