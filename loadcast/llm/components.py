"""Connected components of a link table, by alternating star contraction.

Every node is tied to the smallest node it can reach. Each round points neighbours at the
smallest neighbour, first those above a node, then those below it, until nothing changes. Work
per round is a grouped minimum and an equi-join, so a node with very many links is reduced
before the shuffle and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import Workspace


def _point_upper(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _point_lower(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", "least")).distinct()


def connected(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of ``links`` but the roots; root is the smallest one reachable.

    ``links`` has two columns of one orderable type. Links of a node with itself or with null
    are ignored; without links the result is empty.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = work.keep(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return edges.toDF("node", "root")
        state = new
        following = work.keep(_point_lower(_point_upper(edges)))
        work.drop(edges)
        edges = following
