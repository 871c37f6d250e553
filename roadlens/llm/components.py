"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node passes the smallest
neighbour on to its larger neighbours, then to its smaller ones. Each step is an
aggregate and a join, so a node with very many links is pre-aggregated and its
links stay spread over tasks. Links never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.staging import staged


def _links(df: DataFrame, large: F.Column, small: F.Column) -> DataFrame:
    return df.select(large.alias("a"), small.alias("b")).where("a != b").distinct()


def _to_smallest(links: DataFrame, both_ways: DataFrame, keep: str) -> DataFrame:
    smallest = both_ways.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    reach = both_ways.where(keep).join(smallest, "a")
    return reach


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """links(a, b) of longs -> node, component (the smallest node reachable), for every node that has a link."""
    now = staged(spark, _links(links, F.greatest("a", "b"), F.least("a", "b")), "links")
    seen = None
    while True:
        # Larger neighbours of each node move to the node's smallest neighbour.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        reach = _to_smallest(now, both, "b > a")
        large = staged(spark, _links(reach, F.col("b"), F.col("least")), "links-large")
        # Smaller neighbours, and the node itself, move to the smallest one.
        reach = _to_smallest(large, large, "b < a")
        now = staged(spark, reach.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x"))
                     .select(F.col("x.b").alias("a"), F.col("x.least").alias("b")).where("a != b").distinct(), "links-small")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
