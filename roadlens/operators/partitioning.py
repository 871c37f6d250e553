"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_few(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan yields fewer partitions than the cluster has cores.

    A few large files with few row groups give few scan tasks; spreading them
    before heavy per-row work (explode, parsing) keeps every core busy. On a
    large input with many files this is a no-op, so no shuffle is added there.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
