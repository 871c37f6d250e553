"""Statistics that Spark lacks as a single built-in, built from built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def guarded_corr(a, b) -> Column:
    """Sample Pearson correlation; NULL for fewer than two rows or a constant side.

    Spark's `corr` raises on a zero variance under ANSI mode.
    """
    ac = F.col(a) if isinstance(a, str) else a
    bc = F.col(b) if isinstance(b, str) else b
    return F.try_divide(F.covar_samp(ac, bc), F.stddev_samp(ac) * F.stddev_samp(bc))


def nearest_rank(df: DataFrame, keys: list[str], value: str, q: float, name: str) -> DataFrame:
    """Exact nearest-rank quantile per group: the smallest v with at least q of the values <= v.

    Aggregates to a per-group histogram of distinct values first (partially
    combined, so hot groups are cheap), then runs a cumulative window over the
    histogram only.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    hist = hist.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_n", F.sum("_c").over(w_all))
    need = F.ceil(F.lit(q) * F.col("_n") - F.lit(1e-9))
    return hist.where(F.col("_cum") >= need).groupBy(*keys).agg(F.min(value).alias(name))


def nth_greatest(df: DataFrame, keys: list[str], value: str, n: int, name: str) -> DataFrame:
    """The n-th greatest value per group, equal values counting separately; groups with fewer values are absent.

    As in `nearest_rank`, a histogram of distinct values is all that is sorted.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    down = Window.partitionBy(*keys).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hist.withColumn("_upto", F.sum("_c").over(down)).where(F.col("_upto") >= n)
            .groupBy(*keys).agg(F.max(value).alias(name)))
