"""Per-key selection: first/last row by an ordering, and top-n per group.

All of them aggregate with partial (map-side) combining or a salted first
pass, so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def content_hash(columns: list[str], salt: int = 0) -> Column:
    """A 64-bit hash of the columns' values, in which NULL differs from every value and place."""
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def _pick(df: DataFrame, keys: list[str], order: list[str], values: list[str], agg) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{i}") for i, c in enumerate(values)])
    out = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in order],
                      *[F.col(f"_pick._v_{i}").alias(c) for i, c in enumerate(values)])


def first_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str] | None = None) -> DataFrame:
    """One row per key: the row smallest in `order` (lexicographic, NULLs first).

    Ties on all order columns fall to the smallest `values`. Runs as a hash
    aggregate of min(struct), so it combines partially before the shuffle.
    """
    values = [c for c in (values or []) if c not in order and c not in keys]
    return _pick(df, keys, order, values, F.min)


def last_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in `order` (lexicographic, NULLs smallest)."""
    values = [c for c in (values or []) if c not in order and c not in keys]
    return _pick(df, keys, order, values, F.max)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, *,
                    salt_columns: list[str] | None = None, salt_buckets: int = 64,
                    rank_name: str = "rank") -> DataFrame:
    """The first `n` rows of each group in `order`, numbered 1..n in `rank_name`.

    First pass: top-n within (keys, salt) where the salt hashes `salt_columns`,
    so a hot group is spread over `salt_buckets` tasks. Second pass: top-n of
    the at most n * salt_buckets survivors per group.
    """
    if salt_columns:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= n).drop("_r1", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= n)
