"""Tables that an operator writes once and reads several times.

They lie below the session's shared checkpoint folder, so a lost executor costs
a re-read and never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import new_run_dir


_kept: dict[Hashable, Any] = {}


def kept_in_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """A large object that tasks of one Python worker share. Asking for another one lets go of it.

    Workers outlive a stage, so without this each would hold what all earlier stages needed.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the session's shared folder."""
    path = new_run_dir(spark, f"llm-{name}")
    return "/" + path.lstrip("/") if path.startswith("/") else path


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet into a fresh shared folder and read it back."""
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole input table, `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def even_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most size rows of df, those whose key hashes lowest; ties by the other columns.

    Rows whose hash can't be among the lowest are left out where they are read,
    so what reaches the one task that picks the sample doesn't grow with df.
    """
    share = (2 * size + 1_000) / max(df.count(), 1)
    highest = min(2**63 - 1, int(-(2**63) + share * 2**64))
    others = [c for c in df.columns if c != key]
    return df.where(F.xxhash64(key) <= F.lit(highest)).orderBy(F.xxhash64(key), *others).limit(size)
