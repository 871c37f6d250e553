"""Running accident counts per local day as export rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.plans.accidents import clean_accidents
from roadlens.sources.sinks import VersionedTable
from roadlens.streaming.common import run_until_caught_up, stream_root

DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("accidents", T.LongType()),
                             T.StructField("dark", T.LongType())])


def daily_counts_stream(export: DataFrame) -> DataFrame:
    """Cleaned accidents, each id once across all batches (streaming de-duplication), counted per local day."""
    clean = clean_accidents(export)
    dark = F.col("lighting_conditions").startswith("Mørkt")
    return clean.groupBy(F.to_date("local_time").alias("day")).agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(dark).alias("dark"))


def stream_daily_counts(spark: SparkSession, export: DataFrame, root: str) -> VersionedTable:
    paths = stream_root(root, "accident_daily_counts")
    table = VersionedTable(spark, paths["table"], schema=DAILY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= (table.state() or {}).get("batch", -1):
            return
        table.merge(batch.select("day", "accidents", "dark"), ["day"], batch=batch_id)

    run_until_caught_up(daily_counts_stream(export), handle, paths["checkpoint"], output_mode="update")
    return table
