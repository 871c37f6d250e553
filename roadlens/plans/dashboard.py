"""Dashboard queries: station selector and map points.

The traffic series and the speed/volume summary live in traffic_stats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_choices(stations: DataFrame) -> DataFrame:
    return stations.select("trpid", "name").distinct()


def map_points(acc: DataFrame, stations: DataFrame, bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Located accidents and stations, optionally inside (lon_min, lat_min, lon_max, lat_max), edges included."""
    a = acc.select(F.lit("accident").alias("kind"), F.col("ulykke_id").cast("string").alias("id"), "lon", "lat",
                   F.col("road_reference").alias("label"), F.col("timestamp").alias("time"), "speed_limit")
    s = stations.select(F.lit("station").alias("kind"), F.col("trpid").alias("id"), "lon", "lat",
                        F.col("road_reference").alias("label"), F.lit(None).cast("timestamp").alias("time"),
                        "speed_limit")
    pts = a.unionByName(s).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    if bbox is not None:
        lon_min, lat_min, lon_max, lat_max = bbox
        pts = pts.where(F.col("lon").between(lon_min, lon_max) & F.col("lat").between(lat_min, lat_max))
    return pts
