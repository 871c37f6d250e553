"""The station dimension: one row per station with position, name and limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import is_decimal_text, position_parts
from roadlens.functions.time import hour_end_local, local_to_utc
from roadlens.schemas import LANE_KEYS, LANE_MEASURES
from roadlens.operators.keys import first_per_key
from roadlens.plans.speed_limits import limit_at
from roadlens.plans.volume import flatten_responses

STATION_COLUMNS = ["trpid", "road_reference", "name", "lon", "lat", "speed_limit"]


def station_points(responses: DataFrame, lanes: DataFrame, segments: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Stations present in both feeds, with the attributes of their earliest rows.

    Name and road reference come from the earliest workbook hour (ties to the
    smallest reference, then name); position from the earliest API hour (ties
    to the smallest lon, then lat). The name is upper-cased with full Unicode
    rules, and the limit is the segment's at the station's metre. Each side is
    reduced to one row per station before the two meet.
    """
    hours, _ = flatten_responses(responses)
    return station_points_from(hours, station_hour_ends(lanes, zone), segments)


def station_hour_ends(lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Kept lane rows with their hour-end instant, enough to name and place stations.

    The earliest station-hour of the roll-up is the earliest kept lane row (a
    group exists exactly when it has a kept row, and repeats do not move a
    minimum), so this skips the de-duplicating shuffle of the full roll-up; the
    per-station minimum then combines partially before its small shuffle.
    """
    rows = lanes.select(*LANE_KEYS, *LANE_MEASURES)
    for k in LANE_KEYS + LANE_MEASURES:
        rows = rows.where(F.col(k).isNotNull())
    for m in LANE_MEASURES:
        rows = rows.where(is_decimal_text(m))
    end = local_to_utc(hour_end_local(F.col("dato"), F.col("fra_tidspunkt"), F.col("til_tidspunkt")), zone)
    return rows.select(*LANE_KEYS, end.alias("timestamp"))


def station_points_from(hours: DataFrame, speed: DataFrame, segments: DataFrame) -> DataFrame:
    """`station_points` from flattened API hours and hour-stamped workbook rows."""
    # A row without a readable time can't be the earliest.
    named = first_per_key(
        speed.where(F.col("timestamp").isNotNull())
        .select(F.col("trafikkregistreringspunkt").alias("trpid"), "timestamp", "vegreferanse", "navn"),
        ["trpid"], ["timestamp", "vegreferanse", "navn"])
    placed = first_per_key(hours.select("trpid", "to_time", "lon", "lat").where(F.col("trpid").isNotNull()),
                           ["trpid"], ["to_time", "lon", "lat"])
    stations = named.join(placed, "trpid").select(
        "trpid", F.col("vegreferanse").alias("road_reference"), F.upper("navn").alias("name"), "lon", "lat")
    pos = position_parts(F.col("road_reference"))
    located = stations.select("trpid", pos["road"].alias("road"), pos["section"].alias("section"),
                              pos["metre"].alias("metre"))
    limits = limit_at(located, segments, ["trpid"])
    return stations.join(limits, "trpid").select(*STATION_COLUMNS)


def with_position(df: DataFrame, ref: str = "road_reference", prefix: str = "") -> DataFrame:
    """Adds road, section and metre parsed from a road reference (side part ignored)."""
    p = position_parts(F.col(ref))
    return df.withColumns({f"{prefix}road": p["road"], f"{prefix}section": p["section"], f"{prefix}metre": p["metre"]})
