"""Accident analytics: counts by conditions and time, hotspots, and accidents
placed against stations, speed limits and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import position_parts
from roadlens.functions.time import hour_floor, utc_to_local
from roadlens.operators.intervals import interval_lookup, nearest_site
from roadlens.plans.speed_limits import limit_at
from roadlens.plans.traffic import traffic_at


def _placed(df: DataFrame, ref: str = "road_reference") -> DataFrame:
    p = position_parts(F.col(ref))
    return df.withColumns({"road": p["road"], "section": p["section"], "metre": p["metre"]})


def accidents_by_conditions(acc: DataFrame) -> DataFrame:
    keys = ["weather", "road_conditions", "lighting_conditions"]
    counts = acc.groupBy(*keys).agg(F.count(F.lit(1)).alias("accidents"))
    # The total runs over the aggregated combinations only (bounded by the
    # number of distinct condition texts), not over the accidents.
    total = F.sum("accidents").over(Window.partitionBy())
    return counts.select(*keys, "accidents", (F.col("accidents") / total).alias("share"))


def accidents_by_local_hour(clean: DataFrame) -> DataFrame:
    t = F.col("local_time")
    dark = F.col("lighting_conditions").startswith("Mørkt")
    rc = F.col("road_conditions")
    wet = rc.isNotNull() & (rc != "Tørr, bar veg") & (rc != "Ukjent")
    return clean.groupBy(((F.dayofweek(t) + 5) % 7 + 1).alias("weekday"), F.hour(t).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(dark).alias("dark"), F.count_if(wet).alias("wet_or_icy"))


def accidents_by_speed_limit(acc: DataFrame) -> DataFrame:
    return acc.groupBy("speed_limit", "road_type").agg(
        F.count(F.lit(1)).alias("accidents"), F.count("road_width").alias("with_width"),
        F.avg("road_width").alias("mean_width"),
        F.count_if(F.col("weather").startswith("Dårlig sikt")).alias("bad_weather"))


def accident_hotspots(acc: DataFrame, n: int = 20, bin_m: int = 100) -> DataFrame:
    a = _placed(acc).where(F.col("road").isNotNull() & F.col("section").isNotNull() & F.col("metre").isNotNull())
    per = a.groupBy("road", "section", (F.floor(F.col("metre") / bin_m) * bin_m).cast("int").alias("bin_from")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("lighting_conditions").startswith("Mørkt")).alias("dark"))
    order = [F.col("accidents").desc(), F.col("road"), F.col("section"), F.col("bin_from")]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "road", "section", "bin_from", "accidents", "dark")


def nearest_stations(acc: DataFrame, stations: DataFrame) -> DataFrame:
    """Each placeable accident with its nearest station on the same road section
    (ties to the smaller trpid), the distance in metres and the end of the
    accident's hour (`_hour_end`, the next full UTC hour)."""
    a = _placed(acc.select("ulykke_id", "road_reference", "timestamp"))
    pts = a.select("ulykke_id", "timestamp", "road", "section", "metre")
    st = _placed(stations.select("trpid", "road_reference")).select(
        "road", "section", F.col("metre").alias("_st_metre"), F.col("trpid").alias("_st_id"))
    return nearest_site(pts, st, ["road", "section"], "metre", "_st_metre", "_st_id").select(
        "ulykke_id", F.col("_st_id").alias("trpid"),
        F.abs(F.col("metre") - F.col("_st_metre")).cast("int").alias("distance_m"),
        (hour_floor(F.col("timestamp")) + F.expr("INTERVAL 1 HOUR")).alias("_hour_end"))


def _context(acc: DataFrame, near: DataFrame, traffic: DataFrame) -> DataFrame:
    tr = traffic.groupBy("trpid", F.col("timestamp").alias("_hour_end")).agg(
        F.max(F.struct("volume", "average_speed", "coverage")).alias("_t"))
    with_traffic = near.join(tr, ["trpid", "_hour_end"], "left")
    out = acc.select("ulykke_id").join(with_traffic, "ulykke_id", "left")
    return out.select("ulykke_id", "trpid", "distance_m", F.col("_t.volume").alias("volume"),
                      F.col("_t.average_speed").alias("average_speed"), F.col("_t.coverage").alias("coverage"))


def accident_context(acc: DataFrame, stations: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each accident with its nearest station on the same road section and that
    station's traffic in the accident's hour (the hour ending at the next full hour)."""
    return _context(acc, nearest_stations(acc, stations), traffic)


def accident_context_from_feeds(acc: DataFrame, stations: DataFrame, responses: DataFrame, lanes: DataFrame,
                                zone: str = "Europe/Oslo") -> DataFrame:
    """`accident_context`, building traffic only for the station-hours the accidents need.

    The nearest stations come first; their accident hours then cut both raw
    feeds (lane rows to those station-days, API hours to those station-hours)
    before the roll-up and the latest-fetch aggregate, so the work follows the
    number of accidents rather than the size of the traffic table.
    """
    near = nearest_stations(acc, stations)
    keys = near.where(F.col("trpid").isNotNull()).select("trpid", F.col("_hour_end").alias("timestamp"))
    return _context(acc, near, traffic_at(keys, responses, lanes, zone))


def weather_traffic_at_accidents(context: DataFrame, acc: DataFrame) -> DataFrame:
    j = context.join(acc.select("ulykke_id", "weather"), "ulykke_id")
    has = F.col("volume").isNotNull()
    return j.groupBy("weather").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(has).alias("with_traffic"),
        F.avg(F.when(has, F.col("volume"))).alias("mean_volume"),
        F.avg(F.when(has, F.col("average_speed"))).alias("mean_speed"))


def accident_rate_near_stations(acc: DataFrame, stations: DataFrame, traffic: DataFrame,
                                radius: int = 500) -> DataFrame:
    """Accidents within `radius` metres of each station (same road section), per
    million vehicles the station counted, over the station's traffic period."""
    span = traffic.groupBy("trpid").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                                        F.sum("volume").cast("bigint").alias("volume"))
    st = _placed(stations.select("trpid", "road_reference")).select(
        "trpid", "road", "section", (F.col("metre") - radius).alias("_lo"), (F.col("metre") + radius).alias("_hi"))
    pts = _placed(acc.select("ulykke_id", "road_reference", "timestamp")).select(
        "ulykke_id", F.col("timestamp").alias("_ts"), "road", "section", "metre")
    near = interval_lookup(pts, st, ["road", "section"], "metre", "_lo", "_hi",
                           bin_width=max(1000, 2 * radius))
    counted = near.join(span.select("trpid", "_first", "_last"), "trpid").where(
        F.col("_ts").between(F.col("_first"), F.col("_last"))).groupBy("trpid").agg(
        F.count(F.lit(1)).alias("accidents"))
    out = stations.select("trpid").join(counted, "trpid", "left").join(span.select("trpid", "volume"), "trpid", "left")
    out = out.withColumn("accidents", F.coalesce(F.col("accidents"), F.lit(0)))
    return out.select("trpid", "accidents", "volume",
                      F.when(F.col("volume") > 0, F.col("accidents") * 1e6 / F.col("volume"))
                      .otherwise(None).alias("per_million"))


def accident_speed_limit_check(clean: DataFrame, segments: DataFrame) -> DataFrame:
    a = _placed(clean.select("ulykke_id", "road_reference", "speed_limit"))
    lim = limit_at(a.select("ulykke_id", "road", "section", "metre"), segments, ["ulykke_id"])
    j = a.select("ulykke_id", F.col("speed_limit").alias("recorded_limit")).join(
        lim.select("ulykke_id", F.col("speed_limit").alias("segment_limit")), "ulykke_id", "left")
    agrees = F.when(F.col("recorded_limit").isNotNull() & F.col("segment_limit").isNotNull(),
                    F.col("recorded_limit") == F.col("segment_limit"))
    return j.select("ulykke_id", "recorded_limit", "segment_limit", agrees.alias("agrees"))


def accident_daily_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.to_date("local_time").alias("day")).agg(
        F.count_distinct("ulykke_id").alias("accidents"),
        F.count_distinct(F.when(F.col("lighting_conditions").startswith("Mørkt"), F.col("ulykke_id"))).alias("dark"))


def accident_hour_vs_typical(context: DataFrame, acc: DataFrame, profile: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Traffic in each accident's hour against the nearest station's usual traffic at that weekday and hour.

    `context` is accident_context's result, `profile` station_week_profile's.
    One row per accident whose nearest station delivered traffic in that hour.
    volume_ratio is volume / typical_volume (NULL when the typical volume is 0
    or missing); speed_diff is average_speed - typical_speed.
    """
    start = utc_to_local(hour_floor(F.col("timestamp")), zone)
    when = acc.select("ulykke_id", ((F.dayofweek(start) + 5) % 7 + 1).alias("weekday"), F.hour(start).alias("hour_of_day"))
    c = context.where(F.col("volume").isNotNull() | F.col("average_speed").isNotNull()).join(when, "ulykke_id")
    p = profile.select("trpid", "weekday", "hour_of_day", F.col("mean_volume").alias("typical_volume"),
                       F.col("mean_speed").alias("typical_speed"))
    j = c.join(p, ["trpid", "weekday", "hour_of_day"], "left")
    return j.select(
        "ulykke_id", "trpid", "weekday", "hour_of_day", "volume", "typical_volume",
        F.try_divide(F.col("volume"), F.col("typical_volume")).alias("volume_ratio"),
        "average_speed", "typical_speed", (F.col("average_speed") - F.col("typical_speed")).alias("speed_diff"))
