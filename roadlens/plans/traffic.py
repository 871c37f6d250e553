"""The hourly traffic fact table and feed-completeness reports.

Both sides are aggregates keyed by (trpid, UTC hour end); the join is an
inner equi-join on both keys, so stations never mix and hours missing on
either side drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import local_to_utc, utc_month, utc_to_local
from roadlens.plans.speed import hourly_speed, speed_side, with_hour_end
from roadlens.plans.volume import flatten_responses, latest_hours, volume_side

TRAFFIC_COLUMNS = ["timestamp", "trpid", "coverage", "volume", "average_speed", "85fractile_speed"]


def join_sides(volume: DataFrame, speed: DataFrame) -> DataFrame:
    """Inner join of volume-side and speed-side rows on station and hour-end instant."""
    v = volume.select("trpid", "timestamp", "coverage", "volume")
    s = speed.select("trpid", "timestamp", "average_speed", "85fractile_speed")
    return v.join(s, on=["trpid", "timestamp"], how="inner").select(*TRAFFIC_COLUMNS)


def traffic_data(responses: DataFrame, lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Hour-ending UTC traffic facts: API volume and coverage joined with workbook speeds."""
    return join_sides(volume_side(responses, zone), speed_side(lanes, zone))


def traffic_from(hours: DataFrame, speed: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """The traffic table from flattened API hours and hour-stamped workbook rows (`with_hour_end`)."""
    v = latest_hours(hours, ["coverage", "to_time"]).select(
        "trpid", local_to_utc(F.col("to_time"), zone).alias("timestamp"), "coverage", "volume")
    s = speed.select(F.col("trafikkregistreringspunkt").alias("trpid"), "timestamp",
                     F.col("gjennomsnittshastighet").alias("average_speed"),
                     F.col("fraktil_85").alias("85fractile_speed"))
    return join_sides(v, s)


def traffic_at(keys: DataFrame, responses: DataFrame, lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Traffic rows for the given (trpid, timestamp) keys (and possibly a few neighbours).

    Lane rows are cut to the station and local dates an hour ending at the
    key can carry (the end's date, or the day before for an hour ending at
    midnight); API hours to those that end at the key in any of their fetches,
    however long they last. Whole groups and all fetches of a kept hour survive
    the cut, so the rows for the keys equal the full table's.
    """
    k = keys.select("trpid", "timestamp").distinct()
    local_day = F.to_date(utc_to_local(F.col("timestamp"), zone))
    days = (k.select(F.col("trpid").alias("trafikkregistreringspunkt"),
                     F.explode(F.array(local_day, F.date_sub(local_day, 1))).alias("_day"))
            .select("trafikkregistreringspunkt", F.col("_day").cast("string").alias("dato")).distinct())
    lanes_cut = lanes.join(days, ["trafikkregistreringspunkt", "dato"], "left_semi")
    hours, _ = flatten_responses(responses)
    ends = hours.select("trpid", "hour_utc", local_to_utc(F.col("to_time"), zone).alias("timestamp"))
    starts = ends.join(k, ["trpid", "timestamp"], "left_semi").select("trpid", "hour_utc").distinct()
    hours_cut = hours.join(starts, ["trpid", "hour_utc"], "left_semi")
    return traffic_from(hours_cut, with_hour_end(hourly_speed(lanes_cut), zone), zone)


def _key_sets(responses: DataFrame, lanes: DataFrame, zone: str):
    v = volume_side(responses, zone).select("trpid", "timestamp", "coverage", "volume")
    s = speed_side(lanes, zone).select("trpid", "timestamp", F.col("lane_volume"))
    return v, s


def feed_reconciliation(responses: DataFrame, lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Per station: API hourly volume against summed lane volume on matching hours."""
    v, s = _key_sets(responses, lanes, zone)
    # Presence is tracked with explicit flags, since a side's volume may itself be NULL.
    # A key repeated by the autumn hour counts once per side, with its greater volume.
    v1 = v.groupBy("trpid", "timestamp").agg(F.max("volume").alias("api"), F.lit(True).alias("_v"))
    s1 = s.groupBy("trpid", "timestamp").agg(F.max("lane_volume").alias("lanes"), F.lit(True).alias("_s"))
    j = v1.join(s1, ["trpid", "timestamp"], "full_outer")
    matched = F.col("_v").isNotNull() & F.col("_s").isNotNull()
    both_vals = matched & F.col("api").isNotNull() & F.col("lanes").isNotNull()
    return j.groupBy("trpid").agg(
        F.count_if(both_vals).alias("both"),
        F.count_if(both_vals & (F.col("api") == F.col("lanes"))).alias("equal"),
        F.coalesce(F.sum(F.when(both_vals, F.abs(F.col("api") - F.col("lanes")))), F.lit(0)).cast("bigint").alias("abs_diff"),
        F.count_if(F.col("_v").isNotNull() & F.col("_s").isNull()).alias("only_api"),
        F.count_if(F.col("_s").isNotNull() & F.col("_v").isNull()).alias("only_lanes"),
    )


def _presence(responses: DataFrame, lanes: DataFrame, zone: str) -> DataFrame:
    """One row per (trpid, timestamp) on either side, with per-side flags."""
    v, s = _key_sets(responses, lanes, zone)
    v1 = v.groupBy("trpid", "timestamp").agg(
        F.lit(True).alias("_v"),
        F.bool_or(F.col("coverage") < 100).alias("_low"),
        F.bool_or(F.col("volume").isNull()).alias("_nullvol"))
    s1 = s.select("trpid", "timestamp").distinct().withColumn("_s", F.lit(True))
    return v1.join(s1, ["trpid", "timestamp"], "full_outer")


def traffic_gaps_by_month(responses: DataFrame, lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Per station and UTC month of the hour start: hours on each side and on both."""
    p = _presence(responses, lanes, zone)
    month = utc_month(F.col("timestamp") - F.expr("INTERVAL 1 HOUR"))
    return p.groupBy("trpid", month.alias("month")).agg(
        F.count_if(F.col("_v").isNotNull()).alias("volume_hours"),
        F.count_if(F.col("_s").isNotNull()).alias("speed_hours"),
        F.count_if(F.col("_v").isNotNull() & F.col("_s").isNotNull()).alias("joined_hours"),
        F.count_if(F.coalesce(F.col("_low"), F.lit(False))).alias("low_coverage"),
        F.count_if(F.coalesce(F.col("_nullvol"), F.lit(False))).alias("null_volume"),
    )


def station_coverage_summary(responses: DataFrame, lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Per station: the period each feed covers and the hours each delivered."""
    p = _presence(responses, lanes, zone)
    v_ts = F.when(F.col("_v").isNotNull(), F.col("timestamp"))
    s_ts = F.when(F.col("_s").isNotNull(), F.col("timestamp"))
    return p.groupBy("trpid").agg(
        F.min(v_ts).alias("first_volume"), F.max(v_ts).alias("last_volume"),
        F.min(s_ts).alias("first_speed"), F.max(s_ts).alias("last_speed"),
        F.count_if(F.col("_v").isNotNull()).alias("volume_hours"),
        F.count_if(F.col("_s").isNotNull()).alias("speed_hours"),
        F.count_if(F.col("_v").isNotNull() & F.col("_s").isNotNull()).alias("joined"),
    )
