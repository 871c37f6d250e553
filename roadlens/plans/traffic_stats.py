"""Analytic queries over the traffic fact table (and the station dimension).

Each takes the traffic table (timestamp, trpid, coverage, volume,
average_speed, 85fractile_speed) and, where a limit is needed, the station
table. Per-station work is aggregated before any window runs, so windows see
at most one row per station and day or month, never a station's raw hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import position_parts
from roadlens.functions.time import utc_to_local
from roadlens.operators.keys import top_n_per_group
from roadlens.operators.stats import guarded_corr, nearest_rank

ZONE = "Europe/Oslo"


def _hour_start_local(zone: str = ZONE):
    return utc_to_local(F.col("timestamp") - F.expr("INTERVAL 1 HOUR"), zone)


def _local_month(zone: str = ZONE):
    return F.trunc(F.to_date(_hour_start_local(zone)), "month")


def station_week_profile(traffic: DataFrame, zone: str = ZONE) -> DataFrame:
    local = _hour_start_local(zone)
    t = traffic.select("trpid", "volume", "average_speed",
                       ((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"), F.hour(local).alias("hour_of_day"))
    return t.groupBy("trpid", "weekday", "hour_of_day").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("volume").alias("mean_volume"), F.avg("average_speed").alias("mean_speed"))


def station_week_profile_by_limit(traffic: DataFrame, stations: DataFrame, zone: str = ZONE) -> DataFrame:
    """Typical week per posted limit: every station-hour weighs the same. Stations without a limit are left out."""
    local = _hour_start_local(zone)
    limit, speed = F.col("speed_limit"), F.col("average_speed")
    t = traffic.join(stations.where(limit.isNotNull()).select("trpid", "speed_limit"), "trpid").select(
        "speed_limit", "trpid", "volume", "average_speed", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour_of_day"))
    # Per station first, so that counting stations needs no second pass over the hours.
    per = t.groupBy("speed_limit", "weekday", "hour_of_day", "trpid").agg(
        F.count(F.lit(1)).alias("_hours"), F.sum("volume").alias("_volume"), F.count("volume").alias("_volumes"),
        F.sum("average_speed").alias("_speed"), F.count("average_speed").alias("_speeds"), F.count_if(speed > limit).alias("_over"))
    return per.groupBy("speed_limit", "weekday", "hour_of_day").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("_hours").alias("hours"),
        F.try_divide(F.sum("_volume"), F.sum("_volumes")).cast("double").alias("mean_volume"),
        F.try_divide(F.sum("_speed"), F.sum("_speeds")).alias("mean_speed"),
        F.try_divide(F.sum("_over"), F.sum("_speeds")).cast("double").alias("over_share"))


def speeding_by_month(traffic: DataFrame, stations: DataFrame, zone: str = ZONE) -> DataFrame:
    s = stations.where(F.col("speed_limit").isNotNull()).select("trpid", "speed_limit")
    t = traffic.join(s, "trpid").withColumn("month", _local_month(zone))
    sp = F.col("average_speed")
    lim = F.col("speed_limit")
    out = t.groupBy("trpid", "month", "speed_limit").agg(
        F.count(sp).alias("hours"),
        F.count_if(sp > lim).alias("over_limit"),
        F.count_if(sp > lim + 10).alias("over_limit_10"))
    return out.select("trpid", "month", "speed_limit", "hours", "over_limit", "over_limit_10",
                      F.try_divide(F.col("over_limit"), F.col("hours")).cast("double").alias("share"))


def peak_hours(traffic: DataFrame, n: int = 3) -> DataFrame:
    t = traffic.where(F.col("volume").isNotNull()).select("trpid", "timestamp", "volume", "average_speed")
    order = [F.col("volume").desc(), F.col("timestamp").asc(), F.col("average_speed").desc_nulls_last()]
    top = top_n_per_group(t, ["trpid"], order, n, salt_columns=["timestamp"])
    return top.select("trpid", F.col("rank").cast("int").alias("rank"), "timestamp", "volume", "average_speed")


def daily_volume(traffic: DataFrame, zone: str = ZONE) -> DataFrame:
    return traffic.groupBy("trpid", F.to_date(_hour_start_local(zone)).alias("day")).agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"))


def rolling_week_volume(traffic: DataFrame, zone: str = ZONE) -> DataFrame:
    daily = daily_volume(traffic, zone).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("trpid").orderBy("_d").rangeBetween(-6, 0)
    out = daily.select("trpid", "day", "volume",
                       F.sum("volume").over(w).cast("bigint").alias("week_volume"),
                       F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"))
    return out.withColumn("week_mean", F.col("week_volume") / F.col("days_with_data"))


def monthly_volume_change(traffic: DataFrame, zone: str = ZONE) -> DataFrame:
    monthly = traffic.groupBy("trpid", _local_month(zone).alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"))
    prev = monthly.select("trpid", F.add_months("month", 12).alias("month"), F.col("volume").alias("prev_volume"))
    out = monthly.join(prev, ["trpid", "month"], "left")
    change = F.when(F.col("prev_volume").isNotNull() & (F.col("prev_volume") != 0),
                    F.col("volume") / F.col("prev_volume") - 1)
    return out.select("trpid", "month", "hours", "volume", "prev_volume", change.alias("change"))


def volume_quantiles(traffic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p85/p95 of hourly volume per station (mergeable percentile sketch)."""
    t = traffic.where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.85, 0.95], accuracy)
    return t.groupBy("trpid").agg(F.count(F.lit(1)).alias("hours"), q.alias("_q")).select(
        "trpid", "hours", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p85"),
        F.col("_q")[2].cast("bigint").alias("p95"))


def station_speed_histogram(traffic: DataFrame, width: int = 5) -> DataFrame:
    t = traffic.where(F.col("average_speed").isNotNull())
    b = (F.floor(F.col("average_speed") / width) * width).cast("int")
    return t.groupBy("trpid", b.alias("bin_from")).agg(F.count(F.lit(1)).alias("hours"),
                                                       F.sum("volume").cast("bigint").alias("volume"))


def volume_anomalies(traffic: DataFrame, zone: str = ZONE, min_rows: int = 4, z: float = 3.0) -> DataFrame:
    local = _hour_start_local(zone)
    t = traffic.where(F.col("volume").isNotNull()).select(
        "trpid", "timestamp", "volume", ((F.dayofweek(local) + 5) % 7 + 1).alias("_wd"), F.hour(local).alias("_h"))
    stats = t.groupBy("trpid", "_wd", "_h").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("volume").alias("mean"), F.stddev_samp("volume").alias("sd")
    ).where((F.col("_n") >= min_rows) & (F.col("sd") > 0))
    j = t.join(stats, ["trpid", "_wd", "_h"])
    zc = (F.col("volume") - F.col("mean")) / F.col("sd")
    return j.where(F.abs(F.col("volume") - F.col("mean")) > z * F.col("sd")).select(
        "trpid", "timestamp", "volume", "mean", "sd", zc.alias("z"))


def congestion_hours(traffic: DataFrame, stations: DataFrame, q: float = 0.9, slow: float = 0.7) -> DataFrame:
    p90 = nearest_rank(traffic, ["trpid"], "volume", q, "p90")
    s = stations.select("trpid", "speed_limit")
    t = traffic.join(p90, "trpid").join(s, "trpid")
    return t.where((F.col("volume") >= F.col("p90")) & (F.col("average_speed") < slow * F.col("speed_limit"))).select(
        "trpid", "timestamp", "volume", "average_speed", F.col("p90").cast("bigint").alias("p90"), "speed_limit")


def speed_volume_fit(traffic: DataFrame) -> DataFrame:
    t = traffic.where(F.col("volume").isNotNull() & F.col("average_speed").isNotNull()).select(
        "trpid", F.col("volume").cast("double").alias("x"), F.col("average_speed").alias("y"))
    agg = t.groupBy("trpid").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("_cxy"), F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        "trpid", "n", slope.alias("slope"), F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"))


def busiest_stations(traffic: DataFrame, n: int = 10) -> DataFrame:
    per = traffic.groupBy("trpid").agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
                                       F.count(F.lit(1)).alias("hours"))
    w = Window.orderBy(F.col("total_volume").desc(), F.col("trpid").asc())
    top = per.orderBy(F.col("total_volume").desc(), F.col("trpid").asc()).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "trpid", "total_volume", "hours")


def speed_by_limit_class(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    t = traffic.join(stations.select("trpid", "speed_limit"), "trpid")
    sp = F.col("average_speed")
    return t.groupBy("speed_limit").agg(
        F.count_distinct("trpid").alias("stations"), F.count(sp).alias("hours"), F.avg(sp).alias("mean_speed"),
        F.try_divide(F.count_if(sp > F.col("speed_limit")), F.count(sp)).cast("double").alias("over_share"))


def volume_by_road_section(traffic: DataFrame, stations: DataFrame, zone: str = ZONE) -> DataFrame:
    pos = position_parts(F.col("road_reference"))
    s = stations.select("trpid", pos["road"].alias("road"), pos["section"].alias("section"))
    t = traffic.join(s, "trpid").withColumn("month", _local_month(zone))
    return t.groupBy("road", "section", "month").agg(
        F.count_distinct("trpid").alias("stations"), F.count(F.lit(1)).alias("hours"),
        F.sum("volume").cast("bigint").alias("volume"), F.avg("average_speed").alias("mean_speed"))


def speed_vs_volume(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    t = traffic.join(stations.select("trpid", "speed_limit"), "trpid")
    sp = F.col("average_speed")
    both = F.col("volume").isNotNull() & sp.isNotNull()
    agg = t.groupBy("trpid", "speed_limit").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("volume").cast("bigint").alias("total_volume"),
        F.avg(sp).alias("mean_speed"),
        F.try_divide(F.count_if(sp > F.col("speed_limit")), F.count(sp)).cast("double").alias("share_over_limit"),
        guarded_corr(F.when(both, F.col("volume").cast("double")), F.when(both, sp)).alias("corr_volume_speed"))
    return agg.select("trpid", "speed_limit", "hours", "total_volume", "mean_speed",
                      (F.col("mean_speed") - F.col("speed_limit")).alias("speed_over_limit"), "share_over_limit",
                      "corr_volume_speed")


def earliest_hours(traffic: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("timestamp").asc(), F.col("trpid").asc(), F.col("volume").asc(), F.col("average_speed").asc()]
    top = traffic.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "timestamp", "trpid", "coverage", "volume",
                      "average_speed", "85fractile_speed")


def station_series(traffic: DataFrame, trpid: str | None = None, start=None, end=None, bucket: str = "day",
                   zone: str = ZONE) -> DataFrame:
    """Dashboard series: per station and hour or local day, over [start, end) of hour starts."""
    hour_start = F.col("timestamp") - F.expr("INTERVAL 1 HOUR")
    t = traffic
    if trpid is not None:
        t = t.where(F.col("trpid") == trpid)
    if start is not None:
        t = t.where(hour_start >= F.lit(start).cast("timestamp"))
    if end is not None:
        t = t.where(hour_start < F.lit(end).cast("timestamp"))
    if bucket == "hour":
        b = hour_start
    elif bucket == "day":
        local_day = F.to_date(utc_to_local(hour_start, zone))
        b = F.make_timestamp(F.year(local_day), F.month(local_day), F.dayofmonth(local_day), F.lit(0), F.lit(0),
                             F.lit(0), F.lit(zone))
    else:
        raise ValueError("bucket must be 'hour' or 'day'")
    return t.groupBy("trpid", b.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("volume").cast("bigint").alias("volume"),
        F.avg("average_speed").alias("average_speed"), F.avg("coverage").alias("coverage"))


def speeding_by_hour_of_day(traffic: DataFrame, stations: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per station and local hour of day: how often and by how much the mean speed exceeds the limit.

    Stations without a limit are left out; hours without a speed do not count.
    """
    s = stations.where(F.col("speed_limit").isNotNull()).select("trpid", "speed_limit")
    t = traffic.where(F.col("average_speed").isNotNull()).join(s, "trpid")
    t = t.withColumn("hour_of_day", F.hour(_hour_start_local(zone)))
    over = F.col("average_speed") - F.col("speed_limit")
    return t.groupBy("trpid", "hour_of_day", "speed_limit").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(over > 0).alias("over_limit"),
        (F.count_if(over > 0) / F.count(F.lit(1))).alias("share_over"),
        F.avg(over).alias("mean_over_limit"))
