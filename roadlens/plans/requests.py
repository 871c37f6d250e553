"""The API request grid and gap filling of the hourly volume series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.time import wall_clock_of

GRID_START = "2020-01-01 00:00:00"
GRID_END = "2023-08-30 00:00:00"


def request_windows(responses: DataFrame, start: str = GRID_START, end: str = GRID_END,
                    width_days: int = 3, stride_days: int = 4) -> DataFrame:
    """Every station's request windows on the fixed grid, with what each delivered.

    Windows start at local midnight `start` and every `stride_days` after while
    the start is at or before `end`; each is `width_days` wide. With width 3
    and stride 4 every fourth day lies in no window.
    """
    # One pass: each response brings the true start of its hours; a window has few responses.
    edges = F.col("trafficData")["volume"]["byHour"]["edges"]
    instants = F.filter(F.transform(edges, lambda e: e["node"]["from"].try_cast("timestamp")), lambda t: t.isNotNull())
    windows = responses.groupBy(F.col("requested_trpid").alias("trpid"), wall_clock_of("from_param").alias("window_from")).agg(
        F.count(F.lit(1)).alias("responses"), F.size(F.array_distinct(F.flatten(F.collect_list(instants)))).alias("hours"))
    starts = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"),
                        F.make_dt_interval(F.lit(stride_days)))
    grid = windows.select("trpid").distinct().select("trpid", F.explode(starts).alias("window_from")).withColumn(
        "window_to", F.col("window_from") + F.make_dt_interval(F.lit(width_days)))
    out = grid.join(windows, ["trpid", "window_from"], "left")
    return out.select("trpid", "window_from", "window_to",
                      F.coalesce(F.col("responses"), F.lit(0)).alias("responses"),
                      F.coalesce(F.col("hours"), F.lit(0)).cast("bigint").alias("hours"))


def volume_gap_fill(latest: DataFrame, max_gap: int = 6) -> DataFrame:
    """Linear interpolation across gaps of 1..max_gap hours between delivered volumes.

    Input: one row per (trpid, hour_utc) with volume. Each station's hours are
    dealt out in blocks of a month, so a station with a very long series is
    spread over many tasks. The first hours of a block also stand in the block
    before it, where they only end gaps.
    """
    block_hours = max(720, max_gap + 1)
    micros, hour_micros = F.unix_micros("hour_utc"), F.lit(3_600_000_000)
    known = latest.where(F.col("trpid").isNotNull() & F.col("hour_utc").isNotNull() & F.col("volume").isNotNull()).select(
        "trpid", "hour_utc", F.col("volume").cast("double").alias("v0"), F.pmod(micros, hour_micros).alias("_past"))
    # Hours follow each other only when they start equally far past the full hour.
    known = known.withColumn("_hour", ((micros - F.col("_past")) / hour_micros).cast("long"))
    into = F.pmod(F.col("_hour"), F.lit(block_hours))
    own = F.col("_hour") - into
    dealt = known.withColumn("_block", F.explode(F.when(into <= max_gap, F.array(own, own - block_hours)).otherwise(F.array(own))))
    following = Window.partitionBy("trpid", "_past", "_block").orderBy("_hour").rangeBetween(1, max_gap + 1)
    nxt = dealt.withColumn("_n", F.min(F.struct("_hour", F.col("v0").alias("v1"))).over(following)).where(F.col("_block") == own)
    gaps = nxt.select("trpid", "hour_utc", "v0", (F.col("_n._hour") - F.col("_hour")).cast("int").alias("k"), F.col("_n.v1").alias("v1")).where(
        F.col("k") >= 2)
    filled = gaps.select("trpid", "hour_utc", "v0", "v1", "k", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("i"))
    return filled.select(
        "trpid", (F.col("hour_utc") + F.make_dt_interval(F.lit(0), F.col("i"))).alias("hour_utc"),
        (F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("i") / F.col("k")).alias("volume"),
        (F.col("k") - 1).cast("int").alias("gap_hours"))
