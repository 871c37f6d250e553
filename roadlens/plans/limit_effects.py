"""What posted limits have to do with accidents and speeds on the stretches they hold for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import utc_to_local
from roadlens.operators.intervals import interval_lookup
from roadlens.plans.stations import with_position

KEYS = ["road", "section"]
FIRST_DAY, LAST_DAY = "2020-01-01", "2023-08-30"


def dangerous_stretches(runs: DataFrame, acc: DataFrame, stations: DataFrame, annual: DataFrame) -> DataFrame:
    """Stretches of one posted limit with their accidents, and how many their length, traffic and limit lead to expect.

    `runs` are maximal stretches of equal limit, `annual` annual daily traffic. A
    section's traffic is the mean over its stations' years. An accident that lies on
    several stretches counts for the one that starts last (ties to the higher limit,
    then the greater end). The accidents of all stretches with a limit are spread over
    them by vehicle kilometres, so expected and counted accidents have equal sums.
    """
    placed = with_position(stations.select("trpid", "road_reference")).select("trpid", *KEYS)
    traffic = (annual.where(F.col("aadt").isNotNull()).select("trpid", "aadt").join(placed, "trpid")
               .groupBy(*KEYS).agg(F.avg("aadt").alias("_traffic")).where(F.col("_traffic") != 0))
    length = F.col("run_to") - F.col("run_from")
    rows = (runs.where(F.col("fartsgrense").isNotNull() & (length > 0)).select(*KEYS, "run_from", "run_to", "fartsgrense")
            .join(traffic, KEYS).withColumn("vehicle_km", F.col("_traffic") * length / 1000).drop("_traffic"))

    points = with_position(acc.select("ulykke_id", "road_reference")).select("ulykke_id", *KEYS, "metre")
    hits = interval_lookup(points, rows.drop("vehicle_km"), KEYS, "metre", "run_from", "run_to")
    own = hits.groupBy("ulykke_id", *KEYS).agg(F.max(F.struct("run_from", "fartsgrense", "run_to")).alias("r")).select(*KEYS, "r.*")
    stretch = [*KEYS, "run_from", "run_to", "fartsgrense"]
    counted = rows.join(own.groupBy(*stretch).agg(F.count(F.lit(1)).alias("accidents")), stretch, "left").fillna({"accidents": 0})
    # One row for each posted limit.
    by_limit = counted.groupBy("fartsgrense").agg(F.sum("accidents").alias("_accidents"), F.sum("vehicle_km").alias("_km"))
    out = counted.join(by_limit, "fartsgrense").withColumn("expected", F.col("vehicle_km") * F.col("_accidents") / F.col("_km"))
    return out.select(*stretch, "vehicle_km", "accidents", "expected", F.when(F.col("expected") != 0, F.col("accidents") / F.col("expected")).alias("ratio"))


def limit_change_effect(previous: DataFrame, acc: DataFrame, traffic: DataFrame, stations: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Accidents and speeds on each stretch before and after its posted limit changed.

    `previous` is `speed_limits.previous_limits`. Days are local ones from 2020-01-01
    to 2023-08-30; the day of the change counts as after. An hour of traffic belongs
    to the day it starts on.
    """
    first, last = F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")
    changes = previous.where((F.col("startdato") > first) & (F.col("startdato") <= last) & F.col("old_limit").isNotNull()
                             & (F.col("old_limit") != F.col("fartsgrense")))
    stretches = changes.select("objekt_id", *KEYS, "meter_fra", "meter_til", "startdato")
    early = F.col("_day") < F.col("startdato")
    inside = F.col("_day").between(first, last)

    accidents = with_position(acc.select("road_reference", "timestamp")).select(
        *KEYS, "metre", F.to_date(utc_to_local(F.col("timestamp"), zone)).alias("_day"))
    counts = interval_lookup(accidents, stretches, KEYS, "metre", "meter_fra", "meter_til").where(inside).groupBy("objekt_id").agg(
        F.count_if(early).alias("accidents_before"), F.count_if(~early).alias("accidents_after"))

    # Speeds are summed by station and day before they meet the stretches of their station.
    day = F.to_date(utc_to_local(F.col("timestamp") - F.expr("INTERVAL 1 HOUR"), zone))
    daily = traffic.where(F.col("average_speed").isNotNull()).groupBy("trpid", day.alias("_day")).agg(
        F.struct(F.sum("average_speed").alias("s"), F.count("average_speed").alias("n")).alias("_value"))
    placed = with_position(stations.select("trpid", "road_reference")).select("trpid", *KEYS, "metre")
    near = interval_lookup(placed, stretches, KEYS, "metre", "meter_fra", "meter_til")

    def mean(when: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(when, F.col("_value.s"))), F.sum(F.when(when, F.col("_value.n"))))

    speeds = (near.select("objekt_id", "startdato", "trpid").join(daily.where(inside), "trpid")
              .groupBy("objekt_id").agg(mean(early).alias("speed_before"), mean(~early).alias("speed_after")))
    zero = F.lit(0).cast("long")
    return changes.join(counts, "objekt_id", "left").join(speeds, "objekt_id", "left").select(
        "objekt_id", *KEYS, "meter_fra", "meter_til", "startdato", "old_limit", F.col("fartsgrense").alias("new_limit"),
        F.date_diff("startdato", first).alias("days_before"), (F.date_diff(last, "startdato") + 1).alias("days_after"),
        F.coalesce("accidents_before", zero).alias("accidents_before"), F.coalesce("accidents_after", zero).alias("accidents_after"),
        "speed_before", "speed_after")
