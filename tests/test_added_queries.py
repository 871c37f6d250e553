import datetime as dt
import random
from zoneinfo import ZoneInfo

from roadlens import schemas
from roadlens.plans import accident_stats, traffic_stats

OSLO = ZoneInfo("Europe/Oslo")


def _traffic(spark, rows):
    return spark.createDataFrame(rows, schemas.TRAFFIC_DATA)


def _local_start(ts):
    return (ts - dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc).astimezone(OSLO)


def test_speeding_by_hour_of_day_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2021, 3, 25)
    rows = []
    for i in range(400):
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 10))
        rows.append((ts, rnd.choice(["a", "b", "c"]), 100.0, rnd.randint(0, 50), rnd.choice([None, 30.0, 45.0, 55.0, 61.5]), 1.0))
    st = spark.createDataFrame([("a", "r", "A", 1.0, 1.0, 50), ("b", "r", "B", 1.0, 1.0, None), ("c", "r", "C", 1.0, 1.0, 40)],
                               schemas.STATIONS)
    limits = {"a": 50, "c": 40}
    want = {}
    for ts, trpid, _c, _v, speed, _p in rows:
        if speed is None or trpid not in limits:
            continue
        key = (trpid, _local_start(ts).hour)
        want.setdefault(key, []).append(speed - limits[trpid])
    got = {(r.trpid, r.hour_of_day): r for r in traffic_stats.speeding_by_hour_of_day(_traffic(spark, rows), st).collect()}
    assert set(got) == set(want)
    for k, overs in want.items():
        r = got[k]
        assert r.hours == len(overs) and r.over_limit == sum(o > 0 for o in overs)
        assert abs(r.mean_over_limit - sum(overs) / len(overs)) < 1e-9


def test_accident_hour_vs_typical(spark):
    acc = spark.createDataFrame([(1, dt.datetime(2021, 6, 7, 8, 20)), (2, dt.datetime(2021, 6, 7, 9, 5)),
                                 (3, dt.datetime(2021, 6, 7, 10, 0))], "ulykke_id long, timestamp timestamp")
    context = spark.createDataFrame([(1, "a", 10, 120, 40.0, 100.0), (2, "a", 10, None, None, None),
                                     (3, "a", 5, 80, 50.0, 100.0)],
                                    "ulykke_id long, trpid string, distance_m int, volume bigint, average_speed double, coverage double")
    # 2021-06-07 08:20 UTC is Monday 10:20 in Oslo; 10:00 UTC is 12:00.
    profile = spark.createDataFrame([("a", 1, 10, 4, 60.0, 45.0), ("a", 1, 12, 3, 0.0, 52.0)],
                                    "trpid string, weekday int, hour_of_day int, hours bigint, mean_volume double, mean_speed double")
    got = {r.ulykke_id: r for r in accident_stats.accident_hour_vs_typical(context, acc, profile).collect()}
    assert set(got) == {1, 3}
    assert (got[1].weekday, got[1].hour_of_day, got[1].volume_ratio, got[1].speed_diff) == (1, 10, 2.0, -5.0)
    assert got[3].volume_ratio is None and got[3].speed_diff == -2.0
