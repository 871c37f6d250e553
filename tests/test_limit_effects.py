"""Annual traffic, limits and accidents against plain Python versions, on the sample tables and on made-up cases."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from roadlens.plans import accidents, limit_effects, speed_limits, stations, traffic, traffic_stats, volume
from roadlens.sources.tables import read_input

OSLO, UTC, HOUR = ZoneInfo("Europe/Oslo"), dt.timezone.utc, dt.timedelta(hours=1)


def local(ts):
    return ts.replace(tzinfo=UTC).astimezone(OSLO)


def position(ref):
    parts, metre = (ref or "").split(" "), re.search(r" m([0-9]+)", ref or "")
    return (parts[0], parts[1], int(metre[1])) if len(parts) > 1 and parts[0] and parts[1] and metre else None


def same(got, want):
    """Equal keys, and values equal up to the order in which doubles were added."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        for a, b in zip(got[key], row, strict=True):
            assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)), (key, got[key], row)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    base, folder = os.path.join(data_dir, "sf0.01"), str(tmp_path_factory.mktemp("tables"))
    responses, lanes, limits = (read_input(spark, base, n) for n in ("volume_responses", "lane_hours", "speed_limit_export"))
    made = {
        "latest": volume.hourly_volume_latest(responses), "traffic": traffic.traffic_data(responses, lanes),
        "stations": stations.station_points(responses, lanes, speed_limits.speed_limit_segments(limits)),
        "accidents": accidents.accidents(read_input(spark, base, "accident_export")),
    }
    for name, df in made.items():
        df.write.parquet(f"{folder}/{name}")
    return {"limits": limits, **{name: spark.read.parquet(f"{folder}/{name}") for name in made}}


def plain_annual(rows):
    hours, every = defaultdict(list), defaultdict(list)
    for trpid, hour, vehicles in rows:
        if vehicles is not None:
            at = local(hour)
            hours[trpid, at.year, at.month, at.hour].append((vehicles, at.weekday() < 5))
            every[trpid, at.year].append(vehicles)
    out = {}
    for (trpid, year), values in every.items():
        days = []
        for workdays in (False, True):
            months = []
            for month in range(1, 13):
                means = [mean([v for v, w in hours.get((trpid, year, month, h), []) if w or not workdays]) for h in range(24)]
                months.append(None if None in means else sum(means))
            days.append(months)
        aadt, top = mean(days[0]), sorted(values, reverse=True)
        hour30 = top[29] if len(top) >= 30 else None
        out[trpid, year] = (sum(m is not None for m in days[0]), aadt, mean(days[1]), hour30, hour30 / aadt if hour30 is not None and aadt else None)
    return out


def annual(df):
    return {(r.trpid, r.year): tuple(r)[2:] for r in volume.annual_daily_traffic(df).collect()}


def test_annual_traffic_of_the_sample(tables):
    rows = [(r.trpid, r.hour_utc, r.volume) for r in tables["latest"].collect()]
    same(annual(tables["latest"]), plain_annual(rows))


def test_annual_traffic_with_missing_hours_and_ties(spark):
    start, rows = dt.datetime(2021, 3, 1), []
    rows += [("whole", start + k * HOUR, 10 + k % 24 // 20) for k in range(24 * 40)]  # equal volumes, over a change of clocks
    rows += [("no nights", start + k * HOUR, k) for k in range(24 * 10) if local(start + k * HOUR).hour != 3]
    rows += [("weekend", dt.datetime(2021, 3, 6) + k * HOUR, 0) for k in range(-1, 47)]
    rows += [("few", start + k * HOUR, 5) for k in range(29)] + [("few", start + 40 * HOUR, None), ("none", start, None)]
    got = annual(spark.createDataFrame(rows, "trpid string, hour_utc timestamp, volume long"))
    same(got, plain_annual(rows))
    assert got["no nights", 2021][1] is None and got["few", 2021][3] is None and got["weekend", 2021][2] is None


def test_week_profile_by_limit(tables):
    limit = {r.trpid: r.speed_limit for r in tables["stations"].collect() if r.speed_limit is not None}
    cells = defaultdict(list)
    for r in tables["traffic"].collect():
        if r.trpid in limit:
            at = local(r.timestamp - HOUR)
            cells[limit[r.trpid], at.isoweekday(), at.hour].append(r)
    want = {k: (len({r.trpid for r in rows}), len(rows), mean([r.volume for r in rows]), mean([r.average_speed for r in rows]),
                mean([None if r.average_speed is None else float(r.average_speed > k[0]) for r in rows])) for k, rows in cells.items()}
    got = traffic_stats.station_week_profile_by_limit(tables["traffic"], tables["stations"]).collect()
    same({tuple(r)[:3]: tuple(r)[3:] for r in got}, want)


def plain_stretches(runs, acc, places, aadt):
    traffic_of = defaultdict(list)
    for trpid, value in aadt:
        if value is not None and trpid in places:
            traffic_of[places[trpid][:2]].append(value)
    rows = {r: mean(traffic_of[r[:2]]) * (r[3] - r[2]) / 1000 for r in runs if r[4] is not None and r[3] > r[2] and mean(traffic_of[r[:2]])}
    counted = Counter()
    for at in acc:
        fits = [r for r in rows if at and r[:2] == at[:2] and r[2] <= at[2] <= r[3]]
        if fits:
            counted[max(fits, key=lambda r: (r[2], r[4], r[3]))] += 1
    out = {}
    for r, km in rows.items():
        expected = km * sum(n for q, n in counted.items() if q[4] == r[4]) / sum(k for q, k in rows.items() if q[4] == r[4])
        out[r] = (km, counted[r], expected, counted[r] / expected if expected else None)
    return out


def test_dangerous_stretches_of_the_sample(tables):
    runs = speed_limits.speed_limit_runs(speed_limits.speed_limit_segments(tables["limits"]))
    year = volume.annual_daily_traffic(tables["latest"])
    got = {tuple(r)[:5]: tuple(r)[5:] for r in limit_effects.dangerous_stretches(runs, tables["accidents"], tables["stations"], year).collect()}
    places = {r.trpid: p for r in tables["stations"].collect() if (p := position(r.road_reference))}
    same(got, plain_stretches([tuple(r)[:5] for r in runs.collect()], [position(r.road_reference) for r in tables["accidents"].collect()], places,
                              [(r.trpid, r.aadt) for r in year.collect()]))


def test_an_accident_counts_for_one_of_several_stretches(spark):
    runs = [("E6", "S1", 0, 100, 50), ("E6", "S1", 100, 300, 80), ("E6", "S1", 100, 250, 80), ("E6", "S1", 100, 300, 60), ("E6", "S1", 90, 90, 50),
            ("E6", "S1", 0, 90_000, 50), ("E6", "S2", 0, 100, 50), ("E6", "S1", 400, 500, None)]
    acc = [f"E6 S1 m{m}" for m in (0, 50, 100, 100, 120, 280, 299, 301, 450, 89_000)] + ["E6 S2 m5", None, "junk"]
    places = [("a", "E6 S1 m10"), ("b", "E6 S1 m20"), ("c", "E6 S2 m1")]
    year = [("a", 1000.0), ("a", 2000.0), ("b", 600.0), ("b", None), ("c", 0.0)]
    got = limit_effects.dangerous_stretches(
        spark.createDataFrame(runs, "road string, section string, run_from int, run_to int, fartsgrense int"),
        spark.createDataFrame(list(enumerate(acc)), "ulykke_id long, road_reference string"),
        spark.createDataFrame(places, "trpid string, road_reference string"), spark.createDataFrame(year, "trpid string, aadt double")).collect()
    same({tuple(r)[:5]: tuple(r)[5:] for r in got}, plain_stretches(runs, [position(a) for a in acc], {t: position(p) for t, p in places}, year))
    for limit in {r.fartsgrense for r in got}:
        rows = [r for r in got if r.fartsgrense == limit]
        assert math.isclose(sum(r.expected for r in rows), sum(r.accidents for r in rows))


def plain_changes(export, acc, speeds, places):
    rows = []
    for r in export:
        m = re.fullmatch(r"\s*(\S+) (\S+) m([0-9]+)-([0-9]+)\s*", r.vegsystemreferanse or "")
        if m and "KD" not in m[0] and "SD" not in m[0]:
            limit = int(r.fartsgrense_kmh) if re.fullmatch(r"\s*-?[0-9]+\s*", r.fartsgrense_kmh or "") else None
            rows.append((r.objekt_id, m[1], m[2], int(m[3]), int(m[4]), limit, dt.date.fromisoformat(r.startdato), r.sluttdato and dt.date.fromisoformat(r.sluttdato)))
    first, last = dt.date(2020, 1, 1), dt.date(2023, 8, 30)
    out = {}
    for k, road, section, lo, hi, limit, start, end in rows:
        if end or limit is None or not first < start <= last:
            continue
        before = [(q[7], q[0], q[5]) for q in rows if q[7] and q[1:3] == (road, section) and q[3] <= lo and hi <= q[4] and q[7] < start]
        old = max(before)[2] if before else None
        if old is None or old == limit:
            continue
        inside = [d for p, d in acc if p and p[:2] == (road, section) and lo <= p[2] <= hi and first <= d <= last]
        there = {t for t, p in places.items() if p[:2] == (road, section) and lo <= p[2] <= hi}
        near = [(d, s) for t, d, s in speeds if t in there and first <= d <= last]
        out[k] = (road, section, lo, hi, start, old, limit, (start - first).days, (last - start).days + 1, sum(d < start for d in inside), sum(d >= start for d in inside),
                  mean([s for d, s in near if d < start]), mean([s for d, s in near if d >= start]))
    return out


def changes(limits, acc, tr, st):
    got = limit_effects.limit_change_effect(speed_limits.previous_limits(limits), acc, tr, st).collect()
    want = plain_changes(limits.collect(), [(position(r.road_reference), local(r.timestamp).date()) for r in acc.collect()],
                         [(r.trpid, local(r.timestamp - HOUR).date(), r.average_speed) for r in tr.collect()],
                         {r.trpid: p for r in st.collect() if (p := position(r.road_reference))})
    assert len(got) == len(want)
    for r in got:
        row = tuple(r)
        assert row[1:12] == want[row[0]][:11]
        same({0: row[12:]}, {0: want[row[0]][11:]})
    return want


def test_changed_limits_of_the_sample(tables):
    assert changes(tables["limits"], tables["accidents"], tables["traffic"], tables["stations"])


def test_the_latest_ended_limit_that_covers_a_segment_counts(spark):
    limits = [(1, "E6 S1 m100-200", "60", "2021-06-01", None), (2, "E6 S1 m0-900", "80", "2000-01-01", "2021-05-30"), (3, "E6 S1 m100-200", "70", "2000-01-01", "2021-05-30"),
              (4, "E6 S1 m150-900", "50", "2000-01-01", "2021-05-31"), (5, "E6 S1 m100-200", "30", "2000-01-01", "2021-06-01"), (6, "E6 S2 m0-90", "60", "2021-06-01", None),
              (7, "E6 S1 m300-400", "80", "2022-01-01", None), (8, "E6 S1 m500-600", "60", "2020-01-01", None), (9, "E6 S1 m500-600 KD1 m0-9", "60", "2021-01-01", None),
              (10, "E6 S1 m0-900", None, "2000-01-01", "2022-02-02"), (11, "E6 S1 m10-20", "60", "2023-01-01", None), (12, "E6 S1 m0-200000", "90", "2000-01-01", "2023-02-02"),
              (13, "E6 S1 m0-900", "40", "2023-08-30", None)]
    table = spark.createDataFrame(limits, "objekt_id long, vegsystemreferanse string, fartsgrense_kmh string, startdato string, sluttdato string")
    acc = spark.createDataFrame([(k, f"E6 S1 m{m}", dt.datetime(2021, 5, 31, 21, 59) + d * HOUR) for k, (m, d) in enumerate([(100, 0), (200, 1), (150, 9000), (201, 0), (150, -20000)])],
                                "ulykke_id long, road_reference string, timestamp timestamp")
    tr = spark.createDataFrame([("a", dt.datetime(2021, 5, 31, 20) + k * HOUR, 60.0 + k if k % 3 else None) for k in range(6)], "trpid string, timestamp timestamp, average_speed double")
    want = changes(table, acc, tr, spark.createDataFrame([("a", "E6 S1 m100"), ("b", None)], "trpid string, road_reference string"))
    assert want[1][5] == 70 and set(want) == {1, 7, 13}
    assert speed_limits.previous_limits(table).where(F.col("objekt_id") == 6).count() == 0
