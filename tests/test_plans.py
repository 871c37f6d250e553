import datetime as dt

from pyspark.sql import Row

from roadlens import schemas
from roadlens.plans import accidents, requests, speed, speed_limits, stations, traffic, volume


def lanes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANE_HOURS)


def lane(station="1V1", ref="RV1 S1D1 m100", name="A", date="2021-01-01", fra="05:00", til="06:00", felt="1",
         vol="100", valid="100", speed_="40.0", p85="45.0"):
    return (station, ref, name, date, fra, til, felt, vol, valid, speed_, p85)


def test_hourly_speed_rolls_up_lanes(spark):
    rows = [
        lane(felt="1", vol="100", valid="90", speed_="40", p85="50"),
        lane(felt="2", vol="10", valid="10", speed_="60", p85="70"),
        lane(felt="2", vol="10", valid="10", speed_="60", p85="70"),   # identical repeat counts once
        lane(felt="3", vol="-", valid="5", speed_="99", p85="99"),     # text measure drops the lane row
        lane(name=None, felt="4"),                                     # null key drops
        lane(fra="06:00", til="07:00", speed_="51.3", p85="1"),
        lane(fra="06:00", til="07:00", felt="2", speed_="51.4", p85="1"),
        lane(name="B", fra="06:00", til="07:00"),                      # renamed station: own group
    ]
    got = {(r.navn, r.fra_tidspunkt): r for r in speed.hourly_speed(lanes_df(spark, rows)).collect()}
    assert len(got) == 3
    r = got[("A", "05:00")]
    assert (r.trafikkmengde, r.gyldige_passeringer, r.gjennomsnittshastighet, r.fraktil_85) == (110, 100, 50.0, 60.0)
    assert got[("A", "06:00")].gjennomsnittshastighet == 51.4


def _responses(spark, items):
    """Builds volume responses; each item is (request_id, station or None, fetched_at, [(from, to, cov, vol)])."""
    rows = []
    for rid, station, fetched, edges in items:
        trp = None if station is None else Row(id=station, location=Row(
            coordinates=Row(latLon=Row(lon=10.0, lat=60.0)), roadReference=Row(shortForm="RV1 S1D1 m100")))
        es = []
        for e in edges:
            if e is None:
                es.append(Row(node=None))
                continue
            f, t, cov, vol = e
            total = Row(coverage=None if cov == "skip" else Row(percentage=cov), volumeNumbers=Row(volume=vol))
            es.append(Row(node=Row(**{"from": f, "to": t, "total": total})))
        rows.append((rid, station or "x", "2021-01-01T00:00:00+02:00", "2021-01-04T00:00:00+02:00", fetched,
                     Row(trafficRegistrationPoint=trp, volume=Row(byHour=Row(edges=es)))))
    return spark.createDataFrame(rows, schemas.VOLUME_RESPONSES)


def test_flatten_responses_skips_and_rejects(spark):
    t0 = dt.datetime(2021, 1, 5)
    resp = _responses(spark, [
        (1, "1V1", t0, [("2021-01-01T00:00:00+01:00", "2021-01-01T01:00:00+01:00", 100.0, 5),
                        None,
                        ("2021-01-01T01:00:00+01:00", "2021-01-01T02:00:00+01:00", "skip", 7),
                        ("2021-01-01T02:00:00+01:00", "2021-01-01T03:00:00+01:00", 90.0, None),
                        (None, "2021-01-01T04:00:00+01:00", 100.0, 1)]),
        (2, None, t0, [("2021-01-01T00:00:00+01:00", "2021-01-01T01:00:00+01:00", 100.0, 5)]),
    ])
    hours, rejects = volume.flatten_responses(resp)
    got = sorted((r.from_time.hour, r.volume) for r in hours.collect())
    assert got == [(0, 5), (2, None)]
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["hour without from", "response without trafficRegistrationPoint"]


def test_traffic_join_keeps_stations_apart_and_takes_latest_fetch(spark):
    early, late = dt.datetime(2021, 1, 5), dt.datetime(2021, 6, 1)
    edge = ("2021-01-01T05:00:00+01:00", "2021-01-01T06:00:00+01:00", 100.0, 5)
    fixed = ("2021-01-01T05:00:00+01:00", "2021-01-01T06:00:00+01:00", 100.0, 8)
    resp = _responses(spark, [(1, "1V1", early, [edge]), (2, "2V2", early, [edge]), (3, "1V1", late, [fixed])])
    lanes = lanes_df(spark, [lane(station="1V1"), lane(station="2V2")])
    got = sorted((r.trpid, r.volume, r.timestamp) for r in traffic.traffic_data(resp, lanes).collect())
    assert got == [("1V1", 8, dt.datetime(2021, 1, 1, 5)), ("2V2", 5, dt.datetime(2021, 1, 1, 5))]


def test_station_limit_prefers_later_segment_on_shared_endpoint(spark):
    segs = spark.createDataFrame([(1, "x", "RV1", "S1D1", 30, 0, 200), (2, "x", "RV1", "S1D1", 40, 200, 400),
                                  (3, "x", "RV2", "S1D1", 90, 0, 1000)], schemas.SEGMENTS)
    pts = spark.createDataFrame([("a", "RV1", "S1D1", 200), ("b", "RV1", "S1D1", 500), ("c", "RV3", "S1D1", 10)],
                                "id string, road string, section string, metre int")
    got = {r.id: r.speed_limit for r in speed_limits.limit_at(pts, segs, ["id"]).collect()}
    assert got == {"a": 40}


def test_speed_limit_segments_filters_and_parses(spark):
    export = spark.createDataFrame([
        (1, "RV1 S1D1 m0-200", "50", "2010-01-01", None),
        (2, "RV1 S1D1 m200-400", " 60 ", "2010-01-01", " "),
        (3, "RV1 S1D1 m100 KD1 m0-50", "30", "2010-01-01", None),
        (4, "RV1 S1D1 m400-500", "70", "2010-01-01", "2019-01-01"),
        (5, "RV1 S1D1 m5xx", "abc", "2010-01-01", None),
        (6, None, "50", "2010-01-01", None),
    ], schemas.SPEED_LIMIT_EXPORT)
    got = {r.objekt_id: (r.road, r.fartsgrense, r.meter_fra, r.meter_til)
           for r in speed_limits.speed_limit_segments(export).collect()}
    assert got == {1: ("RV1", 50, 0, 200), 2: ("RV1", 60, 200, 400), 5: (None, None, None, None)}


def _brute_runs(segs):
    out = []
    by_sec = {}
    for s in segs:
        by_sec.setdefault((s[0], s[1]), []).append(s)
    for key, rows in by_sec.items():
        rows.sort(key=lambda r: (r[3], r[4], -1 if r[2] is None else r[2], r[5]))
        run = None
        for r in rows:
            if run and r[2] is not None and run["lim"] == r[2] and r[3] <= run["to"]:
                run["to"] = max(run["to"], r[4])
                run["n"] += 1
            else:
                run = {"key": key, "from": r[3], "to": r[4], "lim": r[2], "n": 1}
                out.append(run)
    return sorted((*r["key"], r["from"], r["to"], r["lim"], r["n"]) for r in out)


def test_speed_limit_runs_matches_walk(spark):
    import random
    rnd = random.Random(3)
    segs = []
    for i in range(80):
        lo = rnd.randint(0, 2000)
        segs.append(("RV1", f"S{rnd.randint(1, 2)}", rnd.choice([30, 50, None]), lo, lo + rnd.randint(0, 300), i))
    df = spark.createDataFrame([(s[5], "x", s[0], s[1], s[2], s[3], s[4]) for s in segs], schemas.SEGMENTS)
    got = sorted(tuple(r) for r in speed_limits.speed_limit_runs(df).collect())
    assert got == _brute_runs(segs)


def test_segment_coverage_lengths(spark):
    df = spark.createDataFrame([
        (1, "x", "RV1", "S1", 50, 0, 100), (2, "x", "RV1", "S1", 50, 100, 200),   # shared endpoint: no overlap
        (3, "x", "RV1", "S1", 60, 150, 260), (4, "x", "RV1", "S1", 50, 300, 400),  # gap 260..300
        (5, "x", "RV1", "S1", 50, 500, 450)], schemas.SEGMENTS)                    # invalid
    r = speed_limits.segment_coverage_check(df).first()
    assert (r.segments, r.invalid, r.covered_from, r.covered_to) == (5, 1, 0, 400)
    assert (r.gap_m, r.overlap_m, r.limit_conflict_m) == (40, 50, 50)


def test_gap_fill_interpolates_short_gaps_only(spark):
    base = dt.datetime(2021, 1, 1)
    hours = [0, 3, 4, 12]          # gap of 2 (1, 2) filled; gap of 7 (5..11) not
    vols = [10, 40, None, 100]
    df = spark.createDataFrame([("s", base + dt.timedelta(hours=h), v) for h, v in zip(hours, vols)],
                               "trpid string, hour_utc timestamp, volume bigint")
    got = sorted((r.hour_utc, r.volume, r.gap_hours) for r in requests.volume_gap_fill(df).collect())
    assert got == [(base + dt.timedelta(hours=1), 20.0, 2), (base + dt.timedelta(hours=2), 30.0, 2)]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_gap_fill_deals_hours_out_once(spark):
    start = dt.datetime(2021, 1, 1)
    hours = list(range(0, 3000, 5))  # every block of hours ends within a gap
    df = spark.createDataFrame([(s, start + dt.timedelta(hours=h, minutes=m), h) for s, m in (("a", 0), ("a", 30), (None, 0)) for h in hours],
                               "trpid string, hour_utc timestamp, volume bigint")
    filled = requests.volume_gap_fill(df)
    got = sorted((r.hour_utc, r.volume, r.gap_hours) for r in filled.collect())
    assert got == sorted((start + dt.timedelta(hours=h, minutes=m), float(h), 4) for m in (0, 30) for h in range(hours[-1]) if h % 5)
    assert "Join" not in plan_of(filled)


def test_lane_speed_p85_shuffles_no_whole_rows(spark):
    rows = [lane(name=None, felt="1"), lane(name=None, felt="1"), lane(name="1", felt=None), lane(speed_="50.0"), lane(speed_="50.00"), lane(speed_="-")]
    found = speed.lane_speed_p85(lanes_df(spark, rows))
    assert [(r.road, r.section, r["values"], r.p85) for r in found.collect()] == [("RV1", "S1D1", 4, 50.0)]
    assert "navn" not in plan_of(found).split("RepartitionByExpression")[0]


def test_hourly_speed_compares_keys_as_one_piece(spark):
    plan = speed.hourly_speed(lanes_df(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert "keys=[hour" in plan and "keys=[trafikk" not in plan and plan.count("Exchange") == 1


def test_hourly_speed_mixes_short_and_long_decimals(spark):
    def mean(*speeds):
        rows = [("1V1", "RV1 S1D1 m5", "A", "2021-01-01", "01:00", "02:00", str(i), "1", "1", s, "70.0") for i, s in enumerate(speeds)]
        return speed.hourly_speed(lanes_df(spark, rows)).first().gjennomsnittshastighet

    assert mean("60.65") == 60.6
    assert mean("60.65000000001") == 60.7
    assert mean("60.6", " 60.7 ") == 60.6
    assert mean("60.6", "60.7000000001") == 60.7
    assert mean("-60.65000000001") == -60.7
    assert mean("123456.75", "1.25") == 61729.0
    assert str(mean("-0.01")) == "0.0"


def test_lane_clock_repeats_shuffle_no_whole_rows(spark):
    rows = [lane(), lane(), lane(felt="2"), lane(felt="2", vol="7"), lane(felt="3", name=None, ref="A"), lane(felt="3", name="A", ref=None), lane(station=None)]
    found = speed.lane_clock_repeats(lanes_df(spark, rows))
    assert [tuple(r) for r in found.collect()] == [("lanes", "1V1", dt.date(2021, 1, 1), 2)]
    assert "navn" not in plan_of(found).split("RepartitionByExpression")[0]


def test_clean_accidents_rules(spark):
    export = spark.createDataFrame([
        (1, "RV1 S1D1 m5", "2020-01-01", None, " 50 ", "Ukjent", "t", "Mørkt", "Ja", "15,4", "v", "k",
         "POINT Z(262565.047 6649542.024 5.0)"),
        (1, "RV1 S1D1 m5", "2020-01-01", None, " 50 ", "Ukjent", "t", "Mørkt", "Ja", "15,4", "v", "k",
         "POINT Z(262565.047 6649542.024 5.0)"),
        (2, "RV1 S1D1 m5", "2019-12-31", "23:59", "50", "x", "t", "l", "Ja", "", "v", "k", "POINT (1 2)"),
        (3, "RV1 S1D1 m5", None, "10:00", "50", "x", "t", "l", "Ja", None, "v", "k", "POINT (1 2)"),
        (4, "junk", "2021-06-01", "10:00", "fifty", "x", "t", "l", "Ja", " ", "v", "k", "LINESTRING Z(1 2 3, 4 5 6)"),
    ], schemas.ACCIDENT_EXPORT)
    got = {r.ulykke_id: r for r in accidents.clean_accidents(export).collect()}
    assert set(got) == {1, 4}
    assert got[1].local_time == dt.datetime(2020, 1, 1) and got[1].speed_limit == 50 and got[1].road_width == 15.4
    assert got[4].x is None and got[4].road_width is None and got[4].speed_limit is None
    final = {r.ulykke_id: r for r in accidents.accidents(export).collect()}
    assert final[1].timestamp == dt.datetime(2019, 12, 31, 23, 0)
    assert abs(final[1].lon - 10.7521686) < 1e-7


def test_station_points_upper_cases_and_needs_both_feeds(spark):
    segs = spark.createDataFrame([(1, "x", "RV1", "S1D1", 50, 0, 1000)], schemas.SEGMENTS)
    t0 = dt.datetime(2021, 1, 5)
    resp = _responses(spark, [(1, "1V1", t0, [("2021-01-01T05:00:00+01:00", "2021-01-01T06:00:00+01:00", 100.0, 5)])])
    lanes = lanes_df(spark, [lane(station="1V1", name="Østre Tangent"), lane(station="9V9")])
    got = [tuple(r) for r in stations.station_points(resp, lanes, segs).collect()]
    assert got == [("1V1", "RV1 S1D1 m100", "ØSTRE TANGENT", 10.0, 60.0, 50)]
