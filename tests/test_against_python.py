"""The core tables checked against straightforward single-machine Python
versions of the same rules, on the small sample tables."""

import datetime as dt
import os
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from roadlens.plans import accident_stats, accidents, requests, speed, speed_limits, stations, traffic, volume
from roadlens.sources.tables import read_input

OSLO = ZoneInfo("Europe/Oslo")
UTC = dt.timezone.utc
NUM = re.compile(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$")


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def local_to_utc(naive):
    """Wall clock in Oslo -> naive UTC; fold=0 gives the summer instant in autumn and +01:00 in the spring gap."""
    return naive.replace(tzinfo=OSLO, fold=0).astimezone(UTC).replace(tzinfo=None)


def py_volume_hours(responses):
    out = []
    for r in responses:
        trp = r["trafficData"]["trafficRegistrationPoint"]
        if trp is None:
            continue
        for e in (r["trafficData"]["volume"] or {}).get("byHour", {}).get("edges") or []:
            node = e["node"]
            if node is None or node["total"] is None or node["total"]["coverage"] is None \
                    or node["total"]["volumeNumbers"] is None:
                continue
            if node["from"] is None or node["to"] is None:
                continue
            f = dt.datetime.fromisoformat(node["from"])
            t = dt.datetime.fromisoformat(node["to"])
            out.append(dict(request_id=r["request_id"], fetched_at=r["fetched_at"].replace(tzinfo=None),
                            trpid=trp["id"], from_time=f.replace(tzinfo=None), to_time=t.replace(tzinfo=None),
                            hour_utc=f.astimezone(UTC).replace(tzinfo=None),
                            coverage=node["total"]["coverage"]["percentage"],
                            volume=node["total"]["volumeNumbers"]["volume"],
                            lon=trp["location"]["coordinates"]["latLon"]["lon"],
                            lat=trp["location"]["coordinates"]["latLon"]["lat"]))
    return out


def py_latest(hours):
    best = {}
    for h in hours:
        key = (h["trpid"], h["hour_utc"])
        rank = (h["fetched_at"], h["request_id"], -1 if h["volume"] is None else h["volume"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, h)
    return [v[1] for v in best.values()]


def py_hourly_speed(lanes):
    keys = ["trafikkregistreringspunkt", "vegreferanse", "navn", "dato", "fra_tidspunkt", "til_tidspunkt"]
    seen = set()
    groups = {}
    for r in lanes:
        t = tuple(r.values())
        if t in seen:
            continue
        seen.add(t)
        if any(r[k] is None for k in keys):
            continue
        ms = [r[m] for m in ["trafikkmengde", "gyldige_passeringer", "gjennomsnittshastighet", "fraktil_85"]]
        if any(m is None or not NUM.match(m) for m in ms):
            continue
        g = groups.setdefault(tuple(r[k] for k in keys), [])
        g.append([float(m) for m in ms])
    out = {}
    for k, rows in groups.items():
        out[k] = (int(sum(r[0] for r in rows)), int(sum(r[1] for r in rows)),
                  sum(r[2] for r in rows) / len(rows), sum(r[3] for r in rows) / len(rows))
    return out


def py_hour_end(dato, fra, til):
    d = dt.date.fromisoformat(dato)
    clock = "00:00" if til == "24:00" else til
    if til == "24:00" or til < fra:
        d = d + dt.timedelta(days=1)
    return local_to_utc(dt.datetime.combine(d, dt.time.fromisoformat(clock)))


def test_hourly_volume_latest_matches(spark, base):
    want = {(h["trpid"], h["hour_utc"]): (h["volume"], h["request_id"]) for h in
            py_latest(py_volume_hours(table(base, "volume_responses")))}
    got = {(r.trpid, r.hour_utc): (r.volume, r.request_id)
           for r in volume.hourly_volume_latest(read_input(spark, base, "volume_responses")).collect()}
    assert got == want


def test_traffic_data_matches(spark, base):
    latest = py_latest(py_volume_hours(table(base, "volume_responses")))
    vol = {}
    for h in latest:
        vol.setdefault((h["trpid"], local_to_utc(h["to_time"])), []).append(h)
    sp = py_hourly_speed(table(base, "lane_hours"))
    want = []
    for k, (v, _valid, s, _p) in sp.items():
        ts = py_hour_end(k[3], k[4], k[5])
        for h in vol.get((k[0], ts), []):
            want.append((ts, k[0], h["volume"], round(s, 6)))
    got = [(r.timestamp, r.trpid, r.volume, round(r.average_speed, 6)) for r in
           traffic.traffic_data(read_input(spark, base, "volume_responses"),
                                read_input(spark, base, "lane_hours")).collect()]
    # Speeds are compared before rounding on the Python side, so allow the one-decimal rounding.
    assert len(got) == len(want)
    g = sorted(got, key=lambda r: (r[0], r[1], r[2] if r[2] is not None else -1))
    w = sorted(want, key=lambda r: (r[0], r[1], r[2] if r[2] is not None else -1))
    for a, b in zip(g, w):
        assert a[:3] == b[:3]
        assert abs(a[3] - b[3]) <= 0.05 + 1e-9


def test_station_points_match(spark, base):
    hours = py_volume_hours(table(base, "volume_responses"))
    sp = py_hourly_speed(table(base, "lane_hours"))
    first_speed = {}
    for k in sp:
        rank = (py_hour_end(k[3], k[4], k[5]), k[1], k[2])
        if k[0] not in first_speed or rank < first_speed[k[0]]:
            first_speed[k[0]] = rank
    first_pos = {}
    for h in hours:
        rank = (h["to_time"], h["lon"], h["lat"])
        if h["trpid"] not in first_pos or rank < first_pos[h["trpid"]]:
            first_pos[h["trpid"]] = rank
    segs = [r for r in speed_limits.speed_limit_segments(read_input(spark, base, "speed_limit_export")).collect()
            if r.road is not None]
    want = set()
    for trpid in set(first_speed) & set(first_pos):
        _, ref, name = first_speed[trpid]
        m = re.search(r" m([0-9]+)", ref)
        toks = ref.split(" ")
        if m is None or len(toks) < 2:
            continue
        metre = int(m.group(1))
        hits = [(s.meter_fra, -1 if s.fartsgrense is None else s.fartsgrense, s.fartsgrense) for s in segs
                if s.road == toks[0] and s.section == toks[1] and s.meter_fra <= metre <= s.meter_til]
        if not hits:
            continue
        want.add((trpid, ref, name.upper(), first_pos[trpid][1], first_pos[trpid][2], max(hits)[2]))
    got = set(tuple(r) for r in stations.station_points(read_input(spark, base, "volume_responses"),
                                                       read_input(spark, base, "lane_hours"),
                                                       speed_limits.speed_limit_segments(
                                                           read_input(spark, base, "speed_limit_export"))).collect())
    assert got == want


def test_accidents_match(spark, base):
    seen = {}
    for r in table(base, "accident_export"):
        seen.setdefault(r["ulykke_id"], r)
    want = {}
    for uid, r in seen.items():
        d, t = r["ulykkesdato"], r["ulykkesklokkeslett"] or "00:00"
        if d is None or not re.match(r"^\d{4}-\d{2}-\d{2}$", d):
            continue
        local = dt.datetime.fromisoformat(f"{d} {t}:00")
        if local < dt.datetime(2020, 1, 1):
            continue
        w = r["vegbredde_m"]
        width = float(w.strip().replace(",", ".")) if w is not None and re.match(r"^\s*-?\d+([,.]\d+)?\s*$", w) else None
        want[uid] = (local_to_utc(local), width)
    got = {r.ulykke_id: (r.timestamp, r.road_width) for r in
           accidents.accidents(read_input(spark, base, "accident_export")).collect()}
    assert got == want


def test_accident_context_nearest_station(spark, base):
    acc = accidents.accidents(read_input(spark, base, "accident_export"))
    st = stations.station_points(read_input(spark, base, "volume_responses"), read_input(spark, base, "lane_hours"),
                                 speed_limits.speed_limit_segments(read_input(spark, base, "speed_limit_export")))
    tr = traffic.traffic_data(read_input(spark, base, "volume_responses"), read_input(spark, base, "lane_hours"))
    got = {r.ulykke_id: (r.trpid, r.distance_m, r.volume) for r in accident_stats.accident_context(acc, st, tr).collect()}

    def parts(ref):
        if ref is None:
            return None
        toks = ref.split(" ")
        m = re.search(r" m([0-9]+)", ref)
        if len(toks) < 2 or not toks[0] or not toks[1] or m is None:
            return None
        return toks[0], toks[1], int(m.group(1))

    sts = [(r.trpid, parts(r.road_reference)) for r in st.collect()]
    traffic_rows = {}
    for r in tr.collect():
        k = (r.trpid, r.timestamp)
        traffic_rows[k] = max(traffic_rows.get(k, -1), -1 if r.volume is None else r.volume)
    want = {}
    for r in acc.collect():
        p = parts(r.road_reference)
        cands = sorted((abs(p[2] - sp[2]), tid) for tid, sp in sts if p and sp and sp[:2] == p[:2]) if p else []
        if not cands:
            want[r.ulykke_id] = (None, None, None)
            continue
        d, tid = cands[0]
        hour_end = r.timestamp.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        v = traffic_rows.get((tid, hour_end))
        want[r.ulykke_id] = (tid, d, None if v in (None, -1) else v)
    assert got == want


def test_request_windows_grid(spark, base):
    got = requests.request_windows(read_input(spark, base, "volume_responses"))
    per_station = {r.trpid: r.n for r in got.groupBy("trpid").count().withColumnRenamed("count", "n").collect()}
    assert set(per_station.values()) == {335}
    responses = table(base, "volume_responses")
    want = {}
    for r in responses:
        key = (r["requested_trpid"], dt.datetime.fromisoformat(r["from_param"]).replace(tzinfo=None))
        want[key] = want.get(key, 0) + 1
    got_counts = {(r.trpid, r.window_from): r.responses for r in got.where("responses > 0").collect()}
    on_grid = {k: v for k, v in want.items() if (k[1] - dt.datetime(2020, 1, 1)).days % 4 == 0
               and k[1] <= dt.datetime(2023, 8, 30)}
    assert got_counts == on_grid


def test_refetch_corrections_match(spark, base):
    hours = py_volume_hours(table(base, "volume_responses"))
    per = {}
    for h in hours:
        key = (h["trpid"], h["hour_utc"], h["request_id"])
        v = -1 if h["volume"] is None else h["volume"]
        if key not in per or v > per[key][1]:
            per[key] = (h["fetched_at"], v, h["volume"])
    by_hour = {}
    for (trpid, hour, rid), (fetched, _, vol) in per.items():
        by_hour.setdefault((trpid, hour), []).append((fetched, rid, vol))
    want = {}
    for (trpid, _), rs in by_hour.items():
        if len(rs) < 2:
            continue
        first, last = min(rs, key=lambda r: (r[0], r[1])), max(rs, key=lambda r: (r[0], r[1]))
        w = want.setdefault(trpid, [0, 0, 0])
        w[0] += 1
        w[1] += first[2] != last[2]
        if first[2] is not None and last[2] is not None:
            w[2] += abs(last[2] - first[2])
    got = {r.trpid: [r.refetched_hours, r.changed_hours, r.abs_change]
           for r in volume.refetch_corrections(read_input(spark, base, "volume_responses")).collect()}
    assert got == want


def test_gap_fill_matches(spark, base):
    latest = py_latest(py_volume_hours(table(base, "volume_responses")))
    known = {}
    for h in latest:
        if h["volume"] is not None:
            known.setdefault(h["trpid"], []).append((h["hour_utc"], h["volume"]))
    want = {}
    for trpid, pts in known.items():
        pts.sort()
        for (t0, v0), (t1, v1) in zip(pts, pts[1:]):
            k = int((t1 - t0).total_seconds() // 3600)
            if 2 <= k <= 7:
                for i in range(1, k):
                    want[(trpid, t0 + dt.timedelta(hours=i))] = (v0 + (v1 - v0) * i / k, k - 1)
    got = {(r.trpid, r.hour_utc): (r.volume, r.gap_hours) for r in
           requests.volume_gap_fill(volume.hourly_volume_latest(read_input(spark, base, "volume_responses"))).collect()}
    assert set(got) == set(want)
    for k, (v, n) in want.items():
        assert abs(got[k][0] - v) < 1e-9 and got[k][1] == n


def test_clock_change_repeats_match(spark, base):
    from roadlens.plans import speed as speed_plan
    lanes = table(base, "lane_hours")
    distinct = {tuple(r.values()) for r in lanes if r["trafikkregistreringspunkt"] is not None}
    cols = list(lanes[0].keys())
    keyed = {}
    for t in distinct:
        r = dict(zip(cols, t))
        keyed.setdefault((r["trafikkregistreringspunkt"], r["dato"], r["fra_tidspunkt"], r["til_tidspunkt"], r["felt"]), 0)
        keyed[(r["trafikkregistreringspunkt"], r["dato"], r["fra_tidspunkt"], r["til_tidspunkt"], r["felt"])] += 1
    want = {}
    for (st, dato, *_), n in keyed.items():
        if n >= 2:
            want[("lanes", st, dt.date.fromisoformat(dato))] = want.get(("lanes", st, dt.date.fromisoformat(dato)), 0) + 1
    offsets = {}
    for r in table(base, "volume_responses"):
        trp = r["trafficData"]["trafficRegistrationPoint"]
        if trp is None:
            continue
        for e in r["trafficData"]["volume"]["byHour"]["edges"] or []:
            n = e["node"]
            if n is None or n["total"] is None or n["total"]["coverage"] is None or n["total"]["volumeNumbers"] is None \
                    or n["from"] is None or n["to"] is None:
                continue
            f = dt.datetime.fromisoformat(n["from"])
            offsets.setdefault((trp["id"], f.replace(tzinfo=None)), set()).add(f.utcoffset())
    for (st, local), offs in offsets.items():
        if len(offs) >= 2:
            key = ("api", st, local.date())
            want[key] = want.get(key, 0) + 1
    got_df = speed_plan.lane_clock_repeats(read_input(spark, base, "lane_hours")).unionByName(
        volume.api_clock_repeats(read_input(spark, base, "volume_responses")))
    got = {(r.source, r.trpid, r.local_date): r.repeats for r in got_df.collect()}
    assert got == want


def test_focused_accident_context_equals_full(spark, base):
    acc = accidents.accidents(read_input(spark, base, "accident_export"))
    resp, lanes = read_input(spark, base, "volume_responses"), read_input(spark, base, "lane_hours")
    st = stations.station_points(resp, lanes, speed_limits.speed_limit_segments(read_input(spark, base, "speed_limit_export")))
    full = accident_stats.accident_context(acc, st, traffic.traffic_data(resp, lanes))
    focused = accident_stats.accident_context_from_feeds(acc, st, resp, lanes)
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, focused.collect()), key=repr)
    assert focused.where("volume IS NOT NULL").count() > 0
