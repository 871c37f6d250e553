import random

from pyspark.sql import functions as F

from roadlens.operators.intervals import interval_lookup, nearest_site
from roadlens.operators.keys import first_per_key, last_per_key, top_n_per_group
from roadlens.operators.stats import nearest_rank


def test_interval_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    intervals = []
    for i in range(60):
        lo = rnd.randint(0, 20000)
        hi = lo + rnd.choice([0, 5, 200, 999, 1000, 70000])  # include very wide intervals
        intervals.append((f"r{rnd.randint(0, 2)}", i, lo, hi))
    intervals.append(("r0", 98, 500, 400))      # reversed: never matches
    intervals.append(("r0", 99, None, 400))     # open bound: never matches
    points = [(f"r{rnd.randint(0, 3)}", j, rnd.randint(0, 25000)) for j in range(300)] + [("r0", 999, None)]
    iv = spark.createDataFrame(intervals, "road string, iid int, lo int, hi int")
    pts = spark.createDataFrame(points, "road string, pid int, pos int")
    got = sorted((r.pid, r.iid) for r in interval_lookup(pts, iv, ["road"], "pos", "lo", "hi", bin_width=100,
                                                          max_bins=8).collect())
    want = sorted((pid, iid) for road, pid, pos in points for r2, iid, lo, hi in intervals
                  if road == r2 and pos is not None and lo is not None and hi is not None and lo <= pos <= hi)
    assert got == want


def test_nearest_site_matches_brute_force(spark):
    rnd = random.Random(11)
    sites = [(f"r{rnd.randint(0, 1)}", f"s{i:02d}", rnd.randint(0, 3000)) for i in range(25)]
    sites.append(("r0", "s99", sites[0][2]))  # same metre as another site: smaller id wins
    points = [(f"r{rnd.randint(0, 2)}", j, rnd.randint(-100, 3200)) for j in range(400)]
    s = spark.createDataFrame(sites, "road string, sid string, spos int")
    p = spark.createDataFrame(points, "road string, pid int, pos int")
    got = {r.pid: (r.sid, abs(r.pos - r.spos)) for r in nearest_site(p, s, ["road"], "pos", "spos", "sid",
                                                                      bin_width=50, max_bins=4).collect()}
    want = {}
    for road, pid, pos in points:
        cands = [(abs(pos - sp), sid) for r2, sid, sp in sites if r2 == road]
        if cands:
            d, sid = min(cands)
            want[pid] = (sid, d)
    assert got == want


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", 5, None)], "k string, t int, v string")
    first = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t", "v"]).collect()}
    last = {r.k: (r.t, r.v) for r in last_per_key(df, ["k"], ["t"], ["v"]).collect()}
    assert first == {"a": (1, "y"), "b": (5, None)}
    assert last == {"a": (2, "x"), "b": (5, None)}


def test_top_n_per_group_with_salt(spark):
    rows = [("hot", i, (i * 37) % 101) for i in range(500)] + [("cold", 1, 3)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = top_n_per_group(df, ["k"], [F.col("v").desc(), F.col("t").asc()], 3, salt_columns=["t"], salt_buckets=8)
    got = sorted((r.k, r.rank, r.t, r.v) for r in got.collect())
    hot = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[2], r[1]))[:3]
    want = sorted([("cold", 1, 1, 3)] + [("hot", i + 1, r[1], r[2]) for i, r in enumerate(hot)])
    assert got == want


def test_nearest_rank(spark):
    vals = [5, 1, 9, 3, 3, 7, 2, 8, 6, 4]
    df = spark.createDataFrame([("s", v) for v in vals] + [("s", None)], "k string, v int")
    got = nearest_rank(df, ["k"], "v", 0.9, "p").first().p
    ordered = sorted(vals)
    assert got == ordered[9 - 1]
