import datetime as dt
import math

from pyspark.sql import functions as F

from roadlens.functions.geo import utm_to_lonlat
from roadlens.functions.text import (below_thousandth, decimal_comma, decimal_text, position_parts, range_parts, reference_parts,
                                     round_half_even, thousandths, wkt_point_xy)
from roadlens.functions.time import hour_end_local, local_date_time, local_to_utc, wall_clock_of


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_decimal_text(spark):
    cases = {"12": 12.0, " 3.5 ": 3.5, "-2": -2.0, "-": None, "": None, " ": None, "n/a": None, "1d": None,
             "NaN": None, "1,5": None, "#VERDI!": None, None: None}
    for text, want in cases.items():
        assert one(spark, decimal_text, text) == want, text


def test_thousandths_split_decimals_into_plain_numbers(spark):
    cases = {"60.75": (60750.0, 0), " 60.7500001 ": (60750.0, 100_000), "-0.0005": (-1.0, 500_000_000), "123456.75": (123456750.0, 0),
             "60.650000000000000": (60650.0, 0), "-": (None, None)}
    found = spark.createDataFrame([(text,) for text in cases], "v string").select("v", thousandths("v").alias("whole"), below_thousandth("v").alias("rest"))
    assert {r.v: (r.whole, r.rest) for r in found.collect()} == cases
    assert [t for _, t in found.dtypes[1:]] == ["double", "bigint"]


def test_decimal_comma(spark):
    assert one(spark, decimal_comma, "15,4") == 15.4
    assert one(spark, decimal_comma, "") is None
    assert one(spark, decimal_comma, None) is None
    assert one(spark, lambda c: decimal_comma(c, fill=0), "") == 0.0


def test_round_half_even_matches_scaled_rint(spark):
    # Mean of 51.3 and 51.4 rounds up to 51.4 when scaled first.
    assert one(spark, lambda c: round_half_even(c, 1), (51.3 + 51.4) / 2, "double") == 51.4
    assert one(spark, lambda c: round_half_even(c, 1), 0.25, "double") == 0.2
    assert one(spark, lambda c: round_half_even(c, 1), 0.35, "double") == 0.4


def test_reference_parts(spark):
    r = one(spark, reference_parts, "FV1003 S2D1 m815 KD2 m12")
    assert (r.road, r.section, r.metre, r.side, r.side_metre) == ("FV1003", "S2D1", 815, "KD2", 12)
    r = one(spark, reference_parts, "RV990 S1D1 m4791")
    assert (r.road, r.section, r.metre, r.side, r.side_metre) == ("RV990", "S1D1", 4791, None, None)
    for junk in ["RV", "m12", "  ", "ukjent", "RV1 S1 m12 XD1 m3"]:
        r = one(spark, reference_parts, junk)
        assert r.road is None and r.metre is None, junk


def test_position_parts_ignores_side(spark):
    r = one(spark, position_parts, "RV162 S1D1 m2472 KD1 m40")
    assert (r.road, r.section, r.metre) == ("RV162", "S1D1", 2472)
    assert one(spark, position_parts, "unknown").metre is None


def test_range_parts(spark):
    r = one(spark, range_parts, "RV162 S1D1 m2472-2477")
    assert (r.road, r.section, r.meter_fra, r.meter_til) == ("RV162", "S1D1", 2472, 2477)
    assert one(spark, range_parts, "RV162 S1D1 m2472").road is None


def test_wkt_point(spark):
    for text in ["POINT (1 2)", "POINT Z(1 2 3)", "POINT Z (1.0 2.0 3)"]:
        r = one(spark, wkt_point_xy, text)
        assert (r.x, r.y) == (1.0, 2.0), text
    r = one(spark, wkt_point_xy, "LINESTRING Z(1 2 3, 4 5 6)")
    assert r.x is None and r.y is None


def test_local_to_utc_examples(spark):
    cases = {
        "2020-08-17 14:17:00": dt.datetime(2020, 8, 17, 12, 17),
        "2020-01-14 22:50:00": dt.datetime(2020, 1, 14, 21, 50),
        "2021-10-31 02:30:00": dt.datetime(2021, 10, 31, 0, 30),  # repeated hour: summer instant
        "2021-03-28 02:30:00": dt.datetime(2021, 3, 28, 1, 30),   # skipped hour: read at +01:00
    }
    for local, want in cases.items():
        got = one(spark, lambda c: F.unix_micros(local_to_utc(c.cast("timestamp_ntz"))), local)
        assert got == int(want.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), local


def test_local_date_time(spark):
    df = spark.createDataFrame([("2020-08-07", "08:51"), ("2020-08-07", None), (None, "08:51"), ("2020-13-45", "01:00")],
                               "d string, t string")
    got = [r[0] for r in df.select(local_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2020, 8, 7, 8, 51), dt.datetime(2020, 8, 7), None, None]


def test_hour_end_rolls_to_next_day(spark):
    df = spark.createDataFrame([("2021-01-01", "23:00", "00:00"), ("2021-01-01", "23:00", "24:00"),
                                ("2021-01-01", "05:00", "06:00")], "d string, f string, t string")
    got = [r[0] for r in df.select(hour_end_local(F.col("d"), F.col("f"), F.col("t"))).collect()]
    assert got == [dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 1, 6)]


def test_wall_clock_of(spark):
    assert one(spark, wall_clock_of, "2021-03-04T05:00:00+01:00") == dt.datetime(2021, 3, 4, 5)
    assert one(spark, wall_clock_of, "garbage") is None


def _forward_utm(lon, lat, zone=33):
    """Independent forward projection (Krüger series, forward coefficients) for the round trip."""
    a, f, k0 = 6378137.0, 1 / 298.257222101, 0.9996
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    alpha = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
             13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
             61 * n**3 / 240 - 103 * n**4 / 140,
             49561 * n**4 / 161280]
    phi, lam = math.radians(lat), math.radians(lon - (6 * zone - 183))
    e = math.sqrt(f * (2 - f))
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi = xi_p + sum(al * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p) for j, al in enumerate(alpha, 1))
    eta = eta_p + sum(al * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p) for j, al in enumerate(alpha, 1))
    return 500000 + k0 * big_a * eta, k0 * big_a * xi


def test_utm_to_lonlat_example_and_round_trip(spark):
    df = spark.createDataFrame([(262565.047, 6649542.024), (600000.0, 7000000.0), (None, 1.0)], "x double, y double")
    rows = df.select(utm_to_lonlat("x", "y").alias("p")).collect()
    assert abs(rows[0].p.lon - 10.7521686) < 1e-7 and abs(rows[0].p.lat - 59.9147841) < 1e-7
    x, y = _forward_utm(rows[1].p.lon, rows[1].p.lat)
    assert abs(x - 600000.0) < 1e-3 and abs(y - 7000000.0) < 1e-3
    assert rows[2].p.lon is None


def test_time_zone_helpers_ignore_the_session_zone(spark):
    from roadlens.functions.time import utc_month, utc_to_local
    local = ["2021-03-14 02:30:00", "2021-11-07 01:30:00", "2021-10-31 02:30:00", "2021-03-28 02:30:00"]

    def query():
        df = spark.createDataFrame([(s,) for s in local], "s string").select(F.col("s").cast("timestamp_ntz").alias("n"))
        return df.select(F.unix_micros(local_to_utc(F.col("n"))).alias("u"),
                         utc_to_local(local_to_utc(F.col("n"))).alias("back"),
                         utc_month(local_to_utc(F.col("n"))).alias("m"))

    before = query().collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # New York has its own clock changes on other dates than Oslo.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = query().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    # Oslo's own repeated hour maps back to its summer reading; its skipped hour comes back an hour later.
    assert [r.back for r in before][2:] == [dt.datetime(2021, 10, 31, 2, 30), dt.datetime(2021, 3, 28, 3, 30)]
