"""Wall-clock and time-zone handling.

Raw inputs carry local Europe/Oslo wall-clock times; the fact tables are keyed
by UTC instants. These helpers convert without depending on the session time
zone (except `utc_to_local`, which is exact whenever the session zone has no
clock change, e.g. UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Oslo"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Session time zones that are UTC under another name.
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "Zulu", "Universal", "Etc/Universal", "+00:00", "Etc/Zulu"}


def _session_is_utc() -> bool:
    """Whether the active session's time zone is UTC, read when a plan is built.

    With a UTC session the conversions take a short path built from one cast;
    otherwise they spell out the date and clock fields so that no session time
    zone enters. Build and run a plan in the same session setting.
    """
    active = SparkSession.getActiveSession()
    return active is not None and active.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def local_to_utc(ntz, zone: str = LOCAL_ZONE) -> Column:
    """Read a TIMESTAMP_NTZ as wall-clock time in `zone`, giving the UTC instant.

    A time that occurs twice (autumn) takes its first, summer-time instant; a
    time skipped in spring is read at the winter offset (02:30 -> 01:30 UTC).
    The wall clock is carried as epoch microseconds (no session time zone is
    involved) and then shifted by `to_utc_timestamp`.
    """
    t = _col(ntz)
    if _session_is_utc():
        return F.to_utc_timestamp(t.cast("timestamp"), zone)
    # Date and clock fields of a TIMESTAMP_NTZ never involve a time zone.
    micros = (F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
              + F.hour(t).cast("long") * F.lit(3_600_000_000) + F.minute(t).cast("long") * F.lit(60_000_000)
              + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long"))
    return F.to_utc_timestamp(F.timestamp_micros(micros), zone)


def _ntz_from_micros(micros) -> Column:
    """TIMESTAMP_NTZ whose date and clock are those of `micros` read as microseconds since 1970-01-01 00:00."""
    day_us = F.lit(86_400_000_000)
    days = F.floor(micros / day_us)
    d = F.date_from_unix_date(days.cast("int"))
    rem = micros - days * day_us
    hh = F.floor(rem / F.lit(3_600_000_000))
    mm = F.floor((rem % F.lit(3_600_000_000)) / F.lit(60_000_000))
    ss = ((rem % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hh.cast("int"), mm.cast("int"), ss)


def utc_to_local(ts, zone: str = LOCAL_ZONE) -> Column:
    """The wall-clock time in `zone` of a TIMESTAMP instant, as TIMESTAMP_NTZ.

    `from_utc_timestamp` shifts the instant by the zone's offset at that
    instant; its epoch microseconds are then read field by field, so the
    session time zone never enters.
    """
    if _session_is_utc():
        return F.from_utc_timestamp(_col(ts), zone).cast("timestamp_ntz")
    return _ntz_from_micros(F.unix_micros(F.from_utc_timestamp(_col(ts), zone)))


def clock_text(c) -> Column:
    """Clock text such as '8:51' or '08:51' as 'HH:mm:ss'; NULL when unreadable.

    (For a TIMESTAMP column, `date_format(c, 'HH:mm:ss')` gives the same text.)
    """
    col = _col(c)
    parts = F.split(col.cast("string"), ":")
    as_text = F.format_string("%02d:%02d:%02d", F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int"),
                              F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0)))
    return F.when(col.rlike(r"^\s*[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\s*$"), as_text)


def hour_floor(ts) -> Column:
    """A TIMESTAMP truncated to the whole UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a TIMESTAMP, whatever the session time zone."""
    if _session_is_utc():
        return F.trunc(F.to_date(_col(ts)), "month")
    return F.trunc(F.to_date(_ntz_from_micros(F.unix_micros(_col(ts)))), "month")


def month_part(column: str) -> Column:
    """The UTC month of an instant as short text, `2021-03`, to keep a table's rows by month."""
    return F.date_format(utc_month(F.col(column)), "yyyy-MM")


def local_date_time(date_text, clock_text) -> Column:
    """'YYYY-MM-DD' plus 'HH:MM' as TIMESTAMP_NTZ.

    A NULL clock means midnight; a NULL or unreadable date, or an unreadable
    clock, gives NULL.
    """
    d = _col(date_text)
    clock = F.coalesce(_col(clock_text), F.lit("00:00"))
    ok = d.rlike(DATE_PATTERN) & clock.rlike(CLOCK_PATTERN)
    return F.when(ok, F.concat_ws(" ", d, F.concat(clock, F.lit(":00"))).try_cast("timestamp_ntz"))


def hour_end_local(date_text, from_clock, to_clock) -> Column:
    """Local end of a workbook hour as TIMESTAMP_NTZ.

    The end clock belongs to the next day when it reads '24:00' or is earlier
    than the start clock (a day's last hour may end '00:00').
    """
    d = _col(date_text)
    fra = _col(from_clock)
    til = _col(to_clock)
    rolls = (til == "24:00") | (til < fra)
    clock = F.when(til == "24:00", F.lit("00:00")).otherwise(til)
    # Length checks stand in for the full patterns; the cast rejects anything else.
    ok = (F.length(d) == 10) & (F.length(clock) == 5)
    local = F.concat(d, F.lit(" "), clock, F.lit(":00")).try_cast("timestamp_ntz")
    return F.when(ok, F.when(rolls, local + F.expr("INTERVAL 1 DAY")).otherwise(local))


def wall_clock_of(offset_text) -> Column:
    """Wall-clock part of an ISO text with offset: '2021-03-04T05:00:00+01:00' -> 2021-03-04 05:00 (NTZ).

    The text before the offset is kept, with 'T' read as the separator.
    """
    t = _col(offset_text)
    sep = F.substring(t, 11, 1)
    offset_start = F.substring(t, 20, 1)
    ok = ((sep == "T") | (sep == " ")) & ((offset_start == "") | offset_start.isin("+", "-", "Z"))
    return F.when(ok, F.translate(F.substring(t, 1, 19), "T", " ").try_cast("timestamp_ntz"))
