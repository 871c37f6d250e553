"""Nested hourly-volume API responses -> flat hourly rows, with quarantine.

The responses are read with a declared nested schema; `explode` turns the
array of hours into rows inside the scan stage (no shuffle). The latest fetch
per station-hour is chosen with a max(struct) aggregate that combines
partially, so re-fetches and hot stations cost no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import local_to_utc, utc_to_local, wall_clock_of
from roadlens.operators.keys import last_per_key
from roadlens.operators.partitioning import spread_if_few
from roadlens.operators.stats import nth_greatest

HOURLY_VOLUME_COLUMNS = ["request_id", "trpid", "road_reference", "from_time", "to_time", "coverage", "volume", "lon", "lat"]


def _edges(responses: DataFrame) -> DataFrame:
    td = F.col("trafficData")
    trp = td["trafficRegistrationPoint"]
    return responses.select(
        "request_id", "requested_trpid", "from_param", "fetched_at",
        trp.isNull().alias("_no_station"),
        trp["id"].alias("trpid"),
        trp["location"]["roadReference"]["shortForm"].alias("road_reference"),
        trp["location"]["coordinates"]["latLon"]["lon"].alias("lon"),
        trp["location"]["coordinates"]["latLon"]["lat"].alias("lat"),
        td["volume"]["byHour"]["edges"].alias("_edges"),
    )


def tag_hours(responses: DataFrame) -> DataFrame:
    """Every hour of every response in one frame, with `reason` NULL for a delivered hour.

    A response without station metadata gives one row with its reason; edges
    whose node, total, coverage or volumeNumbers is NULL are skipped; edges
    whose from or to is NULL or unreadable carry their reason. Building one
    tagged frame lets a job write it once and split it into hours and rejects.
    """
    base = _edges(spread_if_few(responses))
    exploded = base.select(
        "request_id", "requested_trpid", "fetched_at", "trpid", "road_reference", "lon", "lat", "_no_station",
        F.explode_outer(F.when(~F.col("_no_station"), F.col("_edges"))).alias("_edge"))
    node = F.col("_edge")["node"]
    total = node["total"]
    delivered = (node.isNotNull() & total.isNotNull() & total["coverage"].isNotNull()
                 & total["volumeNumbers"].isNotNull())
    kept = exploded.where(F.col("_no_station") | delivered)
    parsed = kept.select(
        "request_id", "requested_trpid", "fetched_at", "trpid", "road_reference", "lon", "lat", "_no_station",
        node["from"].alias("from_text"), node["to"].alias("to_text"),
        wall_clock_of(node["from"]).alias("from_time"),
        wall_clock_of(node["to"]).alias("to_time"),
        node["from"].try_cast("timestamp").alias("hour_utc"),
        total["coverage"]["percentage"].alias("coverage"),
        total["volumeNumbers"]["volume"].alias("volume"),
    )
    reason = (F.when(F.col("_no_station"), "response without trafficRegistrationPoint")
              .when(F.col("from_text").isNull(), "hour without from")
              .when(F.col("to_text").isNull(), "hour without to")
              .when(F.col("from_time").isNull() | F.col("to_time").isNull() | F.col("hour_utc").isNull(),
                    "unreadable hour bounds"))
    return parsed.withColumn("reason", reason).drop("_no_station")


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hours, rejects) from `tag_hours` output."""
    hours = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull()).select("request_id", "requested_trpid", "from_text", "reason")
    return hours, rejects


def flatten_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hours, rejects) from raw responses.

    hours: one row per delivered edge of a response with station metadata;
    edges whose node, total, coverage or volumeNumbers is NULL are skipped.
    Besides the published columns it carries from_text, fetched_at and
    hour_utc (the true instant of the hour start, offset included).

    rejects: responses without station metadata (whole), and edges whose
    from or to is NULL or unreadable, each with a reason.
    """
    return split_tagged(tag_hours(responses))


def hourly_volume(responses: DataFrame) -> DataFrame:
    """The published flat hourly table (every response counts, re-fetches included)."""
    hours, _ = flatten_responses(responses)
    return hours.select(*HOURLY_VOLUME_COLUMNS)


def latest_hours(hours: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per (trpid, hour_utc): the latest fetch, ties to the greater
    request_id, then (an hour held twice by one response) the greater volume.

    `values` names the other columns to carry (fewer columns, cheaper sort).
    """
    values = values if values is not None else ["coverage", "to_time", "from_time", "road_reference", "lon", "lat"]
    return last_per_key(hours, ["trpid", "hour_utc"], ["fetched_at", "request_id", "volume"], values)


def hourly_volume_latest(responses: DataFrame) -> DataFrame:
    hours, _ = flatten_responses(responses)
    return latest_hours(hours, ["coverage"]).select("trpid", "hour_utc", "coverage", "volume", "request_id",
                                                    "fetched_at")


def volume_side(responses: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Volume rows keyed by (trpid, timestamp): latest fetch per true hour, and
    timestamp = the hour's local end read as `zone` wall clock, in UTC."""
    hours, _ = flatten_responses(responses)
    latest = latest_hours(hours, ["coverage", "to_time"])
    return latest.select("trpid", local_to_utc(F.col("to_time"), zone).alias("timestamp"), "coverage", "volume",
                         "hour_utc")


def refetch_corrections(responses: DataFrame) -> DataFrame:
    """Per station: hours delivered more than once and how much the latest fetch changed them."""
    hours, _ = flatten_responses(responses)
    per_resp = last_per_key(hours, ["trpid", "hour_utc", "request_id"], ["volume"], ["fetched_at"])
    agg = per_resp.groupBy("trpid", "hour_utc").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("fetched_at", "request_id", F.col("volume").alias("v"))).alias("_first"),
        F.max(F.struct("fetched_at", "request_id", F.col("volume").alias("v"))).alias("_last"),
    ).where(F.col("_n") >= 2)
    # earliest: smallest fetched_at, ties to the smaller request_id; latest: greatest, ties to the greater.
    first_v = F.col("_first.v")
    last_v = F.col("_last.v")
    changed = ~first_v.eqNullSafe(last_v)
    return agg.groupBy("trpid").agg(
        F.count(F.lit(1)).alias("refetched_hours"),
        F.count_if(changed).alias("changed_hours"),
        F.coalesce(F.sum(F.when(first_v.isNotNull() & last_v.isNotNull(), F.abs(last_v - first_v))), F.lit(0))
        .cast("bigint").alias("abs_change"),
    )


def api_clock_repeats(responses: DataFrame) -> DataFrame:
    """Station-hours whose local start appears with two or more offsets (autumn change)."""
    hours, _ = flatten_responses(responses)
    rep = hours.groupBy("trpid", "from_time").agg(
        F.count_distinct(F.regexp_extract("from_text", r"([+-][0-9]{2}:?[0-9]{2}|Z)$", 1)).alias("_offsets")
    ).where(F.col("_offsets") >= 2)
    return rep.groupBy("trpid", F.to_date("from_time").alias("local_date")).agg(
        F.count(F.lit(1)).alias("repeats")).select(F.lit("api").alias("source"), "trpid", "local_date", "repeats")


def annual_daily_traffic(latest: DataFrame, zone: str = "Europe/Oslo", nth_hour: int = 30) -> DataFrame:
    """Annual average daily traffic per station and local year, with the `nth_hour` busiest hour that roads are sized by.

    `latest` is one row per station and true hour. A month's day volume adds up
    its mean volumes at the 24 hours of day; months that lack one have none, and
    the year's figure is the mean over months, so days that were never fetched
    don't lower it. Working days are Monday to Friday.
    """
    local = utc_to_local(F.col("hour_utc"), zone)
    rows = latest.where(F.col("volume").isNotNull()).select(
        "trpid", "volume", F.year(local).alias("year"), F.month(local).alias("_month"), F.hour(local).alias("_hour"),
        (F.weekday(local) < 5).alias("_workday"))
    # Counts and whole sums by hour of day and kind of day: every later mean comes from these few rows.
    cells = rows.groupBy("trpid", "year", "_month", "_hour").agg(
        F.sum("volume").alias("_all"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_workday"), F.col("volume"))).alias("_work"), F.count_if("_workday").alias("_n_work"))
    months = cells.groupBy("trpid", "year", "_month").agg(
        F.when(F.count(F.lit(1)) == 24, F.sum(F.col("_all") / F.col("_n"))).alias("_day"),
        F.when(F.count_if(F.col("_n_work") > 0) == 24, F.sum(F.try_divide("_work", "_n_work"))).alias("_workday"))
    years = months.groupBy("trpid", "year").agg(
        F.count("_day").cast("int").alias("months"), F.avg("_day").alias("aadt"), F.avg("_workday").alias("workday_aadt"))
    busy = nth_greatest(rows, ["trpid", "year"], "volume", nth_hour, "hour30")
    return years.join(busy, ["trpid", "year"], "left").select("trpid", "year", "months", "aadt", "workday_aadt", "hour30",
                      F.when(F.col("aadt") != 0, F.col("hour30") / F.col("aadt")).alias("hour30_share"))
