"""One function per named job: each takes (spark, inputs_dir), reads the raw
tables it needs from `inputs_dir` (Parquet files named after the table) and
returns the job's result as a DataFrame.

Jobs whose result is a published table also write it (CSV exports, versioned
tables with merge or replace) under a fresh run folder below the shared
`spark.checkpoint.dir`, and return the table as written, so the caller's
action does not recompute the plan.

Reports on traffic, stations and accidents take `published`, the output folder of
a refresh: they then read its tables and write nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions.time import month_part
from roadlens.plans import (accident_stats, accidents, dashboard, limit_effects, models, references, refresh, requests, seeds, speed,
                            speed_limits, stations, traffic, traffic_stats, volume)
from roadlens.session import new_run_dir
from roadlens.sources.collections import CollectionStore, publish
from roadlens.sources.responses import read_response_files
from roadlens.sources.sinks import VersionedTable, write_csv
from roadlens.sources.tables import input_path, read_input
from roadlens.streaming.accidents import stream_daily_counts
from roadlens.streaming.common import BATCH_BYTES, file_stream
from roadlens.streaming.lanes import incremental_hourly_speed, stream_lane_rollup
from roadlens.streaming.traffic import stream_traffic
from roadlens.streaming.volume import stream_latest_volume

ZONE = "Europe/Oslo"


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path` and return it read back (cuts lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- inputs ----
def _lanes(spark, base):
    return read_input(spark, base, "lane_hours")


def _responses(spark, base):
    return read_input(spark, base, "volume_responses")


def _export(spark, base):
    return read_input(spark, base, "accident_export")


def _limits(spark, base):
    return read_input(spark, base, "speed_limit_export")


def _seeds(spark, base):
    return read_input(spark, base, "seed_documents")


# ------------------------------------------------------- derived tables -----
def traffic_table(spark, base) -> DataFrame:
    return traffic.traffic_data(_responses(spark, base), _lanes(spark, base), ZONE)


def segments_table(spark, base) -> DataFrame:
    return speed_limits.speed_limit_segments(_limits(spark, base))


def stations_table(spark, base) -> DataFrame:
    return stations.station_points(_responses(spark, base), _lanes(spark, base), segments_table(spark, base), ZONE)


def accidents_table(spark, base) -> DataFrame:
    return accidents.accidents(_export(spark, base), zone=ZONE)


def clean_table(spark, base) -> DataFrame:
    return accidents.clean_accidents(_export(spark, base))


def _written_traffic(spark, base, run) -> DataFrame:
    return _materialize(spark, traffic_table(spark, base), os.path.join(run, "traffic_data"))


def _written_traffic_and_stations(spark, base, run) -> tuple[DataFrame, DataFrame]:
    """Traffic and station tables built from one pass over each raw feed.

    The flattened API hours and the hour-stamped lane roll-up are written once
    and both tables are derived from them, so neither feed is parsed twice.
    """
    hours, _ = volume.flatten_responses(_responses(spark, base))
    hours = _materialize(spark, hours, os.path.join(run, "volume_hours"))
    speed_rows = _materialize(spark, speed.with_hour_end(speed.hourly_speed(_lanes(spark, base)), ZONE),
                              os.path.join(run, "hourly_speed"))
    t = _materialize(spark, traffic.traffic_from(hours, speed_rows, ZONE), os.path.join(run, "traffic_data"))
    s = _materialize(spark, stations.station_points_from(hours, speed_rows, segments_table(spark, base)),
                     os.path.join(run, "stations"))
    return t, s


# --------------------------------------------------------------- loads ------
def hourly_speed(spark: SparkSession, base: str) -> DataFrame:
    """Lane rows rolled up per station-hour; exported as fully quoted CSV sorted by the six keys."""
    run = new_run_dir(spark, "hourly_speed")
    out = os.path.join(run, "hourly_speed_csv")
    # Written once as Parquet first: the sorted export samples its input for range
    # partitioning, which would otherwise run the roll-up twice.
    rolled = _materialize(spark, speed.hourly_speed(_lanes(spark, base)), os.path.join(run, "hourly_speed"))
    write_csv(rolled, out, quote_all=True, sort_by=schemas.LANE_KEYS)
    return rolled


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Flat hourly volume rows; rejects quarantined; one CSV folder per station."""
    run = new_run_dir(spark, "hourly_volume")
    # One pass over the responses: tagged hours are written once, then split.
    tagged = _materialize(spark, volume.tag_hours(_responses(spark, base)), os.path.join(run, "tagged_hours"))
    hours, rejects = volume.split_tagged(tagged)
    rejects.write.parquet(os.path.join(run, "quarantine"))
    table = _materialize(spark, hours.select(*volume.HOURLY_VOLUME_COLUMNS), os.path.join(run, "hourly_volume"))
    write_csv(table, os.path.join(run, "by_station_csv"), partition_by=["trpid"])
    return table


def import_response_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Flat hourly volume from saved response files; unreadable files and hours are quarantined under `root`."""
    run = os.path.join(root, "parsed", os.urandom(6).hex())
    # Every file is read once, and every hour parsed once.
    responses, unreadable = read_response_files(spark, path, os.path.join(run, "files"))
    unreadable.write.parquet(os.path.join(root, "quarantine", "files"))
    hours, rejects = volume.split_tagged(_materialize(spark, volume.tag_hours(responses), os.path.join(run, "hours")))
    rejects.write.parquet(os.path.join(root, "quarantine", "hours"))
    return hours.select(*volume.HOURLY_VOLUME_COLUMNS)


def hourly_volume_latest(spark: SparkSession, base: str) -> DataFrame:
    return volume.hourly_volume_latest(_responses(spark, base))


def traffic_data_load(spark: SparkSession, base: str) -> DataFrame:
    """Traffic facts merged into a month-partitioned table on (trpid, timestamp)."""
    run = new_run_dir(spark, "traffic_data_load")
    return load_traffic(spark, traffic_table(spark, base), os.path.join(run, "traffic_data"))


def load_traffic(spark: SparkSession, rows: DataFrame, table_root: str) -> DataFrame:
    """Merge traffic rows into the table at `table_root`: existing (trpid, timestamp)
    keys are replaced, so a rerun never appends twice."""
    table = VersionedTable(spark, table_root, schema=schemas.TRAFFIC_DATA, part=month_part("timestamp"))
    table.merge(rows, ["trpid", "timestamp"])
    return table.read()


def station_points_load(spark: SparkSession, base: str) -> DataFrame:
    """Station dimension, upserted on trpid."""
    run = new_run_dir(spark, "station_points_load")
    table = VersionedTable(spark, os.path.join(run, "traffic_registration_points"), schema=schemas.STATIONS)
    table.merge(stations_table(spark, base), ["trpid"])
    return table.read()


def speed_limit_segments(spark: SparkSession, base: str) -> DataFrame:
    """Active main-road limit intervals; exported as CSV with a header."""
    run = new_run_dir(spark, "speed_limit_segments")
    segments = _materialize(spark, segments_table(spark, base), os.path.join(run, "speed_limit_segments"))
    write_csv(segments, os.path.join(run, "speed_limit_segments_csv"))
    return segments


def accident_export_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned accidents written as a new output (never over the input)."""
    run = new_run_dir(spark, "accident_export_clean")
    return _materialize(spark, clean_table(spark, base), os.path.join(run, "accidents_clean"))


def accident_reproject(spark: SparkSession, base: str) -> DataFrame:
    return accidents.reproject(clean_table(spark, base))


def accidents_load(spark: SparkSession, base: str) -> DataFrame:
    """Final accidents table; the cleaned intermediate is kept, the table replaced whole."""
    run = new_run_dir(spark, "accidents_load")
    clean = _materialize(spark, clean_table(spark, base), os.path.join(run, "accidents_clean"))
    table = VersionedTable(spark, os.path.join(run, "accidents"))
    table.replace(accidents.to_utc_table(accidents.reproject(clean), ZONE))
    return table.read()


PUBLISHED_COLUMNS = ["collection", "ulykke_id", "trpid", "timestamp", "road_reference", "name", "speed_limit", "weather", "road_conditions",
                     "lighting_conditions", "road_lights", "road_width", "road_type", "lane_type", "lon", "lat", "coverage", "volume",
                     "average_speed", "85fractile_speed"]


def collections_publish(spark: SparkSession, base: str, store: CollectionStore | None = None) -> DataFrame:
    """The accident, traffic and station tables published as collections and read back, one row per document.

    Without `store` they become Parquet folders of this run.
    """
    run = new_run_dir(spark, "collections_publish")
    store = store or CollectionStore(spark, "parquet", name_option="path", prefix=os.path.join(run, "collections", ""))
    t, s = _written_traffic_and_stations(spark, base, run)
    tables = {"accidents": accidents_table(spark, base), "traffic_data": t, "traffic_registration_points": s}
    return publish(store, tables).select(*[f"`{c}`" for c in PUBLISHED_COLUMNS])


def seed_import_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Seed documents upserted per collection and oid; typed collections written."""
    run = new_run_dir(spark, "seed_import_upsert")
    return import_seeds(spark, _seeds(spark, base), run)


def import_seeds(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Upsert seed documents into the typed collections under `root`; returns the winners.

    Rejected documents are kept in the table `quarantine`, once for each line.
    """
    _, rejects = seeds.parse_documents(docs)
    VersionedTable(spark, os.path.join(root, "quarantine")).merge(rejects, ["line_no"])
    incoming = _materialize(spark, seeds.winners(docs), os.path.join(root, "incoming", os.urandom(6).hex()))
    ledger = VersionedTable(spark, os.path.join(root, "documents"))
    if ledger.exists():
        merged = seeds.latest_documents(ledger.read().unionByName(incoming))
    else:
        merged = incoming
    ledger.replace(merged)
    current = ledger.read()
    for name in seeds.COLLECTIONS:
        VersionedTable(spark, os.path.join(root, name)).replace(seeds.collection_table(current, name))
    return current.select("collection", "oid", "line_no")


def seed_traffic_typed(spark: SparkSession, base: str) -> DataFrame:
    return seeds.collection_table(seeds.winners(_seeds(spark, base)), "traffic_data")


def seed_accidents_typed(spark: SparkSession, base: str) -> DataFrame:
    return seeds.seed_listing(seeds.winners(_seeds(spark, base)))


def traffic_refetch_merge(spark: SparkSession, base: str, cutoff: str = "2022-01-01T00:00:00Z") -> DataFrame:
    """Traffic from early fetches, then rows rebuilt from late re-fetches merged in by (trpid, timestamp)."""
    run = new_run_dir(spark, "traffic_refetch_merge")
    resp = _responses(spark, base)
    # The lanes are rolled up once for both.
    lanes = _materialize(spark, speed.speed_side(_lanes(spark, base), ZONE), os.path.join(run, "hourly_speed"))
    cut = F.lit(cutoff).cast("timestamp")
    current = traffic.join_sides(volume.volume_side(resp.where(F.col("fetched_at") < cut), ZONE), lanes)
    updates = traffic.join_sides(volume.volume_side(resp.where(F.col("fetched_at") >= cut), ZONE), lanes)
    root = os.path.join(run, "traffic_data")
    load_traffic(spark, current, root)
    return load_traffic(spark, updates, root)


# ---------------------------------------------------------- lane reports ----
def lane_measure_quality(spark, base):
    return speed.lane_measure_quality(_lanes(spark, base))


def lane_volume_share(spark, base):
    return speed.lane_volume_share(_lanes(spark, base))


def station_name_history(spark, base):
    return speed.station_name_history(_lanes(spark, base))


def distinct_hours_by_road_approx(spark, base):
    return speed.distinct_hours_by_road(_lanes(spark, base))


def lane_speed_p85_approx(spark, base):
    return speed.lane_speed_p85(_lanes(spark, base))


def clock_change_repeats(spark, base):
    return speed.lane_clock_repeats(_lanes(spark, base)).unionByName(volume.api_clock_repeats(_responses(spark, base)))


# --------------------------------------------------------- feed reports -----
def feed_reconciliation(spark, base):
    return traffic.feed_reconciliation(_responses(spark, base), _lanes(spark, base), ZONE)


def traffic_gaps_by_month(spark, base):
    return traffic.traffic_gaps_by_month(_responses(spark, base), _lanes(spark, base), ZONE)


def station_coverage_summary(spark, base):
    return traffic.station_coverage_summary(_responses(spark, base), _lanes(spark, base), ZONE)


def refetch_corrections(spark, base):
    return volume.refetch_corrections(_responses(spark, base))


def request_windows(spark, base):
    return requests.request_windows(_responses(spark, base))


def volume_gap_fill(spark, base):
    return requests.volume_gap_fill(volume.hourly_volume_latest(_responses(spark, base)))


def annual_daily_traffic(spark, base):
    return volume.annual_daily_traffic(volume.hourly_volume_latest(_responses(spark, base)), ZONE)


# ------------------------------------------------------- traffic reports ----
def station_week_profile(spark, base):
    return traffic_stats.station_week_profile(traffic_table(spark, base), ZONE)


def peak_hours_top3(spark, base):
    return traffic_stats.peak_hours(traffic_table(spark, base), 3)


def rolling_week_volume(spark, base):
    return traffic_stats.rolling_week_volume(traffic_table(spark, base), ZONE)


def monthly_volume_change(spark, base):
    return traffic_stats.monthly_volume_change(traffic_table(spark, base), ZONE)


def volume_quantiles_approx(spark, base):
    return traffic_stats.volume_quantiles(traffic_table(spark, base))


def station_speed_histogram(spark, base):
    return traffic_stats.station_speed_histogram(traffic_table(spark, base))


def volume_anomalies(spark, base):
    return traffic_stats.volume_anomalies(traffic_table(spark, base), ZONE)


def speed_volume_fit(spark, base):
    return traffic_stats.speed_volume_fit(traffic_table(spark, base))


def busiest_stations_top10(spark, base):
    return traffic_stats.busiest_stations(traffic_table(spark, base), 10)


def earliest_traffic_hours(spark, base, n: int = 5):
    return traffic_stats.earliest_hours(traffic_table(spark, base), n)


def station_series(spark, base, trpid=None, start=None, end=None, bucket="day"):
    return traffic_stats.station_series(traffic_table(spark, base), trpid, start, end, bucket, ZONE)


def _published(spark, folder, *names) -> list[DataFrame]:
    """Tables that a refresh has published under `folder`."""
    return [VersionedTable(spark, os.path.join(folder, name)).read() for name in names]


def _traffic_and_stations(spark, base, published=None):
    """The traffic and station tables: as published under that folder, or built from the raw inputs in `base`."""
    if published:
        return _published(spark, published, "traffic_data", "traffic_registration_points")
    return _written_traffic_and_stations(spark, base, new_run_dir(spark, "traffic_and_stations"))


def speeding_by_month(spark, base, published=None):
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.speeding_by_month(t, s, ZONE)


def station_week_profile_by_limit(spark, base, published=None):
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.station_week_profile_by_limit(t, s, ZONE)


def congestion_hours(spark, base, published=None):
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.congestion_hours(t, s)


def speeding_by_hour_of_day(spark, base, published=None):
    """Per station and local hour of day: share of hours over the posted limit."""
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.speeding_by_hour_of_day(t, s, ZONE)


def speed_by_limit_class(spark, base, published=None):
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.speed_by_limit_class(t, s)


def volume_by_road_section(spark, base, published=None):
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.volume_by_road_section(t, s, ZONE)


def speed_vs_volume(spark, base, published=None):
    t, s = _traffic_and_stations(spark, base, published)
    return traffic_stats.speed_vs_volume(t, s)


def station_choices(spark, base):
    return dashboard.station_choices(stations_table(spark, base))


def map_points(spark, base, bbox=None):
    return dashboard.map_points(accidents_table(spark, base), stations_table(spark, base), bbox)


# ------------------------------------------------------ accident reports ----
def accidents_by_conditions(spark, base):
    return accident_stats.accidents_by_conditions(accidents_table(spark, base))


def accidents_by_local_hour(spark, base):
    return accident_stats.accidents_by_local_hour(clean_table(spark, base))


def accidents_by_speed_limit(spark, base):
    return accident_stats.accidents_by_speed_limit(accidents_table(spark, base))


def accident_hotspots(spark, base):
    return accident_stats.accident_hotspots(accidents_table(spark, base))


def accident_duplicates(spark, base):
    return accidents.accident_duplicates(_export(spark, base))


def accident_speed_limit_check(spark, base):
    return accident_stats.accident_speed_limit_check(clean_table(spark, base), segments_table(spark, base))


def _context_inputs(spark, base, published=None):
    """Accidents, stations and traffic: as published under that folder, or built from the raw inputs in `base`."""
    if published:
        return _published(spark, published, "accidents", "traffic_registration_points", "traffic_data")
    run = new_run_dir(spark, "accident_context")
    acc = _materialize(spark, accidents_table(spark, base), os.path.join(run, "accidents"))
    t, s = _written_traffic_and_stations(spark, base, run)
    return acc, s, t


def _focused_context(spark, base):
    """Accidents, stations and their context, with traffic built only for the accident hours."""
    run = new_run_dir(spark, "accident_context")
    acc = _materialize(spark, accidents_table(spark, base), os.path.join(run, "accidents"))
    st = _materialize(spark, stations_table(spark, base), os.path.join(run, "stations"))
    context = accident_stats.accident_context_from_feeds(acc, st, _responses(spark, base), _lanes(spark, base), ZONE)
    return acc, context


def accident_context(spark, base):
    return _focused_context(spark, base)[1]


def accident_hour_vs_typical(spark, base, published=None):
    """Traffic in each accident's hour against the nearest station's usual weekday-hour traffic."""
    acc, st, tr = _context_inputs(spark, base, published)
    context = accident_stats.accident_context(acc, st, tr)
    return accident_stats.accident_hour_vs_typical(context, acc, traffic_stats.station_week_profile(tr, ZONE), ZONE)


def weather_traffic_at_accidents(spark, base):
    acc, context = _focused_context(spark, base)
    return accident_stats.weather_traffic_at_accidents(context, acc)


def accident_rate_near_stations(spark, base, radius: int = 500, published=None):
    acc, st, tr = _context_inputs(spark, base, published)
    return accident_stats.accident_rate_near_stations(acc, st, tr, radius)


def dangerous_stretches(spark, base):
    """Stretches with more accidents than their length, traffic and posted limit explain."""
    runs = speed_limits.speed_limit_runs(segments_table(spark, base))
    run = new_run_dir(spark, "dangerous_stretches")
    annual = _materialize(spark, annual_daily_traffic(spark, base), os.path.join(run, "annual_daily_traffic"))
    return limit_effects.dangerous_stretches(runs, accidents_table(spark, base), stations_table(spark, base), annual)


def limit_change_effect(spark, base, published=None):
    """Accidents and speeds on each stretch before and after its posted limit changed."""
    acc, st, tr = _context_inputs(spark, base, published)
    return limit_effects.limit_change_effect(speed_limits.previous_limits(_limits(spark, base)), acc, tr, st, ZONE)


# ------------------------------------------------------ speed-limit checks --
def speed_limit_as_of(spark, base, day: str = "2019-06-01"):
    return speed_limits.limits_as_of(_limits(spark, base), day)


def speed_limit_runs(spark, base):
    return speed_limits.speed_limit_runs(segments_table(spark, base))


def segment_coverage_check(spark, base):
    return speed_limits.segment_coverage_check(segments_table(spark, base))


def road_reference_parse(spark, base):
    return references.road_reference_parse(_export(spark, base), _lanes(spark, base))


# ------------------------------------------------------------- streaming ----
def _stream(spark, base, name):
    return file_stream(spark, input_path(base, name), schemas.RAW_INPUTS[name], bytes_per_batch=BATCH_BYTES)


def volume_stream_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest hourly volume per station-hour, maintained from the response stream."""
    run = new_run_dir(spark, "volume_stream_latest")
    table = stream_latest_volume(spark, _stream(spark, base, "volume_responses"), run)
    return table.read().select("trpid", "hour_utc", "coverage", "volume", "request_id", "fetched_at")


def lane_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly speed roll-up maintained from the lane-row stream."""
    run = new_run_dir(spark, "lane_stream_rollup")
    return stream_lane_rollup(spark, _stream(spark, base, "lane_hours"), run).read()


def traffic_stream_join(spark: SparkSession, base: str) -> DataFrame:
    """Traffic table maintained from the volume and lane streams."""
    run = new_run_dir(spark, "traffic_stream_join")
    return stream_traffic(spark, _stream(spark, base, "volume_responses"), _stream(spark, base, "lane_hours"), run)


def accident_stream_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accidents per local day, maintained from the export stream, each id counted once."""
    run = new_run_dir(spark, "accident_stream_daily_counts")
    return stream_daily_counts(spark, _stream(spark, base, "accident_export"), run).read()


def hourly_speed_incremental(spark: SparkSession, base: str, split: str = "2022-01-01") -> DataFrame:
    """Hourly speed built in two deliveries (dates before `split`, then the rest), merging only changed groups."""
    run = new_run_dir(spark, "hourly_speed_incremental")
    lanes = _lanes(spark, base)
    early = lanes.where(F.col("dato") < split)
    late = lanes.where(~(F.col("dato") < split) | F.col("dato").isNull())
    return incremental_hourly_speed(spark, [("delivery-1", early), ("delivery-2", late)], run)


def road_data_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch from the four raw inputs to the four output tables, resumable."""
    return refresh.refresh(spark, base, new_run_dir(spark, "road_data_refresh"))


# ----------------------------------------------------------------- models ---
def station_profile_clusters(spark: SparkSession, base: str) -> DataFrame:
    return models.station_profile_clusters(_written_traffic(spark, base, new_run_dir(spark, "profiles")))


def hourly_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    return models.hourly_volume_forecast(_written_traffic(spark, base, new_run_dir(spark, "forecast")))


def accident_risk_model(spark: SparkSession, base: str, published: str | None = None) -> DataFrame:
    acc, st, tr = _context_inputs(spark, base, published)
    return models.accident_risk_model(acc, st, tr)
