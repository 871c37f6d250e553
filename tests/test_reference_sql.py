"""Queries compared with the reference SQL kept beside them, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from roadlens.plans import accident_stats, accidents, references, speed, speed_limits
from roadlens.sources.tables import read_input

RAW = ["lane_hours", "volume_responses", "accident_export", "speed_limit_export", "seed_documents"]

CASES = {
    "hourly_speed": (speed.HOURLY_SPEED_SQL, lambda s, b: speed.hourly_speed(read_input(s, b, "lane_hours"))),
    "lane_measure_quality": (speed.LANE_MEASURE_QUALITY_SQL,
                             lambda s, b: speed.lane_measure_quality(read_input(s, b, "lane_hours"))),
    "station_name_history": (speed.STATION_NAME_HISTORY_SQL,
                             lambda s, b: speed.station_name_history(read_input(s, b, "lane_hours"))),
    "speed_limit_segments": (speed_limits.SPEED_LIMIT_SEGMENTS_SQL,
                             lambda s, b: speed_limits.speed_limit_segments(read_input(s, b, "speed_limit_export"))),
    "speed_limit_as_of": (speed_limits.SPEED_LIMIT_AS_OF_SQL,
                          lambda s, b: speed_limits.limits_as_of(read_input(s, b, "speed_limit_export"), "2019-06-01")),
    "accident_duplicates": (accidents.ACCIDENT_DUPLICATES_SQL,
                            lambda s, b: accidents.accident_duplicates(read_input(s, b, "accident_export"))),
    "accident_export_clean": (accidents.ACCIDENT_EXPORT_CLEAN_SQL,
                              lambda s, b: accidents.clean_accidents(read_input(s, b, "accident_export"))),
    "accidents_by_local_hour": (accidents.ACCIDENTS_BY_LOCAL_HOUR_SQL,
                                lambda s, b: accident_stats.accidents_by_local_hour(
                                    accidents.clean_accidents(read_input(s, b, "accident_export")))),
    "road_reference_parse": (references.ROAD_REFERENCE_PARSE_SQL,
                             lambda s, b: references.road_reference_parse(read_input(s, b, "accident_export"),
                                                                          read_input(s, b, "lane_hours"))),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.001")
    sql, build = CASES[name]
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = build(spark, base)
    assert got.columns == [d[0] for d in con.description]
    key = repr
    assert sorted((tuple(map(_norm, r)) for r in got.collect()), key=key) == \
        sorted((tuple(map(_norm, r)) for r in want), key=key)
