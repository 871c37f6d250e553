import os
import re

from roadlens import jobs
from roadlens.plans import speed
from roadlens.schemas import ACCIDENT_EXPORT, LANE_KEYS
from roadlens.sources.sinks import VersionedTable
from roadlens.sources.tables import read_input


def test_seed_import_twice_changes_nothing(spark, data_dir, scratch):
    docs = read_input(spark, os.path.join(data_dir, "sf0.001"), "seed_documents")
    root = os.path.join(scratch, "seeds")
    first = sorted(tuple(r) for r in jobs.import_seeds(spark, docs, root).collect())
    second = sorted(tuple(r) for r in jobs.import_seeds(spark, docs, root).collect())
    assert first == second and len(first) > 0


def test_traffic_load_rerun_does_not_append_twice(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch, "traffic")
    once = jobs.load_traffic(spark, jobs.traffic_table(spark, base), root).count()
    twice = jobs.load_traffic(spark, jobs.traffic_table(spark, base), root).count()
    assert once == twice == jobs.traffic_table(spark, base).count()


def test_seed_rejects_are_kept_once(spark, scratch):
    # Made-up seed documents for the test: one good, one cut off, one without an id.
    docs = spark.createDataFrame([(0, "accidents", '{"_id": {"$oid": "a1"}}'), (1, "accidents", '{"_id": {"$o'),
                                  (2, "accidents", '{"weather": "x"}')], "line_no long, collection string, body string")
    for _ in range(2):
        jobs.import_seeds(spark, docs, scratch)
    rejects = VersionedTable(spark, os.path.join(scratch, "quarantine")).read()
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [
        (1, "body is not a JSON document"), (2, "no text _id.$oid")]


REPORTS = ["speeding_by_month", "speeding_by_hour_of_day", "speed_by_limit_class", "congestion_hours", "volume_by_road_section", "speed_vs_volume",
           "station_week_profile_by_limit", "accident_rate_near_stations", "accident_hour_vs_typical"]


def test_refetch_merge_rolls_lanes_up_once(spark, data_dir, monkeypatch):
    base, calls, roll_up = os.path.join(data_dir, "sf0.001"), [], speed.hourly_speed
    monkeypatch.setattr(speed, "hourly_speed", lambda lanes: calls.append(1) or roll_up(lanes))
    merged = jobs.traffic_refetch_merge(spark, base)
    assert len(calls) == 1
    assert merged.count() == merged.select("trpid", "timestamp").distinct().count() > 0
