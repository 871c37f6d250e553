import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from roadlens import jobs, schemas
from roadlens.plans import speed
from roadlens.sources.sinks import VersionedTable


def lane(station, name, fra, felt, vol, spd):
    return (station, "RV1 S1D1 m100", name, "2021-01-01", fra, f"{int(fra[:2]) + 1:02d}:00", felt, vol, vol, spd, spd)


ROWS = [
    lane("1V1", "A", "05:00", "1", "100", "40"),
    lane("1V1", "A", "05:00", "2", "10", "60"),
    lane("1V1", "A", "06:00", "1", "7", "51.3"),
    lane("1V1", "A", "05:00", "2", "10", "60"),     # repeat arriving in a later batch
    lane("1V1", "A", "06:00", "2", "3", "51.4"),    # second lane of a group seen before
    lane("2V2", "B", "05:00", "1", "n/a", "50"),    # dropped: text measure
]


def _land_batches(spark, rows, folder, size):
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schemas.LANE_HOURS).coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{i:03d}"))


def test_small_lane_files_are_rolled_up_in_one_batch(spark, scratch, monkeypatch):
    spark.createDataFrame(ROWS, schemas.LANE_HOURS).coalesce(1).write.option("maxRecordsPerFile", 2).parquet(os.path.join(scratch, "lane_hours.parquet"))
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: os.path.join(scratch, job))
    got = jobs.lane_stream_rollup(spark, scratch).collect()
    want = speed.hourly_speed(spark.createDataFrame(ROWS, schemas.LANE_HOURS)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert len(glob.glob(os.path.join(scratch, "**", "checkpoint", "commits", "[0-9]*"), recursive=True)) == 1


def test_small_files_are_counted_in_one_batch(spark, scratch, monkeypatch):
    rows = [(i, "RV1 S1D1 m5", "2021-05-01", "10:00", "50", "x", "t", "Dagslys", "Ja", "", "v", "k", None) for i in range(4)]
    spark.createDataFrame(rows, schemas.ACCIDENT_EXPORT).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        os.path.join(scratch, "accident_export.parquet"))
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: os.path.join(scratch, job))
    counts = jobs.accident_stream_daily_counts(spark, scratch).collect()
    assert [tuple(r)[1:] for r in counts] == [(4, 0)]
    assert len(glob.glob(os.path.join(scratch, "**", "checkpoint", "commits", "[0-9]*"), recursive=True)) == 1


def test_versioned_table_merge_is_idempotent(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "vt"), schema=schemas.STATIONS)
    batch = spark.createDataFrame([("1V1", "r", "A", 1.0, 2.0, 50), ("2V2", "r", "B", 1.0, 2.0, 60)], schemas.STATIONS)
    t.merge(batch, ["trpid"])
    t.merge(batch, ["trpid"])
    assert sorted(r.trpid for r in t.read().collect()) == ["1V1", "2V2"]


def listed(folder):
    return {os.path.join(a, f) for a, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_merge_into_an_empty_table_writes_rows_once(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), schema=spark.range(0).schema, part=F.col("id").cast("string"))
    for ids in ([], [1, 2]):
        rows = spark.createDataFrame([(i,) for i in ids], "id long")
        table.merge(rows, ["id"], deletes=spark.range(5))
        assert not os.path.exists(os.path.join(scratch, "t", "staged"))
        if ids:
            assert sorted(r.id for r in table.read().collect()) == ids


def test_a_merge_leaves_other_months_as_they_were(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([(k, dt.date(2021, m, 1), v) for k, m, v in values], "id int, day date, value int")

    table = VersionedTable(spark, scratch, schema=rows((1, 1, 1)).schema, part=F.date_format("day", "yyyy-MM"), keep=2)
    table.merge(rows((1, 1, 10), (2, 2, 20), (3, 2, 30), (3, 2, 31)), ["id", "day"])
    january = table.state()["parts"]["2021-01"]
    table.merge(rows((2, 2, 21), (4, 3, 40)), ["id", "day"], deletes=rows((3, 2, 0), (4, 3, 0), (9, 9, 0)))
    assert sorted(tuple(r)[::2] for r in table.read().collect()) == [(1, 10), (2, 21), (4, 40)]
    assert table.state()["parts"]["2021-01"] == january and set(table.state()["parts"]) == {"2021-01", "2021-02", "2021-03"}
    assert [r.id for r in table.read(["2021-03"]).collect()] == [4] and table.read(["2020-01"]).count() == 0
    table.append(rows((2, 2, 21)))
    assert sorted(r.id for r in table.read(["2021-02"]).collect()) == [2, 2] and len(table.state()["parts"]["2021-02"]) == 2
    # Emptied parts go, repeated merges change nothing, and replaced folders don't pile up.
    sizes = []
    for _ in range(5):
        table.merge(rows((2, 2, 22)), ["id", "day"], deletes=rows((4, 3, 0)))
        sizes.append(len(listed(scratch)))
    assert sorted(tuple(r)[::2] for r in table.read().collect()) == [(1, 10), (2, 22)] and set(table.state()["parts"]) == {"2021-01", "2021-02"}
    assert sizes[-1] == sizes[-2] <= 4


def test_folders_of_other_runs_stay(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    VersionedTable(spark, scratch).replace(df)
    before = listed(scratch)
    later = VersionedTable(spark, scratch, keep=1)
    for _ in range(3):
        later.replace(df)
    assert before < listed(scratch) and len(listed(scratch)) == 2 * len(before)


def hours(spark, folder, name, request_id, fetched, *spans):
    """One made-up response file's rows: (from, to, volume) of each hour."""
    edges = [((a, b, ((99.0,), (v,))),) for a, b, v in spans]
    body = (("1V1", (((10.0, 60.0),), ("RV1 S1D1 m100",))), ((edges,),))
    spark.createDataFrame([(request_id, "1V1", "x", "y", fetched, body)], schemas.VOLUME_RESPONSES).coalesce(1).write.parquet(os.path.join(folder, name))
