"""Collections written and read back through formats that need no server. All rows are made up for the tests."""

import datetime as dt
import math

import pytest

from roadlens import jobs
from roadlens.sources.collections import CollectionStore, publish
from roadlens.sources.tables import read_input

UTC = dt.timezone.utc
SCHEMA = "id long, name string, at timestamp, width double, `85fractile_speed` double, nothing string"
ROWS = [
    (1, "ØSTRE tangent", dt.datetime(2021, 10, 31, 0, 30, tzinfo=UTC), 0.1 + 0.2, 1e-300, None),
    (1, "ØSTRE tangent", dt.datetime(2021, 10, 31, 1, 30, tzinfo=UTC), -0.0, 1 / 3, None),
    (2, "", dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), None, math.pi, None),
    (3, None, None, 15.4, None, None),
    (None, "  two  spaces, \"quotes\"; a\nnew line and 😀 ", dt.datetime(2020, 1, 1, tzinfo=UTC), 5e-324, 1.7976931348623157e308, None),
    (None, None, None, None, None, None),
]


def documents(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("storage_format, options", [
    ("parquet", {}), ("orc", {"compression": "zlib"}), ("json", {}),
    ("csv", {"header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "\\N"}),
])
def test_values_survive_and_a_second_time_changes_nothing(spark, scratch, storage_format, options):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    store = CollectionStore(spark, storage_format, options, name_option="path", prefix=scratch + "/")
    for _ in range(2):
        store.write("roads", df)
        assert documents(store.read("roads", df.schema)) == documents(df)
    store.write("roads", df.limit(0).unionByName(df.where("id = 1")), mode="append")
    assert documents(store.read("roads", df.schema)) == documents(df.unionByName(df.where("id = 1")))


def test_format_and_options_reach_spark_unchanged(spark, scratch):
    df = spark.createDataFrame(ROWS[:2], SCHEMA)
    CollectionStore(spark, "csv", {"sep": "|", "header": "true", "lineSep": "\n"}, name_option="path", prefix=scratch + "/").write("lines", df.select("id", "name"))
    lines = {r.value for r in spark.read.text(scratch + "/lines").collect()}
    assert lines == {"id|name", "1|ØSTRE tangent"}
    with pytest.raises(Exception, match="no-such-format"):
        CollectionStore(spark, "no-such-format").write("lines", df)


def test_publishing_keeps_each_table_apart(spark, scratch):
    a, b = spark.createDataFrame([(1, "x")], "id long, name string"), spark.createDataFrame([(2.5, "")], "lon double, name string")
    store = CollectionStore(spark, "parquet", name_option="path", prefix=scratch + "/")
    rows = {tuple(r.asDict().items()) for r in publish(store, {"first": a, "second": b}).collect()}
    assert rows == {(("collection", "first"), ("id", 1), ("name", "x"), ("lon", None)), (("collection", "second"), ("id", None), ("name", ""), ("lon", 2.5))}


def test_road_tables_come_back_whole(spark, data_dir, scratch):
    base = data_dir + "/sf0.001"
    store = CollectionStore(spark, "json", name_option="path", prefix=scratch + "/")
    got = jobs.collections_publish(spark, base, store)
    assert got.columns == jobs.PUBLISHED_COLUMNS
    for name, want in [("accidents", jobs.accidents_table(spark, base)), ("traffic_data", jobs.traffic_table(spark, base)), ("traffic_registration_points", jobs.stations_table(spark, base))]:
        columns = [f"`{c}`" for c in want.columns]
        assert documents(got.where(got.collection == name).select(*columns)) == documents(want.select(*columns))
    assert got.where("collection = 'accidents'").count() <= read_input(spark, base, "accident_export").count()
