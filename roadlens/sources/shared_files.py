"""Small files beside the tables (pointers, run records), on whatever file system the tables use.

Paths go through the session's own file system settings, so a pointer always
lies in the store that holds its table: a local folder, HDFS or an object store.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _store(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return _store(spark, path).exists(_path(spark, path))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    if not exists(spark, folder):
        return []
    return sorted(s.getPath().getName() for s in _store(spark, folder).listStatus(_path(spark, folder)))


def make_folder(spark: SparkSession, folder: str) -> None:
    _store(spark, folder).mkdirs(_path(spark, folder))


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder with all that is in it. For folders that the caller wrote itself."""
    _store(spark, folder).delete(_path(spark, folder), True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file in one step, over an earlier one of that name."""
    jvm, target_path = spark._jvm, _path(spark, target)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    uri = _store(spark, target).makeQualified(target_path).toUri()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(uri, spark._jsc.hadoopConfiguration()).rename(
        _path(spark, source), target_path, options)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """The contents of a JSON file, or None if there is no such file."""
    if not exists(spark, path):
        return None
    stream = _store(spark, path).open(_path(spark, path))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Replace a JSON file in one step: readers see the old contents or the new, never a part."""
    staged = f"{path}.{spark._jvm.java.util.UUID.randomUUID()}"
    stream = _store(spark, staged).create(_path(spark, staged), True)
    try:
        stream.write(bytearray(json.dumps(content).encode("utf-8")))
    finally:
        stream.close()
    move(spark, staged, path)


def stamp(spark: SparkSession, path: str) -> list[list]:
    """Name, size and time of every file of a table, which change when the table does."""
    found = _store(spark, path).listFiles(_path(spark, path), True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    return sorted(files)
