"""Declared-schema readers for the raw input tables (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.schemas import RAW_INPUTS


def input_path(base: str, name: str) -> str:
    """Location of input table `name` under folder `base` (a `<name>.parquet` file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_input(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a raw input with its declared schema; Parquet pushes filters and prunes columns."""
    schema = schema or RAW_INPUTS[name]
    return spark.read.schema(schema).parquet(input_path(base, name))


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        fields = {f.name: f.dataType for f in found.fields}
        return all(f.name in fields and _compatible(f.dataType, fields[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _compatible(declared.elementType, found.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.LongType):
        return isinstance(found, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.DoubleType):
        return isinstance(found, (T.DoubleType, T.FloatType))
    return type(declared) is type(found)


def validate_input(spark: SparkSession, base: str, name: str) -> None:
    """Check that the stored file schema carries every declared column with a compatible type.

    Reads only the file footer (schema), not the data.
    """
    declared = RAW_INPUTS[name]
    found = spark.read.parquet(input_path(base, name)).schema
    if not _compatible(declared, found):
        raise ValueError(f"input {name!r} does not match its declared schema:\n"
                         f"declared {declared.simpleString()}\nfound    {found.simpleString()}")
