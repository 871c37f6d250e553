"""Writers: CSV exports and versioned tables.

A `VersionedTable` keeps its rows in folders that are never changed, and a small
pointer file that lists the current ones, by part (for example by month). A merge
writes new folders for the parts it touches and then switches the pointer with an
atomic rename; the other parts stay as they are. A stop at any moment leaves
either the old or the new table, never a mix, and rerunning a merge with the same
rows leaves the same table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources import shared_files


def write_csv(df: DataFrame, path: str, *, quote_all: bool = False, sort_by: list[str] | None = None,
              partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write CSV with a header. `sort_by` gives a globally sorted export (range
    partitioned, then sorted within each file); `partition_by` writes one folder per value,
    with as many files as its size asks for."""
    out = df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df
    if sort_by:
        out = out.orderBy(*sort_by)
    writer = out.write.mode(mode).option("header", True).option("escape", '"')
    if quote_all:
        writer = writer.option("quoteAll", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


class VersionedTable:
    """A table stored as immutable folders plus a pointer to the current ones.

    `part` names the part of each row, as short plain text such as `2021-03`. It
    must follow from the columns that rows are merged on. Without it the table is
    one part. `keep` is the number of pointer states whose folders stay readable:
    older ones are removed as soon as this object replaces them, if it wrote them
    itself. By default nothing is removed.
    """

    POINTER = "_CURRENT.json"
    PART = "table_part"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None, part: Column | None = None, keep: int | None = None):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.part = part
        self.keep = keep
        self._made: set[str] = set()
        self._earlier: list[set[str]] = []

    # -- pointer ---------------------------------------------------------
    def _pointer_path(self) -> str:
        return os.path.join(self.root, self.POINTER)

    def state(self) -> dict | None:
        """The pointer contents ({'parts': {name: folders}, 'batch': n, ...}) or None for a new table."""
        return shared_files.read_json(self.spark, self._pointer_path())

    def _switch(self, state: dict) -> None:
        shared_files.write_json(self.spark, self._pointer_path(), state)
        if self.keep is None:
            return
        self._earlier = [*self._earlier, self._folders(state)][-self.keep:]
        # Only folders that this object wrote are known to have no other use.
        for folder in self._made - set().union(*self._earlier):
            shared_files.remove(self.spark, folder)
            self._made.remove(folder)

    @staticmethod
    def _folders(state: dict | None, parts: list[str] | None = None) -> set[str]:
        found = (state or {}).get("parts", {})
        return {folder for name in (found if parts is None else parts) for folder in found.get(name, [])}

    # -- reading ---------------------------------------------------------
    def exists(self) -> bool:
        return self.state() is not None

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The current rows, of all parts or the named ones; an empty frame of the declared schema for a new table."""
        state = self.state()
        if state is None and self.schema is None:
            raise FileNotFoundError(f"no table at {self.root}")
        schema = self.schema or T.StructType.fromJson(state["schema"])
        folders = sorted(self._folders(state, parts))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def part_names(self, df: DataFrame) -> list[str]:
        """Parts that the rows of `df` belong to."""
        if self.part is None:
            return ["all"]
        return [r[0] for r in df.select(self._name()).distinct().collect()]

    def _name(self) -> Column:
        return F.coalesce(self.part, F.lit("none")).alias(self.PART)

    # -- writing ---------------------------------------------------------
    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write rows into new folders; the folder of each part."""
        folder = os.path.join(self.root, "data", uuid.uuid4().hex)
        if self.part is None:
            df.write.parquet(folder)
            self._made.add(folder)
            return {"all": [folder]}
        # Rebalancing splits a large part over as many writers as its size asks
        # for, and puts small ones together, so files are of even size.
        df.select("*", self._name()).hint("rebalance", F.col(self.PART)).write.partitionBy(self.PART).parquet(folder)
        mark = self.PART + "="
        parts = {name[len(mark):]: [os.path.join(folder, name)] for name in shared_files.names(self.spark, folder) if name.startswith(mark)}
        self._made |= {f for folders in parts.values() for f in folders}
        return parts

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.schema is None else df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def replace(self, df: DataFrame, **extra) -> None:
        """Write `df` as the whole table and switch to it."""
        df = self._own(df)
        self._switch({**(self.state() or {}), **extra, "parts": self._write(df), "schema": df.schema.jsonValue()})

    def merge(self, updates: DataFrame, keys: list[str], deletes: DataFrame | None = None, **extra) -> None:
        """Replace rows whose `keys` occur in `updates` and insert the rest; rows whose keys occur in `deletes` leave.

        Every row of `updates` enters (keys may repeat within it, and may occur in
        `deletes`). Merging the same rows again gives the same table.
        """
        if not self._folders(self.state()):  # no rows to replace or to leave
            return self.replace(updates, **extra)
        # The rows are staged once, so their plans run a single time for both the key set and the rows.
        staged, entering = self._staged(self._own(updates))
        state = self.state() or {"parts": {}, "schema": entering.schema.jsonValue()}
        leaving, gone = entering.select(*keys), None
        if deletes is not None:
            gone, withdrawn = self._staged(deletes.select(*keys))
            leaving = leaving.unionByName(withdrawn)
        touched = self.part_names(leaving)
        rows = entering
        if self._folders(state, touched):
            current, leaving = self.read(touched), leaving.distinct()
            kept = current.join(leaving, on=[current[k].eqNullSafe(leaving[k]) for k in keys], how="left_anti")
            rows = kept.unionByName(entering.select(*[f"`{c}`" for c in current.columns]))
        parts = {name: folders for name, folders in state["parts"].items() if name not in touched}
        self._switch({**state, **extra, "parts": {**parts, **self._write(rows)}})
        for folder in filter(None, (staged, gone)):
            shared_files.remove(self.spark, folder)

    def _staged(self, df: DataFrame) -> tuple[str, DataFrame]:
        folder = os.path.join(self.root, "staged", uuid.uuid4().hex)
        df.write.parquet(folder)
        return folder, self.spark.read.schema(df.schema).parquet(folder)

    def append(self, rows: DataFrame, **extra) -> None:
        """Add rows as they are (no key check), beside the folders there are."""
        rows = self._own(rows)
        state = self.state() or {"parts": {}, "schema": rows.schema.jsonValue()}
        parts = dict(state["parts"])
        for name, folders in self._write(rows).items():
            parts[name] = [*parts.get(name, []), *folders]
        self._switch({**state, **extra, "parts": parts})
