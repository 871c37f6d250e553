"""A uniform shuffle of a table into shards of exact size.

The rows that each partition sends to each shard are drawn first, as a matrix
whose rows sum to the partitions' sizes and whose columns to the shards' sizes;
under a uniform shuffle it follows the multivariate hypergeometric law. Each
partition then deals its rows out in random order by its own line of the matrix,
the rows are exchanged once, and the positions within each shard are permuted
again by a keyed one-to-one map. So no shard is sorted or held as a whole, and
the driver holds one line of counts per partition.

The partitions of the input must be the same each time they are read, as those
of a table's files are; a task that finds another number of rows fails.

Defined results: repeated rows are dealt out each on its own. Null values pass
through. Shards of an empty table are empty. Columns of the input named shard or
slot are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.staging import read_table

BLOCK_ROWS = 1 << 16


def communication_matrix(partitions: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng([seed, 0])
    total = int(partitions.sum())
    room = np.full(shards, total // shards)
    room[rng.permutation(shards)[:total % shards]] += 1
    matrix = np.zeros((len(partitions), shards), dtype=np.int64)
    for k, rows in enumerate(partitions):
        matrix[k] = rng.multivariate_hypergeometric(room, int(rows), method="marginals")
        room = room - matrix[k]
    return matrix


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudo-random permutation of range(size) at the given places.

    Swaps halves of the place's bits through a keyed hash; results beyond size
    go round again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng([key, size]).integers(1, 2**63, size=6, dtype=np.uint64)
    out = places.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = (left << shift) | right
        todo = out >= size
    return out.astype(np.int64)


def shuffle_into_shards(spark: SparkSession, rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """All rows with shard (from 0) and slot, the row's place in its shard (from 0, without gaps)."""
    rows = rows.drop("shard", "slot")
    counted = {r["p"]: r["n"] for r in rows.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()}
    sizes = np.zeros(max(counted, default=-1) + 1, dtype=np.int64)
    sizes[list(counted)] = list(counted.values())
    matrix = communication_matrix(sizes, shards, seed)
    before, totals = np.cumsum(matrix, axis=0) - matrix, matrix.sum(axis=0)
    plan = spark.sparkContext.broadcast((matrix, before))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        counts, places = (x[part] if part < len(x) else np.zeros(shards, np.int64) for x in plan.value)
        dealt = np.random.default_rng([seed, 1, part]).permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
        places = places.copy()
        for batch in batches:
            shard = dealt[at:at + len(batch)]
            at += len(batch)
            if len(shard) < len(batch):
                break
            slot = np.zeros(len(shard), dtype=np.int64)
            for k in np.unique(shard):
                own = np.flatnonzero(shard == k)
                slot[own] = permuted(places[k] + np.arange(len(own)), int(totals[k]), seed * shards + int(k))
                places[k] += len(own)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(slot)], [*batch.schema.names, "shard", "slot"])
        if at != len(dealt):
            raise RuntimeError(f"partition {part} had {len(dealt)} rows when counted and now has another number; write the input to a table first")

    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    dealt = rows.mapInArrow(deal, schema)
    return dealt.repartition("shard", F.floor(F.col("slot") / BLOCK_ROWS)).sortWithinPartitions("shard", "slot")


def document_shards(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    placed = shuffle_into_shards(spark, read_table(spark, inputs_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
