"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed in one leaf
of each tree. A query walks all trees at once: one priority queue holds the
branches not taken, ordered by how far the query lies from their planes, and the
nearest ones are opened until enough leaves are found. Queries meet the vectors
of their leaves in the leaves' own tasks, where exact inner products pick the
best; leaves with many rows are cut into blocks of bounded size, so a vector that
occurs very often spreads over tasks.

Inner products are turned into distances by one more coordinate that gives all
filed vectors the length of the longest, so that long vectors are found too.

Defined results: rows with a null vector, a zero vector, null or non-finite
components, or another length than most rows take no part, as query or
candidate. Rows that repeat an id are candidates of their own; a query never
finds a row with its own id. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import even_sample, read_table, staged

SAMPLE_ROWS = 16_384
TREES = 8
DEPTH = 5
SEARCHED_LEAVES = 48
BLOCK_ROWS = 8_192


@dataclass
class Forest:
    """Complete binary trees: plane and threshold of each inner node, numbered by level."""

    planes: np.ndarray  # trees x nodes x dimensions
    thresholds: np.ndarray  # trees x nodes
    longest: float

    @property
    def leaves(self) -> int:
        return self.thresholds.shape[1] + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The cell (tree and leaf in one number) of each vector in each tree."""
        lifted = lift(vectors, self.longest)
        cells = np.empty((len(vectors), len(self.planes)), dtype=np.int64)
        for tree, (planes, thresholds) in enumerate(zip(self.planes, self.thresholds)):
            above = lifted @ planes.T > thresholds
            node = np.zeros(len(vectors), dtype=np.int64)
            while node.size and node[0] < len(thresholds):
                node = 2 * node + 1 + above[np.arange(len(node)), node]
            cells[:, tree] = node - len(thresholds) + tree * self.leaves
        return cells

    def search(self, query: np.ndarray, count: int) -> list[int]:
        """The cells nearest to a query over all trees."""
        inner = self.thresholds.shape[1]
        lifted = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        offsets = (self.planes @ lifted - self.thresholds).tolist()
        queue, found = [(0.0, tree, 0) for tree in range(len(self.planes))], []
        while queue and len(found) < count:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                offset = offsets[tree][node]
                heapq.heappush(queue, (max(far, abs(offset)), tree, 2 * node + 1 + (offset <= 0)))
                node = 2 * node + 1 + (offset > 0)
            found.append(node - inner + tree * self.leaves)
        return found


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0.0))
    return np.column_stack([vectors, rest])


def fit_forest(sample: np.ndarray, longest: float, trees: int = TREES, depth: int = DEPTH, seed: int = 0) -> Forest:
    """Each node parts its sample at the median along the line between two means of random halves."""
    rng, points = np.random.default_rng(seed), lift(sample, longest)
    inner = 2**depth - 1
    planes, thresholds = rng.normal(size=(trees, inner, points.shape[1])), np.zeros((trees, inner))
    for tree in range(trees):
        node_of = np.zeros(len(points), dtype=np.int64)
        for node in range(inner):
            own = np.flatnonzero(node_of == node)
            if not len(own):
                continue
            first, second = points[rng.choice(own, 2)]
            for _ in range(4):
                side = points[own] @ (first - second) > (first + second) @ (first - second) / 2
                if side.all() or not side.any():
                    break
                first, second = points[own[side]].mean(axis=0), points[own[~side]].mean(axis=0)
            if (length := np.linalg.norm(first - second)) > 0:
                planes[tree, node] = (first - second) / length
            along = points[own] @ planes[tree, node]
            thresholds[tree, node] = np.median(along)
            node_of[own] = 2 * node + 1 + (along > thresholds[tree, node])
    return Forest(planes, thresholds, longest)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, vector and length of the rows that take part."""
    v = F.col("vector")
    clean = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
             .withColumn("length", F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)))
             .where((F.col("length") > 0) & (F.col("length") < float("inf"))))
    usual = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("vector") == (usual["n"] if usual else 0))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's best rows in a block, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    out = []
    for at in range(0, len(queries), 256):
        part, own = queries[at:at + 256], query_ids[at:at + 256]
        near = -np.round(part @ vectors.T, 12)  # equal vectors must tie wherever they stand
        near[own[:, None] == ids[None, :]] = np.inf
        last = np.partition(near, min(count, near.shape[1]) - 1, axis=1)[:, min(count, near.shape[1]) - 1]
        row, col = np.nonzero((near <= last[:, None]) & (near < np.inf))
        by = np.lexsort((col, near[row, col], row))
        row, col = row[by], col[by]
        first = np.searchsorted(row, np.arange(len(part)))
        keep = np.arange(len(row)) - first[row] < count
        row, col = row[keep], col[keep]
        out.append((own[row], ids[col], np.einsum("ij,ij->i", part[row], vectors[col])))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", searched_leaves: int = SEARCHED_LEAVES, trees: int = TREES, depth: int = DEPTH,
            sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """query_id, rank, id and score of the rows of vectors nearest to each row of queries.

    The forest has 2^depth leaves a tree whatever the number of rows: deepen it
    with the table. sample_rows bounds what the driver fits it on.
    """
    rows = staged(spark, usable_vectors(vectors, id_col, vector_col), "vectors")
    asked = usable_vectors(queries, id_col, vector_col).select(F.col("id").alias("query_id"), "vector")
    sample = even_sample(rows.select("id", "vector"), "id", sample_rows).select("vector").toPandas()["vector"]
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if not len(sample):
        return empty
    longest = rows.agg(F.max("length")).first()[0]
    forest = spark.sparkContext.broadcast(fit_forest(np.stack(sample), longest, trees, depth))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = forest.value.file(_matrix(batch.column("vector")))
                at = pa.array(np.repeat(np.arange(len(batch)), cells.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), batch.column("id").take(at), batch.column("vector").take(at)], ["cell", "id", "vector"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = [forest.value.search(q, searched_leaves) for q in _matrix(batch.column("vector"))]
                at = pa.array(np.repeat(np.arange(len(batch)), [len(c) for c in cells]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), batch.column("query_id").take(at), batch.column("vector").take(at)],
                                                 ["cell", "query_id", "vector"])

    def compare(own: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(filed):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        best = best_in_block(np.stack(own["vector"]), own["query_id"].to_numpy(), np.stack(filed["vector"]), filed["id"].to_numpy(), count)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), best)))

    filed = rows.select("id", "vector").mapInArrow(file, "cell long, id long, vector array<double>")
    # Blocks of each cell: one row a cell, as many as the forest has leaves.
    blocks = filed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    blocks = staged(spark, blocks, "cells")
    filed = filed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    walks = (asked.mapInArrow(walk, "cell long, query_id long, vector array<double>").join(blocks, "cell")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = (walks.select("cell", "block", "query_id", "vector").groupBy("cell", "block")
             .cogroup(filed.select("cell", "block", "id", "vector").groupBy("cell", "block"))
             .applyInPandas(compare, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, inputs_dir, "embeddings")
    found = nearest(spark, vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
