"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in at most d
bits, then at least one segment differs in no more than its own small radius
(the radii sum to d - segments + 1). So every fingerprint is filed under each of
its segments, and looked up under all segment values within the radius; what
meets under a value is compared in full. Only different fingerprints take part,
so exact copies cost nothing, and within one value the meeting fingerprints
yield a spanning forest of their links instead of all pairs.

Defined results: null and empty texts, and texts of white space only, have
fingerprint 0. Rows that share an id are reported each on its own. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.staging import read_table, staged

FINGERPRINT_BITS = 64
SEGMENTS = 3
SMALL_GROUP = 12
CHUNK = 2048
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip(starts[:-shingle_words].tolist(), starts[shingle_words:].tolist())),
                         dtype=">u8", count=len(words) - shingle_words + 1)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per row of docs: id and fp, the fingerprint's 64 bits as a signed long."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column("body")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    return source.mapInArrow(run, "id long, fp long")


def segment_plan(max_bits: int, segments: int = SEGMENTS) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment; a radius of -1 means that the segment is not needed."""
    edges = [FINGERPRINT_BITS * k // segments for k in range(segments + 1)]
    spare = max_bits - segments + 1  # the radii's sum; every segment starts at -1
    radii = [-1] * segments
    for k in range(spare + segments):
        radii[k % segments] += 1
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii) if r >= 0]


def _flips(width: int, radius: int) -> np.ndarray:
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return np.array(masks, dtype=np.uint64)


def _keys(plan: list[tuple[int, int, int]]):
    """Rows (key, fp, filed): each fingerprint under its own segment values, and under those within the radius."""
    balls = [_flips(width, radius) for _, width, radius in plan]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("fp").to_numpy(zero_copy_only=False)
            for at in range(0, len(whole), CHUNK):
                fp = whole[at:at + CHUNK].view(np.uint64)
                for k, ((shift, width, _), ball) in enumerate(zip(plan, balls)):
                    own = (fp >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                    values = own[:, None] ^ ball[None, :]
                    keys = (values * np.uint64(len(plan)) + np.uint64(k)).ravel().view(np.int64)
                    filed = np.broadcast_to(ball[None, :] == 0, values.shape).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(fp.view(np.int64), len(ball))), pa.array(filed)],
                                                     ["key", "fp", "filed"])

    return run


def spanning_links(fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at most max_bits apart that connect the same ones as all such pairs would."""
    left, right = [], []
    rest = np.unique(fp)
    while len(rest):
        front, rest, root = rest[:1], rest[1:], rest[0]
        while len(front) and len(rest):
            near = np.zeros(len(rest), dtype=bool)
            for at in range(0, len(front), 64):
                near |= (np.bitwise_count(front[at:at + 64, None] ^ rest[None, :]) <= max_bits).any(axis=0)
            front, rest = rest[near], rest[~near]
            left.append(front)
            right.append(np.full(len(front), root))
    return (np.concatenate(left), np.concatenate(right)) if left else (fp[:0], fp[:0])


def _compare(max_bits: int):
    """Links from rows sorted by key; what meets under one key is held together, singles pass in bulk."""

    def links(key: np.ndarray, fp: np.ndarray, filed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        useful = (sizes > 1) & np.logical_or.reduceat(filed, starts)
        small = np.repeat(useful & (sizes <= SMALL_GROUP), sizes)
        k, f = key[small], fp[small]
        for step in range(1, SMALL_GROUP):
            if len(k) <= step:
                break
            hit = (k[step:] == k[:-step]) & (np.bitwise_count(f[step:] ^ f[:-step]) <= max_bits) & (f[step:] != f[:-step])
            yield f[step:][hit], f[:-step][hit]
        for s, n in zip(starts[useful & (sizes > SMALL_GROUP)], sizes[useful & (sizes > SMALL_GROUP)]):
            yield spanning_links(fp[s:s + n], max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]

        def out(upto: int) -> Iterator[pa.RecordBatch]:
            for a, b in links(*[h[:upto] for h in held]) if upto else ():
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fp", "filed")]
            new[1] = new[1].view(np.uint64)
            held = [np.concatenate(x) for x in zip(held, new)]
            upto = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last key may go on
            yield from out(upto)
            held = [h[upto:] for h in held]
        yield from out(len(held[0]))

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4, segments: int = SEGMENTS) -> DataFrame:
    """One row per document: id, fp and component_id, the smallest id reachable over links of at most max_bits differing bits."""
    rows = staged(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = rows.groupBy("fp").agg(F.min("id").alias("least"))
    probes = classes.select("fp").mapInArrow(_keys(segment_plan(max_bits, segments)), "key long, fp long, filed boolean")
    links = (probes.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_compare(max_bits), "a long, b long"))
    members = connected_components(spark, links)
    labelled = classes.join(members, classes.fp == members.node, "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    labelled = staged(spark, labelled, "fingerprint-classes")
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("id", "fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of docs that stay, one of each group of near copies: that with the smallest id; ties go to the text that hashes lowest.

    A row without an id stays only where its whole group has none. Of repeated rows one stays.
    """
    numbered = staged(spark, docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row")),
                      "numbered-documents")
    own = F.col("doc")
    rank = F.struct(own[id_col].isNull().alias("none"), own[id_col].alias("id"), F.xxhash64(F.coalesce(own[text_col], F.lit(""))).alias("text"), "row")
    marked = near_duplicates(spark, numbered.select("row", own[text_col].alias("body")), "row", "body", shingle_words, max_bits)
    kept = (marked.select(F.col("id").alias("row"), "component_id").join(numbered.select("row", rank.alias("rank")), "row")
            .groupBy("component_id").agg(F.min("rank").alias("first")).select("first.row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def near_copies(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(spark, read_table(spark, inputs_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
