"""Removal of long strings that occur more than once, by distributed prefix doubling.

Positions are compared by names of growing prefixes: the name of a string twice
as long is the pair of its halves' names. Spark sorts the names; positions whose
name is unique leave, the others go on to the next length, until the threshold.

Not every position starts: a repeated string of `length` bytes holds, at the same
place in each copy, a position chosen by its own content (the least hash in a
stretch). So only chosen positions, about one in 65, are named over a third
of the length; each answers for the strings that start within a stretch before it. For
those that stay, all strings it answers for are first compared as one piece.
Copies agree there, and only where they begin or end to differ are the strings
compared one by one over the full length, one copy of each piece being enough.

Defined results: a null text is an empty one. Texts shorter than `length` lose
nothing. Rows that repeat an id and a text are copies of each other and lose
what they share, which may be all. Bytes are removed even within a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.staging import read_table, staged

LENGTH = 400
GRAM = 8
KEY = ["key_a", "key_b"]


def chosen_positions(data: bytes, stretch: int) -> np.ndarray:
    """Positions whose 8 bytes have the least hash of some `stretch` positions in a row, the first among equals."""
    n = len(data) - GRAM + 1
    if n < stretch:
        return np.zeros(0, dtype=np.int64)
    grams = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= stretch:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if stretch > width:
        least = np.minimum(least[:width - stretch], least[stretch - width:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at[np.flatnonzero(np.r_[True, at[1:] != at[:-1]])]


def named_positions(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(name over a third of the length, name of the piece, first, last) for each chosen position.

    It answers for the strings that start from first to last; the piece is all they cover.
    """
    if len(data) < length:
        return
    # The stretch in which a position is chosen, the one before it and the one after must all fit into a repeated string.
    stretch, view = (length - GRAM + 3) // 3, memoryview(data)
    half = length - 2 * stretch
    name = xxhash.xxh3_64_intdigest
    places = chosen_positions(data, stretch)
    firsts = np.maximum(0, np.r_[0, places[:-1] - stretch + 2])
    lasts = np.minimum(places - stretch + 1, len(data) - length)
    for at, first, last in zip(places.tolist(), firsts.tolist(), lasts.tolist()):
        if first <= last:
            middle = at + half // 2
            pair = name(view[at:middle]).to_bytes(8, "little") + name(view[middle:at + half]).to_bytes(8, "little")
            yield name(pair), name(view[first:last + length]), first, last


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def with_neighbours(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Rows sorted by names, with whether the row before and the row after agree in the first name, in the first two, and so on.

    Holds one row back between batches.
    """
    held, carried = None, [False] * len(names)
    for batch in chain(batches, [None]):
        rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
        if rows is None or not len(rows):
            continue
        columns = [rows.column(n).to_numpy(zero_copy_only=False) for n in names]
        same = np.logical_and.accumulate([c[1:] == c[:-1] for c in columns])
        before = [np.r_[first, s] for first, s in zip(carried, same)]
        after = [np.r_[s, False] for s in same]
        ready = len(rows) - (batch is not None)
        yield rows.slice(0, ready), [b[:ready] for b in before], [a[:ready] for a in after]
        held, carried = rows.slice(len(rows) - 1), [b[-1] for b in before]


def _repeated_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops unique halves; marks pieces that come again, and one row of each different piece."""
    for rows, before, after in with_neighbours(batches, ["half", "piece"]):
        copied, leads, stays = before[1] | after[1], ~before[1], pa.array(before[0] | after[0])
        rows = pa.RecordBatch.from_arrays([*rows.columns, pa.array(copied), pa.array(leads)], [*rows.schema.names, "copied", "leads"])
        yield rows.filter(stays)


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, before, after in with_neighbours(batches, ["half", "string"]):
        yield rows.filter(pa.array(before[1] | after[1]))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, body, and a key that rows share only if their ids and texts are equal."""
    body = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), body.alias("body"),
                       F.coalesce(F.col(id_col).cast("long"), F.xxhash64(body)).alias("key_a"), F.hash(body).alias("key_b"))


def repeated_spans(spark: SparkSession, keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """key_a, key_b, begin, end: byte ranges that strings of `length` bytes with another copy cover; they may overlap."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows = [(k, *found) for k, text in enumerate(part.column("body")) for found in named_positions(text.as_py().encode(), length)]
                if rows:
                    row, half, piece, first, last = zip(*rows)
                    row = pa.array(row)
                    yield pa.RecordBatch.from_arrays([_signed(half), _signed(piece), part.column("key_a").take(row), part.column("key_b").take(row),
                                                      pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["half", "piece", *KEY, "first", "last"])

    schema = "half long, piece long, key_a long, key_b int, first int, last int"
    named = keyed.select("body", *KEY).mapInArrow(name, schema).repartition("half").sortWithinPartitions("half", "piece")
    stay = staged(spark, named.mapInArrow(_repeated_halves, f"{schema}, copied boolean, leads boolean"), "repeated-halves")
    covered = stay.where("copied").select(*KEY, F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    # Where pieces with the same half differ, their strings are compared one by one, with one copy of each piece.
    differ = stay.where("not copied").select("half").distinct()
    asked = (stay.where("leads").join(differ, "half", "left_semi")
             .groupBy(*KEY).agg(F.collect_list(F.struct("half", "first", "last", "copied")).alias("asked")))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for text, a, b, asked in zip(batch.column("body"), batch.column("key_a").to_pylist(), batch.column("key_b").to_pylist(), batch.column("asked").to_pylist()):
                view = memoryview(text.as_py().encode())
                counts = [w["last"] - w["first"] + 1 for w in asked]
                begins = np.concatenate([np.arange(w["first"], w["last"] + 1, dtype=np.int32) for w in asked])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([w["half"] for w in asked], counts)), _signed([digest(view[p:p + length]) for p in begins.tolist()]),
                     pa.array(np.full(len(begins), a)), pa.array(np.full(len(begins), b, dtype=np.int32)), pa.array(begins),
                     pa.array(np.repeat([w["copied"] for w in asked], counts))], ["half", "string", *KEY, "begin", "copied"])

    schema = "half long, string long, key_a long, key_b int, begin int, copied boolean"
    # With the id, this reads the texts just as the removal does, so that Spark shuffles them once for both.
    single = keyed.join(asked, KEY).select("id", "body", *KEY, "asked").mapInArrow(strings, schema)
    again = single.repartition("half").sortWithinPartitions("half", "string").mapInArrow(_repeated_strings, schema)
    # Pieces with copies are covered already; here they only tell others that their string occurs elsewhere.
    return covered.unionByName(again.where("not copied").select(*KEY, "begin", (F.col("begin") + length).alias("end")))


def cut(data: bytes, spans: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of data without the spans, and the spans joined where they touch."""
    joined: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if joined and begin <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([begin, end])
    edges = [0, *[x for span in joined for x in span], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), [(a, b) for a, b in joined]


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row of docs: id, n_bytes, kept (the bytes left), removed (the ranges taken out)."""
    keyed = _keyed(docs, id_col, text_col)
    spans = repeated_spans(spark, keyed, length).groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode() for t in batch.column("body")]
            results = [cut(t, s or []) for t, s in zip(texts, batch.column("spans").to_pylist())]
            removed = [[{"begin": a, "end": b} for a, b in r[1]] for r in results]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(t) for t in texts], pa.int64()), pa.array([r[0] for r in results], pa.binary()),
                                              pa.array(removed, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
                                             ["id", "n_bytes", "kept", "removed"])

    return keyed.join(spans, KEY, "left").select("id", "body", "spans").mapInArrow(
        apply, "id long, n_bytes long, kept binary, removed array<struct<begin: int, end: int>>")


def documents_without_repeats(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """How much of each document strings of 400 bytes with another copy cover, and a digest of the rest."""
    cleaned = remove_repeats(spark, read_table(spark, inputs_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
