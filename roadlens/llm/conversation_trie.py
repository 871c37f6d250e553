"""The prefix trie of a set of conversations, found by peeling turns off their ends.

Two conversations share a node for every prefix of turns that they have in common.
From the deepest shared turn upwards, each step takes the nodes found below and the
conversations that end here, strips their last turn off, and groups what is now
equal: these are the nodes one turn higher, and their numbers are the sums of what
was grouped. Turns at the end of a conversation that no other one shares are
stripped all at once, so the number of steps is the depth to which different
conversations agree, not the length of the longest one.

A prefix is known by the exclusive or of two 64-bit hashes of each turn and its
place. Equal conversations are one entry with a count from the start, and every
grouping combines rows before the exchange, so a common first turn or a text copied
a million times costs one row per task.

Defined results: turns are ordered by turn (null first), then role, then text; a null
role or text is an empty one; repeated rows are turns of their own. Rows without a
conversation id are left out. An empty table gives an empty result. Columns other
than conv_id, turn, role and text play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
SHARED_TURNS, DONOR_EVERY = 4, 20
HEAVY = 1_000  # a parent with more than this part of all nodes counts as heavy
PREFIX = ["a", "b"]


def turn_lists(conversations: DataFrame) -> DataFrame:
    """conv_id, turns: per conversation, in order, two hashes of role and text and the number of words."""
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (rows.withColumn("place", F.row_number().over(order))
            .select("conv_id", F.struct("place", F.xxhash64("role", "text").alias("x"), F.xxhash64("text", "role").alias("y"),
                                        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")).alias("t"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))


def with_shared_openings(convs: DataFrame, every: int = DONOR_EVERY, most: int = SHARED_TURNS) -> DataFrame:
    """Each conversation with its first turns replaced by those of the one whose id is the multiple of every below.

    How many (0 to most - 1) follows from the conversation's own id.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    donors = convs.where(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("donor"), F.slice("turns", 1, most - 1).alias("opening"))
    own = convs.withColumn("taken", taken).withColumn("donor", F.col("conv_id") - F.col("conv_id") % every)
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("taken")), F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("taken") + 1, F.size("turns"))
    # At most as many conversations as ids between two donors meet one donor.
    return own.join(donors, "donor", "left").select("conv_id", F.concat(opening, F.when(F.size("turns") > 0, rest).otherwise(F.col("turns"))).alias("turns"))


def prefixes(convs: DataFrame) -> DataFrame:
    """One row per conversation and depth from 0: the prefix (a, b), the words of its last text and of all up to it, and the full depth."""
    row = convs.select("conv_id", F.size("turns").alias("length"), F.posexplode(F.concat(F.array(F.lit(None)), "turns")).alias("depth", "t"))
    upto = Window.partitionBy("conv_id").orderBy("depth")
    zero = F.lit(0).cast("long")
    return row.select("conv_id", "length", "depth", F.coalesce("t.words", zero).alias("words"),
                      F.coalesce(F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", "t.x", "t.y"))).over(upto), zero).alias("a"),
                      F.coalesce(F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("t.y", "t.x", "depth"))).over(upto), zero).alias("b"),
                      F.coalesce(F.sum("t.words").over(upto), zero).alias("words_upto"))


def id_digests(ended: DataFrame) -> DataFrame:
    """ended(a, b, length, conv_id) -> a, b, length, ends_sha256: the ids in order, digested as they stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *now, conv_id in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "length", "conv_id")]):
                if now == key:
                    digest.update(b",%d" % conv_id)
                else:
                    done += [(*key, digest.hexdigest())] if key else []
                    key, digest = now, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "length", "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], ["a", "b", "length", "ends_sha256"])

    ordered = ended.select("a", "b", "length", "conv_id").repartition("a", "b", "length").sortWithinPartitions("a", "b", "length", "conv_id")
    return ordered.mapInArrow(run, "a long, b long, length long, ends_sha256 string")


def _with_parents(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """nodes(up_a, up_b, depth) with the conv_id of the node above. Few parents can be heavy, so these go to every task."""
    above = parents.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), (F.col("depth") + 1).alias("depth"),
                                                   F.col("conv_id").alias("parent_conv_id"), "n_children")
    most = nodes.count() / HEAVY
    keys = ["up_a", "up_b", "depth"]
    heavy = F.broadcast(above.where(F.col("n_children") > most).drop("n_children"))
    light = above.where(F.col("n_children") <= most).drop("n_children")
    return nodes.join(heavy, keys).unionByName(nodes.join(heavy.select(*keys), keys, "left_anti").join(light, keys, "left"))


def prefix_trie(spark: SparkSession, convs: DataFrame) -> DataFrame:
    """convs(conv_id, turns) -> one row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256."""
    rows = staged(spark, prefixes(convs), "prefixes")
    # Equal conversations are one entry: the smallest id stands for them.
    ended = rows.where("depth = length").withColumn("length", F.col("length").cast("long"))
    entries = staged(spark, ended.groupBy("length", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                                                                  F.max("words_upto").alias("all_words")), "conversation-groups")
    digests = staged(spark, id_digests(ended), "conversation-ends")
    own = rows.drop("length").join(entries.select("conv_id", "n", "length", "all_words"), "conv_id")
    own = staged(spark, own, "entry-prefixes")
    # A prefix of one entry only belongs to the part that is stripped at once.
    alone = own.groupBy("depth", "a", "b").agg(F.count("*").alias("holders"), F.min("conv_id").alias("conv_id")).where("holders = 1")
    first_alone = alone.groupBy("conv_id").agg(F.min("depth").alias("first_alone"))
    own = own.join(first_alone, "conv_id", "left").withColumn("first_alone", F.coalesce("first_alone", F.col("length") + 1))
    own = staged(spark, own, "entry-ends")

    # What the stripped ends were: nodes with one entry, below each other.
    before = Window.partitionBy("conv_id").orderBy("depth")
    saved = (F.col("n") - 1) * (F.col("all_words") - F.col("words_upto") + F.col("words"))
    tails = own.where("depth >= first_alone - 1").select(
        "*", F.lag("a").over(before).alias("up_a"), F.lag("b").over(before).alias("up_b"), saved.alias("saved_tokens")).where("depth >= first_alone")
    last = F.col("depth") == F.col("length")
    tails = tails.select("conv_id", "depth", "a", "b", "up_a", "up_b", (F.col("depth") > F.col("first_alone")).alias("inner"), F.col("n").alias("n_convs"),
                         F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), "saved_tokens",
                         F.when(last, F.col("length")).alias("ended"))
    tails = staged(spark, tails, "trie-ends")

    # Entries as they are at their deepest shared turn, with the prefixes that are left.
    left = (own.where("depth < first_alone").groupBy("conv_id", "n", "length", "first_alone")
            .agg(F.array_sort(F.collect_list(F.struct("depth", "a", "b", "words"))).alias("path")).withColumn("level", F.size("path") - 1))
    ends_here = F.col("length") == F.col("level")
    tops = tails.where("NOT inner").select("conv_id", F.col("saved_tokens").alias("below"))
    left = left.join(tops, "conv_id", "left").select(
        "level", "conv_id", "path", F.col("n").alias("n_convs"), F.when(ends_here, 0).otherwise(1).cast("long").alias("n_children"),
        F.when(ends_here, 0).otherwise(1).cast("long").alias("n_leaves"), F.coalesce("below", F.lit(0)).cast("long").alias("saved_tokens"),
        F.when(ends_here, F.col("length")).alias("ended"))
    left = staged(spark, left, "trie-entries")
    level = left.agg(F.max("level")).first()[0]
    nodes, found = None, []
    while level is not None and level >= 0:
        here = left.where(F.col("level") == level).drop("level")
        if nodes is not None:  # strip the last turn of each node found below
            here = here.unionByName(nodes.where(F.size("path") > 1).select(
                "conv_id", F.slice("path", F.lit(1), F.size("path") - 1).alias("path"), "n_convs", F.lit(1).cast("long").alias("n_children"),
                "n_leaves", "saved_tokens", F.lit(None).cast("long").alias("ended")))
        tip = F.element_at("path", -1)
        grouped = (here.withColumns({"a": tip["a"], "b": tip["b"]}).groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.max("ended").alias("ended")))
        nodes = staged(spark, grouped.select("*", (F.col("below") + (F.col("n_convs") - 1) * F.element_at("path", -1)["words"]).alias("saved_tokens")).drop("below"),
                       "trie-level")
        found.append(nodes)
        level -= 1

    shared = None
    for part in found:
        above = F.get("path", F.size("path") - 2)
        part = part.select("conv_id", (F.size("path") - 1).alias("depth"), "a", "b", above["a"].alias("up_a"), above["b"].alias("up_b"), F.lit(False).alias("inner"),
                           "n_convs", "n_children", "n_leaves", "saved_tokens", "ended")
        shared = part if shared is None else shared.unionByName(part)
    trie = tails if shared is None else staged(spark, tails.unionByName(shared), "trie-nodes")
    # Inside a stripped end the node above is the same conversation's.
    joined = _with_parents(trie.where("NOT inner"), trie).unionByName(trie.where("inner").withColumn("parent_conv_id", F.col("conv_id")))
    digests = digests.withColumnRenamed("length", "ended")
    return (joined.join(digests, ["a", "b", "ended"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_nodes(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each with the opening turns that it shares with its neighbours by id."""
    convs = staged(spark, turn_lists(read_table(spark, inputs_dir, "conversations")), "turn-lists")
    return prefix_trie(spark, staged(spark, with_shared_openings(convs), "rebuilt-conversations"))
