"""Mixing sources to target weights with hash-threshold histograms, in DataFrame operations only.

Each document has a fixed pseudo-random place on a line of 2^60 points. A source
that may fill part of its words once more takes the documents below a threshold
on that line. The threshold comes from a histogram of words by source and
stretch of the line: the stretch in which the budget ends is cut again, and only
its rows are counted anew, until the stretches hold about one document each. Where
that document is too long for what is left of a small source's budget, it is left
out and the search goes on behind it. No documents are sorted, and reruns give the
same mix.

Defined results: a null text has size 0, a null source is a source of its own
and comes last. Repeated rows share their place and are taken together. A source
without words has target 0. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
LINE_BITS = 60
LEVEL_BITS = 12
LEVELS = 4
LAST_BITS = LINE_BITS - LEVELS * LEVEL_BITS
LINE_END = 1 << LINE_BITS
MISSED = 0.01  # part of its target that a source may miss before documents too long for it are left out
MOST_SKIPPED = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source: source_size and target, the words it is to give.

    Sources in code-point order take the weights in turn. Where a share exceeds
    max_repeats times the source, the excess is shared among the others by
    weight. With sources ordered by their limit over weight, the capped ones
    come first, so one pass of running sums finds the common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    capped = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    ranked = capped.withColumn("ratio", F.col("limit") / F.col("weight"))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level).withColumn("rank", F.row_number().over(by_ratio))
    # The first source that the level of the rest doesn't overfill sets the level for itself and all after it.
    common = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("rank", "level"))).over(everything)
    return (levels.withColumn("common", common["level"])
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("common")).alias("target")))


def _last_stretch(spark: SparkSession, sizes: DataFrame, state: DataFrame) -> DataFrame:
    """state with `start`, the stretch of the line in which each source's budget ends, the words in it, and the budget left before it.

    Only documents from `after` on count. Where the budget covers all of them, start is the end of the line.
    """
    state, width = state.withColumn("start", F.lit(0).cast("long")).withColumn("last_words", F.lit(0).cast("long")), LINE_BITS
    for _ in range(LEVELS):
        # `start` opens the stretch in which the budget ends; cut that stretch again.
        finer = width - LEVEL_BITS
        inside = sizes.join(state.select(F.col("source").alias("of"), "start", "after"), F.col("source").eqNullSafe(F.col("of")))
        inside = inside.where((F.shiftright("place", width) == F.shiftright("start", width)) & (F.col("place") >= F.col("after")))
        histogram = inside.groupBy("source", F.shiftright("place", finer).alias("cell")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("cell")
        upto = histogram.withColumn("upto", F.sum("words").over(running))
        joined = upto.join(state.select(F.col("source").alias("of"), "budget"), F.col("source").eqNullSafe(F.col("of")))
        # The first cell whose running sum passes the budget.
        ends = joined.groupBy("source").agg(
            F.min(F.when(F.col("upto") > F.col("budget"), F.struct("cell", (F.col("upto") - F.col("words")).alias("spent"), "words"))).alias("end"),
            F.sum("words").alias("all"))
        ends = ends.withColumnRenamed("source", "of")
        at_end = F.col("start") == LINE_END
        state = (state.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
                 .select(*[c for c in state.columns if c not in ("budget", "start", "last_words")],
                         (F.col("budget") - F.coalesce("end.spent", F.when(at_end, 0).otherwise(F.col("all")), F.lit(0))).alias("budget"),
                         F.coalesce(F.shiftleft("end.cell", finer), F.lit(LINE_END)).alias("start"),
                         F.coalesce("end.words", F.lit(0)).alias("last_words")))
        state = staged(spark, state, "mix-level")
        width = finer
    return state


def _thresholds(spark: SparkSession, sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies to take, the place on the line below which documents are taken once more, and the stretches left out there."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = (targets.withColumn("copies", copies)
             .withColumn("budget", (F.col("target") - F.col("copies") * F.col("source_size")).cast("double"))
             .withColumn("after", F.lit(0).cast("long")).withColumn("skipped", F.array().cast("array<struct<cell: long, words: long>>")))
    state = staged(spark, state, "mix-targets")
    done: list[DataFrame] = []
    miss = F.col("target") * MISSED
    for k in range(MOST_SKIPPED + 1):
        state = _last_stretch(spark, sizes, state)
        # A document too long for the rest of a small source's budget is left out, and the rest goes to those behind it.
        open_ = (F.col("budget") > miss) & (F.col("last_words") > F.col("budget") + miss) if k < MOST_SKIPPED else F.lit(False)
        done.append(state.where(~open_))
        skipped = F.struct(F.shiftright("start", LAST_BITS).alias("cell"), F.col("last_words").alias("words"))
        state = state.where(open_).withColumns({"skipped": F.array_append("skipped", skipped), "after": F.col("start") + F.lit(1 << LAST_BITS)})
        if state.isEmpty():
            break
    # The last stretch is taken whole if that comes nearer to the budget; so is the stretch left out that fits best what is missing then.
    whole = F.col("budget") * 2 > F.col("last_words")
    below = F.when(F.col("target") == 0, 0).when(whole, F.col("start") + F.lit(1 << LAST_BITS)).otherwise(F.col("start"))
    missing = F.col("budget") - F.when(whole, F.col("last_words")).otherwise(0)
    fits = F.array_min(F.transform(F.filter("skipped", lambda s: s["words"] < F.col("missing") * 2),
                                   lambda s: F.struct(F.abs(s["words"] - F.col("missing")).alias("off"), s["cell"].alias("cell"))))
    left_out = F.filter(F.col("skipped")["cell"], lambda cell: ~cell.eqNullSafe(F.col("fits.cell")))
    return (reduce(DataFrame.unionByName, done).withColumn("below", below).withColumn("missing", missing).withColumn("fits", fits)
            .select("source", "source_size", "target", "copies", "below", left_out.alias("skipped")))


def _once_more(below: str, skipped: str, place: F.Column) -> F.Column:
    """Whether a document lies below its source's threshold and isn't left out there."""
    return ((place < F.col(below)) & ~F.array_contains(skipped, F.shiftright(place, LAST_BITS))).cast("long")


def _place(id_col: str, text_col: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - LINE_BITS)


def mix_plan(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """(sizes, plan): every document's size and place on the line, and per source the copies and threshold that make the mix."""
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        _place(id_col, text_col).alias("place"))
    sizes = staged(spark, sizes, "mix-sizes")
    plan = _thresholds(spark, sizes, source_targets(sizes, weights, max_repeats)).withColumnRenamed("source", "of")
    return sizes, staged(spark, plan, "mix-plan")


def mix_sources(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per document: id, source, size, source_size, target, repeats (how often the mix takes it) and taken (its words in the mix)."""
    sizes, plan = mix_plan(spark, docs, id_col, text_col, source_col, weights, max_repeats)
    repeats = F.col("copies") + _once_more("below", "skipped", F.col("place"))
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("repeats", F.least(repeats, F.lit(max_repeats)))
            .select("id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")))


def mixed_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: each row of docs as often as the mix takes it, with the columns of docs.

    The texts are joined with one row per source only, so they need no shuffle.
    """
    _, plan = mix_plan(spark, docs, id_col, text_col, source_col, weights, max_repeats)
    plan = plan.select(F.col("of").alias("__of"), F.col("copies").alias("__copies"), F.col("below").alias("__below"), F.col("skipped").alias("__skipped"))
    repeats = F.least(F.col("__copies") + _once_more("__below", "__skipped", _place(id_col, text_col)), F.lit(max_repeats))
    return (docs.join(plan, F.col(source_col).eqNullSafe(F.col("__of")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), repeats.cast("int"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    plan = mix_sources(spark, read_table(spark, inputs_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", F.col("target").cast("double").alias("target"), "taken", "repeats")
