"""Speed-limit export -> metre intervals, and checks on those intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import integer_text, range_parts, strip_ws
from roadlens.functions.time import DATE_PATTERN
from roadlens.operators.intervals import interval_lookup

# Reference SQL (DuckDB) for `speed_limit_segments` over the raw export.
SPEED_LIMIT_SEGMENTS_SQL = r"""
WITH a AS (
  SELECT *, regexp_replace(vegsystemreferanse, '^\s+|\s+$', '', 'g') AS t FROM speed_limit_export
  WHERE vegsystemreferanse IS NOT NULL AND NOT contains(vegsystemreferanse, 'KD')
    AND NOT contains(vegsystemreferanse, 'SD')
    AND (sluttdato IS NULL OR regexp_replace(sluttdato, '^\s+|\s+$', '', 'g') = '')
), m AS (
  SELECT *, regexp_full_match(t, '(\S+) (\S+) m([0-9]+)-([0-9]+)') AS ok FROM a
)
SELECT objekt_id, vegsystemreferanse AS vegreferanse,
       CASE WHEN ok THEN regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 1) END AS road,
       CASE WHEN ok THEN regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 2) END AS section,
       CASE WHEN regexp_full_match(fartsgrense_kmh, '\s*-?[0-9]+\s*')
            THEN TRY_CAST(trim(fartsgrense_kmh) AS INTEGER) END AS fartsgrense,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 3) AS INTEGER) END AS meter_fra,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 4) AS INTEGER) END AS meter_til
FROM m
"""

# Reference SQL (DuckDB) for `speed_limit_as_of` at 2019-06-01.
SPEED_LIMIT_AS_OF_SQL = r"""
WITH a AS (
  SELECT *, regexp_replace(vegsystemreferanse, '^\s+|\s+$', '', 'g') AS t FROM speed_limit_export
  WHERE vegsystemreferanse IS NOT NULL AND NOT contains(vegsystemreferanse, 'KD')
    AND NOT contains(vegsystemreferanse, 'SD')
), m AS (
  SELECT *, regexp_full_match(t, '(\S+) (\S+) m([0-9]+)-([0-9]+)') AS ok,
         CASE WHEN regexp_full_match(startdato, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(startdato AS DATE) END AS s,
         CASE WHEN regexp_full_match(sluttdato, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sluttdato AS DATE) END AS e
  FROM a
)
SELECT objekt_id,
       regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 1) AS road,
       regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 2) AS section,
       TRY_CAST(regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 3) AS INTEGER) AS meter_fra,
       TRY_CAST(regexp_extract(t, '^(\S+) (\S+) m([0-9]+)-([0-9]+)$', 4) AS INTEGER) AS meter_til,
       CASE WHEN regexp_full_match(fartsgrense_kmh, '\s*-?[0-9]+\s*')
            THEN TRY_CAST(trim(fartsgrense_kmh) AS INTEGER) END AS fartsgrense
FROM m
WHERE ok AND s IS NOT NULL AND s <= DATE '2019-06-01'
  AND (sluttdato IS NULL OR regexp_replace(sluttdato, '^\s+|\s+$', '', 'g') = '' OR e >= DATE '2019-06-01')
"""

SEGMENT_COLUMNS = ["objekt_id", "vegreferanse", "road", "section", "fartsgrense", "meter_fra", "meter_til"]


def _main_road(ref) -> F.Column:
    """Main-road references: not NULL and containing neither 'KD' nor 'SD' (case-sensitive)."""
    return ref.isNotNull() & ~ref.contains("KD") & ~ref.contains("SD")


def _parsed(export: DataFrame) -> DataFrame:
    p = range_parts(F.col("vegsystemreferanse"))
    return export.select(
        "objekt_id", F.col("vegsystemreferanse").alias("vegreferanse"),
        p["road"].alias("road"), p["section"].alias("section"),
        integer_text("fartsgrense_kmh").alias("fartsgrense"),
        p["meter_fra"].alias("meter_fra"), p["meter_til"].alias("meter_til"),
        "startdato", "sluttdato",
    )


def speed_limit_segments(export: DataFrame) -> DataFrame:
    """Active main-road limits as inclusive metre intervals (unparsable ranges keep NULL bounds)."""
    ref = F.col("vegsystemreferanse")
    end = F.col("sluttdato")
    active = export.where(_main_road(ref) & (end.isNull() | (strip_ws(end) == "")))
    return _parsed(active).select(*SEGMENT_COLUMNS)


def limits_as_of(export: DataFrame, day: dt.date | str) -> DataFrame:
    """Main-road limits in force on `day`, including ones that have since ended."""
    d = F.lit(str(day)).cast("date")
    start = F.when(F.col("startdato").rlike(DATE_PATTERN), F.col("startdato").try_cast("date"))
    end_txt = F.col("sluttdato")
    end = F.when(end_txt.rlike(DATE_PATTERN), end_txt.try_cast("date"))
    open_end = end_txt.isNull() | (strip_ws(end_txt) == "")
    rows = _parsed(export.where(_main_road(F.col("vegsystemreferanse"))))
    rows = rows.where(F.col("road").isNotNull() & start.isNotNull() & (start <= d) & (open_end | (end >= d)))
    return rows.select("objekt_id", "road", "section", "meter_fra", "meter_til", "fartsgrense")


def previous_limits(export: DataFrame) -> DataFrame:
    """Active main-road segments with a start date, and the ended one that each took over from.

    The predecessor lies on the same road section, covers the whole segment and
    ended last before the segment's first day (ties to the greater id). Segments
    without one are absent. Columns: the segment's own, startdato, old_id and old_limit.
    """
    first, last = (F.when(F.col(c).rlike(DATE_PATTERN), F.col(c).try_cast("date")) for c in ("startdato", "sluttdato"))
    whole = F.col("meter_fra").isNotNull() & F.col("meter_til").isNotNull() & (F.col("meter_fra") <= F.col("meter_til"))
    rows = _parsed(export.where(_main_road(F.col("vegsystemreferanse")))).where(whole)
    open_end = F.col("sluttdato").isNull() | (strip_ws(F.col("sluttdato")) == "")
    now = rows.where(open_end & F.col("fartsgrense").isNotNull()).withColumn("startdato", first).where(F.col("startdato").isNotNull()).drop("sluttdato")
    ended = rows.where(~open_end).select("road", "section", F.col("meter_fra").alias("_lo"), F.col("meter_til").alias("_hi"),
                                         last.alias("_ended"), F.col("objekt_id").alias("_id"), F.col("fartsgrense").alias("_limit")).where(F.col("_ended").isNotNull())
    # A range that covers the segment covers its first metre; the rest is a condition on the pair.
    pairs = interval_lookup(now, ended, ["road", "section"], "meter_fra", "_lo", "_hi").where(
        (F.col("meter_til") <= F.col("_hi")) & (F.col("_ended") < F.col("startdato")))
    keys = [*SEGMENT_COLUMNS, "startdato"]
    return pairs.groupBy(*keys).agg(F.max(F.struct("_ended", "_id", "_limit")).alias("_last")).select(
        *keys, F.col("_last._id").alias("old_id"), F.col("_last._limit").alias("old_limit"))


def limit_at(points: DataFrame, segments: DataFrame, point_id: list[str], keys=("road", "section"),
             pos: str = "metre") -> DataFrame:
    """The limit of the segment containing each point: on a shared endpoint the
    segment with the greater start wins, then the higher limit.

    Returns point_id columns plus `speed_limit`; points with no segment are absent.
    """
    keys = list(keys)
    segs = segments.select(*keys, F.col("meter_fra").alias("_lo"), F.col("meter_til").alias("_hi"),
                           F.col("fartsgrense").alias("_limit"))
    pts = points.select(*point_id, *keys, F.col(pos).alias("_pos"))
    hits = interval_lookup(pts, segs, keys, "_pos", "_lo", "_hi")
    best = hits.groupBy(*point_id).agg(F.max(F.struct("_lo", "_limit")).alias("_best"))
    return best.select(*point_id, F.col("_best._limit").alias("speed_limit"))


def speed_limit_runs(segments: DataFrame) -> DataFrame:
    """Maximal stretches of touching or overlapping segments with the same limit, per road section.

    Walking segments in (meter_fra, meter_til, fartsgrense, objekt_id) order, a
    segment extends the current run when its limit equals the run's and it
    starts at or before the run's end. Window functions over each section find
    the run boundaries: a new run starts where the limit changes, or where the
    start exceeds every end seen since the limit last changed.
    """
    s = segments.where(F.col("road").isNotNull() & F.col("section").isNotNull() & F.col("meter_fra").isNotNull()
                       & F.col("meter_til").isNotNull() & (F.col("meter_fra") <= F.col("meter_til")))
    order = [F.col("meter_fra"), F.col("meter_til"), F.col("fartsgrense").asc_nulls_first(), F.col("objekt_id")]
    w = Window.partitionBy("road", "section").orderBy(*order)
    prev_limit = F.lag("fartsgrense").over(w)
    first = F.row_number().over(w) == 1
    change = first | prev_limit.isNull() | F.col("fartsgrense").isNull() | (prev_limit != F.col("fartsgrense"))
    s = s.withColumn("_change", change.cast("int"))
    s = s.withColumn("_stretch", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    w_stretch = (Window.partitionBy("road", "section", "_stretch").orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, -1))
    prev_end = F.max("meter_til").over(w_stretch)
    s = s.withColumn("_new", ((F.col("_change") == 1) | prev_end.isNull() | (F.col("meter_fra") > prev_end)).cast("int"))
    s = s.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return s.groupBy("road", "section", "_run").agg(
        F.min("meter_fra").alias("run_from"), F.max("meter_til").alias("run_to"),
        F.first("fartsgrense", ignorenulls=True).alias("fartsgrense"), F.count(F.lit(1)).alias("segments"),
    ).select("road", "section", "run_from", "run_to", "fartsgrense", "segments")


def segment_coverage_check(segments: DataFrame) -> DataFrame:
    """Per road section: extent, gap, overlap and limit-conflict lengths of the segments.

    Boundary points of each section cut the line into elementary pieces; each
    piece is looked up against the segments by its midpoint (an interval join,
    not a cross product), giving its depth and number of distinct limits.
    """
    base = segments.where(F.col("road").isNotNull() & F.col("section").isNotNull()
                          & F.col("meter_fra").isNotNull() & F.col("meter_til").isNotNull())
    valid = base.where(F.col("meter_fra") <= F.col("meter_til"))
    counts = base.groupBy("road", "section").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("meter_til") < F.col("meter_fra")).alias("invalid"))
    extent = valid.groupBy("road", "section").agg(
        F.min("meter_fra").alias("covered_from"), F.max("meter_til").alias("covered_to"))

    points = (valid.select("road", "section", F.col("meter_fra").alias("p"))
              .unionByName(valid.select("road", "section", F.col("meter_til").alias("p"))).distinct())
    w = Window.partitionBy("road", "section").orderBy("p")
    pieces = points.withColumn("q", F.lead("p").over(w)).where(F.col("q").isNotNull())
    pieces = pieces.withColumn("_mid", (F.col("p") + F.col("q")) / 2.0)
    segs = valid.select("road", "section", F.col("meter_fra").alias("_lo"), F.col("meter_til").alias("_hi"),
                        F.col("fartsgrense").alias("_limit"))
    hits = interval_lookup(pieces, segs, ["road", "section"], "_mid", "_lo", "_hi")
    per_piece = hits.groupBy("road", "section", "p", "q").agg(
        F.count(F.lit(1)).alias("_depth"), F.count_distinct("_limit").alias("_limits"))
    length = (F.col("q") - F.col("p")).cast("bigint")
    lens = per_piece.groupBy("road", "section").agg(
        F.sum(length).alias("_covered"),
        F.sum(F.when(F.col("_depth") >= 2, length).otherwise(0)).alias("overlap_m"),
        F.sum(F.when(F.col("_limits") >= 2, length).otherwise(0)).alias("limit_conflict_m"))
    out = counts.join(extent, ["road", "section"], "left").join(lens, ["road", "section"], "left")
    span = (F.col("covered_to") - F.col("covered_from")).cast("bigint")
    return out.select(
        "road", "section", "segments", "invalid", "covered_from", "covered_to",
        F.when(F.col("covered_from").isNotNull(), span - F.coalesce(F.col("_covered"), F.lit(0))).cast("bigint").alias("gap_m"),
        F.when(F.col("covered_from").isNotNull(), F.coalesce(F.col("overlap_m"), F.lit(0))).cast("bigint").alias("overlap_m"),
        F.when(F.col("covered_from").isNotNull(), F.coalesce(F.col("limit_conflict_m"), F.lit(0))).cast("bigint")
        .alias("limit_conflict_m"),
    )
