"""Lane workbook rows -> station-hour speed table, and lane-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import below_thousandth, decimal_text, exact_decimal, is_decimal_text, mean_of_thousandths, strip_ws, thousandths
from roadlens.functions.time import DATE_PATTERN, hour_end_local, local_to_utc
from roadlens.operators.keys import content_hash
from roadlens.schemas import LANE_COLUMNS, LANE_KEYS, LANE_MEASURES


# Reference SQL (DuckDB) for `hourly_speed` over the raw lane_hours table.
HOURLY_SPEED_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM lane_hours),
k AS (
  SELECT * FROM d
  WHERE trafikkregistreringspunkt IS NOT NULL AND vegreferanse IS NOT NULL AND navn IS NOT NULL
    AND dato IS NOT NULL AND fra_tidspunkt IS NOT NULL AND til_tidspunkt IS NOT NULL
    AND regexp_full_match(trafikkmengde, '\s*-?[0-9]+(\.[0-9]+)?\s*')
    AND regexp_full_match(gyldige_passeringer, '\s*-?[0-9]+(\.[0-9]+)?\s*')
    AND regexp_full_match(gjennomsnittshastighet, '\s*-?[0-9]+(\.[0-9]+)?\s*')
    AND regexp_full_match(fraktil_85, '\s*-?[0-9]+(\.[0-9]+)?\s*')
),
g AS (
  SELECT trafikkregistreringspunkt, vegreferanse, navn, dato, fra_tidspunkt, til_tidspunkt,
         CAST(SUM(CAST(trim(trafikkmengde) AS DOUBLE)) AS BIGINT) AS trafikkmengde,
         CAST(SUM(CAST(trim(gyldige_passeringer) AS DOUBLE)) AS BIGINT) AS gyldige_passeringer,
         CAST(SUM(CAST(trim(gjennomsnittshastighet) AS DECIMAL(18,6))) * 1000000 AS HUGEINT) AS s_speed,
         CAST(SUM(CAST(trim(fraktil_85) AS DECIMAL(18,6))) * 1000000 AS HUGEINT) AS s_p85,
         CAST(count(*) AS HUGEINT) * 100000 AS den
  FROM k
  GROUP BY trafikkregistreringspunkt, vegreferanse, navn, dato, fra_tidspunkt, til_tidspunkt
),
q AS (
  SELECT *, s_speed // den AS q_speed, s_speed - (s_speed // den) * den AS r_speed,
            s_p85 // den AS q_p85, s_p85 - (s_p85 // den) * den AS r_p85
  FROM g
)
SELECT trafikkregistreringspunkt, vegreferanse, navn, dato, fra_tidspunkt, til_tidspunkt,
       trafikkmengde, gyldige_passeringer,
       CAST(CASE WHEN 2 * r_speed > den THEN q_speed + 1 WHEN 2 * r_speed < den THEN q_speed
                 ELSE q_speed + q_speed % 2 END AS DOUBLE) / 10 AS gjennomsnittshastighet,
       CAST(CASE WHEN 2 * r_p85 > den THEN q_p85 + 1 WHEN 2 * r_p85 < den THEN q_p85
                 ELSE q_p85 + q_p85 % 2 END AS DOUBLE) / 10 AS fraktil_85
FROM q
"""

# Reference SQL (DuckDB) for `lane_measure_quality`.
LANE_MEASURE_QUALITY_SQL = r"""
WITH v AS (
  SELECT 'trafikkmengde' AS measure, trafikkmengde AS x FROM lane_hours
  UNION ALL SELECT 'gyldige_passeringer', gyldige_passeringer FROM lane_hours
  UNION ALL SELECT 'gjennomsnittshastighet', gjennomsnittshastighet FROM lane_hours
  UNION ALL SELECT 'fraktil_85', fraktil_85 FROM lane_hours
), c AS (
  SELECT measure, x, regexp_full_match(x, '\s*-?[0-9]+(\.[0-9]+)?\s*') AS num FROM v
)
SELECT measure,
       CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE num) AS BIGINT) AS numeric,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND NOT num) AS BIGINT) AS text,
       CAST(count(*) FILTER (WHERE num AND TRY_CAST(trim(x) AS DOUBLE) < 0) AS BIGINT) AS negative
FROM c GROUP BY measure
"""

# Reference SQL (DuckDB) for `station_name_history`.
STATION_NAME_HISTORY_SQL = r"""
WITH r AS (
  SELECT trafikkregistreringspunkt AS trpid, navn AS name, CAST(dato AS DATE) AS d
  FROM lane_hours
  WHERE trafikkregistreringspunkt IS NOT NULL AND navn IS NOT NULL
    AND regexp_full_match(dato, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), p AS (
  SELECT trpid, name, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS BIGINT) AS rows
  FROM r GROUP BY trpid, name
)
SELECT p.*, CAST(count(*) OVER (PARTITION BY trpid) AS INTEGER) AS names FROM p
"""


def kept_lane_rows(lanes: DataFrame) -> DataFrame:
    """Lane rows the roll-up uses: `hour` (the six station-hour keys), lane and the four measures as written.

    Identical repeated rows count once; a row with a NULL key or any of the four
    measures not a plain decimal number is dropped. The rows are hash
    partitioned on the station-hour before de-duplication, so the
    de-duplication and the roll-up that follows share one shuffle. Keys and
    values are compared as one piece each, which hashes a row once instead of
    column by column.
    """
    rows = lanes.dropna(subset=LANE_KEYS + LANE_MEASURES).select(
        F.struct(*LANE_KEYS).alias("hour"), F.struct("felt", *LANE_MEASURES).alias("_lane"))
    # The text checks run after the exchange, spread over all shuffle partitions.
    spread = rows.repartition("hour")
    for m in LANE_MEASURES:
        spread = spread.where(is_decimal_text(F.col("_lane")[m]))
    return spread.dropDuplicates().select("hour", "_lane.*")


def roll_up_lanes(kept: DataFrame) -> DataFrame:
    """One row per station-hour key: summed counts, unweighted lane means rounded
    half to even at one decimal (sums of whole thousandths, so ties are true ties)."""
    speeds = LANE_MEASURES[2:]
    # Every sum is a plain number: sums of decimals would be packed and unpacked for every row.
    agg = kept.groupBy("hour").agg(
        # Counts as doubles: whole numbers add exactly.
        *[F.sum(F.col(m).try_cast("double")).alias(m) for m in LANE_MEASURES[:2]],
        *[F.sum(thousandths(m)).alias(f"_whole_{m}") for m in speeds],
        *[F.sum(below_thousandth(m)).alias(f"_rest_{m}") for m in speeds],
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "hour.*", *[F.col(m).cast("bigint").alias(m) for m in LANE_MEASURES[:2]],
        *[mean_of_thousandths(F.col(f"_whole_{m}"), F.col(f"_rest_{m}"), F.col("_n")).alias(m) for m in speeds],
    )


def hourly_speed(lanes: DataFrame) -> DataFrame:
    """Per-lane workbook rows rolled up to one row per station and local hour."""
    return roll_up_lanes(kept_lane_rows(lanes))


def with_hour_end(speed: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Adds `timestamp`: the UTC instant at which the workbook hour ends.

    The expression is tied to the summed volume (never NULL after the roll-up),
    an aggregate output: a later join's NOT NULL filter on `timestamp` then stays
    above the roll-up, so the clock parsing runs once per station-hour instead
    of once per lane row in the scan stage.
    """
    local_end = hour_end_local(F.col("dato"), F.col("fra_tidspunkt"), F.col("til_tidspunkt"))
    ts = local_to_utc(local_end, zone)
    if "trafikkmengde" in speed.columns:
        ts = F.when(F.col("trafikkmengde").isNotNull(), ts)
    return speed.withColumn("timestamp", ts)


def speed_side(lanes: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Station-hour speed rows keyed by (trpid, timestamp) for the traffic join."""
    s = with_hour_end(hourly_speed(lanes), zone)
    return s.select(
        F.col("trafikkregistreringspunkt").alias("trpid"), "timestamp",
        F.col("trafikkmengde").alias("lane_volume"),
        F.col("gjennomsnittshastighet").alias("average_speed"),
        F.col("fraktil_85").alias("85fractile_speed"),
        "vegreferanse", "navn",
    )


def lane_measure_quality(lanes: DataFrame) -> DataFrame:
    """Counts of NULL, numeric, text and negative values for each of the four measures."""
    aggs = []
    for m in LANE_MEASURES:
        s = strip_ws(m)
        numeric = s.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__nulls"),
            F.count_if(numeric).alias(f"{m}__numeric"),
            F.count_if(F.col(m).isNotNull() & ~numeric).alias(f"{m}__text"),
            F.count_if(numeric & (s.try_cast("double") < 0)).alias(f"{m}__negative"),
        ]
    wide = lanes.agg(*aggs)
    stack = ", ".join(
        f"'{m}', `{m}__nulls`, `{m}__numeric`, `{m}__text`, `{m}__negative`" for m in LANE_MEASURES
    )
    return wide.selectExpr(f"stack({len(LANE_MEASURES)}, {stack}) as (measure, nulls, numeric, text, negative)")


def lane_volume_share(lanes: DataFrame) -> DataFrame:
    """How each station's kept lane volume splits over its lanes."""
    per_lane = kept_lane_rows(lanes).groupBy(F.col("hour.trafikkregistreringspunkt").alias("trpid"), "felt").agg(
        F.sum(F.col("trafikkmengde").try_cast("double")).alias("volume"),
        F.avg(exact_decimal("gjennomsnittshastighet")).cast("double").alias("mean_speed"))
    total = per_lane.groupBy("trpid").agg(F.sum("volume").alias("_total"))
    return per_lane.join(total, "trpid").select(
        "trpid", "felt", "volume", F.try_divide(F.col("volume"), F.col("_total")).alias("share"), "mean_speed")


def station_name_history(lanes: DataFrame) -> DataFrame:
    """Every name each station carried, with first and last date of use."""
    rows = lanes.where(F.col("trafikkregistreringspunkt").isNotNull() & F.col("navn").isNotNull()
                       & F.col("dato").rlike(DATE_PATTERN))
    rows = rows.withColumn("_d", F.col("dato").try_cast("date")).where(F.col("_d").isNotNull())
    per_name = rows.groupBy(F.col("trafikkregistreringspunkt").alias("trpid"), F.col("navn").alias("name")).agg(
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"), F.count(F.lit(1)).alias("rows"))
    names = per_name.groupBy("trpid").agg(F.count(F.lit(1)).cast("int").alias("names"))
    return per_name.join(names, "trpid").select("trpid", "name", "first_date", "last_date", "rows", "names")


def distinct_hours_by_road(lanes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct station-hours per road (HyperLogLog++), exact station count."""
    rows = lanes.where(F.col("trafikkregistreringspunkt").isNotNull() & F.col("vegreferanse").isNotNull())
    rows = rows.withColumn("road", F.get(F.split("vegreferanse", " "), 0))
    return rows.groupBy("road").agg(
        F.approx_count_distinct(F.struct("trafikkregistreringspunkt", "dato", "fra_tidspunkt"), rsd)
        .cast("double").alias("station_hours"),
        F.count_distinct("trafikkregistreringspunkt").alias("stations"),
    )


def lane_speed_p85(lanes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 85th percentile of lane mean speeds per road section (mergeable sketch).

    Equal rows count once. They are told by 128 bits of hash, so only the speed
    and its place are shuffled with it, not the whole row.
    """
    tokens = F.split(F.col("vegreferanse"), " ")
    rows = lanes.select(F.get(tokens, 0).alias("road"), F.get(tokens, 1).alias("section"), decimal_text("gjennomsnittshastighet").alias("_speed"),
                        content_hash(LANE_COLUMNS).alias("_row_a"), content_hash(LANE_COLUMNS, 1).alias("_row_b"))
    rows = rows.where(F.col("_speed").isNotNull() & F.col("road").isNotNull() & (F.col("road") != "")
                      & F.col("section").isNotNull() & (F.col("section") != ""))
    # Dealt out first: few rows repeat, so combining them where they are read would only fill memory.
    rows = rows.repartition("_row_a").dropDuplicates()
    return rows.groupBy("road", "section").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("_speed", 0.85, accuracy).alias("p85"),
    )


def lane_clock_repeats(lanes: DataFrame) -> DataFrame:
    """Station-hour-lane keys held by two or more distinct rows (the repeated autumn hour)."""
    keys = ["trafikkregistreringspunkt", "dato", "fra_tidspunkt", "til_tidspunkt", "felt"]
    others = [c for c in LANE_COLUMNS if c not in keys]
    rows = lanes.where(F.col("trafikkregistreringspunkt").isNotNull()).select(*keys, content_hash(others).alias("_rest"))
    # Rows of a station and day lie together, so one small shuffle serves the comparison. Rows with a key are distinct when a hash differs.
    rep = rows.repartition(*keys[:2]).groupBy(*keys).agg(F.min("_rest").alias("_least"), F.max("_rest").alias("_most")).where(
        F.col("_least") != F.col("_most"))
    return rep.groupBy(F.col("trafikkregistreringspunkt").alias("trpid"),
                       F.col("dato").try_cast("date").alias("local_date")).agg(
        F.count(F.lit(1)).alias("repeats")).select(F.lit("lanes").alias("source"), "trpid", "local_date", "repeats")
