"""Accident export -> cleaned local table -> reprojected -> final UTC table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import utm_to_lonlat
from roadlens.functions.text import decimal_comma, integer_text, wkt_point_xy
from roadlens.functions.time import local_date_time, local_to_utc

CLEAN_COLUMNS = ["ulykke_id", "road_reference", "local_time", "speed_limit", "weather", "road_conditions",
                 "lighting_conditions", "road_lights", "road_width", "road_type", "lane_type", "x", "y"]
REPROJECTED_COLUMNS = CLEAN_COLUMNS[:-2] + ["lon", "lat"]
ACCIDENT_COLUMNS = ["ulykke_id", "road_reference", "timestamp"] + REPROJECTED_COLUMNS[3:]
DEFAULT_SINCE = "2020-01-01 00:00:00"

# Reference SQL (DuckDB) for `accident_export_clean` over the raw export.
ACCIDENT_EXPORT_CLEAN_SQL = r"""
WITH d AS (SELECT DISTINCT ON (ulykke_id) * FROM accident_export ORDER BY ulykke_id),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(ulykkesdato, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(coalesce(ulykkesklokkeslett, '00:00'), '[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(ulykkesdato || ' ' || coalesce(ulykkesklokkeslett, '00:00') || ':00' AS TIMESTAMP)
         END AS local_time
  FROM d
), p AS (
  SELECT *, '^\s*POINT\s*(?:Z\s*)?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)(?:\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?))?\s*\)\s*$' AS pat
  FROM c WHERE local_time >= TIMESTAMP '2020-01-01 00:00:00'
)
SELECT ulykke_id, vegsystemreferanse AS road_reference, local_time,
       CASE WHEN regexp_full_match(fartsgrense_kmh, '\s*-?[0-9]+\s*') THEN TRY_CAST(trim(fartsgrense_kmh) AS INTEGER) END
         AS speed_limit,
       vaerforhold AS weather, foreforhold AS road_conditions, lysforhold AS lighting_conditions,
       vegbelysning_ny AS road_lights,
       CASE WHEN regexp_full_match(vegbredde_m, '\s*-?[0-9]+([,.][0-9]+)?\s*')
            THEN TRY_CAST(replace(trim(vegbredde_m), ',', '.') AS DOUBLE) END AS road_width,
       vegtype AS road_type, kjorefelttype AS lane_type,
       CASE WHEN regexp_matches(geometri, pat) THEN TRY_CAST(regexp_extract(geometri, pat, 1) AS DOUBLE) END AS x,
       CASE WHEN regexp_matches(geometri, pat) THEN TRY_CAST(regexp_extract(geometri, pat, 2) AS DOUBLE) END AS y
FROM p
"""

# Reference SQL (DuckDB) for `accidents_by_local_hour`, on top of the cleaned accidents.
ACCIDENTS_BY_LOCAL_HOUR_SQL = "WITH clean AS (" + ACCIDENT_EXPORT_CLEAN_SQL + r""")
SELECT CAST(isodow(local_time) AS INTEGER) AS weekday, CAST(hour(local_time) AS INTEGER) AS hour_of_day,
       count(*) AS accidents,
       count(*) FILTER (WHERE starts_with(lighting_conditions, 'Mørkt')) AS dark,
       count(*) FILTER (WHERE road_conditions IS NOT NULL AND road_conditions NOT IN ('Tørr, bar veg', 'Ukjent'))
         AS wet_or_icy
FROM clean GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for `accident_duplicates` over the raw export.
ACCIDENT_DUPLICATES_SQL = r"""
SELECT ulykke_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT to_json(struct_pack(vegsystemreferanse, ulykkesdato, ulykkesklokkeslett, fartsgrense_kmh,
             vaerforhold, foreforhold, lysforhold, vegbelysning_ny, vegbredde_m, vegtype, kjorefelttype,
             geometri))) = 1 AS identical
FROM accident_export GROUP BY ulykke_id HAVING count(*) >= 2
"""


def clean_accidents(export: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Typed accidents with local wall-clock time and projected x/y, from `since` (local) on.

    Repeated exports of one accident are identical copies, so one per id is
    kept. The cutoff applies to local time, so a local 2020-01-01 00:00 stays.
    """
    one = export.dropDuplicates(["ulykke_id"])
    xy = wkt_point_xy(F.col("geometri"))
    typed = one.select(
        "ulykke_id",
        F.col("vegsystemreferanse").alias("road_reference"),
        local_date_time(F.col("ulykkesdato"), F.col("ulykkesklokkeslett")).alias("local_time"),
        integer_text("fartsgrense_kmh").alias("speed_limit"),
        F.col("vaerforhold").alias("weather"),
        F.col("foreforhold").alias("road_conditions"),
        F.col("lysforhold").alias("lighting_conditions"),
        F.col("vegbelysning_ny").alias("road_lights"),
        decimal_comma("vegbredde_m").alias("road_width"),
        F.col("vegtype").alias("road_type"),
        F.col("kjorefelttype").alias("lane_type"),
        xy["x"].alias("x"), xy["y"].alias("y"),
    )
    return typed.where(F.col("local_time") >= F.lit(since).cast("timestamp_ntz"))


def reproject(clean: DataFrame, zone: int = 33) -> DataFrame:
    """Replace UTM x/y with lon/lat degrees (ETRS89 / UTM zone `zone`)."""
    ll = utm_to_lonlat(F.col("x"), F.col("y"), zone=zone)
    return clean.select(*CLEAN_COLUMNS[:-2], ll["lon"].alias("lon"), ll["lat"].alias("lat"))


def to_utc_table(reprojected: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Final accident table: local time replaced by the UTC instant."""
    return reprojected.select("ulykke_id", "road_reference", local_to_utc(F.col("local_time"), zone).alias("timestamp"),
                              *REPROJECTED_COLUMNS[3:])


def accidents(export: DataFrame, since: str = DEFAULT_SINCE, zone: str = "Europe/Oslo") -> DataFrame:
    return to_utc_table(reproject(clean_accidents(export, since)), zone)


def accident_duplicates(export: DataFrame) -> DataFrame:
    """Accident ids exported more than once, and whether all copies are identical."""
    cols = [c for c in export.columns if c != "ulykke_id"]
    per_id = export.groupBy("ulykke_id").agg(
        F.count(F.lit(1)).alias("copies"),
        # NULLs compare equal here: to_json renders a NULL field the same way in every copy.
        F.count_distinct(F.to_json(F.struct(*cols))).alias("_variants"),
    )
    return per_id.where(F.col("copies") >= 2).select("ulykke_id", "copies", (F.col("_variants") == 1).alias("identical"))
