"""Road position texts: every distinct reference parsed into its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import reference_parts

# Reference SQL (DuckDB) for `road_reference_parse` over the raw tables.
ROAD_REFERENCE_PARSE_SQL = r"""
WITH r AS (
  SELECT vegsystemreferanse AS reference FROM accident_export WHERE vegsystemreferanse IS NOT NULL
  UNION
  SELECT vegreferanse FROM lane_hours WHERE vegreferanse IS NOT NULL
), t AS (
  SELECT reference, regexp_replace(reference, '^\s+|\s+$', '', 'g') AS s FROM r
), m AS (
  SELECT *, regexp_full_match(s, '(\S+) (\S+) m([0-9]+)(?: ((?:KD|SD)[0-9]+) m([0-9]+))?') AS ok,
         regexp_extract(s, '^(\S+) (\S+) m([0-9]+)(?: ((?:KD|SD)[0-9]+) m([0-9]+))?$', 4) AS side_text
  FROM t
)
SELECT reference,
       CASE WHEN ok THEN regexp_extract(s, '^(\S+) (\S+) m([0-9]+)', 1) END AS road,
       CASE WHEN ok THEN regexp_extract(s, '^(\S+) (\S+) m([0-9]+)', 2) END AS section,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(s, '^(\S+) (\S+) m([0-9]+)', 3) AS INTEGER) END AS metre,
       CASE WHEN ok AND side_text <> '' THEN side_text END AS side,
       CASE WHEN ok AND side_text <> ''
            THEN TRY_CAST(regexp_extract(s, ' (?:KD|SD)[0-9]+ m([0-9]+)$', 1) AS INTEGER) END AS side_metre
FROM m
"""


def road_reference_parse(export: DataFrame, lanes: DataFrame) -> DataFrame:
    """Distinct non-NULL references of accidents and workbooks (compared exactly), parsed strictly."""
    refs = (export.select(F.col("vegsystemreferanse").alias("reference"))
            .unionByName(lanes.select(F.col("vegreferanse").alias("reference")))
            .where(F.col("reference").isNotNull()).distinct())
    p = reference_parts(F.col("reference"))
    return refs.select("reference", p["road"].alias("road"), p["section"].alias("section"),
                       p["metre"].alias("metre"), p["side"].alias("side"), p["side_metre"].alias("side_metre"))
