"""Point-in-interval lookups on a linear reference (road, section, metre).

`interval_lookup` is a range join expressed as an equi-join: intervals are cut
into fixed-width metre bins, points fall in exactly one bin, and rows meet only
when they share keys and bin. Intervals spanning many bins are few and are
joined on the keys alone, so no interval is exploded into an unbounded number
of rows. No cross product is formed.

`nearest_site` turns sites on a line into disjoint cells (each integer metre
belongs to the closest site, ties to the smaller id) and looks points up in
those cells, so each point meets exactly one site rather than every site of
its section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def interval_lookup(points: DataFrame, intervals: DataFrame, keys: list[str], pos: str, lo: str, hi: str,
                    *, bin_width: int = 1000, max_bins: int = 64) -> DataFrame:
    """Inner join of each point to every interval with equal `keys` and lo <= pos <= hi.

    Column names of the two sides must be distinct apart from `keys`. Points
    with a NULL key or position, and intervals with NULL or reversed bounds,
    never match.
    """
    w = F.lit(bin_width)
    iv = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    for k in keys:
        iv = iv.where(F.col(k).isNotNull())
    b_lo = F.floor(F.col(lo) / w)
    b_hi = F.floor(F.col(hi) / w)
    narrow = iv.where(b_hi - b_lo < max_bins).withColumn("_bin", F.explode(F.sequence(b_lo, b_hi)))
    wide = iv.where(b_hi - b_lo >= max_bins)

    pts = points.where(F.col(pos).isNotNull())
    for k in keys:
        pts = pts.where(F.col(k).isNotNull())
    pts = pts.withColumn("_bin", F.floor(F.col(pos) / w))

    inside = F.col(pos).between(F.col(lo), F.col(hi))
    by_bin = pts.join(narrow, on=keys + ["_bin"], how="inner").where(inside).drop("_bin")
    by_key = pts.drop("_bin").join(wide, on=keys, how="inner").where(inside)
    return by_bin.unionByName(by_key)


def site_cells(sites: DataFrame, keys: list[str], site_pos: str, site_id: str) -> DataFrame:
    """Cells [cell_lo, cell_hi] of integer positions nearest to each site.

    Among sites at the same position only the smallest id can win. At an exact
    midpoint between two positions the smaller id wins.
    """
    s = sites.where(F.col(site_pos).isNotNull() & F.col(site_id).isNotNull())
    for k in keys:
        s = s.where(F.col(k).isNotNull())
    s = s.groupBy(*keys, site_pos).agg(F.min(site_id).alias(site_id))
    w = Window.partitionBy(*keys).orderBy(site_pos)
    cur = F.col(site_pos).cast("long")
    prev_pos = F.lag(site_pos).over(w).cast("long")
    prev_id = F.lag(site_id).over(w)
    next_pos = F.lead(site_pos).over(w).cast("long")
    next_id = F.lead(site_id).over(w)
    s = s.select(*keys, site_pos, site_id, cur.alias("_cur"), prev_pos.alias("_pp"), prev_id.alias("_pi"),
                 next_pos.alias("_np"), next_id.alias("_ni"))
    low_sum = F.col("_pp") + F.col("_cur")
    high_sum = F.col("_cur") + F.col("_np")
    cell_lo = (F.when(F.col("_pp").isNull(), F.lit(INT_MIN))
               .when((low_sum % 2 == 0) & (F.col(site_id) < F.col("_pi")), F.floor(low_sum / 2))
               .otherwise(F.floor(low_sum / 2) + 1))
    cell_hi = (F.when(F.col("_np").isNull(), F.lit(INT_MAX))
               .when((high_sum % 2 == 0) & (F.col(site_id) < F.col("_ni")), F.floor(high_sum / 2))
               .otherwise(F.ceil(high_sum / 2) - 1))
    return s.select(*keys, site_pos, site_id, cell_lo.cast("long").alias("cell_lo"), cell_hi.cast("long").alias("cell_hi"))


def nearest_site(points: DataFrame, sites: DataFrame, keys: list[str], pos: str, site_pos: str, site_id: str,
                 *, bin_width: int = 1000, max_bins: int = 64) -> DataFrame:
    """Each point with its nearest site of equal `keys` (ties to the smaller site id).

    Returns the point columns plus `site_id` and `site_pos`; points with no
    site on their keys (or NULL position) are not returned.
    """
    cells = site_cells(sites, keys, site_pos, site_id)
    return interval_lookup(points, cells, keys, pos, "cell_lo", "cell_hi",
                           bin_width=bin_width, max_bins=max_bins).drop("cell_lo", "cell_hi")
