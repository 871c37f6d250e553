"""Map projection: inverse transverse Mercator as Spark column arithmetic.

Uses Krüger's series to fourth order in the third flattening n, as given by
Karney, "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 85 (2011). Accurate to well under a millimetre within a UTM zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid (ETRS89), treated as WGS 84; UTM scale and false easting.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0


def _series(n: float):
    """Coefficients beta_j (grid -> conformal) and delta_j (conformal -> geodetic latitude), j = 1..4."""
    beta = [
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    ]
    delta = [
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    ]
    return beta, delta


def utm_to_lonlat(x, y, zone: int = 33, a: float = GRS80_A, f: float = GRS80_F,
                  k0: float = UTM_K0, false_easting: float = UTM_FALSE_EASTING,
                  false_northing: float = 0.0) -> Column:
    """struct(lon, lat) in degrees for UTM easting `x` and northing `y` (northern hemisphere).

    NULL x or y gives NULL lon and lat.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    beta, delta = _series(n)
    lon0 = math.radians(6 * zone - 183)

    xi = (yc - F.lit(false_northing)) / F.lit(k0 * big_a)
    eta = (xc - F.lit(false_easting)) / F.lit(k0 * big_a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(delta, start=1):
        lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lon = F.lit(lon0) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.struct(F.degrees(lon).alias("lon"), F.degrees(lat).alias("lat"))
