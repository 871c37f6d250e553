"""Column -> Column helpers. All are built-in Spark expressions, so they stay in
whole-stage code generation and never call back into Python."""

from roadlens.functions.geo import utm_to_lonlat
from roadlens.functions.text import (decimal_comma, decimal_text, exact_decimal, first_token, integer_text,
                                     is_decimal_text, mean_half_even, position_parts, range_parts, reference_parts,
                                     round_half_even, strip_ws, wkt_point_xy)
from roadlens.functions.time import (clock_text, hour_end_local, hour_floor, local_date_time, local_to_utc, utc_month,
                                     utc_to_local, wall_clock_of)

__all__ = ["clock_text", "decimal_comma", "decimal_text", "exact_decimal", "first_token", "hour_end_local",
           "hour_floor", "integer_text", "is_decimal_text", "local_date_time", "local_to_utc", "mean_half_even",
           "position_parts", "range_parts", "reference_parts", "round_half_even", "strip_ws", "utc_month",
           "utc_to_local", "utm_to_lonlat", "wall_clock_of"]
