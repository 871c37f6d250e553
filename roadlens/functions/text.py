"""Text parsing for the raw exports: numbers, road references and WKT points."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as the point and an optional leading minus.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# An integer with an optional leading minus.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A number with a decimal comma (or point), as in road widths such as '15,4'.
COMMA_DECIMAL_PATTERN = r"^-?[0-9]+([,.][0-9]+)?$"
# ROAD SECTION mMETRE, optionally followed by a side part ' KD1 m40' or ' SD2 m15'.
REFERENCE_PATTERN = r"^(\S+) (\S+) m([0-9]+)(?: ((?:KD|SD)[0-9]+) m([0-9]+))?$"
# ROAD SECTION mFROM-TO, the main-road range form of the speed-limit export.
RANGE_PATTERN = r"^(\S+) (\S+) m([0-9]+)-([0-9]+)$"
# POINT or POINT Z with two or three coordinates.
_NUM = r"([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)"
POINT_PATTERN = r"^\s*POINT\s*(?:Z\s*)?\(\s*" + _NUM + r"\s+" + _NUM + r"(?:\s+" + _NUM + r")?\s*\)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


# The same, allowing surrounding white space (one regex instead of trim + match).
PADDED_DECIMAL_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a decimal number with '.' as point; NULL for NULL."""
    return _col(c).rlike(PADDED_DECIMAL_PATTERN)


def decimal_text(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL.

    Spark's own cast also accepts forms such as '1d', 'NaN' or 'Infinity', so the
    pattern guards it; the cast itself ignores surrounding white space.
    """
    col = _col(c)
    return F.when(col.rlike(PADDED_DECIMAL_PATTERN), col.try_cast("double"))


def exact_decimal(c) -> Column:
    """A decimal text as an exact number of up to 16 digits before and 12 after the point; NULL when not a number.

    Sums of such numbers don't depend on the order of addition. The cast ignores
    surrounding white space.
    """
    col = _col(c)
    return F.when(col.rlike(PADDED_DECIMAL_PATTERN), col.try_cast("decimal(28,12)"))


def mean_half_even(total, count, digits: int = 1) -> Column:
    """total / count, rounded half to even at `digits` decimals; total is an exact decimal.

    A lane mean such as 60.75 is a true tie only in exact arithmetic; a binary
    double may land a hair below it. So the remainder of total by count units of
    the last digit decides the rounding.
    """
    size = F.abs(_col(total))
    unit = _col(count).cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-digits))
    rest = size % unit
    low = ((size - rest) / unit).cast("long")  # exact: a multiple of unit
    near = (F.when(rest * 2 > unit, low + 1)
            .when(rest * 2 < unit, low)
            .otherwise(low + low % 2))
    return F.when(_col(total) < 0, -near).otherwise(near).cast("double") / F.lit(float(10 ** digits))


def _short_thousandths(c: Column) -> tuple[Column, Column]:
    """Whether a decimal text is a whole number of thousandths that a double tells for sure, and that number.

    Up to 15 digits, different numbers are different doubles.
    """
    value = c.try_cast("double")
    whole = F.rint(value * 1000)
    return (F.length(c) <= 15) & (F.abs(whole) < 1e8) & (whole / 1000 == value), whole


def thousandths(c) -> Column:
    """The whole thousandths of a decimal text, rounded down, as a double; NULL when not a number."""
    short, whole = _short_thousandths(_col(c))
    return F.when(short, whole).otherwise(F.floor(exact_decimal(c).cast("decimal(33,12)") * 1000).cast("double"))


def below_thousandth(c) -> Column:
    """What `thousandths` leaves of a decimal text, in units of 10^-12."""
    short, _ = _short_thousandths(_col(c))
    more = exact_decimal(c).cast("decimal(33,12)") * 1000  # the widest that keeps all 12 places
    return F.when(short, F.lit(0)).otherwise(((more - F.floor(more)) * 1_000_000_000).cast("long"))


def mean_of_thousandths(whole, rest, count) -> Column:
    """The mean of `count` numbers, rounded half to even at one decimal.

    `whole` and `rest` are the sums of their `thousandths` and `below_thousandth`.
    A mean such as 60.75 is a true tie only in exact arithmetic; a binary double
    may land a hair below it. So the sum is counted in half thousandths, and
    anything below a thousandth makes it odd, which no tie is. This is exact for
    sums up to 10^12.
    """
    unit = F.lit(1_000_000_000)
    halves = (_col(whole) + F.floor(_col(rest) / unit)) * 2.0 + F.when(_col(rest) % unit > 0, 1.0).otherwise(0.0)
    # Adding zero turns a negative zero into zero.
    return F.rint(halves / (_col(count) * 200.0)) / 10.0 + 0.0


def integer_text(c, dtype: str = "int") -> Column:
    """The trimmed text as an integer when it is one (and fits), else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(dtype))


def decimal_comma(c, fill: float | None = None) -> Column:
    """'15,4' -> 15.4. Blank, NULL or unreadable text gives NULL, or `fill` when given."""
    s = strip_ws(c)
    value = F.when(s.rlike(COMMA_DECIMAL_PATTERN), F.translate(s, ",", ".").try_cast("double"))
    return value if fill is None else F.coalesce(value, F.lit(float(fill)))


def round_half_even(c, digits: int = 1) -> Column:
    """Round by scaling and rounding half to even, as numpy/pandas do.

    `bround` works on the exact decimal value and so differs on scaled
    midpoints such as 51.35; scaling first matches the spreadsheet step.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def first_token(c) -> Column:
    """The first space-separated token, as written."""
    return F.get(F.split(_col(c), " "), 0)


def reference_parts(c) -> Column:
    """Strict parse of a road position into struct(road, section, metre, side, side_metre).

    The trimmed text must be ROAD SECTION mMETRE with an optional ' KDn m..' or
    ' SDn m..' side part; otherwise every field is NULL.
    """
    s = strip_ws(c)
    ok = s.rlike(REFERENCE_PATTERN)
    side = F.regexp_extract(s, REFERENCE_PATTERN, 4)
    return F.struct(
        F.when(ok, F.regexp_extract(s, REFERENCE_PATTERN, 1)).alias("road"),
        F.when(ok, F.regexp_extract(s, REFERENCE_PATTERN, 2)).alias("section"),
        F.when(ok, F.regexp_extract(s, REFERENCE_PATTERN, 3).try_cast("int")).alias("metre"),
        F.when(ok & (side != ""), side).alias("side"),
        F.when(ok & (side != ""), F.regexp_extract(s, REFERENCE_PATTERN, 5).try_cast("int")).alias("side_metre"),
    )


def position_parts(c) -> Column:
    """Lenient parse used to place things on a road: struct(road, section, metre).

    road and section are the first two space-separated tokens, metre the first
    integer after ' m'. A side part is ignored. Missing pieces are NULL.
    """
    col = _col(c)
    tokens = F.split(col, " ")
    road = F.get(tokens, 0)
    section = F.get(tokens, 1)
    metre = F.regexp_extract(col, r" m([0-9]+)", 1)
    return F.struct(
        F.when(road != "", road).alias("road"),
        F.when(section != "", section).alias("section"),
        F.when(metre != "", metre.try_cast("int")).alias("metre"),
    )


def range_parts(c) -> Column:
    """Parse ROAD SECTION mFROM-TO into struct(road, section, meter_fra, meter_til); NULLs otherwise."""
    s = strip_ws(c)
    ok = s.rlike(RANGE_PATTERN)
    return F.struct(
        F.when(ok, F.regexp_extract(s, RANGE_PATTERN, 1)).alias("road"),
        F.when(ok, F.regexp_extract(s, RANGE_PATTERN, 2)).alias("section"),
        F.when(ok, F.regexp_extract(s, RANGE_PATTERN, 3).try_cast("int")).alias("meter_fra"),
        F.when(ok, F.regexp_extract(s, RANGE_PATTERN, 4).try_cast("int")).alias("meter_til"),
    )


def wkt_point_xy(c) -> Column:
    """struct(x, y) from 'POINT (x y)' or 'POINT Z(x y z)'; NULLs for other geometry."""
    col = _col(c)
    ok = col.rlike(POINT_PATTERN)
    return F.struct(
        F.when(ok, F.regexp_extract(col, POINT_PATTERN, 1).try_cast("double")).alias("x"),
        F.when(ok, F.regexp_extract(col, POINT_PATTERN, 2).try_cast("double")).alias("y"),
    )
