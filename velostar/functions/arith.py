"""Integer arithmetic with the warehouse's semantics.

The warehouse divides integers with truncation toward zero and averages integers to a truncated
integer. Spark's `/` returns a double, so these helpers subtract the remainder (which carries the
dividend's sign, as in Java) and divide exactly in decimal, giving a long that is truncated toward
zero without any floating-point step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num, den) -> Column:
    """`num div den`, truncated toward zero, as a long; NULL when `den` is 0 or either side is NULL."""
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    exact = ((n - n % d) / d).cast("long")
    return F.when(d != 0, exact)


def guarded_div(num, den, when_zero) -> Column:
    """`num div den`, or `when_zero` when the divisor is 0 or NULL."""
    d = _col(den)
    return F.when(d.isNull() | (d == 0), when_zero).otherwise(int_div(num, den))


def int_avg(c) -> Column:
    """Aggregate: sum of an integer column divided by its non-NULL count, truncated toward zero."""
    x = _col(c)
    return int_div(F.sum(x.cast("long")), F.count(x))


def round_half_away_units(num, den, scale: int) -> Column:
    """`num / den` in units of 10**-scale, rounded halves away from zero, as an exact long.

    Everything is integer arithmetic in decimal(38,0), so ties never depend on binary floating
    point: 12.345 at scale 2 is 1235 units.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scaled = n * F.lit(10**scale).cast("decimal(38,0)")
    negative = (scaled < 0) != (d < 0)
    a, b = F.abs(scaled), F.abs(d)
    two = F.lit(2).cast("decimal(38,0)")
    q = two * a + b
    units = ((q - q % (two * b)) / (two * b)).cast("long")
    return F.when(d != 0, F.when(negative, -units).otherwise(units))


def round_half_away(num, den, scale: int) -> Column:
    """`num / den` rounded to `scale` decimals, halves away from zero, as a double."""
    return round_half_away_units(num, den, scale).cast("double") / F.lit(float(10**scale))
