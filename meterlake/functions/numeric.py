"""Exact money and rounding expressions.

Reports round half away from zero. Summing doubles and rounding the result
depends on row order and on binary representation (1.005 is stored below
1.005), so measures are summed as 64-bit integers in fixed units (cents for
money, ten-thousandths of a mile for distances) and divided once per group,
with the rounding done in integer arithmetic. Results are then identical on
any partitioning of the data. Long sums stay inside Spark's code-generated
aggregation; ANSI mode turns an overflow into an error, never a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Integer units per value in which measures are summed.
CENT = 100
DISTANCE_UNITS = 10_000

_WIDE = DecimalType(38, 0)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it fails every rule the way NULL does."""
    return F.nanvl(c, F.lit(None).cast("double"))


def to_units(c: Column, units: int) -> Column:
    """A double as a whole number of 1/``units`` (long), rounded half away from zero.

    The same as ``round``, which writes each double out as decimal text and so takes
    several times as long. ``rint`` takes halves to the even neighbour; those that
    it took towards zero are moved on.
    """
    scaled = c * F.lit(float(units))
    near, sign = F.rint(scaled), F.signum(scaled)
    return F.when((scaled - near) * sign == F.lit(0.5), near + sign).otherwise(near).cast("long")


def cents(c: Column) -> Column:
    """A dollar amount as whole cents (long), rounded half away from zero."""
    return to_units(c, CENT)


def units_sum(c: Column, units: int) -> Column:
    """Exact aggregate sum of ``c`` in integer ``units`` per value (long); NULL over no rows."""
    if units == 1:
        return F.sum(c.cast("long"))
    return F.sum(to_units(c, units))


def sum_cents(c: Column) -> Column:
    """Exact aggregate sum of a dollar column, in cents; NULL over no rows."""
    return units_sum(c, CENT)


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integer-valued. The quotient is rounded with exact
    integer arithmetic in decimal(38,0): q = (2|n| + d) div 2d, with n the
    numerator scaled by 10^places. NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    n = num.cast(_WIDE) * F.lit(scale).cast(_WIDE)
    d = den.cast(_WIDE)
    a = F.abs(n) * F.lit(2).cast(_WIDE) + d
    b = d * F.lit(2).cast(_WIDE)
    # a - pmod(a, b) is a multiple of b, so the decimal division below is exact.
    q = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def exact_mean(c: Column, units: int, places: int = 2) -> Column:
    """Aggregate mean of ``c`` rounded half away from zero to ``places``, computed exactly.

    Values are summed in integer ``units`` (``CENT`` for money,
    ``DISTANCE_UNITS`` for distances, 1 for integer columns); NULLs are skipped
    as in ``avg``. NULL over no values.
    """
    return round_ratio(units_sum(c, units), F.count(c) * F.lit(units), places)


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round a double half away from zero (Spark's ``round`` on doubles)."""
    return F.round(c, places)
