"""Exact rounding helpers.

Decimal averages are computed from integer sums so that rounding half away from
zero happens once, at the target scale, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """NULL instead of NaN or infinity, which would poison averages and maxima."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero; both sides are integral decimals."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    a = (F.abs(num) * 2 + den).cast("decimal(38,0)")
    b = (den * 2).cast("decimal(38,0)")
    # (a - a mod b) is a multiple of b, so this division is exact.
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return (F.signum(num).cast("decimal(38,0)") * q).cast("decimal(38,0)")


def unscaled(c: Column, scale: int) -> Column:
    """A decimal column as an integral decimal of its value times 10^scale."""
    return (c.cast("decimal(38,10)") * F.lit(10 ** scale)).cast("decimal(38,0)")


def exact_avg(total_unscaled: Column, count: Column, in_scale: int, out_scale: int,
              out_type: str) -> Column:
    """Average from a sum of unscaled values, rounded half away from zero to ``out_scale``."""
    shift = out_scale - in_scale
    q = round_ratio(total_unscaled * F.lit(10 ** shift), count)
    value = q / F.lit(10 ** out_scale)
    return F.when(count > 0, value.cast(out_type))


def round_decimal(c: Column, scale: int, out_type: str) -> Column:
    """A double rounded half away from zero (on its shortest digits) and stored as a decimal."""
    return F.round(c, scale).try_cast(out_type)
