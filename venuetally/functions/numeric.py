"""Rounding and averaging that match exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Scaling first and rounding to a whole number rounds the double that the
    product actually is (23/160*100 = 14.374999... gives 14.37), instead of
    its shortest printed form.
    """
    scale = 10 ** digits
    return F.round(x * F.lit(float(scale)), 0) / F.lit(float(scale))


def hundredths(x: Column) -> Column:
    """A 2-decimal percentage as an exact whole number of hundredths."""
    return F.round(x * F.lit(100.0), 0).cast("long")


def mean_of_hundredths(sum_h: Column, n: Column, digits: int) -> Column:
    """Exact mean of 2-decimal values given as hundredths, rounded to ``digits``.

    The mean is sum_h / (100 n); rounding it to ``digits`` decimals is an
    integer rounding of sum_h / d with d = n * 10^(2 - digits), done in whole
    numbers so the result does not depend on summation order.
    """
    d = n.cast("long") * F.lit(10 ** (2 - digits))
    mag = (F.abs(sum_h) * F.lit(2) + d).cast("decimal(38,0)")
    whole = F.floor(mag / (d * F.lit(2)).cast("decimal(38,0)")).cast("long")
    signed = F.when(sum_h < 0, -whole).otherwise(whole)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** digits)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den in double precision, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
