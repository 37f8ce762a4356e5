"""Rounding and ratio expressions.

Two rounding rules are in use. Ledger reports round halves away from zero,
KPI and experiment figures round halves to even. Both scale first and
round to an integer, so a value is rounded as the double it is after
scaling, which keeps Spark and other engines in agreement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even (banker's rounding)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero."""
    scale = float(10 ** digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; null when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def floored_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / max(denominator, 1)``: small or empty bases count as one."""
    return _col(numerator).cast("double") / F.greatest(_col(denominator).cast("double"), F.lit(1.0))


def growth_pct(current: Column | str, prior: Column | str) -> Column:
    """``100 * (current - prior) / max(|prior|, 1)``."""
    cur, pri = _col(current).cast("double"), _col(prior).cast("double")
    return F.lit(100.0) * (cur - pri) / F.greatest(F.abs(pri), F.lit(1.0))


def nan_to_null(c: Column | str) -> Column:
    """Missing money arrives as NaN or null; treat both as null."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def cents(c: Column | str) -> Column:
    """A dollar amount in cents as a decimal, to a ten-thousandth of a cent, so that sums don't depend on their order."""
    return _col(c).try_cast("decimal(28,6)") * F.lit(100)


def mean_cents_half_even(total_cents: Column, count: Column) -> Column:
    """Mean of cent amounts rounded to the cent, ties to even, in dollars.

    Decimal cent totals make the mean, and so its halfway cases, the same
    whatever order the partitions were summed in.
    """
    return F.rint(total_cents.cast("double") / count.cast("double")) / F.lit(100.0)


def mean_cents_half_up(total_cents: Column, count: Column) -> Column:
    """Mean of cent amounts rounded to the cent, ties away from zero, in dollars."""
    return F.round(total_cents.cast("double") / count.cast("double"), 0) / F.lit(100.0)
