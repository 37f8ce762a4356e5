"""Normal and Student t distribution functions as JVM-side column expressions.

Spark ships Apache Commons Math; its static special functions (``Erf``,
``Beta``) are called through ``try_reflect``, which yields null instead of
failing on null input. The t quantile has no closed form, so it is found by
bisection inside a higher-order ``aggregate``, still without leaving the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """``2 * (1 - Phi(|z|))``, computed as ``erfc(|z| / sqrt 2)`` for accuracy in the tail."""
    return _reflect(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0)))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * _reflect(_ERF, "erfc", -x / F.lit(math.sqrt(2.0)))


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile, ``sqrt 2 * erfinv(2p - 1)``; null outside (0, 1)."""
    inside = (p > 0) & (p < 1)
    return F.when(inside, F.lit(math.sqrt(2.0)) * _reflect(_ERF, "erfInv", F.lit(2.0) * p - F.lit(1.0)))


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t tail probability ``P(|T| >= |t|)`` with ``dof`` degrees of freedom.

    Uses the identity ``P = I_x(dof / 2, 1 / 2)`` with ``x = dof / (dof + t^2)``.
    """
    x = dof / (dof + t * t)
    return F.when(dof > 0, _reflect(_BETA, "regularizedBeta", x, dof / F.lit(2.0), F.lit(0.5)))


def t_quantile(p: Column, dof: Column, iterations: int = 80) -> Column:
    """Student t quantile at ``p`` (0.5 < p < 1) by bisection on the tail probability.

    The bracket starts at [0, 1e4]; eighty halvings reach double precision.
    """
    target = F.lit(2.0) * (F.lit(1.0) - p)

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
        tail = _reflect(_BETA, "regularizedBeta", dof / (dof + mid * mid), dof / F.lit(2.0), F.lit(0.5))
        return F.when(tail > target, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0e4).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    middle = (found["lo"] + found["hi"]) / F.lit(2.0)
    return F.when((dof > 0) & (p > 0.5) & (p < 1), middle)
