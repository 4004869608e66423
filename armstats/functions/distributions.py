"""Tail probabilities and quantiles as Spark column expressions.

Spark SQL has no incomplete beta or error function, but the Apache Commons
Math library that ships with Spark has them as static methods, which
``try_reflect`` reaches from inside the JVM.  Reflection is not code-generated,
so these are used on aggregated rows (one per group), except the normal
quantile, which Shapiro-Wilk needs per observation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _dbl(c: Column | float | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("double")


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[_dbl(a) for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    """P(F(df1, df2) > f), with 0 for an infinite f and null when undefined."""
    d1 = _dbl(df1)
    d2 = _dbl(df2)
    z = d2 / (d2 + d1 * f)
    return (
        F.when(f.isNull() | F.isnan(f) | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double"))
        .when(f == float("inf"), F.lit(0.0))
        .when(f <= 0, F.lit(1.0))
        .otherwise(regularized_beta(z, d2 / 2.0, d1 / 2.0))
    )


def chi2_upper_tail(x: Column, df: Column) -> Column:
    """P(chi-squared(df) > x), null when undefined."""
    usable = x.isNotNull() & ~F.isnan(x) & (df > 0)
    return F.when(usable, _call(_GAMMA, "regularizedGammaQ", _dbl(df) / 2.0, _dbl(x) / 2.0))


def erfc(x: Column) -> Column:
    return _call(_ERF, "erfc", x)


def norm_sf(z: Column) -> Column:
    """Upper tail 1 - Phi(z) of the standard normal, accurate far into the tail."""
    return 0.5 * erfc(z / math.sqrt(2.0))


def norm_cdf(z: Column) -> Column:
    return 0.5 * erfc(-z / math.sqrt(2.0))


def norm_ppf(p: Column) -> Column:
    """Phi^-1(p) for 0 < p < 1, using symmetry so the lower half keeps its precision."""
    lower = F.least(p, 1.0 - p)
    q = -math.sqrt(2.0) * _call(_ERF, "erfcInv", 2.0 * lower)
    return F.when(p < 0.5, q).otherwise(-q)


def nan_to_null(c: Column) -> Column:
    """Map NaN to null; infinities stay."""
    return F.when(~F.isnan(c), c)
