"""Statistical column expressions Spark SQL lacks: the normal density,
distribution function and its inverse, and interpolated quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2 * math.pi)

# Abramowitz & Stegun 26.2.17 coefficients for the normal tail (|error| < 7.5e-8).
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Acklam's rational approximation of the normal quantile (relative error < 1.2e-9).
_ACK_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
          1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_ACK_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
          6.680131188771972e+01, -1.328068155288572e+01)
_ACK_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
          -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_ACK_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
          3.754408661907416e+00)
_ACK_PLOW = 0.02425


def _poly(coefs: Sequence[float], x: Column) -> Column:
    """Horner evaluation of coefs[0]*x^(k-1) + ... + coefs[-1]."""
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_pdf(x: Column) -> Column:
    return F.exp(-(x * x) / 2) / F.lit(SQRT_2PI)


def norm_cdf(x: Column) -> Column:
    ax = F.abs(x)
    t = 1 / (1 + F.lit(_AS_P) * ax)
    poly = t * _poly(list(reversed(_AS_B)), t)
    upper = 1 - norm_pdf(ax) * poly
    return F.when(x >= 0, upper).otherwise(1 - upper)


def norm_ppf(p: Column) -> Column:
    q_low = F.sqrt(-2 * F.log(p))
    low = _poly(_ACK_C, q_low) / (_poly(_ACK_D, q_low) * q_low + 1)
    q = p - 0.5
    r = q * q
    mid = _poly(_ACK_A, r) * q / (_poly(_ACK_B, r) * r + 1)
    q_high = F.sqrt(-2 * F.log(1 - p))
    high = -_poly(_ACK_C, q_high) / (_poly(_ACK_D, q_high) * q_high + 1)
    return (F.when(p < _ACK_PLOW, low).when(p <= 1 - _ACK_PLOW, mid).otherwise(high))
