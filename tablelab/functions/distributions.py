"""Upper-tail chi-square probability, as a scalar helper and a pandas UDF.

Spark SQL has no chi-square distribution function. The tail probability is
Q(k/2, x/2), the regularised upper incomplete gamma function, evaluated with
its power series below a + 1 and its continued fraction above, and for many degrees of freedom
with an asymptotic expansion.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-16
_TINY = 1e-300
# From here on the series takes thousands of steps, and the asymptotic expansion is exact to double precision.
LARGE = 1e4


def _lower_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    while term > total * _EPS:
        ap += 1.0
        term *= x / ap
        total += term
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    delta, i = 0.0, 0
    while abs(delta - 1.0) > 4 * _EPS:
        i += 1
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def _upper_large(a: float, x: float) -> float:
    """Temme's uniform expansion of Q(a, x) for large ``a``, with the terms up to 1 / a."""
    mu = (x - a) / a
    # eta**2 / 2 = mu - ln(1 + mu), from its series where the difference would lose digits.
    half = (mu * mu * (1 / 2 - mu * (1 / 3 - mu * (1 / 4 - mu * (1 / 5 - mu * (1 / 6 - mu / 7)))))
            if abs(mu) < 1e-3 else mu - math.log1p(mu))
    eta = math.copysign(math.sqrt(2 * half), mu)
    if abs(eta) < 1e-2:
        c0 = -1 / 3 + eta * (1 / 12 - eta * (2 / 135 - eta * (1 / 864 + eta / 2835)))
        c1 = -1 / 540 - eta / 288
    else:
        c0 = 1 / mu - 1 / eta
        c1 = 1 / eta**3 - 1 / mu**3 - 1 / mu**2 - 1 / (12 * mu)
    return 0.5 * math.erfc(eta * math.sqrt(a / 2)) + math.exp(-a * half) / math.sqrt(2 * math.pi * a) * (c0 + c1 / a)


def chi2_sf(statistic: float, dof: float) -> float:
    """P(X > statistic) for X chi-square with ``dof`` degrees of freedom; 1.0 when dof is 0."""
    if statistic is None or dof is None:
        return None
    if dof <= 0:
        return 1.0
    if statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    a, x = dof / 2.0, statistic / 2.0
    if a > LARGE:
        return min(1.0, max(0.0, _upper_large(a, x)))
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower_series(a, x))
    return min(1.0, _upper_fraction(a, x))


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`chi2_sf` for the one-row-per-test results."""
    return pd.Series([None if (pd.isna(s) or pd.isna(d)) else chi2_sf(float(s), float(d))
                      for s, d in zip(statistic, dof)], dtype="float64")
