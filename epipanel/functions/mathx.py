"""Numeric column expressions that Spark lacks as built-ins.

Log-gamma is a shifted Stirling series (absolute error below 1e-11 for x > 0),
so likelihoods stay inside whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi
HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
EARTH_RADIUS_M = 6_378_137.0
_SHIFT = 8


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def lgamma(x: Column | str) -> Column:
    """log Gamma(x) for x > 0: shift to x + 8, then the Stirling series."""
    x = _c(x).cast("double")
    z = x + _SHIFT
    prod = x
    for k in range(1, _SHIFT):
        prod = prod * (x + k)
    zi = 1.0 / z
    zi2 = zi * zi
    series = zi * (1.0 / 12 - zi2 * (1.0 / 360 - zi2 * (1.0 / 1260 - zi2 * (1.0 / 1680))))
    return (z - 0.5) * F.log(z) - z + HALF_LOG_2PI + series - F.log(prod)


def log_factorial(n: Column | str) -> Column:
    return lgamma(_c(n).cast("double") + 1.0)


def poisson_logpmf(y: Column | str, log_lambda: Column) -> Column:
    """log P(Y = y) for Y ~ Poisson(exp(log_lambda))."""
    y = _c(y).cast("double")
    return y * log_lambda - F.exp(log_lambda) - log_factorial(y)


def negbin_logpmf(y: Column | str, mu: Column, psi: Column) -> Column:
    """log P(Y = y) for a negative binomial with mean mu and variance mu(1 + psi mu)."""
    y = _c(y).cast("double")
    size = 1.0 / psi
    return (
        lgamma(y + size)
        - lgamma(size)
        - log_factorial(y)
        + size * F.log(size / (size + mu))
        + y * F.log(mu / (size + mu))
    )


def logistic_phase(x: Column | str) -> Column:
    """Real line -> phase in (0, 2 pi), written to stay finite for any x."""
    return F.lit(TWO_PI) / (1.0 + F.exp(-_c(x)))


def phase_to_month(phase: Column) -> Column:
    return phase * 12.0 / TWO_PI


def annual_sin(t: Column | str) -> Column:
    return F.sin(F.lit(TWO_PI) * _c(t) / 12.0)


def annual_cos(t: Column | str) -> Column:
    return F.cos(F.lit(TWO_PI) * _c(t) / 12.0)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2.0 * radius * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
