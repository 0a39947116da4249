"""Statistical building blocks: NULL-safe correlation aggregates and distribution tails."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(y: Column, x: Column, over=None) -> Column:
    """Pearson correlation over rows where both are non-null, as an aggregate (or as a
    window aggregate when ``over`` is a window spec).

    NULL (never NaN, never a division error) when fewer than two rows remain or either side
    is constant: the centred sums of squares are then exactly zero.
    """
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    if over is not None:
        sxy, sxx, syy = sxy.over(over), sxx.over(over), syy.over(over)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


# Numerical recipes for the F and normal distributions, evaluated inside grouped pandas
# functions (Spark has no F-distribution tail or erf).

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F(d1, d2) > f)."""
    if f <= 0.0:
        return 1.0
    return betainc_reg(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


# MacKinnon (1994) approximate asymptotic p-values of the Engle-Granger tau statistic with
# a constant and two variables: below TAU_MIN p = 0, above TAU_MAX p = 1, otherwise the
# normal CDF of a polynomial in tau whose coefficients (constant term first) switch at
# TAU_STAR.
COINT_TAU_MIN = -18.86
COINT_TAU_STAR = -2.62
COINT_TAU_MAX = 0.92
COINT_SMALL_P = (2.92, 1.5012, 0.039796)
COINT_LARGE_P = (2.1945, 0.64695, -0.29198, -0.042377)


def coint_pvalue(tau: float) -> float:
    if tau is None or math.isnan(tau):
        return float("nan")
    if tau == -math.inf or tau < COINT_TAU_MIN:
        return 0.0
    if tau > COINT_TAU_MAX:
        return 1.0
    coefs = COINT_SMALL_P if tau <= COINT_TAU_STAR else COINT_LARGE_P
    return norm_cdf(sum(c * tau ** i for i, c in enumerate(coefs)))
