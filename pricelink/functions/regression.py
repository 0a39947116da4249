"""Small least-squares helpers used inside grouped pandas functions (one pair at a time)."""

from __future__ import annotations

import math

import numpy as np

from pricelink.functions.stats import coint_pvalue, f_sf


def nested_ssr(y: np.ndarray, x: np.ndarray) -> np.ndarray | None:
    """Sums of squared residuals of ``y`` on the first 0, 1, ... and all columns of ``x``, from one QR
    decomposition; None if the columns depend on each other."""
    n, k = x.shape
    if n <= k:
        return None
    r = np.linalg.qr(np.column_stack([x, y]), mode="r")
    spread = np.linalg.svd(r[:k, :k], compute_uv=False)
    if spread[-1] <= spread[0] * n * np.finfo(float).eps:
        return None
    return np.cumsum(r[::-1, k] ** 2)[::-1]


def _lags(v: np.ndarray, p: int) -> np.ndarray:
    """Columns v[t-1], ..., v[t-p] for t = p .. len(v)-1."""
    n = len(v)
    return np.column_stack([v[p - i:n - i] for i in range(1, p + 1)])


def granger_tests(y: np.ndarray, x: np.ndarray, max_lag: int = 5):
    """F-tests of whether lags of x help predict y, for orders 1..max_lag.

    Yields ``(order, n_obs, f_stat, p_value)``; the statistic is NULL (None) when there
    are too few rows (N <= 3 max_lag + 1), a design is rank deficient or the full fit is
    perfect.
    """
    n_all = len(y)
    for p in range(1, max_lag + 1):
        n = n_all - p
        if n_all <= 3 * max_lag + 1:
            yield p, n, None, None
            continue
        target = y[p:]
        residual = nested_ssr(target, np.hstack([np.ones((n, 1)), _lags(y, p), _lags(x, p)]))
        if residual is None:
            yield p, n, None, None
            continue
        ssr_r, ssr_f = float(residual[p + 1]), float(residual[-1])
        if ssr_f <= 1e-24 * max(1.0, float(target @ target)):
            yield p, n, None, None
            continue
        d = n - 2 * p - 1
        f = ((ssr_r - ssr_f) / p) / (ssr_f / d)
        yield p, n, float(f), float(f_sf(f, p, d))


def _aic(ssr: float, n: int, rank: int) -> float:
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0) if ssr > 0 else math.inf
    return -2.0 * llf + 2.0 * rank


def _ols_t0_aic(y: np.ndarray, x: np.ndarray) -> tuple[float, float]:
    """t-value of the first coefficient and the AIC of an OLS fit without constant."""
    n, k = x.shape
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s = float(resid @ resid)
    df = n - rank
    xtx_inv = np.linalg.pinv(x.T @ x)
    se0 = math.sqrt(max(s / df, 0.0) * xtx_inv[0, 0]) if df > 0 else math.nan
    t0 = float(beta[0] / se0) if se0 > 0 else math.nan
    return t0, _aic(s, n, rank)


def adf_tau(resid: np.ndarray) -> tuple[float, int]:
    """Augmented Dickey-Fuller tau without constant; lag count chosen by AIC on a
    common sample from 0 to min(ceil(12 (n/100)^0.25), n//2 - 1), then refitted."""
    n = len(resid)
    max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 1)
    if max_lag < 0:
        raise ValueError("series too short for a unit-root test")
    dx = np.diff(resid)

    def design(lags: int):
        rows = len(dx) - lags
        cols = [resid[lags:lags + rows]]
        cols += [dx[lags - i:lags - i + rows] for i in range(1, lags + 1)]
        return dx[lags:], np.column_stack(cols)

    target, full = design(max_lag)
    residual = nested_ssr(target, full)
    if residual is not None and residual[-1] > 1e-20 * residual[0]:
        aics = [_aic(float(residual[k]), len(target), k) for k in range(1, max_lag + 2)]
    else:
        aics = [_ols_t0_aic(target, full[:, :k])[1] for k in range(1, max_lag + 2)]
    lags = min(range(max_lag + 1), key=aics.__getitem__)
    target, x = design(lags)
    tau, _ = _ols_t0_aic(target, x)
    return tau, lags


def engle_granger(y: np.ndarray, x: np.ndarray):
    """Cointegration test of y on x with a constant: ``(tau, p_value, adf_lags)``."""
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    centred = y - y.mean()
    tss = float(centred @ centred)
    r2 = 1.0 - float(resid @ resid) / tss if tss > 0 else math.nan
    if not math.isnan(r2) and r2 >= 1.0 - 100.0 * math.sqrt(np.finfo(float).eps):
        return -math.inf, 0.0, 0
    tau, lags = adf_tau(resid)
    return tau, coint_pvalue(tau), lags
