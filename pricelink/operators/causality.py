"""Granger causality and Engle-Granger cointegration for every (chem, future) pair.

Each pair is one row that holds both series (see :func:`pricelink.operators.pairs.whole_series`),
so the tests run where the product's series is, without a further shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.functions.regression import engle_granger, granger_tests
from pricelink.operators.pairs import of_each_pair

GRANGER_SCHEMA = "chem string, future string, lag_order int, n_obs bigint, f_stat double, p_value double"
COINT_SCHEMA = "chem string, future string, n_obs bigint, adf_lags int, tau double, p_value double, status string"


def granger_by_order(pairs: DataFrame, max_lag: int = 5) -> DataFrame:
    """``chem, future, lag_order, n_obs, f_stat, p_value``: ``max_lag`` rows per pair.

    Uses the pair's complete steps in step order, so lags span gaps.
    """
    return of_each_pair(pairs, lambda y, x: granger_tests(y, x, max_lag), GRANGER_SCHEMA)


def granger_min_p(by_order: DataFrame) -> DataFrame:
    """Smallest p-value over the orders and the order reaching it (the smaller on ties)."""
    return by_order.groupBy("chem", "future").agg(
        F.min("p_value").alias("min_p"),
        F.min_by("lag_order", F.struct(F.col("p_value").isNull(), "p_value", "lag_order")).alias("order0")
    ).select("chem", "future", "min_p",
             F.when(F.col("min_p").isNotNull(), F.col("order0")).cast("int").alias("best_order"))


def _engle_granger(y: np.ndarray, x: np.ndarray) -> list[tuple]:
    tau = p_value = lags = None
    status = "ok"
    if len(y) < 4:
        status = "too few observations"
    elif np.ptp(x) == 0 or np.ptp(y) == 0:
        status = "constant series"
    else:
        try:
            tau, p_value, lags = engle_granger(y, x)
            if tau is not None and math.isnan(tau):
                tau, p_value, status = None, None, "degenerate regression"
        except (ValueError, np.linalg.LinAlgError) as exc:
            status = f"failed: {exc}"
    return [(len(y), lags, None if tau is None or math.isinf(tau) else tau, p_value, status)]


def cointegration(pairs: DataFrame) -> DataFrame:
    """``chem, future, n_obs, adf_lags, tau, p_value, status`` per pair (Engle-Granger with
    a constant, MacKinnon p-value).  ``status`` says why a p-value is missing."""
    return of_each_pair(pairs, _engle_granger, COINT_SCHEMA)
