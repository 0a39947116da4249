"""Statistical tests on planted signals, the online update rule against a plain loop, and
resumed training against one run.  All series here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelink.functions import sgd
from pricelink.functions.stats import coint_pvalue, f_sf
from pricelink.functions.regression import nested_ssr
from pricelink.operators.causality import cointegration, granger_by_order, granger_min_p
from pricelink.plans import training


def _pairs(spark, y, x):
    row = ("C", "F", [float(v) for v in y], [float(v) for v in x])
    return spark.createDataFrame([row], "chem string, future string, y array<double>, x array<double>")


def test_f_distribution_tail_matches_table_values():
    assert f_sf(4.9646, 1, 10) == pytest.approx(0.05, abs=2e-5)
    assert f_sf(2.3053, 5, 100) == pytest.approx(0.05, abs=2e-5)
    assert f_sf(0.0, 3, 30) == 1.0


def test_granger_detects_a_planted_lead_and_matches_normal_equations(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=500)
    y = np.r_[0.0, 0.8 * x[:-1]] + rng.normal(scale=0.5, size=500)
    res = granger_by_order(_pairs(spark, y, x)).orderBy("lag_order").collect()
    assert [r["lag_order"] for r in res] == [1, 2, 3, 4, 5]
    assert min(r["p_value"] for r in res) < 1e-3
    # order 2 by hand: restricted y ~ 1 + y lags, full adds x lags, on rows 3..N
    p, n = 2, 500 - 2
    ylag = np.column_stack([y[p - i:500 - i] for i in (1, 2)])
    xlag = np.column_stack([x[p - i:500 - i] for i in (1, 2)])
    target = y[p:]
    def ssr(a):
        beta = np.linalg.solve(a.T @ a, a.T @ target)
        e = target - a @ beta
        return e @ e
    r = ssr(np.column_stack([np.ones(n), ylag]))
    f = ssr(np.column_stack([np.ones(n), ylag, xlag]))
    fstat = ((r - f) / p) / (f / (n - 2 * p - 1))
    assert res[1]["f_stat"] == pytest.approx(fstat, rel=1e-8) and res[1]["n_obs"] == n


def test_nested_fits_equal_separate_ones():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(80, 7)), rng.normal(size=80)
    apart = [float(((y - x[:, :k] @ np.linalg.lstsq(x[:, :k], y, rcond=None)[0]) ** 2).sum()) for k in range(8)]
    assert np.allclose(nested_ssr(y, x), apart, rtol=1e-12)
    assert nested_ssr(y, np.c_[x, x[:, 0]]) is None and nested_ssr(y[:7], x[:7]) is None


def test_granger_needs_more_than_sixteen_rows(spark):
    rng = np.random.default_rng(2)
    res = granger_by_order(_pairs(spark, rng.normal(size=16), rng.normal(size=16))).collect()
    assert all(r["f_stat"] is None and r["p_value"] is None for r in res)
    assert granger_min_p(granger_by_order(_pairs(spark, rng.normal(size=16), rng.normal(size=16)))).first()[
        "best_order"] is None


def test_cointegrated_levels_reject_and_the_pvalue_curve_is_monotone(spark):
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=400))
    y = 2 * x + rng.normal(size=400)
    assert cointegration(_pairs(spark, y, x)).first()["p_value"] < 0.01
    taus = np.linspace(-6, 1, 50)
    ps = [coint_pvalue(t) for t in taus]
    assert all(a <= b + 1e-12 for a, b in zip(ps, ps[1:]))


def _feature_rows(spark, n, k, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, k))
    y = x @ rng.normal(size=k) * 0.01 + rng.normal(scale=0.02, size=n)
    start = dt.datetime(2020, 1, 1)
    rows = [("S", i, start + dt.timedelta(days=i), x[i].tolist(), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, step int, date timestamp_ntz, features array<double>, y double")
    return df, x, y


def _model(spark, k, trained_through, coef=None, intercept=0.001, t=10):
    coef = [0.05] * k if coef is None else list(coef)
    return spark.createDataFrame(
        [("S", 3, [0.1] * k, [2.0] * k, coef, intercept, t, trained_through, 5, 1, "B", ["f"] * k)],
        "symbol string, version bigint, mean array<double>, scale array<double>, coef array<double>, "
        "intercept double, t bigint, trained_through timestamp_ntz, lags int, horizon_steps int, freq string, "
        "feature_names array<string>")


def test_update_rule_equals_a_plain_loop(spark):
    k = 4
    rows, x, y = _feature_rows(spark, 60, k, 4)
    cut = dt.datetime(2020, 1, 1) + dt.timedelta(days=19)
    out = training.update_rows(rows, _model(spark, k, cut)).first()
    coef, b, t = np.full(k, 0.05), 0.001, 10
    for i in range(20, 60):
        z = (x[i] - 0.1) / 2.0
        t += 1
        eta = 0.01 / t ** 0.25
        g = min(max(b + coef @ z - y[i], -0.1), 0.1)
        coef = (1 - 0.0001 * eta) * coef - eta * g * z
        b = b - eta * g
    assert out["version"] == 4 and out["t"] == 50 and out["rows_used"] == 40
    assert np.allclose(out["coef"], coef, rtol=1e-12, atol=1e-15) and out["intercept"] == pytest.approx(b)
    assert out["trained_through"] == dt.datetime(2020, 1, 1) + dt.timedelta(days=59)


def test_resumed_updates_equal_one_run(spark):
    k = 3
    rows, _, _ = _feature_rows(spark, 500, k, 5)
    start = dt.datetime(2019, 12, 31)
    whole = training.update_rows(rows, _model(spark, k, start)).first()
    first = rows.where(F.col("step") < 300)
    m1 = training.update_rows(first, _model(spark, k, start)).first()
    resumed_model = _model(spark, k, m1["trained_through"], m1["coef"], m1["intercept"], m1["t"])
    m2 = training.update_rows(rows, resumed_model).first()
    assert m2["t"] == whole["t"] and np.allclose(m2["coef"], whole["coef"], rtol=1e-13)
    assert training.update_rows(rows, resumed_model.withColumn(
        "trained_through", F.lit(dt.datetime(2030, 1, 1)))).count() == 0


def test_initial_fit_learns_a_planted_signal():
    rng = np.random.default_rng(6)
    z = rng.normal(size=(200, 3))
    y = 0.05 * z[:, 0] + rng.normal(scale=0.01, size=200)
    model = sgd.fit(z, y)
    assert model.t % 200 == 0 and model.coef[0] > 0.02 and abs(model.coef[1]) < 0.02


def test_holdout_metrics_with_constant_labels(spark):
    rows = [("S", i, 0.0, 0.0) for i in range(10)] + [("T", i, float(i), float(i) + 0.5) for i in range(10)]
    scored = spark.createDataFrame(rows, "symbol string, step int, y double, prediction double")
    got = {r["symbol"]: r for r in training.holdout_metrics(scored).collect()}
    assert got["S"]["r2"] == 1.0 and got["S"]["train_rows"] == 8 and got["S"]["test_rows"] == 2
    assert got["T"]["mae"] == pytest.approx(0.5)
    assert got["T"]["r2"] == pytest.approx(1 - 0.5 / 0.5)
