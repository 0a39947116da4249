"""How jobs move their rows: the same results beyond every broadcast bound, and plans that reduce before they shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from pricelink.operators import features, joins, moments, panel as panel_ops
from pricelink.plans import linkage
from pricelink.plans.panel import prepare
from pricelink.sources.tables import read_table


@pytest.fixture(scope="module")
def panel(spark, tables_small):
    return prepare(read_table(spark, tables_small, "price_history"), read_table(spark, tables_small, "futures_settles"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_uneven_keys_join_like_any_other(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i % 40}", i) for i in range(100)] + [(None, 1)], "k string, v int")
    table = spark.createDataFrame([("hot", "x", 500)] + [(f"k{i}", "y" * i, 3) for i in range(50)], "k string, w string, times int")
    want = sorted(map(tuple, rows.join(table, "k").collect()))
    for limit in (1 << 20, 300, 1):
        assert sorted(map(tuple, joins.join_uneven(rows, table, ["k"], "times", limit).collect())) == want
    many = table.unionByName(table)
    spread = joins.join_spread(rows, many, ["k"], "v", 50)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, rows.join(many, "k").collect()))


def test_measured_sizes_follow_the_values(spark):
    rows = spark.createDataFrame([(1, "a" * 1000, [1.0] * 50), (2, None, None)], "a int, b string, c array<double>")
    assert 1400 <= joins.bytes_of(rows) <= 1600 and joins.bytes_of(rows.limit(0)) == 0
    assert "ResolvedHint" not in joins.broadcast_within(rows, 100)._jdf.queryExecution().analyzed().toString()


def test_cross_correlation_beyond_the_broadcast_bound(spark, panel, monkeypatch):
    want = linkage.lead_lag(panel, 2).toPandas()
    monkeypatch.setattr(moments, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(moments, "SPREAD_ROWS", 3)
    assert_same_rows(linkage.lead_lag(panel, 2), want, ["chem", "future", "lag"], tol=1e-7)


def test_lags_and_futures_count_towards_the_size_of_features(panel):
    one = features.block_bytes([5], 1, 1000)
    assert features.block_bytes([5], 1000, 1000) > 100 * one and features.block_bytes([500], 1, 1000) > 10 * one
    rows = features.futures_block(panel.frame, 3)
    bound = features.block_bytes([3], len(panel.fut_symbols), panel.calendar.n_steps)
    assert joins.bytes_of(rows) <= bound * 1.1


def test_prices_are_reduced_before_they_move(spark, panel):
    prices = spark.range(100).selectExpr("'fut' AS kind", "'F' AS symbol", "timestamp_ntz'2020-01-06' AS ts", "1.0D AS price", "id AS seq")
    plan = _plan(panel_ops.land(prices, panel.calendar))
    assert "partial_max_by" in plan[plan.rindex("Exchange"):]  # the lowest shuffle


def test_rolling_correlation_reads_the_chosen_series_alone(panel):
    top = linkage.corr.top_pairs(linkage.pearson(panel), 2)
    plan = _plan(linkage.rolling(panel, top, 2, 60))
    chosen = {r["chem"] for r in top.collect()}
    filters = re.findall(r"PushedFilters: \[[^\]]*\]?[^\n]*", plan)
    assert any("symbol" in f for f in filters) and all(any(c in f for f in filters) for c in chosen)
