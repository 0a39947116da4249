"""Small hand-made cases with known answers.

All rows here are made up for the tests: item codes, prices, dates and contracts are
invented to exercise one rule each.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelink.functions.timestamps import parse_iso_timestamp
from pricelink.operators import correlation as corr
from pricelink.operators import features as feats
from pricelink.operators.calendar import BusinessDayCalendar
from pricelink.operators.frequency import horizon_steps
from pricelink.operators.moments import correlation, lagged_moments
from pricelink.operators.pairs import pair_series, whole_series
from pricelink.plans import sales
from pricelink.plans.panel import prepare
from pricelink.sources.feeds import daily_last_price, parse_price_feed

D = dt.date
TS = dt.datetime


def _lines_headers(spark, rows):
    lines = spark.createDataFrame(
        [(t, f"INV{i}", 16384, item, "MAIN", uom, q, r, None) for i, (item, uom, q, r, t, _) in enumerate(rows)],
        "doc_type int, doc_no string, line_seq bigint, item string, location string, uom string, "
        "qty decimal(19,5), revenue decimal(19,5), list_price decimal(19,5)")
    headers = spark.createDataFrame(
        [(t, f"INV{i}", d) for i, (_, _, _, _, t, d) in enumerate(rows)],
        "doc_type int, doc_no string, doc_date date")
    return lines, headers


def test_realized_prices_are_unweighted_means_per_gallon(spark):
    jan = D(2024, 1, 15)
    rows = [("A", "TOTE250", 2, 1000, 3, jan), ("A", "DRUM55", 1, 220, 3, jan), ("B02", "EACH", 1, 360, 3, jan),
            ("C250", "EACH", 1, 750, 3, jan), ("D", "15 GAL", 1, 50, 3, jan), ("E", "EACH", 1, 10, 3, jan),
            ("A", "DRUM55", 0, 99, 3, jan), ("A", "DRUM55", 1, 99, 4, jan), ("A", "DRUM55", 1, 99, 3, D(2014, 12, 31))]
    from decimal import Decimal
    rows = [(i, u, Decimal(q), Decimal(r), t, d) for i, u, q, r, t, d in rows]
    lines, headers = _lines_headers(spark, rows)
    got = {r["symbol"]: r["price"] for r in sales.realized_monthly_prices(lines, headers).collect()}
    assert got == {"A": 3.0, "B02": 2.0, "C250": 3.0, "D": 10.0}


def test_last_settle_in_file_order_wins_and_merge_keeps_history(spark):
    settles = spark.createDataFrame([(1, "2024-01-02", "F", 2.0), (2, "2024-01-02", "F", 1.0)],
                                    "seq bigint, date string, symbol string, price double")
    row = daily_last_price(parse_price_feed(settles)).first()
    assert (row["price"], row["rows"]) == (1.0, 2)
    hist = spark.createDataFrame([(D(2024, 1, 31), "A", 1.0)], "date date, symbol string, price double")
    new = spark.createDataFrame([(D(2024, 1, 31), "A", 2.0)], "date date, symbol string, price double")
    assert sales.merge_keep_existing(hist, new).first()["price"] == 1.0


def test_iso_parsing_drops_the_zone_and_rejects_other_text(spark):
    df = spark.createDataFrame([("2024-01-01T23:00:00-05:00",), ("x",), (" 2024-01-02",), ("31/12/2019",),
                                ("2021-02-30",), ("2024-01-03 16:30",)], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("s"))).collect()]
    assert got == [TS(2024, 1, 1, 23), None, TS(2024, 1, 2), None, None, TS(2024, 1, 3, 16, 30)]


def _settles(spark, rows):
    return spark.createDataFrame([(i + 1, d, s, p) for i, (d, s, p) in enumerate(rows)],
                                 "seq bigint, date string, symbol string, price double")


def _history(spark, rows):
    return spark.createDataFrame(rows, "date date, symbol string, price double")


def test_weekend_month_end_is_lost_exactly_and_moved_as_of(spark):
    hist = _history(spark, [(D(2024, 2, 29), "X", 1.0), (D(2024, 3, 31), "X", 2.0), (D(2024, 4, 30), "X", 3.0)])
    settles = _settles(spark, [("2024-02-29", "F", 10.0)])
    exact = prepare(hist, settles).frame.where("kind = 'chem'")
    assert 2.0 not in {r["level"] for r in exact.collect()}
    asof = prepare(hist, settles, align="asof").frame.where("kind = 'chem'")
    levels = {r["date"].date(): r["level"] for r in asof.collect()}
    assert levels[D(2024, 3, 29)] == 1.0 and levels[D(2024, 4, 1)] == 2.0 and levels[D(2024, 4, 30)] == 3.0


def _week_panel(spark, values, fill):
    # Five consecutive business days (Mon 2024-01-01 .. Fri 2024-01-05), made-up prices.
    days = [D(2024, 1, d) for d in range(1, 6)]
    hist = _history(spark, [(d, "X", v) for d, v in zip(days, values) if v is not None])
    settles = _settles(spark, [("2024-01-01", "F", 1.0), ("2024-01-05", "F", 1.0)])
    frame = prepare(hist, settles, fill=fill).frame.where("kind = 'chem'").orderBy("step")
    return [(r["level"], r["ret"]) for r in frame.collect()]


def test_forward_and_backward_fill(spark):
    fwd = [lv for lv, _ in _week_panel(spark, [None, 5.0, None, 7.0, None], "ffill")]
    bwd = [lv for lv, _ in _week_panel(spark, [None, 5.0, None, 7.0, None], "bfill")]
    assert fwd == [None, 5.0, 5.0, 7.0, 7.0]
    assert bwd == [5.0, 5.0, 7.0, 7.0, None]


def test_log_returns_skip_non_positive_prices(spark):
    rets = [r for _, r in _week_panel(spark, [100.0, 110.0, 110.0, 0.0, 50.0], "ffill")]
    assert rets[0] is None and rets[3] is None and rets[4] is None
    assert rets[1] == pytest.approx(math.log(1.1)) and rets[2] == 0.0


def _panel_df(spark, chem, fut, start=D(2024, 1, 1)):
    """A long panel from return lists (None = missing), one chem X and one future F."""
    cal = BusinessDayCalendar.between(TS.combine(start, dt.time()), TS(2100, 1, 1))
    rows = [("chem", "X", i, float(v) if v is not None else None) for i, v in enumerate(chem)]
    rows += [("fut", "F", i, float(v) if v is not None else None) for i, v in enumerate(fut)]
    df = spark.createDataFrame(rows, "kind string, symbol string, step int, ret double")
    return df.select("kind", "symbol", "step", cal.date_of(F.col("step")).alias("date"),
                     F.lit(1.0).alias("level"), "ret")


def test_pearson_spearman_and_rolling_values(spark):
    panel = _panel_df(spark, [1, 2, None, 4, 3, 9], [2, 1, 5, 7, 3, 4])
    pairs = pair_series(panel, 1, 6)
    m = lagged_moments(panel, [0], 1, 6)
    p = m.select("n", correlation(m).alias("pearson")).first()
    s = corr.spearman_by_pair(whole_series(panel, ["F"], 6)).first()
    assert p["n"] == 5 and p["pearson"] == pytest.approx(0.432352, abs=1e-6)
    assert s["spearman"] == pytest.approx(0.8, abs=1e-12)
    sel = spark.createDataFrame([("X", "F")], "chem string, future string")
    rolled = [r["corr"] for r in corr.rolling_correlation(pairs, sel, 3).orderBy("step").collect()]
    assert rolled[:5] == [None] * 5 and rolled[5] == pytest.approx(-0.124534, abs=1e-6)


def test_constant_series_gives_null_not_an_error(spark):
    panel = _panel_df(spark, [0, 0, 0], [1, 2, 3])
    m = lagged_moments(panel, [0], 1, 3)
    assert m.select(correlation(m)).first()[0] is None


def test_future_leading_by_two_steps_peaks_at_lag_minus_two(spark):
    rng = np.random.default_rng(7)
    fut = rng.normal(size=60).tolist()
    chem = [None, None] + fut[:-2]  # chem[t] = fut[t-2]
    m = lagged_moments(_panel_df(spark, chem, fut), list(range(-10, 11)), 1, 60)
    ll = m.select("chem", "future", "lag", F.col("n").alias("n_obs"), correlation(m).alias("corr"))
    assert ll.count() == 21
    peak = corr.peak_lead_lag(ll).first()
    assert peak["lag"] == -2 and peak["corr"] == pytest.approx(1.0)


def test_horizons_in_whole_days(spark):
    df = spark.createDataFrame([("2D",), ("36h",), ("0D",), ("48H",), ("1d",), ("soon",)], "h string")
    assert [r[0] for r in df.select(horizon_steps(F.col("h"))).collect()] == [2, None, None, 2, 1, None]


def test_reference_feature_case_with_full_values(spark):
    # Six made-up steps: chem returns 0..5, future returns 10..15; two lags, horizon 2.
    panel = _panel_df(spark, [0, 1, 2, 3, 4, 5], [10, 11, 12, 13, 14, 15])
    targets = spark.createDataFrame([("X", 2, 2)], "symbol string, lags int, horizon_steps int")
    rows = feats.assemble(panel, targets, 1, 6).orderBy("step").collect()
    assert [r["step"] for r in rows] == [2, 3]
    assert [r["y"] for r in rows] == [4.0, 5.0]
    first = rows[0]["features"]
    assert first[:6] == [1.0, 0.0, 12.0, 11.0, 10.0, 11.5]
    assert first[6] == pytest.approx(math.sqrt(0.5))
    names = targets.select(feats.feature_names(F.col("symbol"), F.col("lags"), ["F"])).first()[0]
    assert names == ["lag1_chem_X", "lag2_chem_X", "lag0_fut_F", "lag1_fut_F", "lag2_fut_F",
                     "roll_mean_fut_F", "roll_std_fut_F"]


def test_line_prices_round_half_up_in_both_integer_and_decimal_ranges(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pricelink.functions.decimals import ratio_micros

    cases = [("1.000005", "2", 1), ("0.0000025", "1", 1), ("7", "3", 55), ("9000000.5", "7", 250),
             ("12345678.123456", "0.5", 5), ("-1.000005", "2", 1), ("10", "0", 5)]
    df = spark.createDataFrame([(Decimal(r), Decimal(q), float(g)) for r, q, g in cases],
                               "r decimal(19,7), q decimal(19,5), g double")
    got = [row[0] for row in df.select(ratio_micros(F.col("r"), F.col("q"), F.col("g"))).collect()]
    want = []
    for r, q, g in cases:
        r6 = Decimal(r).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        den = Decimal(q) * g
        want.append(None if den == 0 else int((r6 / den * 1_000_000).quantize(Decimal(1), ROUND_HALF_UP)))
    assert got == want
