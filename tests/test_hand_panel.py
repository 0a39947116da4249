"""Jobs over tables made up for the test: two products and two futures with a price on every business day.
What each job returns and writes is worked out again from the prices by plain loops."""

from __future__ import annotations

import datetime as dt
import json
import math
from pathlib import Path

import numpy as np
import pytest

from pricelink import jobs
from pricelink.functions import sgd
from pricelink.plans import linkage, refresh, training, upkeep
from pricelink.plans.panel import prepare
from pricelink.sources.model_store import ModelStore
from pricelink.sources.tables import read_table

FUTURES = ["F", "G"]
SETTINGS = {"A": (2, 1, 10), "B": (3, 2, 230)}  # lags, steps ahead, rows per update


@pytest.fixture(scope="module")
def dates():
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    return [d for d in days if d.weekday() < 5 and d <= dt.date(2020, 12, 31)]


@pytest.fixture(scope="module")
def returns(dates):
    rng = np.random.default_rng(4)
    moves = {s: rng.normal(0, 0.05, len(dates)) for s in "ABFG"}
    moves["A"][3:] += 0.8 * moves["F"][2:-1]  # product A follows future F by a day
    return {s: np.r_[np.nan, m[1:]] for s, m in moves.items()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, dates, returns):
    folder = str(tmp_path_factory.mktemp("tables"))
    level = {s: 10 * np.exp(np.cumsum(np.nan_to_num(r))) for s, r in returns.items()}
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write("price_history", [(d, s, float(level[s][i])) for s in "AB" for i, d in enumerate(dates)], "date date, symbol string, price double")
    settles = [(d, s, float(level[s][i])) for i, d in enumerate(dates) for s in FUTURES]
    write("futures_settles", [(i, str(d), s, p) for i, (d, s, p) in enumerate(settles)], "seq long, date string, symbol string, price double")
    write("train_targets", [(s, f"{h}D", lags, step) for s, (lags, h, step) in SETTINGS.items()] + [("none", "1D", 2, 5)],
          "symbol string, horizon string, lags int, step int")
    models = []
    for version, symbol, lags, h in ((1, "A", 2, 1), (2, "A", 2, 1), (4, "B", 2, 2)):
        names = names_of(symbol, lags) if symbol == "A" else names_of(symbol, lags)[:-1]  # B's model lacks a feature of today
        n = len(names)
        models.append((symbol, version, names, [0.01 * version] * n, [2.0] * n, [0.1 * i for i in range(n)], 0.5, 250, dt.datetime.combine(dates[150], dt.time()), lags, h, "B"))
    write("saved_models", models, "symbol string, version long, feature_names array<string>, mean array<double>, scale array<double>, coef array<double>, "
                                  "intercept double, t long, trained_through timestamp_ntz, lags int, horizon_steps int, freq string")
    # Product A sells for 550 and 1100 a drum of 55 gallons in March 2021: 15 a gallon on average.
    write("invoice_headers", [(3, f"INV{i}", dt.date(2021, 3, 5 + i), None, None, None) for i in range(2)],
          "doc_type int, doc_no string, doc_date date, customer_no string, customer_name string, posted_at timestamp_ntz")
    lines = spark.createDataFrame([(3, f"INV{i}", 1, "A", None, "MAIN", "DRUM 55", 1.0, 550.0 * (i + 1), 1.0) for i in range(2)],
                                  "doc_type int, doc_no string, line_seq long, item string, item_desc string, location string, uom string, qty double, revenue double, list_price double")
    lines.selectExpr("doc_type", "doc_no", "line_seq", "item", "item_desc", "location", "uom", *[f"cast({c} AS decimal(19,5)) AS {c}" for c in ("qty", "revenue", "list_price")]
                     ).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


def names_of(symbol, lags):
    own = [f"lag{k}_chem_{symbol}" for k in range(1, lags + 1)]
    return own + [n for f in FUTURES for n in (*[f"lag{k}_fut_{f}" for k in range(lags + 1)], f"roll_mean_fut_{f}", f"roll_std_fut_{f}")]


def features_of(returns, symbol, lags, h):
    """(step, features, label) of every complete step; the label is missing at the end."""
    out, n = [], len(returns["A"])
    for t in range(lags + 1, n):
        row = [returns[symbol][t - k] for k in range(1, lags + 1)]
        for f in FUTURES:
            last = returns[f][t - lags + 1:t + 1]
            row += [*(returns[f][t - k] for k in range(lags + 1)), last.mean(), last.std(ddof=1)]
        out.append((t, row, returns[symbol][t + h] if t + h < n else None))
    return out


def labelled(returns, symbol, lags, h):
    rows = [r for r in features_of(returns, symbol, lags, h) if r[2] is not None]
    return [r[0] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows])


def close(a, b):
    return np.allclose(np.asarray(a, float), np.asarray(b, float), rtol=1e-7, atol=1e-9)


def test_split_and_standardization(spark, tables, returns):
    split = {(r.symbol, r.step): (r.position, r.split) for r in jobs.chronological_split(spark, tables).collect()}
    want = {}
    for s, (lags, h, _) in SETTINGS.items():
        steps = labelled(returns, s, lags, h)[0]
        want |= {(s, t): (i + 1, "train" if i < math.floor(0.8 * len(steps)) else "test") for i, t in enumerate(steps)}
    assert split == want
    found = {(r.symbol, r.position): r for r in jobs.feature_standardization(spark, tables).collect()}
    assert len(found) == sum(len(names_of(s, lags)) for s, (lags, _, _) in SETTINGS.items())
    for s, (lags, h, step) in SETTINGS.items():
        first = labelled(returns, s, lags, h)[1][:max(step, 200)]
        for i, name in enumerate(names_of(s, lags)):
            r = found[s, i + 1]
            assert (r.feature_name, r.rows_used) == (name, max(step, 200)) and close([r.mean, r.scale], [first[:, i].mean(), first[:, i].std()])


def test_saved_models_score_and_forecast(spark, tables, dates, returns):
    latest = {r.symbol: r.version for r in jobs.latest_saved_models(spark, tables).collect()}
    assert latest == {"A": 2, "B": 4}
    fits = {r.symbol: (r.compatible, r.model_features, r.current_features) for r in jobs.model_feature_compatibility(spark, tables).collect()}
    assert fits == {"A": (True, 12, 12), "B": (False, 11, 12)}
    predict = lambda x: 0.5 + sum(0.1 * i * (v - 0.02) / 2 for i, v in enumerate(x))
    scored = {r.step: (r.symbol, r.y, r.prediction) for r in jobs.score_feature_rows(spark, tables).collect()}
    steps, x, y = labelled(returns, "A", 2, 1)
    assert sorted(scored) == steps
    assert all(scored[t][0] == "A" and close(scored[t][1:], [y[i], predict(x[i])]) for i, t in enumerate(steps))
    last = {r.symbol: r for r in jobs.latest_feature_rows(spark, tables).collect()}
    assert {s: r.step for s, r in last.items()} == {"A": len(dates) - 1, "B": len(dates) - 1}
    for s, (lags, h, _) in SETTINGS.items():
        assert close(last[s].features, features_of(returns, s, lags, h)[-1][1]) and last[s].date.date() == dates[-1]
    forecast = jobs.predict_next_return(spark, tables).collect()
    assert [(r.symbol, r.step, r.date.date()) for r in forecast] == [("A", len(dates) - 1, dates[-1])]
    assert close(forecast[0].predicted_next_return, predict(features_of(returns, "A", 2, 1)[-1][1]))


def test_forecasts_are_explained(spark, tables, dates, returns):
    parts = {(r.symbol, r.kind, r.source): r for r in jobs.explain_next_return(spark, tables).collect()}
    terms = [0.1 * i * (v - 0.02) / 2 for i, v in enumerate(features_of(returns, "A", 2, 1)[-1][1])]
    want = {("A", "base", ""): 0.5, ("A", "chem", "A"): sum(terms[:2]), ("A", "fut", "F"): sum(terms[2:7]), ("A", "fut", "G"): sum(terms[7:])}
    assert sorted(parts) == sorted(want) and all(close(parts[k].contribution, v) for k, v in want.items())
    assert {r.step for r in parts.values()} == {len(dates) - 1}
    assert close(sum(r.contribution for r in parts.values()), jobs.predict_next_return(spark, tables).first().predicted_next_return)


def test_models_are_carried_over_to_other_futures(spark, tables, dates, returns, tmp_path):
    panel = prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"))
    saved = read_table(spark, tables, "saved_models")
    # One more model, of futures X and F: X is gone, F stays where it moved to, G is new.  Another's product is unknown.
    old = saved.where("symbol = 'B'").first().asDict()
    names = ["lag1_chem_B", "lag2_chem_B", "lag0_fut_X", "roll_std_fut_F", "lag0_fut_F"]
    moved = old | {"version": 7, "feature_names": names, "mean": [1.0, 2.0, 3.0, 4.0, 5.0], "scale": [6.0, 7.0, 8.0, 9.0, 10.0], "coef": [11.0, 12.0, 13.0, 14.0, 15.0]}
    first = labelled(returns, "B", 2, 2)[1][:200]
    now = names_of("B", 2)
    for i, (models, before) in enumerate(((saved, old), (saved.unionByName(spark.createDataFrame([moved, moved | {"symbol": "none"}], saved.schema)), moved))):
        store = ModelStore(spark, f"{tmp_path}/models{i}", seed=models)
        [new] = upkeep.carry_and_save(panel, store, f"{tmp_path}/first{i}").collect()
        assert (new.symbol, new.version, new.feature_names) == ("B", before["version"] + 1, now)
        assert all(new[c] == before[c] for c in ("intercept", "t", "trained_through", "lags", "horizon_steps", "freq"))
        was = dict(zip(before["feature_names"], zip(before["mean"], before["scale"], before["coef"])))
        want = [was.get(n, (first[:, k].mean(), first[:, k].std(), 0.0)) for k, n in enumerate(now)]
        assert close(list(zip(new["mean"], new["scale"], new["coef"])), want)
        assert store.read().count() == models.count() + 1
        assert upkeep.carry_and_save(panel, store, f"{tmp_path}/second{i}").count() == 0
    # Where no feature dropped out, the carried model forecasts as the old one would.
    carried = ModelStore(spark, f"{tmp_path}/models0").latest().where("symbol = 'B'")
    x = features_of(returns, "B", 2, 2)[-1][1][:-1]
    assert close(training.predict_next(panel, carried).first().predicted_next_return, 0.5 + sum(c * (v - m) / s for c, v, m, s in zip(old["coef"], x, old["mean"], old["scale"])))


def test_model_settings_are_compared_on_the_same_rows(spark, tables, returns):
    panel = prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"))
    targets = training.valid_targets(read_table(spark, tables, "train_targets"), panel)
    found = {(r.symbol, r.lags, r.with_futures): r for r in upkeep.compare_settings(panel, targets).collect()}
    want = {}
    for s, (_, h, _) in SETTINGS.items():
        steps = labelled(returns, s, 5, h)[0]
        cut = len(steps) * 4 // 5
        for lags in (2, 3, 4, 5):
            own, x, y = labelled(returns, s, lags, h)
            keep = [i for i, t in enumerate(own) if t in steps]
            for with_futures in (False, True):
                z, label = x[keep] if with_futures else x[keep][:, :lags], y[keep]
                z = (z - z[:min(cut, 200)].mean(axis=0)) / z[:min(cut, 200)].std(axis=0)
                model = sgd.LinearModel(np.zeros(z.shape[1]), 0.0, 0)
                sgd.learn_rows(model, z[:cut - (h - 1)], label[:cut - (h - 1)])
                error = label[cut:] - model.predict(z[cut:])
                want[s, lags, with_futures] = (1 - (error ** 2).sum() / ((label[cut:] - label[cut:].mean()) ** 2).sum(), np.abs(error).mean(), len(error))
    assert sorted(found) == sorted(want)
    assert all(close([found[k].r2, found[k].mae, found[k].test_rows], v) for k, v in want.items())
    for s in SETTINGS:
        assert [k for k, r in found.items() if k[0] == s and r.best] == [min((k for k in want if k[0] == s), key=lambda k: (want[k][1], *k[1:]))]
    assert [k[2] for k, r in found.items() if k[0] == "A" and r.best] == [True]  # A follows a future


def test_leading_futures_hold_up_among_all_pairs(spark, tables, tmp_path):
    panel = prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"))
    found = {(r.chem, r.future): r for r in linkage.leading_futures(panel, f"{tmp_path}/tests").collect()}
    least = {(r.chem, r.future): r for r in jobs.granger_min_p(spark, tables).collect()}
    assert sorted(found) == sorted(least)
    ps = sorted(min(5 * r.min_p, 1) for r in least.values())
    for pair, r in found.items():
        p = min(5 * least[pair].min_p, 1)
        assert r.best_order == least[pair].best_order and r.n_obs == len(panel.frame.where("symbol = 'A' AND ret IS NOT NULL").collect())
        assert close([r.p_value, r.q_value], [p, min(v * len(ps) / (j + 1) for j, v in enumerate(ps) if v >= p)])
    assert [pair for pair, r in found.items() if r.q_value < 0.001] == [("A", "F")]


def _trained(returns, symbol):
    """Metrics and model of a product trained row by row."""
    lags, h, step = SETTINGS[symbol]
    _, x, y = labelled(returns, symbol, lags, h)
    n_train = math.floor(0.8 * len(y))
    seen = n_train - (h - 1)  # the return of the last rows is not known yet when the test starts
    first = min(max(step, 200), seen)
    mean, scale = x[:first].mean(axis=0), x[:first].std(axis=0)
    z = (x - mean) / scale
    model = sgd.fit(z[:first], y[:first])
    for i in range(first, seen):
        sgd.learn_rows(model, z[i:i + 1], y[i:i + 1])
    error = y[n_train:] - (z[n_train:] @ model.coef + model.intercept)
    r2 = 1 - (error ** 2).sum() / ((y[n_train:] - y[n_train:].mean()) ** 2).sum()
    sgd.learn_rows(model, z[seen:], y[seen:])
    return (r2, np.abs(error).mean(), n_train, len(y) - n_train), model, mean, scale


def test_training_saves_models_and_metrics(spark, tables, dates, returns, tmp_path):
    panel = prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"))
    targets = training.valid_targets(read_table(spark, tables, "train_targets"), panel)
    metrics = training.train_and_save(panel, targets, read_table(spark, tables, "saved_models"), f"{tmp_path}/models", f"{tmp_path}/metrics")
    found = {r.symbol: r for r in metrics.collect()}
    store = {(r.symbol, r.version): r for r in ModelStore(spark, f"{tmp_path}/models").read().collect()}
    assert sorted(found) == ["A", "B"] and sorted(store) == [("A", 1), ("A", 2), ("A", 3), ("B", 4), ("B", 5)]
    written = {p.parent.name: json.loads(line) for p in Path(f"{tmp_path}/metrics").rglob("*.json") for line in p.read_text().splitlines()}
    for s, version in (("A", 3), ("B", 5)):
        want, model, mean, scale = _trained(returns, s)
        assert close([found[s].r2, found[s].mae, found[s].train_rows, found[s].test_rows], want)
        assert close([written[f"symbol={s}"][c] for c in ("r2", "mae", "train_rows", "test_rows")], want)
        new = store[s, version]
        assert close([*new.coef, new.intercept, new.t, *new.mean, *new.scale], [*model.coef, model.intercept, model.t, *mean, *scale])
        assert new.feature_names == names_of(s, SETTINGS[s][0]) and new.trained_through.date() == dates[-1 - SETTINGS[s][1]]
    assert found["A"].r2 > 0.2 > found["B"].r2  # only A can be forecast
    assert {r.symbol for r in jobs.train_models(spark, tables).collect()} == {"A", "B"}


def test_first_models_learn_their_first_chunk_alone(spark, tables, dates, returns):
    for r in jobs.fit_initial_models(spark, tables).collect():
        lags, h, step = SETTINGS[r.symbol]
        steps, x, y = labelled(returns, r.symbol, lags, h)
        n = max(step, 200)
        model = sgd.fit((x[:n] - x[:n].mean(axis=0)) / x[:n].std(axis=0), y[:n])
        assert close([*r.coef, r.intercept, r.t], [*model.coef, model.intercept, model.t])
        assert (r.version, r.trained_through.date()) == ({"A": 3, "B": 5}[r.symbol], dates[steps[n - 1]])


def test_linkage_tables_hold_what_is_returned(spark, tables, returns, tmp_path):
    panel = prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"))
    rows = {(r.chem, r.future): r for r in refresh.analyse(panel, str(tmp_path)).collect()}
    assert sorted(rows) == [(c, f) for c in "AB" for f in FUTURES]
    ranks = lambda v: np.argsort(np.argsort(v))
    for (c, f), r in rows.items():
        y, x = returns[c][1:], returns[f][1:]
        assert r.n_obs == len(y) and close([r.pearson, r.spearman], [np.corrcoef(y, x)[0, 1], np.corrcoef(ranks(y), ranks(x))[0, 1]])
        lagged = [np.corrcoef(y[max(-k, 0):len(y) - max(k, 0)], x[max(k, 0):len(x) - max(-k, 0)])[0, 1] for k in range(-10, 11)]
        assert close(r.cross_corr, lagged)
    assert rows["A", "F"].granger_p < 1e-6 and int(np.argmax(np.abs(rows["A", "F"].cross_corr))) == 9  # F leads by one
    matrix = lambda name: {(r["chem"], f): float(r[f]) for r in spark.read.option("header", True).csv(f"{tmp_path}/{name}").collect() for f in FUTURES}
    for name, column in (("corr_pearson_matrix", "pearson"), ("corr_spearman_matrix", "spearman"), ("granger_minp_matrix", "granger_p"), ("cointegration_p_matrix", "coint_p")):
        found = matrix(name)
        assert sorted(found) == sorted(rows) and all(close(v, rows[pair][column]) for pair, v in found.items())
    pearson = {(r["chem"], f): r[f] for r in jobs.pearson_matrix(spark, tables).collect() for f in FUTURES}
    assert all(close(v, rows[pair].pearson) for pair, v in pearson.items()) and len(pearson) == 4
    top = spark.read.parquet(f"{tmp_path}/corr_top_pairs").orderBy("rank").collect()
    assert [(r.chem, r.future) for r in top] == sorted(rows, key=lambda p: -abs(rows[p].pearson))
    assert sorted(r["rank"] for r in spark.read.json(f"{tmp_path}/corr_summary").collect()) == [1, 2, 3, 4]
    summary = {(r.chem, r.future): r for r in spark.read.json(f"{tmp_path}/linkage_summary").collect()}
    assert all(close([summary[p].spearman, summary[p].granger_min_p, summary[p].coint_p], [r.spearman, r.granger_p, r.coint_p]) for p, r in rows.items())
    rolled = spark.read.parquet(f"{tmp_path}/rolling_corr_top_pairs").where("chem = 'A' AND future = 'F' AND step = 100").first()
    assert close(rolled["corr"], np.corrcoef(returns["A"][41:101], returns["F"][41:101])[0, 1])
    by_order = spark.read.parquet(f"{tmp_path}/granger_by_order").where("chem = 'A' AND future = 'F'").collect()
    assert close(min(r.p_value for r in by_order), rows["A", "F"].granger_p)


def test_refresh_writes_what_it_lists(spark, tables, dates):
    outputs = {r.output: r for r in jobs.refresh_all(spark, tables).collect()}
    assert {"price_history", "panel", "panel_meta", "corr_pearson", "crosscorr", "linkage_summary", "models", "new_models"} <= set(outputs)
    history = spark.read.option("header", True).csv(outputs["price_history"].path).where("date > '2020-12-31'").collect()
    assert [(r.date, r.symbol, float(r.price)) for r in history] == [("2021-03-31", "A", 15.0)]
    assert outputs["price_history"].rows == 2 * len(dates) + 1
    meta = json.loads(next(Path(outputs["panel_meta"].path).glob("*.json")).read_text())
    assert meta["chem_symbols"] == ["A", "B"] and meta["fut_symbols"] == FUTURES and meta["start"] == "2020-01-01"
    assert outputs["panel"].rows == 4 * meta["rows"] == spark.read.parquet(outputs["panel"].path).count()
    models = {(r.symbol, r.version) for r in spark.read.parquet(outputs["models"].path).collect()}
    assert models == {("A", 1), ("A", 2), ("A", 3), ("B", 4), ("B", 5)} and outputs["new_models"].rows == 2
    panel = jobs.refreshed_panel(spark, tables)
    last = panel.where("symbol = 'A'").orderBy("step", ascending=False).first()
    assert last.level == 15.0 and last.date.date() == dt.date(2021, 3, 31)
