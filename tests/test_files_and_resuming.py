"""Reading and writing feeds without loss, even calendars, and training that can stop and go on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricelink import jobs
from pricelink.operators.calendar import make_calendar
from pricelink.functions import sgd
from pricelink.plans import refresh, sales, training
from pricelink.plans.panel import prepare, prepare_files
from pricelink.sources import feeds
from pricelink.sources.model_store import ModelStore, latest_models
from pricelink.streaming.training import append_feature_rows, run_training_stream
from pricelink.streaming.upsert import read_keyed, read_stream


def test_a_table_folder_streams_all_its_rows(spark, tmp_path):
    spark.range(500).repartition(4).write.parquet(f"{tmp_path}/rows.parquet")
    q = (read_stream(spark, f"{tmp_path}/rows.parquet").writeStream.format("memory").queryName("all_rows")
         .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("all_rows").count() == 500


def test_unreadable_tables_are_errors_and_missing_ones_are_not(spark, tmp_path):
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises((PySparkException, Py4JError)):
        ModelStore(spark, f"{tmp_path}/broken").latest().collect()
    with pytest.raises((PySparkException, Py4JError)):
        read_keyed(spark, f"{tmp_path}/broken", ["symbol"]).collect()
    assert ModelStore(spark, f"{tmp_path}/none").latest() is None and read_keyed(spark, f"{tmp_path}/none", ["symbol"]) is None


def test_symbols_survive_the_price_csv(spark, tmp_path):
    symbols = ["A", " A", "A ", 'q"u"o', "x,y", "line\nbreak", "002", "NA", "back\\slash"]
    prices = spark.createDataFrame([(dt.date(2020, 1, 31), s, float(i)) for i, s in enumerate(symbols)], sales.PRICE_SCHEMA)
    feeds.write_prices_csv(prices, f"{tmp_path}/prices")
    assert {r.symbol: r.price for r in sales.read_history_csv(spark, f"{tmp_path}/prices").collect()} == {s: float(i) for i, s in enumerate(symbols)}


def test_the_last_line_of_the_last_price_file_wins(spark, tmp_path):
    (tmp_path / "chem").mkdir()
    (tmp_path / "fut").mkdir()
    (tmp_path / "chem" / "a.csv").write_text("date,symbol,price\n2020-01-06,C,1\n2020-01-06,C,2\n2020-01-08 16:30:00,C,9\nN/A,C,3\n2020-01-07,,4\n")
    (tmp_path / "chem" / "b.csv").write_text("date,symbol,price\n2020-01-06,C,5\n2020-01-06,C,6\n2020-01-06,C,x\n")
    (tmp_path / "fut" / "a.csv").write_text("date,symbol,price\n2020-01-06,F,7\n2020-01-07,F,8\n")
    read = {(r.ts, r.symbol): r.price for r in feeds.read_price_files(spark, f"{tmp_path}/chem").collect()}
    assert read == {(dt.datetime(2020, 1, 6), "C"): 6.0, (dt.datetime(2020, 1, 8, 16, 30), "C"): 9.0}
    (tmp_path / "chem" / "c.csv").write_text("note,price,symbol,date\n\"a\nb\",11,C,2020-01-06\n,12,D,2020-01-06\n")  # another order
    read = {(r.ts, r.symbol): r.price for r in feeds.read_price_files(spark, f"{tmp_path}/chem").collect()}
    assert read == {(dt.datetime(2020, 1, 6), "C"): 11.0, (dt.datetime(2020, 1, 8, 16, 30), "C"): 9.0, (dt.datetime(2020, 1, 6), "D"): 12.0}
    (tmp_path / "chem" / "c.csv").unlink()
    panel = prepare_files(spark, f"{tmp_path}/chem", f"{tmp_path}/fut", f"{tmp_path}/out")
    assert {(r.symbol, r.step): r.level for r in panel.collect()} == {
        ("C", 0): 6.0, ("C", 1): 6.0, ("C", 2): 6.0, ("F", 0): 7.0, ("F", 1): 8.0, ("F", 2): 8.0}
    (tmp_path / "fut" / "b.csv").write_text("date,price\n2020-01-06,7\n")
    with pytest.raises((PySparkException, Py4JError)):
        feeds.read_price_files(spark, f"{tmp_path}/fut").collect()


@pytest.mark.parametrize("freq, step, first", [("h", dt.timedelta(hours=1), 0), ("D", dt.timedelta(days=1), 0), ("W", dt.timedelta(days=7), 2)])
def test_even_calendars(spark, freq, step, first):
    start, end = dt.datetime(2021, 1, 1, 9, 30), dt.datetime(2021, 2, 3, 9, 29)  # a Friday
    dates = [start + dt.timedelta(days=first)]
    while dates[-1] + step <= end:
        dates.append(dates[-1] + step)
    calendar = make_calendar(start, end, freq)
    assert [r["date"] for r in calendar.frame(spark).orderBy("step").collect()] == dates
    stamps = [start, end, dates[1], dates[1] + dt.timedelta(seconds=1), dates[-1] + dt.timedelta(microseconds=1), dt.datetime(2020, 12, 31)]
    rows = spark.createDataFrame([(t,) for t in stamps], "ts timestamp_ntz").select(
        "ts", calendar.exact_step(F.col("ts")).alias("exact"), calendar.asof_step(F.col("ts")).alias("asof")).collect()
    for r in rows:
        assert r["exact"] == (dates.index(r["ts"]) if r["ts"] in dates else None)
        assert r["asof"] == next((i for i, d in enumerate(dates) if d >= r["ts"]), None)


def test_weekend_prices_reach_a_daily_panel(spark):
    day = lambda n: dt.date(2021, 1, n)
    history = spark.createDataFrame([(day(2), "C", 1.0), (day(4), "C", 2.0)], "date date, symbol string, price double")
    settles = spark.createDataFrame([(1, "2021-01-01", "F", 5.0)], "seq long, date string, symbol string, price double")
    frame = prepare(history, settles, freq="D").frame
    assert [r.level for r in frame.where("kind = 'chem'").orderBy("step").collect()] == [None, 1.0, 1.0, 2.0]


def test_reconcile_finds_months_that_changed(spark):
    lines = spark.createDataFrame([(3, f"I{i}", 1, "OIL-55", "DRUM 55", 1.0, 55.0 * p) for i, p in enumerate((1, 3, 2))],
                                  "doc_type int, doc_no string, line_seq long, item string, uom string, qty double, revenue double")
    lines = lines.select("*", F.lit("MAIN").alias("location"), F.lit(None).cast("decimal(19,5)").alias("list_price"))
    lines = lines.withColumns({c: F.col(c).cast("decimal(19,5)") for c in ("qty", "revenue")})
    headers = spark.createDataFrame(
        [(3, "I0", dt.date(2020, 1, 5), dt.datetime(2020, 1, 5)), (3, "I1", dt.date(2020, 1, 9), dt.datetime(2020, 3, 1)),
         (3, "I2", dt.date(2020, 2, 9), dt.datetime(2020, 2, 9))], "doc_type int, doc_no string, doc_date date, posted_at timestamp")
    history = spark.createDataFrame([(dt.date(2020, 1, 31), "OIL-55", 1.0), (dt.date(2020, 2, 29), "GONE", 4.0)], sales.PRICE_SCHEMA)
    got = {(r.date.month, r.symbol): (r.exported, r.current, r.status, r.lines, r.late_lines) for r in sales.reconcile(history, lines, headers).collect()}
    assert got == {(1, "OIL-55"): (1.0, 2.0, "changed", 2, 1), (2, "OIL-55"): (None, 2.0, "not exported", 1, 0),
                   (2, "GONE"): (4.0, None, "no invoices", 0, 0)}


def test_test_rows_never_judge_a_model_they_taught():
    rows = pd.DataFrame({"symbol": "C", "step": [0, 1], "date": pd.to_datetime(["2020-01-01", "2020-01-02"]),
                         "features": [np.array([1.0]), np.array([2.0])], "y": [0.1, 0.2], "horizon_steps": 2, "chunk": 200})
    out = training._train_group(rows).iloc[0]
    assert pd.isna(out["r2"]) and pd.isna(out["mae"]) and out["t"] > 0


def test_the_training_stream_does_not_depend_on_batches(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(450, 2))
    start = dt.datetime(2020, 1, 1)
    rows = spark.createDataFrame(
        [("C", i, start + dt.timedelta(days=i), [float(v) for v in x[i]], float(0.05 * x[i, 0])) for i in range(450)],
        "symbol string, step int, date timestamp_ntz, features array<double>, y double")
    targets = spark.createDataFrame([("C", 2, 1, 10)], "symbol string, lags int, horizon_steps int, step int")
    names = spark.createDataFrame([("C", ["a", "b"], 2)], "symbol string, feature_names array<string>, n_features int")
    found = []
    for run, cuts in (("whole", [450]), ("parts", [3, 150, 450])):
        store, before = ModelStore(spark, f"{tmp_path}/{run}/models"), 0
        for cut in cuts:  # the stream stops after each part and starts again
            append_feature_rows(rows.where((F.col("step") >= before) & (F.col("step") < cut)), f"{tmp_path}/{run}/rows")
            latest = run_training_stream(spark, f"{tmp_path}/{run}/rows", targets, names, store, f"{tmp_path}/{run}/checkpoint")
            before = cut
        found.append(latest.first())
    assert found[0]["t"] == found[1]["t"] and np.allclose(found[0]["coef"], found[1]["coef"])


def test_a_batch_reads_its_rows_and_those_that_wait(spark, tmp_path):
    start = dt.datetime(2020, 1, 1)
    rows = [(s, i, start + dt.timedelta(days=i), [float(i % 7)], float(i % 5)) for s, n in (("early", 250), ("late", 60)) for i in range(n)]
    rows = spark.createDataFrame(rows, "symbol string, step int, date timestamp_ntz, features array<double>, y double")
    targets = spark.createDataFrame([("early", 2, 1, 10), ("late", 2, 1, 10)], "symbol string, lags int, horizon_steps int, step int")
    names = spark.createDataFrame([("early", ["a"], 1), ("late", ["a"], 1)], "symbol string, feature_names array<string>, n_features int")
    for low in range(0, 250, 50):
        append_feature_rows(rows.where(F.col("step").between(low, low + 49)).coalesce(1), f"{tmp_path}/rows")
    store = ModelStore(spark, f"{tmp_path}/models")
    latest = run_training_stream(spark, f"{tmp_path}/rows", targets, names, store, f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    assert [r["symbol"] for r in latest.collect()] == ["early"] and store.read().count() == 2  # fitted, then continued
    waiting = {n: spark.read.parquet(f"{tmp_path}/checkpoint/waiting/{n.name}") for n in (tmp_path / "checkpoint" / "waiting").iterdir() if n.is_dir()}
    assert len(waiting) == 2  # the last batch and the one before it
    last = waiting[max(waiting)]
    assert last.count() == 60 and [r[0] for r in last.select("symbol").distinct().collect()] == ["late"]


def test_continued_models_learn_each_row_once(spark, tables_small, tmp_path):
    panel = jobs._panel(spark, tables_small)
    store = ModelStore(spark, f"{tmp_path}/models", seed=spark.read.parquet(f"{tables_small}/saved_models.parquet"))
    targets = jobs._targets(spark, tables_small, panel)
    first = training.continue_and_save(panel, targets, store, f"{tmp_path}/1")
    old = {r.symbol: r.version for r in latest_models(spark.read.parquet(f"{tables_small}/saved_models.parquet")).collect()}
    assert first.count() and all(r.version == old.get(r.symbol, 0) + 1 for r in first.collect())
    assert training.continue_and_save(panel, targets, store, f"{tmp_path}/2").count() == 0


def test_a_second_refresh_learns_nothing_and_forecasts_the_same(spark, tables_small, tmp_path):
    read = lambda name: spark.read.parquet(f"{tables_small}/{name}.parquet")
    tables = [read(t) for t in ("invoice_lines", "invoice_headers", "price_history", "futures_settles", "train_targets", "saved_models")]
    first, second = ({r.symbol: r for r in refresh.refresh_and_forecast(
        spark, *tables, f"{tmp_path}/{run}", models_path=f"{tmp_path}/models").collect()} for run in (1, 2))
    assert first and first.keys() == second.keys() and any(r.rows_learned for r in first.values())
    for symbol, r in second.items():
        assert r.resumed and r.rows_learned == 0
        assert (r.version, r.trained_through, r.step, r.predicted_next_return) == (
            first[symbol].version, first[symbol].trained_through, first[symbol].step, first[symbol].predicted_next_return)


def test_walking_forward_never_uses_a_return_before_it_is_known(spark):
    rng = np.random.default_rng(5)
    steps, x, y = [0, 1, 2, 5, 6, 7, 9], rng.normal(size=(7, 2)), rng.normal(size=7)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = spark.createDataFrame([("C", s, day(s), x[i].tolist(), float(y[i])) for i, s in enumerate(steps)],
                                 "symbol string, step int, date timestamp_ntz, features array<double>, y double")
    model = ("C", 3, [0.1, 0.2], [2.0, 0.5], [0.3, -0.1], 0.05, 40, day(0), 2)
    models = spark.createDataFrame([model], "symbol string, version long, mean array<double>, scale array<double>, coef array<double>, "
                                            "intercept double, t long, trained_through timestamp_ntz, horizon_steps int")
    z, errors = (x - [0.1, 0.2]) / [2.0, 0.5], []
    for i in range(1, 7):
        known = [k for k in range(1, 7) if steps[k] <= steps[i] - 2]
        fresh = sgd.LinearModel(np.array([0.3, -0.1]), 0.05, 40)
        sgd.learn_rows(fresh, z[known], y[known])
        errors.append(y[i] - fresh.predict(z[i]))
    got = training.walk_forward(rows, models).first()
    assert (got.version, got.rows, got.first_date, got.last_date) == (3, 6, day(1), day(9))
    assert got.mae == pytest.approx(np.abs(errors).mean()) and got.zero_mae == pytest.approx(np.abs(y[1:]).mean())
    assert got.r2 == pytest.approx(1 - np.square(errors).sum() / np.square(y[1:] - y[1:].mean()).sum())


def test_horizons_find_the_calendar_that_fits(spark):
    targets = spark.createDataFrame(
        [("a", "14D", 2, 1), ("b", "48h", 2, 1), ("c", "36h", 3, 1), ("d", "90min", 2, 1), ("e", "1D", 1, 1), ("f", "1D", 2, 0), ("g", "soon", 2, 1)],
        "symbol string, horizon string, lags int, step int")
    assert {r.symbol: (r.freq, r.horizon_steps) for r in training.fitting_calendars(targets).collect()} == {
        "a": ("W", 2), "b": ("D", 2), "c": ("h", 36)}


def test_features_count_the_steps_of_their_own_calendar(spark):
    start = dt.date(2021, 1, 1)
    price = lambda n, k: float(10 + (n * k) % 7)
    history = spark.createDataFrame([(start + dt.timedelta(days=n), "C", price(n, 3)) for n in range(12)], "date date, symbol string, price double")
    settles = spark.createDataFrame([(n, str(start + dt.timedelta(days=n)), "F", price(n, 2)) for n in range(12)],
                                    "seq long, date string, symbol string, price double")
    targets = spark.createDataFrame([("C", "48h", 2, 1), ("unknown", "36h", 2, 1)], "symbol string, horizon string, lags int, step int")
    rows = training.features_on_fitting_calendars(
        targets, lambda freq, symbols: prepare(history, settles, freq=freq, align="asof", only=symbols)).collect()
    ret = lambda n: np.log(price(n, 3) / price(n - 1, 3))
    assert sorted(r.step for r in rows) == list(range(3, 10)) and {(r.freq, r.horizon_steps) for r in rows} == {("D", 2)}
    for r in rows:
        assert r.y == pytest.approx(ret(r.step + 2)) and r.features[:2] == pytest.approx([ret(r.step - 1), ret(r.step - 2)])
