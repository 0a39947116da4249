"""Streams fed in pieces, stopped and restarted from their checkpoint, end equal to the
batch jobs over the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows
from pricelink.plans import sales
from pricelink.plans.refresh import refresh_panel
from pricelink.plans.training import compatible_models, predict_next
from pricelink.sources.feeds import daily_last_price, parse_price_feed
from pricelink.sources.model_store import latest_models
from pricelink.streaming import upsert
from pricelink.streaming.forecasts import run_forecasts
from pricelink.streaming.monthly import headers_by_document, run_monthly_prices, run_price_export
from pricelink.streaming.settles import run_last_settle


def _split(spark, src, folder, pieces, order_col):
    """Write ``src`` as ``pieces`` Parquet files under ``folder`` in order of ``order_col``."""
    df = spark.read.parquet(src)
    bounds = df.approxQuantile(order_col, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"piece{i}")
        part.write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, pieces, landing):
    """Move prepared pieces into the watched folder one at a time (as new files)."""
    for p in pieces:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
        yield


def test_last_settle_stream_with_restart_equals_batch(spark, tables_small):
    work = tempfile.mkdtemp()
    src = os.path.join(tables_small, "futures_settles.parquet")
    pieces = _split(spark, src, os.path.join(work, "pieces"), 3, "seq")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    feed = _feed(spark, pieces, landing)
    next(feed)
    run_last_settle(spark, landing, f"{work}/table", f"{work}/ckpt")
    next(feed)
    next(feed)
    got = run_last_settle(spark, landing, f"{work}/table", f"{work}/ckpt")  # restart from the checkpoint
    want = daily_last_price(parse_price_feed(spark.read.parquet(src))).toPandas()
    assert_same_rows(got, want, ["ts", "symbol"])


def test_monthly_price_stream_and_export_stream_equal_batch(spark, tables_small):
    work = tempfile.mkdtemp()
    src = os.path.join(tables_small, "invoice_lines.parquet")
    headers = spark.read.parquet(os.path.join(tables_small, "invoice_headers.parquet"))
    history = spark.read.parquet(os.path.join(tables_small, "price_history.parquet"))
    pieces = _split(spark, src, os.path.join(work, "pieces"), 2, "line_seq")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    feed = _feed(spark, pieces, landing)
    next(feed)
    run_monthly_prices(spark, landing, headers, f"{work}/m_table", f"{work}/m_ckpt")
    run_price_export(spark, landing, headers, history, f"{work}/e_table", f"{work}/e_ckpt")
    next(feed)
    got = run_monthly_prices(spark, landing, headers, f"{work}/m_table", f"{work}/m_ckpt")
    lines = spark.read.parquet(src)
    assert_same_rows(got, sales.realized_monthly_prices(lines, headers).toPandas(), ["date", "symbol"])
    exported = run_price_export(spark, landing, headers, history, f"{work}/e_table", f"{work}/e_ckpt")
    merged, _ = sales.incremental_prices(history, lines, headers)
    assert_same_rows(exported, merged.toPandas(), ["date", "symbol"])


def test_forecasts_from_streams_equal_a_fresh_computation(spark, tables_small, tmp_path):
    read = lambda name: spark.read.parquet(f"{tables_small}/{name}.parquet")
    headers, history, models = read("invoice_headers"), read("price_history"), read("saved_models")
    feeds = []
    for name, order in (("invoice_lines", "line_seq"), ("futures_settles", "seq")):
        pieces = _split(spark, f"{tables_small}/{name}.parquet", f"{tmp_path}/pieces_{name}", 2, order)
        os.makedirs(f"{tmp_path}/{name}")
        feeds.append(_feed(spark, pieces[::-1], f"{tmp_path}/{name}"))  # the newest rows arrive first
    run = lambda saved: run_forecasts(spark, f"{tmp_path}/invoice_lines", f"{tmp_path}/futures_settles", headers, history, saved, f"{tmp_path}/run")
    for feed in feeds:
        next(feed)
    run(models)
    for feed in feeds:
        next(feed)
    got = run(models)
    panel = refresh_panel(spark, read("invoice_lines"), headers, history, read("futures_settles"), f"{tmp_path}/batch", align="asof").panel
    fitting = compatible_models(panel, latest_models(models))
    want = predict_next(panel, fitting).join(fitting.select("symbol", "version"), "symbol").toPandas()
    assert len(want) > 1
    assert_same_rows(got, want, ["symbol"])
    # A newer model of other features can't forecast, so its product's forecast goes.
    gone = want["symbol"][0]
    other = latest_models(models).where(F.col("symbol") == gone).withColumn("version", F.lit(99).cast("bigint")).withColumn("feature_names", F.array(F.lit("other")))
    assert {r.symbol for r in run(models.unionByName(other, allowMissingColumns=True)).collect()} == set(want["symbol"]) - {gone}


def test_a_batch_moves_its_own_lines_alone(spark, tables_small, tmp_path):
    headers = headers_by_document(spark.read.parquet(f"{tables_small}/invoice_headers.parquet"), "headers_of_a_test", f"{tmp_path}/headers")
    lines = spark.read.parquet(f"{tables_small}/invoice_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = sales.priced_invoice_lines(lines, headers)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(doc_type") == 1 and "Bucketed: true" in plan
        assert headers.count() == spark.read.parquet(f"{tables_small}/invoice_headers.parquet").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keyed_tables_are_merged_and_keep_the_last_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "MERGE_EVERY", 3)
    table, want = upsert.KeyedTable(spark, f"{tmp_path}/table", ["k"]), {}
    assert table.read() is None
    for batch in [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9]:  # the stream repeats batch 5, in which a merge took place
        want |= {batch % 4: batch, 100 + batch: batch}
        table.write(spark.createDataFrame([(batch % 4, batch), (100 + batch, batch)], "k int, v int"), batch)
        assert {r.k: r.v for r in table.read().collect()} == want
        assert {r.k: r.v for r in upsert.read_keyed(spark, f"{tmp_path}/table", ["k"]).collect()} == want
    folders = lambda path: sorted(n for n in os.listdir(path) if n.startswith("batch_id"))
    assert folders(f"{tmp_path}/table") == [f"batch_id={n}" for n in (6, 7, 8, 9)]
    assert folders(f"{tmp_path}/table_merged") == ["batch_id=5", "batch_id=8"]
    again = upsert.KeyedTable(spark, f"{tmp_path}/table", ["k"])
    for batch in (10, 11):  # a new run removes nothing of the earlier one
        again.write(spark.createDataFrame([(0, batch)], "k int, v int"), batch)
    assert {r.k: r.v for r in again.read().collect()} == want | {0: 11}
    assert folders(f"{tmp_path}/table_merged") == ["batch_id=11", "batch_id=5", "batch_id=8"]
