"""What becomes of input rows, how prices were revised, and significance among many tests, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pricelink.operators.significance import false_discovery_rate
from pricelink.plans import accounts, sales

DAY = dt.date.fromisoformat


@pytest.fixture(scope="module")
def headers(spark):
    rows = [(3, "A", "2020-01-10", "2020-01-12"), (3, "B", "2020-01-31", "2020-03-02"), (3, "C", "2020-02-01", "2020-01-15"),
            (2, "D", "2020-02-01", "2020-02-01"), (3, "E", "1900-01-01", "2020-02-01"), (3, "F", "2020-01-20", None)]
    return spark.createDataFrame([(t, n, DAY(d), p and dt.datetime.combine(DAY(p), dt.time(9))) for t, n, d, p in rows],
                                 "doc_type int, doc_no string, doc_date date, posted_at timestamp_ntz")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "doc_type int, doc_no string, line_seq long, item string, uom string, qty double, revenue double") \
        .selectExpr("doc_type", "doc_no", "line_seq", "item", "'MAIN' AS location", "uom", "cast(qty AS decimal(19,5)) AS qty",
                    "cast(revenue AS decimal(19,5)) AS revenue", "cast(null AS decimal(19,5)) AS list_price")


def test_every_row_has_one_outcome(spark, headers, tmp_path):
    lines = _lines(spark, [
        (3, "A", 1, "X", "DR55", 1.0, 1.5), (3, "A", 1, "X", "DR55", 1.0, 1.5),  # closed month, sent twice
        (3, "C", 1, "X", "DR55", 1.0, 2.0), (3, "C", 2, "Y02  ", None, 1.0, 4.0),  # used
        (3, "C", 3, "X", None, 1.0, 8.0), (3, "A", 4, "X", "EA", 1.0, 16.0),  # no gallons
        (2, "D", 1, "X", "DR55", 0.0, 32.0), (3, "C", 5, "X", "DR55", 0.0, 64.0), (3, "E", 1, "X", "EA", 1.0, 128.0),
        (2, "A", 1, "X", "DR55", 1.0, 256.0)])  # the invoice A is no order
    settles = spark.createDataFrame([
        (1, "2020-01-01", "F", 1.0), (2, " 2020-01-01T00:00:00Z", "F", 2.0), (3, "2020-01-01", "F", None), (4, "2020-01-01", "G", float("nan")),
        (5, "2021-02-30", "G", None), (6, "2020-01-01", "G", 0.0)], "seq long, date string, symbol string, price double")
    history = spark.createDataFrame([(DAY("2020-01-31"), "X", 1.0)], "date date, symbol string, price double")
    count = lambda h, out: {(r.source, r.outcome): (r.rows, None if r.revenue is None else float(r.revenue))
                            for r in accounts.account_for_rows(lines, headers, h, settles, f"{tmp_path}/{out}").collect()}
    want = {"closed month": (2, 3.0), "used": (2, 6.0), "no gallons": (2, 24.0), "not an invoice": (1, 32.0), "no quantity": (1, 64.0),
            "before cut-off": (1, 128.0), "no header": (1, 256.0)}
    settled = {("futures_settles", k): (n, None) for k, n in {"used": 2, "replaced": 1, "no price": 2, "unreadable date": 1}.items()}
    assert count(history, "closed") == {("invoice_lines", k): v for k, v in want.items()} | settled
    want["used"] = (4, 9.0)
    del want["closed month"]
    assert count(history.limit(0), "open") == {("invoice_lines", k): v for k, v in want.items()} | settled
    aside = spark.read.parquet(f"{tmp_path}/closed/invoice_lines")
    assert aside.columns == [*lines.columns, "outcome"]
    assert sorted((r.doc_no, r.line_seq, r.outcome) for r in aside.collect()) == [("A", 1, "no header"), ("A", 4, "no gallons"), ("C", 3, "no gallons")]
    assert sorted((r.seq, r.outcome) for r in spark.read.parquet(f"{tmp_path}/closed/futures_settles").collect()) == [
        (3, "no price"), (4, "no price"), (5, "unreadable date")]
    empty = accounts.account_for_rows(lines.limit(0), headers, history, settles.limit(0), f"{tmp_path}/empty")
    assert empty.collect() == []


def test_only_lines_to_repair_are_moved_whole(spark, headers):
    lines = _lines(spark, [(3, "A", 1, "X", "DR55", 1.0, 1.5), (3, "A", 2, "X", "EA", 1.0, 2.5), (3, "none", 3, "X", "DR55", 1.0, 3.5)])
    history = spark.createDataFrame([], "date date, symbol string, price double")
    judged, _ = accounts.line_outcomes(lines, headers, history)
    assert sorted((r.outcome, r.line and r.line.line_seq) for r in judged.collect()) == [("no gallons", 2), ("no header", None), ("used", None)]
    assert [(r.line_seq, r.outcome) for r in accounts.lines_without_header(lines, judged).collect()] == [(3, "no header")]


def test_prices_as_they_were_known(spark, headers):
    lines = _lines(spark, [(3, "A", 1, "X", "DR55", 1.0, 55.0), (3, "A", 1, "X", "DR55", 1.0, 55.0), (3, "B", 1, "X ", "DR55", 1.0, 220.0),
                           (3, "C", 1, "X", "DR55", 1.0, 55.0), (3, "F", 1, "Y", "DR55", 1.0, 110.0), (3, "B", 2, "X", "EA", 1.0, 1.0)])
    found = sorted(tuple(r) for r in sales.price_revisions(lines, headers).select("date", "symbol", "known_on", "price", "lines").collect())
    assert found == [
        (DAY("2020-01-31"), "X", DAY("2020-01-31"), 1.0, 2), (DAY("2020-01-31"), "X", DAY("2020-03-31"), 2.0, 3),  # B was posted in March
        (DAY("2020-01-31"), "Y", DAY("2020-01-31"), 2.0, 1),  # posted at an unknown time
        (DAY("2020-02-29"), "X", DAY("2020-02-29"), 1.0, 1)]  # posted before its month began


def test_false_discovery_rate_equals_its_definition(spark):
    rng = random.Random(5)
    ps = [rng.random() ** rng.choice([1, 1, 8, 60]) for _ in range(3000)] + [0.0, 0.0, 1.0, 0.001, 1e-300] + [0.25] * 500
    tests = spark.createDataFrame([(i, p) for i, p in enumerate(ps)] + [(-1, None)], "id int, p_value double")
    found = {r.id: r.q_value for r in false_discovery_rate(tests).collect()}
    order, least, want = sorted(range(len(ps)), key=lambda i: ps[i]), 1.0, {-1: None}
    for rank in range(len(ps), 0, -1):
        i = order[rank - 1]
        least = min(least, ps[i] * len(ps) / rank)
        want[i] = least
    assert found.keys() == want.keys() and found[-1] is None
    assert all(found[i] == pytest.approx(want[i], rel=1e-12) for i in range(len(ps)))
    assert false_discovery_rate(tests.limit(0)).collect() == []
