"""Summary tables checked against brute force over the full per-pair outputs, and the wide
panel layout checked by an exact round trip."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from pricelink.operators import correlation as corr
from pricelink.operators.causality import cointegration, granger_by_order, granger_min_p
from pricelink.operators.wide import to_wide
from pricelink.plans import linkage
from pricelink.plans.panel import prepare, read_panel, write_slices
from pricelink.sources.tables import read_table


def _panel(spark, tables):
    return prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_linkage_summary_equals_the_full_tables_joined(spark, tables_small):
    panel = _panel(spark, tables_small)
    got = [r.asDict() for r in linkage.linkage_summary(panel, 6, 5).collect()]
    pairs = linkage.whole_pairs(panel)
    top = corr.top_pairs(linkage.pearson(panel), 6).collect()
    spear = {(r.chem, r.future): r.spearman for r in linkage.spearman(panel).collect()}
    minp = {(r.chem, r.future): r for r in granger_min_p(granger_by_order(pairs, 5)).collect()}
    coint = {(r.chem, r.future): r for r in cointegration(pairs).collect()}
    assert [g["rank"] for g in got] == list(range(1, len(top) + 1))
    assert len(got) == min(6, len(top)) and len(got) > 0
    for g, t in zip(got, top):
        k = (t.chem, t.future)
        want = {"rank": t.rank, "chem": t.chem, "future": t.future, "pearson": t.pearson,
                "spearman": spear[k], "granger_min_p": minp[k].min_p, "granger_order": minp[k].best_order,
                "coint_p": coint[k].p_value, "coint_status": coint[k].status}
        assert list(g) == linkage.SUMMARY_COLUMNS
        for c in want:
            assert _same(g[c], want[c]), (c, g[c], want[c])


def test_wide_layout_reads_back_to_the_same_long_panel(spark, tables_small):
    panel = _panel(spark, tables_small)
    chem = panel.symbols("chem")
    out = os.path.join(tempfile.mkdtemp(prefix="wide-"), "wide")
    to_wide(panel.frame, chem, panel.fut_symbols).write.parquet(out)
    back = read_panel(spark, out, layout="wide", freq=panel.calendar.freq)
    cols = ["kind", "symbol", "step", "date", "level", "ret"]
    assert back.columns == cols
    want = panel.frame.select(*cols)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_wide_layout_keeps_symbols_with_underscores_and_null_cells(spark):
    import datetime as dt
    # made-up two-day panel: one chemical symbol holds an underscore, one cell is empty
    rows = [("chem", "A_1", 0, dt.datetime(2024, 1, 1), None, None),
            ("chem", "A_1", 1, dt.datetime(2024, 1, 2), 2.0, None),
            ("fut", "F", 0, dt.datetime(2024, 1, 1), 1.0, None),
            ("fut", "F", 1, dt.datetime(2024, 1, 2), 1.5, math.log(1.5))]
    long = spark.createDataFrame(rows, "kind string, symbol string, step int, date timestamp_ntz, level double, ret double")
    out = os.path.join(tempfile.mkdtemp(prefix="wide-"), "wide")
    to_wide(long, ["A_1"], ["F"]).write.parquet(out)
    back = read_panel(spark, out, layout="wide", freq="B")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@pytest.mark.parametrize("width", [100, 3])
def test_slices_of_the_wide_export_read_back_whole(spark, tables_small, tmp_path, width):
    panel = _panel(spark, tables_small)
    slices = write_slices(panel, str(tmp_path), width)
    series = spark.read.parquet(f"{tmp_path}/series").orderBy("slice", "position").collect()
    names = sorted([("chem", s) for s in panel.symbols("chem")] + [("fut", s) for s in panel.fut_symbols])
    assert [(r.slice, r.position, r.kind, r.symbol) for r in series] == [(i // width, i % width, *n) for i, n in enumerate(names)]
    assert slices.count() == panel.calendar.n_steps * -(-len(names) // width) and len(slices.columns) == 2 + 2 * width
    back, want = read_panel(spark, str(tmp_path), layout="slices"), panel.frame
    assert back.columns == want.columns and back.count() == want.count() and back.exceptAll(want).count() == 0


class _Conf:
    def get(self, key, default=None):
        return default

    def set(self, key, value):
        raise AssertionError("a cluster session must not be given a local folder")


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        raise AssertionError("a cluster session must not be given a local folder")


class _Session:
    # stands in for a session on a cluster master with no checkpoint folder configured
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_a_cluster_session_without_a_shared_folder_is_refused():
    import pytest

    from pricelink.config import work_root

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(_Session("spark://master:7077"))


def test_targets_overview_counts_the_feature_rows_of_every_target(spark, tables_small):
    from pricelink.plans import training

    panel = _panel(spark, tables_small)
    targets = read_table(spark, tables_small, "train_targets")
    got = {r.symbol: r for r in training.targets_overview(targets, panel).collect()}
    checked = {r.symbol: r for r in training.check_targets(targets, panel).collect()}
    assert set(got) == {r.symbol for r in targets.select("symbol").collect()}
    rows = training.build_features(panel, training.valid_targets(targets, panel)).collect()
    for sym, r in got.items():
        mine = [x for x in rows if x.symbol == sym]
        assert r.feature_rows == len(mine)
        assert r.valid == (checked[sym].valid and len(mine) > 0)
        assert (r.reason is None) == r.valid
        if mine:
            assert (r.first_step, r.last_step) == (min(x.step for x in mine), max(x.step for x in mine))
        else:
            assert r.first_step is None and r.last_step is None
        if not checked[sym].known:
            assert r.reason == "unknown symbol"
