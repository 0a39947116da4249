"""Linkage stage: how each chemical's returns relate to each futures contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.operators import correlation as corr
from pricelink.operators.moments import correlation, lagged_moments
from pricelink.operators.pairs import pair_series, whole_series
from pricelink.operators.significance import false_discovery_rate
from pricelink.plans.panel import Panel, panel_cte_sql


def _n_fut(panel: Panel) -> int:
    return len(panel.fut_symbols)


def rolling(panel: Panel, top: DataFrame, n: int, window: int) -> DataFrame:
    """Trailing correlation of the pairs in ``top``, ``n`` at most.  Their names are fetched first, so
    that no other series is read."""
    chosen = [(r["chem"], r["future"]) for r in top.select("chem", "future").limit(n).collect()]
    only = top.sparkSession.createDataFrame(chosen, "chem string, future string")
    pairs = pair_series(panel.frame, _n_fut(panel), panel.calendar.n_steps, only=chosen)
    return corr.rolling_correlation(pairs, only, window, n)


def whole_pairs(panel: Panel, value: str = "ret") -> DataFrame:
    """Every (chem, future) pair as one row with both whole series."""
    return whole_series(panel.frame, panel.fut_symbols, panel.calendar.n_steps, value)


def pearson(panel: Panel) -> DataFrame:
    """``chem, future, n_obs, pearson`` from pair moments (see :mod:`pricelink.operators.moments`)."""
    m = lagged_moments(panel.frame, [0], _n_fut(panel), panel.calendar.n_steps)
    return m.select("chem", "future", F.col("n").alias("n_obs"), correlation(m).alias("pearson"))


def spearman(panel: Panel) -> DataFrame:
    return corr.spearman_by_pair(whole_pairs(panel))


def lead_lag(panel: Panel, max_lag: int = 10) -> DataFrame:
    """``chem, future, lag, n_obs, corr`` for lags -max_lag..max_lag, every pair."""
    lags = list(range(-max_lag, max_lag + 1))
    m = lagged_moments(panel.frame, lags, _n_fut(panel), panel.calendar.n_steps)
    return m.select("chem", "future", F.col("lag").cast("int").alias("lag"), F.col("n").alias("n_obs"),
                    correlation(m).alias("corr"))


def rolling_top_pairs(panel: Panel, n: int = 6, window: int = 60) -> DataFrame:
    """Trailing correlation series of the ``n`` most linked pairs, with step dates."""
    rolled = rolling(panel, corr.top_pairs(pearson(panel), n), n, window)
    return rolled.select("chem", "future", "step",
                         panel.calendar.date_of(F.col("step")).alias("date"), "corr")


SUMMARY_COLUMNS = ["rank", "chem", "future", "pearson", "spearman", "granger_min_p", "granger_order",
                   "coint_p", "coint_status"]


def summarize(top: DataFrame, spearman: DataFrame, min_p: DataFrame, coint: DataFrame, n: int) -> DataFrame:
    """One row per ranked pair of ``top`` (at most ``n`` rows, ``rank, chem, future,
    pearson``) with its Spearman correlation, smallest Granger p-value and the order reaching
    it, and its cointegration p-value and status, in rank order.

    The statistics tables may cover every pair; each is first cut to the top pairs by a
    semi-join against the broadcast top list, so only ``n`` rows per table meet in the joins.
    """
    keys = ["chem", "future"]
    chosen = broadcast_if(top.select(*keys), n)

    def only_top(df: DataFrame, *cols) -> DataFrame:
        return df.join(chosen, keys, "left_semi").select(*keys, *cols)

    out = (top.join(only_top(spearman, "spearman"), keys, "left")
           .join(only_top(min_p, F.col("min_p").alias("granger_min_p"), F.col("best_order").alias("granger_order")),
                 keys, "left")
           .join(only_top(coint, F.col("p_value").alias("coint_p"), F.col("status").alias("coint_status")),
                 keys, "left"))
    return out.select(*SUMMARY_COLUMNS).orderBy("rank")


def linkage_summary(panel: Panel, n: int = 6, max_lag: int = 5) -> DataFrame:
    """The ``n`` most linked pairs by absolute Pearson correlation, each with its signed
    Pearson and Spearman correlations, Granger minimum p-value (orders 1 to ``max_lag``)
    and Engle-Granger p-value on returns: the headline table of the linkage analysis.

    Pearson runs over every pair; the rank correlation and both regression tests run only
    on the top pairs' series.  The top list is a bounded ``n``-row list, so it is fetched
    once and reused by every branch instead of being recomputed per join.
    """
    from pricelink.operators.causality import cointegration as coint
    from pricelink.operators.causality import granger_by_order, granger_min_p

    ranked = corr.top_pairs(pearson(panel), n)
    top = panel.frame.sparkSession.createDataFrame(ranked.collect(), ranked.schema)
    pairs = whole_pairs(panel).join(broadcast_if(top.select("chem", "future"), n), ["chem", "future"], "left_semi")
    return summarize(top, corr.spearman_by_pair(pairs), granger_min_p(granger_by_order(pairs, max_lag)),
                     coint(pairs), n)


# Reference SQL (DuckDB dialect) for the pair statistics, on top of the panel CTEs.
def _pairs_sql(cte: str) -> str:
    return "WITH " + cte + r""",
c AS (SELECT symbol AS chem, step, ret AS y FROM panel WHERE kind = 'chem'),
f AS (SELECT symbol AS future, step, ret AS x FROM panel WHERE kind = 'fut'),
pairs AS (SELECT c.chem, f.future, c.step, c.y, f.x FROM c JOIN f ON c.step = f.step)"""


_PEARSON_SELECT = r"""
SELECT chem, future, regr_count(y, x) AS n_obs,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS pearson
FROM pairs GROUP BY chem, future"""

PEARSON_BY_PAIR_SQL = _pairs_sql(panel_cte_sql()) + _PEARSON_SELECT
MONTHLY_PEARSON_BY_PAIR_SQL = _pairs_sql(panel_cte_sql(freq="ME", align="asof")) + _PEARSON_SELECT

SPEARMAN_BY_PAIR_SQL = _pairs_sql(panel_cte_sql()) + r""",
joint AS (SELECT * FROM pairs WHERE y IS NOT NULL AND x IS NOT NULL),
ranked AS (
  SELECT chem, future,
    (rank() OVER (PARTITION BY chem, future ORDER BY y)
     + count(*) OVER (PARTITION BY chem, future ORDER BY y RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS ry,
    (rank() OVER (PARTITION BY chem, future ORDER BY x)
     + count(*) OVER (PARTITION BY chem, future ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS rx
  FROM joint
),
stats AS (
  SELECT chem, future, CASE WHEN regr_sxx(ry, rx) > 0 AND regr_syy(ry, rx) > 0
    THEN regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END AS spearman
  FROM ranked GROUP BY chem, future
)
SELECT p.chem, p.future, regr_count(p.y, p.x) AS n_obs, any_value(s.spearman) AS spearman
FROM pairs p LEFT JOIN stats s ON s.chem = p.chem AND s.future = p.future
GROUP BY p.chem, p.future"""

LEAD_LAG_CORRELATION_SQL = "WITH " + panel_cte_sql() + r""",
c AS (SELECT symbol AS chem, step, ret AS y FROM panel WHERE kind = 'chem'),
f AS (SELECT symbol AS future, step, ret AS x FROM panel WHERE kind = 'fut'),
lags AS (SELECT CAST(k AS INTEGER) AS lag FROM range(-10, 11) t(k)),
grid AS (SELECT DISTINCT c.chem, f.future, lags.lag FROM c, f, lags WHERE c.step = 0 AND f.step = 0),
agg AS (
  SELECT c.chem, f.future, lags.lag, regr_count(c.y, f.x) AS n_obs,
    CASE WHEN regr_sxx(c.y, f.x) > 0 AND regr_syy(c.y, f.x) > 0
         THEN regr_sxy(c.y, f.x) / sqrt(regr_sxx(c.y, f.x) * regr_syy(c.y, f.x)) END AS corr
  FROM c CROSS JOIN lags JOIN f ON f.step = c.step + lags.lag
  GROUP BY ALL
)
SELECT g.chem, g.future, g.lag, coalesce(a.n_obs, 0) AS n_obs, a.corr
FROM grid g LEFT JOIN agg a ON a.chem = g.chem AND a.future = g.future AND a.lag = g.lag"""

PEAK_LEAD_LAG_SQL = "WITH ll AS (" + LEAD_LAG_CORRELATION_SQL + r""")
SELECT chem, future, lag, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY chem, future ORDER BY abs(corr) DESC, abs(lag), lag) AS rn
  FROM ll WHERE corr IS NOT NULL)
WHERE rn = 1"""

TOP_LINKED_PAIRS_SQL = "WITH p AS (" + PEARSON_BY_PAIR_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY abs(pearson) DESC, chem, future) AS INTEGER) AS rank, chem, future, pearson
FROM p WHERE pearson IS NOT NULL ORDER BY abs(pearson) DESC, chem, future LIMIT 6"""

TOP_FUTURES_PER_TARGET_SQL = "WITH p AS (" + PEARSON_BY_PAIR_SQL + r""")
SELECT chem, rank, future, pearson FROM (
  SELECT chem, CAST(row_number() OVER (PARTITION BY chem ORDER BY abs(pearson) DESC, future) AS INTEGER) AS rank,
    future, pearson FROM p WHERE pearson IS NOT NULL)
WHERE rank <= 3"""

ROLLING_CORRELATION_TOP_PAIRS_SQL = _pairs_sql(panel_cte_sql()) + r""",
pearson AS (""" + _PEARSON_SELECT + r"""),
top AS (SELECT chem, future FROM pearson WHERE pearson IS NOT NULL
        ORDER BY abs(pearson) DESC, chem, future LIMIT 6),
sel AS (SELECT p.* FROM pairs p JOIN top t ON t.chem = p.chem AND t.future = p.future),
win AS (
  SELECT chem, future, step,
    regr_count(y, x) OVER w AS n, regr_sxx(y, x) OVER w AS sxx, regr_syy(y, x) OVER w AS syy,
    regr_sxy(y, x) OVER w AS sxy
  FROM sel WINDOW w AS (PARTITION BY chem, future ORDER BY step ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT w.chem, w.future, w.step, k.date,
  CASE WHEN n = 60 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM win w JOIN calendar k ON k.step = w.step"""


def granger(panel: Panel, max_lag: int = 5) -> DataFrame:
    from pricelink.operators.causality import granger_by_order
    return granger_by_order(whole_pairs(panel), max_lag)


def leading_futures(panel: Panel, staging: str, max_lag: int = 5) -> DataFrame:
    """``chem, future, n_obs, best_order, p_value, q_value``: which futures' returns come before a product's.

    ``p_value`` is the smallest over lag orders 1 to ``max_lag``, corrected for trying that many; ``q_value`` also
    corrects for testing every pair.  The tests are written to ``staging`` first, so they run once.
    """
    p = F.col("p_value")
    best = granger(panel, max_lag).groupBy("chem", "future").agg(
        F.max(F.col("n_obs") + F.col("lag_order")).alias("n_obs"), F.min(F.when(p.isNotNull(), F.struct("p_value", "lag_order"))).alias("best"))
    corrected = F.when(F.col("best").isNotNull(), F.least(F.col("best.p_value") * max_lag, F.lit(1.0)))
    tests = best.select("chem", "future", "n_obs", F.col("best.lag_order").alias("best_order"), corrected.alias("p_value"))
    tests.write.parquet(staging)
    return false_discovery_rate(tests.sparkSession.read.schema(tests.schema).parquet(staging))


def cointegration(panel: Panel, on: str = "ret") -> DataFrame:
    """Engle-Granger test per pair on returns (``ret``, as the analysis runs it) or on
    filled price levels (``level``, the form the test is meant for)."""
    from pricelink.operators.causality import cointegration as coint
    return coint(whole_pairs(panel, value=on))
