"""Pair moments for correlations at many lags, grown with price changes rather than steps.

Correlating chemical returns y with futures returns x at lag k needs, over the joint steps
J = {t : y(t) and x(t+k) both present}: n, sum x, sum x^2, sum y, sum y^2, sum xy.

* Terms in y vanish where y(t) = 0, and chemical prices are monthly figures filled onto a
  daily calendar, so most y(t) are exactly 0.  sum y, sum y^2 and sum xy therefore come from
  a join of only the non-zero chemical returns with the futures rows.
* n, sum x and sum x^2 depend only on where y is present: its runs of consecutive present
  steps [a, b].  Per future, prefix sums P(s) of count, x and x^2 give each run's share as
  P(b + k) - P(a - 1 + k), so each run costs two lookups per future and lag.

Both parts are equi-joins against the futures side (futures x steps x lags) followed by grouped
sums, so the work grows with the number of price changes and runs instead of with every calendar
step.  The futures side is broadcast up to a bound and shuffled beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.config import BROADCAST_MAX_ROWS
from pricelink.operators.joins import join_spread

MOMENT_KEYS = ["chem", "future", "lag"]
SPREAD_ROWS = 10_000  # chemical rows of one step in a task; each meets every future at every lag


def _runs(chem: DataFrame) -> DataFrame:
    """Runs of consecutive steps with a present return: ``chem, a, b``."""
    present = chem.where(F.col("y").isNotNull())
    w = Window.partitionBy("chem").orderBy("step")
    island = present.select("chem", "step", (F.col("step") - F.row_number().over(w)).alias("island"))
    return island.groupBy("chem", "island").agg(F.min("step").alias("a"), F.max("step").alias("b")).drop("island")


def _prefix(fut: DataFrame, n_steps: int, max_lag: int) -> DataFrame:
    """``future, s, c0, c1, c2``: count, sum and sum of squares of present x at steps <= s,
    for s from -max_lag-1 (all zero) to n_steps-1+max_lag (the totals)."""
    w = Window.partitionBy("future").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    xs = fut.select("future", F.col("step").alias("s"), "x")
    inside = xs.select("future", "s",
                       F.count("x").over(w).cast("double").alias("c0"),
                       F.coalesce(F.sum("x").over(w), F.lit(0.0)).alias("c1"),
                       F.coalesce(F.sum(F.col("x") * F.col("x")).over(w), F.lit(0.0)).alias("c2"))
    before = (inside.where(F.col("s") == 0)
              .select("future", F.explode(F.sequence(F.lit(-max_lag - 1), F.lit(-1))).alias("s"))
              .select("future", "s", F.lit(0.0).alias("c0"), F.lit(0.0).alias("c1"), F.lit(0.0).alias("c2")))
    after = (inside.where(F.col("s") == n_steps - 1)
             .select("future", "c0", "c1", "c2",
                     F.explode(F.sequence(F.lit(n_steps), F.lit(n_steps + max_lag))).alias("s"))
             .select("future", "s", "c0", "c1", "c2"))
    return inside.unionByName(before).unionByName(after)


def _meet(chem: DataFrame, fut: DataFrame, n: int) -> DataFrame:
    """The chemical rows joined with the ``n`` futures rows of the same ``key``.  Most products' runs end with the
    calendar and their prices change at month ends, so in a shuffle a few keys are spread over many tasks."""
    if n <= BROADCAST_MAX_ROWS:
        return chem.join(F.broadcast(fut), "key")
    return join_spread(chem, fut, ["key"], "chem", SPREAD_ROWS)


def lagged_moments(panel: DataFrame, lags: list[int], n_fut: int, n_steps: int, value: str = "ret") -> DataFrame:
    """``chem, future, lag, n, sx, sxx, sy, syy, sxy, nz, ymin, ymax`` for every chemical,
    future and lag in ``lags`` (raw sums over the joint steps; ``nz`` counts joint steps
    with y != 0 and ``ymin``/``ymax`` range over those)."""
    max_lag = max(abs(k) for k in lags)
    chem = (panel.where(F.col("kind") == "chem")
            .select(F.col("symbol").alias("chem"), "step", F.col(value).alias("y")))
    fut = (panel.where(F.col("kind") == "fut")
           .select(F.col("symbol").alias("future"), "step", F.col(value).alias("x")))
    lag_col = F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")

    # n, sum x, sum x^2 from run endpoints; every chemical also contributes one row of weight
    # zero so that it meets every future and lag even when it has no run at all.
    runs = _runs(chem)
    ends = runs.select("chem", F.explode(F.array(
        F.struct((F.col("b")).alias("key"), F.lit(1.0).alias("w")),
        F.struct((F.col("a") - 1).alias("key"), F.lit(-1.0).alias("w")))).alias("e")).select("chem", "e.*")
    anchor = chem.where(F.col("step") == 0).select("chem", F.lit(-1).alias("key"), F.lit(0.0).alias("w"))
    ends = ends.unionByName(anchor)
    prefix = (_prefix(fut, n_steps, max_lag).select("future", "s", "c0", "c1", "c2", lag_col)
              .select("future", "lag", (F.col("s") - F.col("lag")).alias("key"), "c0", "c1", "c2"))
    counts = _meet(ends, prefix, n_fut * (n_steps + 2 * max_lag + 2) * len(lags)).groupBy(*MOMENT_KEYS).agg(
        F.sum(F.col("w") * F.col("c0")).alias("n"),
        F.sum(F.col("w") * F.col("c1")).alias("sx"),
        F.sum(F.col("w") * F.col("c2")).alias("sxx"))

    # sums involving y from the non-zero chemical returns only
    moves = chem.where(F.col("y").isNotNull() & (F.col("y") != 0)).select("chem", F.col("step").alias("key"), "y")
    shifted = (fut.where(F.col("x").isNotNull()).select("future", "step", "x", lag_col)
               .select("future", "lag", (F.col("step") - F.col("lag")).alias("key"), "x"))
    ysums = _meet(moves, shifted, n_fut * n_steps * len(lags)).groupBy(*MOMENT_KEYS).agg(
        F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.count(F.lit(1)).alias("nz"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"))

    zero = F.lit(0.0)
    return counts.join(ysums, MOMENT_KEYS, "left").select(
        *MOMENT_KEYS, F.col("n").cast("bigint").alias("n"), "sx", "sxx",
        F.coalesce("sy", zero).alias("sy"), F.coalesce("syy", zero).alias("syy"),
        F.coalesce("sxy", zero).alias("sxy"), F.coalesce("nz", F.lit(0).cast("bigint")).alias("nz"),
        "ymin", "ymax")


# Relative size below which a centred sum of squares counts as zero: the series is constant
# over the joint steps and the raw sums only differ by rounding.
CONSTANT_TOLERANCE = 1e-12


def correlation(m: DataFrame) -> Column:
    """Pearson correlation from :func:`lagged_moments` columns; NULL when n < 2 or either
    side is constant over the joint steps (never NaN, never a division error)."""
    n = F.col("n").cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    y_const = (F.col("nz") == 0) | ((F.col("nz") == F.col("n")) & (F.col("ymin") == F.col("ymax")))
    x_const = cxx <= F.lit(CONSTANT_TOLERANCE) * F.col("sxx")
    ok = (F.col("n") >= 2) & ~y_const & ~x_const & (cyy > 0)
    return F.when(ok, cxy / F.sqrt(cxx * cyy))
