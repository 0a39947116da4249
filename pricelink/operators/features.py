"""Lagged-return features and forward-return labels for forecasting models.

Feature order for a target S with L lags and futures F1 < F2 < ... (code-point order):
own returns at t-1..t-L, then per future its returns at t..t-L, the mean and the sample
standard deviation of its returns at t-L+1..t.  The futures block depends only on L and
the step, so it is computed once per distinct L for all targets and joined on the step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.operators.joins import BROADCAST_MAX_BYTES

def _series() -> Window:
    return Window.partitionBy("kind", "symbol").orderBy("step")


def futures_block_rows(panel: DataFrame, lags: int) -> DataFrame:
    """Per (future, step): ``lags`` = returns at t, t-1, ..., t-L (NULL before step 0 or
    where missing), ``roll_mean`` / ``roll_std`` over t-L+1..t, NULL unless all L exist."""
    w = _series().rowsBetween(1 - lags, 0)
    full = F.count("ret").over(w) == lags
    fut = panel.where(F.col("kind") == "fut")
    return fut.select(
        "symbol", "step", "date",
        F.array(*[F.lag("ret", k).over(_series()) if k else F.col("ret") for k in range(lags + 1)]).alias("lags"),
        F.when(full, F.avg("ret").over(w)).alias("roll_mean"),
        F.when(full, F.stddev_samp("ret").over(w)).alias("roll_std"),
    )


def futures_block(panel: DataFrame, lags: int) -> DataFrame:
    """Per step: ``fut_features`` = every future's lags, mean and deviation, futures in
    ascending symbol order.  One group per step holds one row per future."""
    rows = futures_block_rows(panel, lags)
    per = rows.select("step", F.struct(
        "symbol", F.concat("lags", F.array("roll_mean", "roll_std")).alias("v")).alias("f"))
    grouped = per.groupBy("step").agg(F.sort_array(F.collect_list("f")).alias("fs"))
    return grouped.select("step", F.lit(lags).alias("lags"),
                          F.flatten(F.transform("fs", lambda s: s["v"])).alias("fut_features"))


def block_bytes(lag_values: list[int], n_fut: int, n_steps: int) -> int:
    """Size of the futures blocks for all of ``lag_values``: per step an array with the lags, mean and
    deviation of every future."""
    return sum(n_steps * (40 + 8 * n_fut * (lags + 3)) for lags in lag_values)


def target_rows(panel: DataFrame, targets: DataFrame, max_lags: int, horizons: list[int],
                products: int | None = None) -> DataFrame:
    """Per target and step: own lags 1..L, the label (return h steps ahead) and the date.

    ``targets`` holds ``symbol, lags, horizon_steps``; lags and leads are computed up to
    the largest values requested and then cut per target.
    """
    chem = panel.where(F.col("kind") == "chem").join(broadcast_if(targets, products), "symbol")
    own = F.array(*[F.lag("ret", k).over(_series()) for k in range(1, max_lags + 1)])
    label = None
    for h in horizons:
        lead = F.lead("ret", h).over(_series())
        label = F.when(F.col("horizon_steps") == h, lead) if label is None else label.when(
            F.col("horizon_steps") == h, lead)
    return chem.select("symbol", "step", "date", "lags", "horizon_steps",
                       F.slice(own, 1, F.col("lags")).alias("own"), label.alias("y"))


def assemble(panel: DataFrame, targets: DataFrame, n_fut: int, n_steps: int, require_label: bool = True,
             lag_values: list[int] | None = None, horizons: list[int] | None = None,
             products: int | None = None) -> DataFrame:
    """``symbol, step, date, features, y`` for every target.

    Rows need every feature non-null (and the label, unless ``require_label`` is False).
    The futures block is broadcast when its size in bytes, which grows with steps, futures and lags, is
    under the bound, the targets table when ``products`` (a bound on its rows) is.
    """
    if lag_values is None or horizons is None:
        stats = targets.agg(F.collect_set("lags"), F.collect_set("horizon_steps")).first()
        lag_values, horizons = sorted(stats[0]), sorted(stats[1])
    if not lag_values:
        spark = panel.sparkSession
        return spark.createDataFrame([], "symbol string, step int, date timestamp_ntz, features array<double>, y double")
    blocks = None
    for L in lag_values:
        b = futures_block(panel, L)
        blocks = b if blocks is None else blocks.unionByName(b)
    blocks = broadcast_if(blocks, block_bytes(lag_values, n_fut, n_steps), BROADCAST_MAX_BYTES)
    rows = target_rows(panel, targets, max(lag_values), horizons, products)
    joined = rows.join(blocks, ["step", "lags"])
    feats = F.concat("own", "fut_features")
    complete = F.forall(feats, lambda v: v.isNotNull())
    if require_label:
        complete = complete & F.col("y").isNotNull()
    return joined.where(complete).select("symbol", "step", "date", feats.alias("features"), "y")


def feature_names(symbol: Column, lags: Column, futures: list[str]) -> Column:
    """Ordered feature names: ``lag{k}_chem_{S}``, then per future ``lag{k}_fut_{F}``,
    ``roll_mean_fut_{F}``, ``roll_std_fut_{F}``."""
    own = F.transform(F.sequence(F.lit(1), lags),
                      lambda k: F.concat(F.lit("lag"), k.cast("string"), F.lit("_chem_"), symbol))
    if not futures:
        return own
    futs = F.array(*[F.lit(f) for f in sorted(futures)])
    block = F.flatten(F.transform(futs, lambda f: F.concat(
        F.transform(F.sequence(F.lit(0), lags),
                    lambda k: F.concat(F.lit("lag"), k.cast("string"), F.lit("_fut_"), f)),
        F.array(F.concat(F.lit("roll_mean_fut_"), f), F.concat(F.lit("roll_std_fut_"), f)))))
    return F.concat(own, block)


def positions(features: DataFrame) -> DataFrame:
    """Adds ``position`` (1-based, in step order) and ``n`` (rows of the symbol)."""
    w = Window.partitionBy("symbol").orderBy("step")
    return features.withColumn("position", F.row_number().over(w).cast("bigint")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))


def chronological_split(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """``symbol, step, position, split``: the first floor(fraction n) rows train."""
    p = positions(features)
    cut = F.floor(F.col("n") * fraction)
    return p.select("symbol", "step", "position",
                    F.when(F.col("position") <= cut, "train").otherwise("test").alias("split"))


def standardization(features: DataFrame, chunk_rows: DataFrame, products: int | None = None) -> DataFrame:
    """Per symbol and feature position: mean and population deviation (1 when 0) over the
    first ``chunk`` rows of the symbol (``chunk_rows`` holds ``symbol, chunk``)."""
    p = positions(features).join(broadcast_if(chunk_rows, products), "symbol")
    first = p.where(F.col("position") <= F.col("chunk"))
    cells = first.select("symbol", F.posexplode("features").alias("pos0", "v"))
    stats = cells.groupBy("symbol", "pos0").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"), F.count(F.lit(1)).alias("rows_used"))
    return stats.select("symbol", (F.col("pos0") + 1).cast("int").alias("position"), "mean",
                        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
                        "rows_used")


def contributions(features: str = "features") -> Column:
    """``coef_i * (x_i - mean_i) / scale_i`` per feature, from the row's ``features``, ``mean``, ``scale`` and
    ``coef`` columns, evaluated in the JVM."""
    cells = F.arrays_zip(F.col(features).alias("x"), F.col("mean").alias("m"),
                         F.col("scale").alias("s"), F.col("coef").alias("c"))
    return F.transform(cells, lambda e: e["c"] * (e["x"] - e["m"]) / e["s"])


def score(features: str = "features") -> Column:
    """A model's forecast: the row's ``intercept`` plus the :func:`contributions` of its features."""
    return F.aggregate(contributions(features), F.col("intercept"), lambda acc, v: acc + v)
