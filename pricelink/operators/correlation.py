"""Correlation statistics between chemical and futures return series."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.functions.stats import safe_corr
from pricelink.operators.pairs import of_each_pair


def _average_ranks(values: np.ndarray) -> np.ndarray:
    """Ranks from 1; equal values share the mean of their positions."""
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(count) - (count - 1) / 2)[place]


def _spearman(y: np.ndarray, x: np.ndarray) -> list[tuple]:
    if len(y) < 2:
        return [(len(y), None)]
    ry, rx = (r - r.mean() for r in (_average_ranks(y), _average_ranks(x)))
    spread = math.sqrt((ry @ ry) * (rx @ rx))
    return [(len(y), float(ry @ rx) / spread if spread else None)]


def spearman_by_pair(pairs: DataFrame) -> DataFrame:
    """``chem, future, n_obs, spearman``: Pearson on average ranks taken within each pair's
    own joint steps (so every pair ranks its own set of steps)."""
    return of_each_pair(pairs, _spearman, "chem string, future string, n_obs bigint, spearman double")


def peak_lead_lag(lead_lag: DataFrame) -> DataFrame:
    """Per pair, the lag of largest |corr|; ties go to the smaller |lag|, then the negative."""
    defined = lead_lag.where(F.col("corr").isNotNull())
    key = F.struct(F.abs("corr"), -F.abs("lag"), -F.col("lag"))
    best = defined.groupBy("chem", "future").agg(F.max_by(F.struct("lag", "corr"), key).alias("b"))
    return best.select("chem", "future", "b.lag", "b.corr")


def top_pairs(pearson: DataFrame, n: int = 6) -> DataFrame:
    """``rank, chem, future, pearson``: the n largest |pearson|, ties by chem then future."""
    top = (pearson.where(F.col("pearson").isNotNull())
           .orderBy(F.abs("pearson").desc(), "chem", "future").limit(n))
    w = Window.orderBy(F.abs("pearson").desc(), "chem", "future")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "chem", "future", "pearson")


def top_futures_per_target(pearson: DataFrame, n: int = 3) -> DataFrame:
    """``chem, rank, future, pearson``: per chemical the n futures of largest |pearson|."""
    w = Window.partitionBy("chem").orderBy(F.abs("pearson").desc(), "future")
    ranked = pearson.where(F.col("pearson").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("chem", "rank", "future", "pearson")


def rolling_correlation(pairs: DataFrame, selected: DataFrame, window: int = 60, max_pairs: int = 6) -> DataFrame:
    """``chem, future, step, corr`` for the selected pairs (at most ``max_pairs``): trailing
    correlation over the last ``window`` steps, NULL unless every step of a full window has
    both returns."""
    chosen = pairs.join(broadcast_if(selected.select("chem", "future"), max_pairs), ["chem", "future"], "left_semi")
    w = Window.partitionBy("chem", "future").orderBy("step").rowsBetween(1 - window, 0)
    full = F.regr_count("y", "x").over(w) == window
    return chosen.select("chem", "future", "step",
                         F.when(full, safe_corr(F.col("y"), F.col("x"), over=w)).alias("corr"))


def pair_matrix(results: DataFrame, value: str, futures: list[str]) -> DataFrame:
    """A pair statistic laid out with one row per chemical and one column per future
    (futures in the given order).  The pivot values are explicit, so Spark does not scan
    for them; for export and reading, not for further computation."""
    return (results.groupBy("chem").pivot("future", futures).agg(F.first(value))
            .select("chem", *[F.col(f"`{f}`") for f in futures]))
