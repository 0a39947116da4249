"""Pairing every chemical series with every futures series.

The futures side is small and bounded (contracts x calendar steps), so it is broadcast when
that bound is under :data:`pricelink.config.BROADCAST_MAX_ROWS` and shuffled otherwise.
Every pair appears, even one without a single common observation, with no cross join.
Statistics that need a pair's whole series get it as two arrays: each product's series is
shuffled once, not once per future.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.config import broadcast_if, ship_package


def chem_side(panel: DataFrame, value: str = "ret") -> DataFrame:
    return (panel.where(F.col("kind") == "chem")
            .select(F.col("symbol").alias("chem"), "step", F.col(value).alias("y")))


def fut_side(panel: DataFrame, value: str = "ret") -> DataFrame:
    return (panel.where(F.col("kind") == "fut")
            .select(F.col("symbol").alias("future"), "step", F.col(value).alias("x")))


def pair_series(panel: DataFrame, n_fut: int, n_steps: int, value: str = "ret", only: list[tuple[str, str]] | None = None) -> DataFrame:
    """``chem, future, step, y, x`` for every chem and future series at every step, or for the few pairs
    ``only``, whose series alone are then read and joined."""
    chem, fut = chem_side(panel, value), fut_side(panel, value)
    if only is not None:
        chem, fut = chem.where(F.col("chem").isin([c for c, _ in only])), fut.where(F.col("future").isin([f for _, f in only]))
        n_fut = min(n_fut, len(only))
    return chem.join(broadcast_if(fut, n_fut * n_steps), "step").select("chem", "future", "step", "y", "x")


def whole_series(panel: DataFrame, futures: list[str], n_steps: int, value: str = "ret") -> DataFrame:
    """``chem, future, y, x``: one row per pair with both series as arrays in step order, missing
    values included."""
    # A fixed number of partitions: the series are small, but the tests on their pairs are not.
    n = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def series(kind: str, name: str, array: str) -> DataFrame:
        rows = panel.where(F.col("kind") == kind).select(F.col("symbol").alias(name), F.struct("step", F.col(value).alias("v")).alias("s"))
        return (rows.repartition(n, name).groupBy(name).agg(F.sort_array(F.collect_list("s")).alias("s"))
                .select(name, F.col("s.v").alias(array)))

    every = F.explode(F.array(*[F.lit(f) for f in futures]).cast("array<string>"))
    return (series("chem", "chem", "y").select("chem", "y", every.alias("future"))
            .join(broadcast_if(series("fut", "future", "x"), len(futures) * n_steps), "future").select("chem", "future", "y", "x"))


def of_each_pair(pairs: DataFrame, statistic: Callable, schema: str) -> DataFrame:
    """``chem``, ``future`` and the rows of ``statistic(y, x)`` for every pair of :func:`whole_series`;
    ``y`` and ``x`` hold the steps at which both series have a value."""
    names = [c.split()[0] for c in schema.split(", ")]

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for chem, future, y, x in zip(b["chem"], b["future"], b["y"], b["x"]):
                y, x = np.asarray(y, float), np.asarray(x, float)
                both = ~(np.isnan(y) | np.isnan(x))
                rows += [(chem, future, *r) for r in statistic(y[both], x[both])]
            yield pd.DataFrame(rows, columns=names)

    ship_package(pairs.sparkSession)
    return pairs.select("chem", "future", "y", "x").mapInPandas(of_batches, schema)
