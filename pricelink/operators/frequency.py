"""Step length of a time index, and forecast horizons in steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.functions.timestamps import micros_of_day


def _ntz_diff_us(a: Column, b: Column) -> Column:
    """a - b in microseconds for ``timestamp_ntz`` values, by wall clock (no zone shifts)."""
    return (F.date_diff(F.to_date(a), F.to_date(b)).cast("bigint") * 86_400_000_000
            + micros_of_day(a) - micros_of_day(b))


def consecutive_gaps(dates: DataFrame, col: str = "date") -> DataFrame:
    """``gap_us`` between each distinct timestamp and the previous one.

    Timestamps are bucketed by year; gaps inside a bucket come from a window partitioned by
    the bucket, and the gap across each bucket boundary from the buckets' first and last
    timestamps, so no single task sees the whole index.
    """
    d = dates.select(F.col(col).alias("d")).where(F.col("d").isNotNull()).distinct()
    d = d.withColumn("bucket", F.year("d"))
    inner = d.select(_ntz_diff_us(F.col("d"), F.lag("d").over(Window.partitionBy("bucket").orderBy("d")))
                     .alias("gap_us"))
    edges = d.groupBy("bucket").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    across = edges.select(_ntz_diff_us(F.col("first"), F.lag("last").over(Window.orderBy("bucket")))
                          .alias("gap_us"))
    return inner.unionByName(across).where(F.col("gap_us").isNotNull())


def median_from_histogram(hist: list[tuple[float, int]]) -> float:
    """Median of values given as (value, count) pairs; mean of the middle two when even."""
    rows = sorted(hist)
    total = sum(n for _, n in rows)

    def kth(k: int) -> float:
        seen = 0
        for value, n in rows:
            seen += n
            if seen >= k:
                return value
        raise AssertionError("order statistic out of range")

    lo, hi = kth((total + 1) // 2), kth(total // 2 + 1)
    return float(lo) if total % 2 else (lo + hi) / 2.0


def base_frequency(dates: DataFrame, col: str = "date") -> DataFrame:
    """One row ``n_dates, base_seconds``: the median positive gap between consecutive
    distinct timestamps, in seconds (the mean of the two middle gaps for an even count).

    The median is read off the gap-length histogram, which has a handful of distinct
    values.  Fails when there are fewer than two timestamps or no positive gap.
    """
    n_dates = dates.select(col).where(F.col(col).isNotNull()).distinct().count()
    if n_dates < 2:
        raise ValueError("at least two distinct timestamps are needed to infer a step length")
    hist = (consecutive_gaps(dates, col).where(F.col("gap_us") > 0)
            .groupBy("gap_us").agg(F.count(F.lit(1)).alias("n")).collect())
    if not hist:
        raise ValueError("no positive gap between timestamps; cannot infer a step length")
    median_us = median_from_histogram([(r["gap_us"], r["n"]) for r in hist])
    return dates.sparkSession.createDataFrame([(int(n_dates), median_us / 1e6)],
                                              "n_dates bigint, base_seconds double")


_UNIT_SECONDS = {"D": 86400.0, "H": 3600.0, "MIN": 60.0, "S": 1.0}
HORIZON_PATTERN = r"^\s*([0-9]*\.?[0-9]+)\s*(D|H|MIN|S)\s*$"


def horizon_seconds(text: Column) -> Column:
    """Seconds in a horizon such as ``1D``, ``36h``, ``90min``; NULL when unreadable."""
    up = F.upper(text)
    ok = up.rlike(HORIZON_PATTERN)
    value = F.regexp_extract(up, HORIZON_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(up, HORIZON_PATTERN, 2)
    secs = (F.when(unit == "D", _UNIT_SECONDS["D"]).when(unit == "H", _UNIT_SECONDS["H"])
            .when(unit == "MIN", _UNIT_SECONDS["MIN"]).when(unit == "S", _UNIT_SECONDS["S"]))
    return F.when(ok, value * secs)


def horizon_steps(text: Column, step_seconds: float = 86400.0) -> Column:
    """Horizon / step length when that is a positive whole number (relative 1e-6), else NULL."""
    ratio = horizon_seconds(text) / F.lit(step_seconds)
    steps = F.round(ratio)
    whole = (steps > 0) & (F.abs(ratio - steps) <= F.lit(1e-6) * F.greatest(F.abs(ratio), F.abs(steps)))
    return F.when(whole, steps.cast("int"))
