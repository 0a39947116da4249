"""Significance of many tests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def false_discovery_rate(tests: DataFrame, p: str = "p_value", q: str = "q_value") -> DataFrame:
    """``tests`` with ``q``, the share of false finds to expect among all rows with a ``p`` this small or
    smaller (Benjamini and Hochberg).

    Rows without a ``p`` get no ``q`` and don't count.  Equal values are folded first and then ranked within some
    thousand ranges of ``p``, narrower towards 0 where the finds are, so no task ranks them all.  ``tests`` is
    read twice; write it first if it is costly.
    """
    value = F.col(p)
    distinct = (tests.where(value.isNotNull()).groupBy(value.alias("p")).agg(F.count(F.lit(1)).alias("n"))
                .withColumn("range", F.when(F.col("p") < 0.001, F.coalesce(F.floor(F.log10("p") * 10), F.lit(-10_000)))
                            .otherwise(F.floor(F.col("p") * 1000)).cast("int")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = distinct.groupBy("range").agg(F.sum("n").alias("size"))
    offsets = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
                           F.sum("size").over(Window.partitionBy()).alias("m"))
    up = Window.partitionBy("range").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (distinct.join(F.broadcast(offsets), "range")
              .select("range", "p", (F.col("p") * F.col("m") / (F.col("offset") + F.sum("n").over(up))).alias("v")))
    # The smallest value at this p or a larger one: within the range, then in all later ranges.
    later = Window.orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    least = ranked.groupBy("range").agg(F.min("v").alias("v")).select("range", F.min("v").over(later).alias("later"))
    down = Window.partitionBy("range").orderBy("p").rowsBetween(0, Window.unboundedFollowing)
    adjusted = (ranked.join(F.broadcast(least), "range")
                .select(F.col("p").alias("_p"), F.least(F.min("v").over(down), "later").alias(q)))
    return tests.join(adjusted, value == F.col("_p"), "left").drop("_p")
