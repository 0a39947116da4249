"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.llm.tables import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for all nodes in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node near it (the large-star and small-star operations).  Both
    shuffle the links only, whose number never grows, and chains shorten exponentially.
    """
    one_way = saved(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                    .where("u <> v").distinct())
    before = None
    while True:
        both = one_way.unionByName(one_way.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.where("u > v").join(lowest, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        smaller = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(smaller, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .unionByName(smaller.select("v", F.col("m").alias("u"))).where("u <> v").distinct())
        one_way = saved(small)
        now = one_way.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            return (one_way.select(F.col("v").alias("node"), F.col("u").alias("root"))
                    .unionByName(one_way.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()))
        before = now
