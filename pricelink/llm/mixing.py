"""Mixing sources to target weights: how many words of every document a training mix takes.

The rates solve an entropy balancing problem: stay as close as possible to taking every
document once, under the condition that each source supplies its target number of words and no
document is taken more than twice.  The solution tilts the odds of a document exponentially in
its size, ``rate = 2 / (1 + exp(-tilt * size))``, with one tilt per source, which Newton steps on
the convex dual find from sums over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.llm.tables import WORD, saved, text_of
from pricelink.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # of the sources in code point order, repeating
SHARE = 1.5          # size of the mix as a share of all words
MOST = 2             # copies of one document at most
STEPS = 40
CLOSE = 1e-9         # relative miss of a source's target at which the steps end


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: the mix shared out by weight.

    No source supplies more than twice its size; what it cannot supply goes to the others by
    weight.  Sources are filled up in the order in which they reach that bound, so the final
    level follows from running sums.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("full", MOST * F.col("source_size").cast("double"))
    by_bound = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The level is set by the first source that stays below its bound.
    levels = weighed.withColumn("level", level)
    first_below = F.min(F.when(F.col("level") * F.col("weight") < F.col("full"), F.struct(
        F.col("full") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)
    final = first_below["level"]
    return levels.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("final").isNull(), F.col("full"))
        .otherwise(F.least(F.col("full"), F.col("final") * F.col("weight"))).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.when(F.isnan(tilt), F.lit(float(MOST))).otherwise(MOST / (1 + F.exp(-tilt * size)))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``tilt``: the dual variable of each source, not a number where the source
    is taken in full twice.

    ``sizes`` counts documents by ``source`` and ``size``.  A Newton step that leaves the interval
    known to hold the solution is replaced by halving that interval.
    """
    scale = sizes.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum(F.pow("size", F.lit(2)) * F.col("n"))).alias("unit"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    n = targets.count()
    state = saved(targets.join(scale, same(targets, scale), "left").select(
        targets["source"], "source_size", "target", F.coalesce("unit", F.lit(1.0)).alias("unit"),
        F.lit(0.0).alias("tilt"), F.lit(-745.0).alias("low"), F.lit(745.0).alias("high"),
        F.lit(1.0).alias("miss")))
    for _ in range(STEPS):
        rate = _rate(F.col("tilt") * F.col("unit"), F.col("size"))
        sums = (sizes.join(broadcast_if(state.withColumnRenamed("source", "of"), n), F.col("source").eqNullSafe(F.col("of")))
                .groupBy("source").agg(
                    F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                    F.sum(F.col("n") * F.col("size") * F.col("size") * F.col("unit") * rate * (1 - rate / MOST)).alias("slope"))
                .withColumnRenamed("source", "of"))
        over = F.coalesce("words", F.lit(0.0)) - F.col("target")
        low = F.when(over <= 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.col("slope")
        moved = state.join(broadcast_if(sums, n), F.col("source").eqNullSafe(F.col("of")), "left")
        state = saved(moved.select(
            "source", "source_size", "target", "unit",
            F.when((F.col("slope") > 0) & (newton > low) & (newton < high), newton)
            .otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"),
            F.when(F.col("target") >= MOST * F.col("source_size"), 0.0)
            .otherwise(F.abs(over) / F.greatest("target", F.lit(1.0))).alias("miss")))
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= CLOSE:
            break
    full = F.col("target") >= MOST * F.col("source_size")
    return state.select("source", "source_size", "target",
                        F.when(full, F.lit(float("nan"))).otherwise(F.col("tilt") * F.col("unit")).alias("tilt"))


def _sized(docs: DataFrame) -> tuple[Column, Column]:
    """Words of a document, and a number below 1 drawn by a hash of its id and text."""
    text = text_of(docs)
    draw = (F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), draw.alias("draw")


def _rated(sized: DataFrame, plan: DataFrame, n: int) -> DataFrame:
    """``sized`` with the columns of its source in ``plan`` (``n`` rows), the ``whole`` copies of each document, and
    its ``turn``: a document gets one more copy if its draw is below the rest of its rate, so those with the lowest draw
    for their rest come first."""
    rate = _rate(F.col("tilt"), F.col("size"))
    return (sized.join(broadcast_if(plan.withColumnRenamed("source", "of"), n), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.least(F.floor(rate), F.lit(MOST - 1)))
            .withColumn("turn", F.col("draw") / (F.col("draw") + rate - F.col("whole"))))


def source_plan(docs: DataFrame, weights=WEIGHTS, share: float = SHARE) -> tuple[DataFrame, int]:
    """What decides how often a document is taken, one row per source, and the number of rows: ``source``, ``source_size``,
    ``target``, ``tilt`` and ``cut``, the last turn that gets one more copy."""
    sized = saved(docs.select("source", *_sized(docs)))
    sizes = saved(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs"))
    n = sources.count()
    tilted = tilts(sizes, saved(source_targets(sources.drop("docs"), weights, share)))
    counts = sources.select(F.col("source").alias("of"), F.ceil(F.sqrt("docs")).alias("bins"))
    plan = saved(tilted.join(broadcast_if(counts, n), F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    # The cut is looked for among bins of turns first, then inside one bin.
    rated = _rated(sized, plan, n).withColumn("bin", F.floor(F.col("turn") * F.col("bins")))
    bins = rated.groupBy("source", "bin").agg(F.sum("size").alias("more"), F.sum(F.col("whole") * F.col("size")).alias("whole"),
                                              F.first("target").alias("target"))
    of_source = Window.partitionBy("source")
    up_to = of_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.col("target") - F.sum("whole").over(of_source)
    last = (bins.withColumn("needed", needed).withColumn("sum", F.sum("more").over(up_to)).where("sum >= needed").groupBy("source")
            .agg(F.min("bin").alias("last bin"), F.min_by(F.col("needed") - F.col("sum") + F.col("more"), "bin").alias("left"))
            .withColumnRenamed("source", "of"))
    last = saved(last)
    inside = rated.join(broadcast_if(last, n), F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last bin")))
    so_far = F.sum("size").over(of_source.orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The copy that passes the target counts if at least half of it is needed.
    cuts = (inside.withColumn("fits", so_far - F.col("size") / 2 <= F.col("left")).groupBy("source", "last bin", "bins")
            .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("turn"))), F.col("last bin") / F.col("bins") - 1e-9).alias("cut"))
            .select(F.col("source").alias("of"), "cut"))
    plan = plan.join(broadcast_if(cuts, n), F.col("source").eqNullSafe(F.col("of")), "left")
    return saved(plan.select("source", "source_size", "target", "tilt", F.coalesce("cut", F.lit(1.0)).alias("cut"))), n


def _copies() -> Column:
    return F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + (F.col("turn") <= F.col("cut") * (1 + 1e-12)).cast("int")).cast("int")


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words that
    its source supplies) and ``taken`` (words that the mix takes, repeats counted).

    A rate is rounded into whole copies by a hash of the document's id and text, so reruns agree and repeated rows
    are taken equally often.  Each source meets its target but for half a document.  Missing sources form one source;
    documents without words are taken zero times.
    """
    plan, n = source_plan(docs, weights, share)
    rated = _rated(docs.select("doc_id", "source", *_sized(docs)), plan, n)
    return rated.select("doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """The training mix itself: every document as often as :func:`mix` takes it, whole and with all its columns, and
    ``copy`` (1, 2) unless ``docs`` has such a column."""
    plan, n = source_plan(docs, weights, share)
    rated = _rated(docs.select("source", *_sized(docs), F.struct(*docs.columns).alias("row")), plan, n)
    copies = rated.withColumn("copies", _copies()).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy of row"))
    return copies.select("row.*", *[F.col("copy of row").alias("copy")] * ("copy" not in docs.columns))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document of the ``documents`` table."""
    return mix(read_table(spark, folder, "documents"))
