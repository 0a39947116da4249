"""Alignment of price feeds to a calendar and densification into a long panel.

The panel has one row per (kind, symbol, step) with the price level after gap filling and
the log return against the previous step.  It is produced without a dense join: the
landed prices of a series are ordered once by a window, each landed price emits the range
of steps it covers, and ``sequence``/``explode`` materialise the rows.  The first row of a
series also covers the steps before it; a series without any landed price has one row
without a step, which covers the whole calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALIGN_METHODS = ("exact", "asof")
FILL_METHODS = ("ffill", "bfill", "none")

PANEL_COLUMNS = ["kind", "symbol", "step", "date", "level", "ret"]


def feed_bounds(chem: DataFrame, fut: DataFrame):
    """``(start, end, futures, n_chem)``: earliest and latest ``ts`` over both feeds (their
    union, not their overlap), the sorted futures symbols and the number of chemical
    symbols, from one aggregation.  The futures list is short: one entry per traded
    contract; the chemical symbols are only counted."""
    stamps = (chem.select("ts", F.lit(None).cast("string").alias("fut"), F.col("symbol").alias("chem"))
              .unionByName(fut.select("ts", F.col("symbol").alias("fut"), F.lit(None).cast("string").alias("chem"))))
    row = stamps.agg(F.min("ts").alias("start"), F.max("ts").alias("end"),
                     F.sort_array(F.collect_set("fut")).alias("futs"),
                     F.count_distinct("chem").alias("n_chem")).first()
    return row["start"], row["end"], list(row["futs"] or []), int(row["n_chem"])


def tag_feed(feed: DataFrame, kind: str) -> DataFrame:
    """``kind, symbol, ts, price, seq`` for a feed of ``ts, symbol, price[, seq]``."""
    seq = F.col("seq") if "seq" in feed.columns else F.lit(None).cast("bigint")
    return feed.select(F.lit(kind).alias("kind"), "symbol", "ts", "price", seq.alias("seq"))


def land(prices: DataFrame, calendar, align: str = "exact", partitions: int | None = None) -> DataFrame:
    """Put each price on a calendar step; one price per (kind, symbol, step).

    ``exact`` keeps prices whose timestamp is a calendar timestamp.  ``asof`` moves each
    price to the first step at or after it and drops prices after the last step; when
    several land on one step the latest original timestamp wins, then the greatest seq.
    Prices that miss the calendar leave one row with a NULL step and price, so series whose
    prices all miss it still appear.  Every task first reduces its own prices to one per step,
    so a contract with many prices a step costs little to move.  The result is dealt out by symbol
    for the densifying window.
    """
    if align not in ALIGN_METHODS:
        raise ValueError(f"unknown alignment {align!r}; use one of {ALIGN_METHODS}")
    step = calendar.exact_step(F.col("ts")) if align == "exact" else calendar.asof_step(F.col("ts"))
    placed = (prices.select("kind", "symbol", step.alias("step"), "price", "ts", "seq")
              .withColumn("price", F.when(F.col("step").isNotNull(), F.col("price"))))
    # The input is small (one row per price) but everything downstream is sized by series x
    # steps (x pairs x lags), so the partition count is fixed rather than left to adaptive
    # coalescing, which would fold the tiny price shuffle into a single task.
    n = partitions or int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reduced = placed.groupBy("kind", "symbol", "step").agg(F.max_by("price", F.struct("ts", "seq")).alias("price"))
    return reduced.repartition(n, "symbol")


def _ln(x: Column) -> Column:
    return F.when(x > 0, F.log(x))


def _segment(lo: Column, hi: Column, level: Column, first_ret: Column, rest_ret: Column) -> Column:
    return F.struct(lo.cast("int").alias("lo"), hi.cast("int").alias("hi"), level.alias("level"),
                    first_ret.alias("first_ret"), rest_ret.alias("rest_ret"))


def densify(landed: DataFrame, calendar, fill: str = "ffill") -> DataFrame:
    """Dense panel ``kind, symbol, step, date, level, ret`` from :func:`land` output.

    ``ffill`` carries the last landed price forward without limit, ``bfill`` carries the
    next one back (it uses later prices, so it leaks future information), ``none`` keeps
    only landed prices.  ``ret = ln(level) - ln(previous level)``, NULL on step 0 or when
    either level is missing or not positive.
    """
    if fill not in FILL_METHODS:
        raise ValueError(f"unknown fill method {fill!r}; use one of {FILL_METHODS}")
    n = calendar.n_steps
    w = Window.partitionBy("kind", "symbol").orderBy(F.col("step").asc_nulls_first())
    landed = landed.select(
        "kind", "symbol", "step", "price",
        F.coalesce(F.lead("step", 1).over(w), F.lit(n)).alias("next_step"),
        F.lag("step", 1).over(w).alias("prev_step"),
        F.lag("price", 1).over(w).alias("prev_price"),
        F.lag(F.lit(True), 1, False).over(w).alias("follows"))
    s, p = F.col("step"), F.col("price")
    nxt, prev_step, prev_price = F.col("next_step"), F.col("prev_step"), F.col("prev_price")
    is_marker = s.isNull()
    none_d = F.lit(None).cast("double")
    # Steps before the first row of a series; empty for all other rows.
    head = _segment(F.lit(0), F.when(F.col("follows"), -1).otherwise(s - 1), none_d, none_d, none_d)
    flat = F.when(p > 0, F.lit(0.0))
    jump = _ln(p) - _ln(prev_price)
    if fill == "ffill":
        segments = F.when(
            is_marker, F.array(_segment(F.lit(0), nxt - 1, none_d, none_d, none_d))
        ).otherwise(F.array(head, _segment(s, nxt - 1, p, F.when(s > 0, jump), flat)))
    elif fill == "bfill":
        lo = F.coalesce(prev_step + 1, F.lit(0))
        segments = F.when(
            is_marker,
            F.when(nxt == n, F.array(_segment(F.lit(0), F.lit(n - 1), none_d, none_d, none_d)))
            .otherwise(F.array().cast("array<struct<lo:int,hi:int,level:double,first_ret:double,rest_ret:double>>")),
        ).otherwise(F.array(
            _segment(lo, s, p, F.when(lo > 0, jump), flat),
            _segment(F.when(nxt == n, s + 1).otherwise(F.lit(n)), F.lit(n - 1), none_d, none_d, none_d),
        ))
    else:
        segments = F.when(
            is_marker, F.array(_segment(F.lit(0), nxt - 1, none_d, none_d, none_d))
        ).otherwise(F.array(
            head,
            _segment(s, s, p, F.when((s > 0) & (prev_step == s - 1), jump), none_d),
            _segment(s + 1, nxt - 1, none_d, none_d, none_d),
        ))
    seg = (landed.select("kind", "symbol", F.explode(segments).alias("g"))
           .where(F.col("g.lo") <= F.col("g.hi")))
    rows = seg.select(
        "kind", "symbol", "g.level", "g.first_ret", "g.rest_ret", "g.lo",
        F.explode(F.sequence(F.col("g.lo"), F.col("g.hi"))).alias("step"),
    )
    return rows.select(
        "kind", "symbol", "step",
        calendar.date_of(F.col("step")).alias("date"),
        "level",
        F.when(F.col("step") == F.col("lo"), F.col("first_ret")).otherwise(F.col("rest_ret")).alias("ret"),
    )


def alignment_losses(prices: DataFrame, calendar) -> DataFrame:
    """Per series: distinct price timestamps, how many land exactly on the calendar, and
    the first and last landed step."""
    stamps = prices.select("kind", "symbol", "ts").distinct()
    step = calendar.exact_step(F.col("ts"))
    return (stamps.withColumn("step", step)
            .groupBy("kind", "symbol")
            .agg(F.count(F.lit(1)).alias("prices"),
                 F.count("step").alias("landed"),
                 F.min("step").alias("first_step"),
                 F.max("step").alias("last_step"))
            .select("kind", "symbol", "prices", "landed",
                    (F.col("prices") - F.col("landed")).alias("lost"), "first_step", "last_step"))
