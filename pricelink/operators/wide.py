"""Wide layouts of a long panel, for export and reading back (never on the analysis path).

An export of all series is cut into slices: tables of equal width with a row per date, and a list that
says which series stands in which column.  A short list of series can also be laid out with a column
named for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.config import ensure_checkpoint_dir
from pricelink.operators.joins import broadcast_within

SERIES = 100  # series in a slice


def wide_columns(chem: list[str], fut: list[str]) -> list[str]:
    """Level columns of every chemical then future, then return columns in the same order."""
    return ([f"lvl_chem_{s}" for s in chem] + [f"lvl_fut_{s}" for s in fut]
            + [f"chem_{s}" for s in chem] + [f"fut_{s}" for s in fut])


def to_wide(panel: DataFrame, chem: list[str], fut: list[str]) -> DataFrame:
    """One row per date: ``date`` then ``lvl_chem_S``, ``lvl_fut_F``, ``chem_S``, ``fut_F``.

    Symbols are sorted within each block.  The pivot values are given explicitly, so Spark
    does not scan for them, and each date's cells are gathered by one grouped aggregate.
    """
    cells = panel.select(
        "step", "date",
        F.explode(F.array(
            F.struct(F.concat(F.lit("lvl_"), F.col("kind"), F.lit("_"), F.col("symbol")).alias("name"),
                     F.col("level").alias("value")),
            F.struct(F.concat(F.col("kind"), F.lit("_"), F.col("symbol")).alias("name"),
                     F.col("ret").alias("value")),
        )).alias("c")).select("step", "date", "c.name", "c.value")
    names = wide_columns(sorted(chem), sorted(fut))
    wide = cells.groupBy("step", "date").pivot("name", names).agg(F.first("value"))
    return wide.orderBy("step").select("date", *[F.col(f"`{n}`") for n in names])


_BLOCKS = (("lvl_chem_", "chem", "level"), ("lvl_fut_", "fut", "level"), ("chem_", "chem", "ret"), ("fut_", "fut", "ret"))


def wide_symbols(columns: list[str]) -> tuple[list[str], list[str]]:
    """Chemical and futures symbols named by the level columns of a wide table.  Level
    prefixes are tested first, so a symbol may itself hold underscores."""
    chem, fut = [], []
    for c in columns:
        if c.startswith("lvl_chem_"):
            chem.append(c[len("lvl_chem_"):])
        elif c.startswith("lvl_fut_"):
            fut.append(c[len("lvl_fut_"):])
    return chem, fut


def from_wide(wide: DataFrame, step: Column) -> DataFrame:
    """The long panel ``kind, symbol, step, date, level, ret`` of a wide table.

    Each date row becomes one row per series by exploding an array of per-series structs,
    a narrow operation: no shuffle and no per-row Python.  ``step`` maps ``date`` to its
    calendar step.  A series missing its return column (or level column) reads as NULL.
    """
    chem, fut = wide_symbols(wide.columns)
    present = set(wide.columns)

    def cell(name: str) -> Column:
        return F.col(f"`{name}`").cast("double") if name in present else F.lit(None).cast("double")

    series = [F.struct(F.lit(kind).alias("kind"), F.lit(s).alias("symbol"),
                       cell(f"lvl_{kind}_{s}").alias("level"), cell(f"{kind}_{s}").alias("ret"))
              for kind, syms in (("chem", chem), ("fut", fut)) for s in syms]
    return (wide.select(step.alias("step"), "date", F.explode(F.array(*series)).alias("c"))
            .select("c.kind", "c.symbol", "step", "date", "c.level", "c.ret"))


def number_series(panel: DataFrame, width: int = SERIES) -> DataFrame:
    """``slice, position, kind, symbol``: every series of a dense panel in order of kind and symbol, ``width`` to a slice.

    The series are sorted across tasks and numbered inside them; only how many each task has is added up
    in one place.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    ordered = (panel.where("step = 0").select("kind", "symbol").distinct().orderBy("kind", "symbol")
               .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    task, place = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
              .select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    number = F.col("start") + F.col("place")
    return (ordered.select("kind", "symbol", task.alias("task"), place.alias("place")).join(F.broadcast(starts), "task")  # a row per task
            .select(F.floor(number / width).alias("slice"), (number % width).cast("int").alias("position"), "kind", "symbol"))


def to_slices(panel: DataFrame, series: DataFrame, width: int = SERIES) -> DataFrame:
    """``slice, date``, then ``level_<k>`` and ``ret_<k>`` for each position k of a slice: a row per slice and date."""
    cells = panel.join(broadcast_within(series), ["kind", "symbol"])
    wide = cells.groupBy("slice", "date").pivot("position", list(range(width))).agg(F.first("level").alias("level"), F.first("ret").alias("ret"))
    return wide.select("slice", "date", *[F.col(f"`{k}_{c}`").alias(f"{c}_{k}") for c in ("level", "ret") for k in range(width)])


def from_slices(slices: DataFrame, series: DataFrame, step: Column) -> DataFrame:
    """The long panel of :func:`to_slices`; ``step`` maps ``date`` to its calendar step."""
    width = sum(c.startswith("level_") for c in slices.columns)
    cells = F.array(*[F.struct(F.lit(k).alias("position"), F.col(f"level_{k}").alias("level"), F.col(f"ret_{k}").alias("ret")) for k in range(width)])
    return (slices.select("slice", step.alias("step"), "date", F.explode(cells).alias("c")).select("slice", "step", "date", "c.*")
            .join(broadcast_within(series), ["slice", "position"]).select("kind", "symbol", "step", "date", "level", "ret"))
