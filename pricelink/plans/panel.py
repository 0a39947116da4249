"""Prepare stage: two price feeds to one dense panel on a common calendar."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.config import broadcast_if, fresh_dir
from pricelink.operators.calendar import make_calendar
from pricelink.operators.panel import PANEL_COLUMNS, densify, feed_bounds, land, tag_feed
from pricelink.operators.wide import SERIES, from_slices, from_wide, number_series, to_slices
from pricelink.sources.feeds import chem_feed, daily_last_price, parse_price_feed, read_price_files


@dataclass
class Panel:
    """A prepared panel and the calendar it lives on."""

    frame: DataFrame  # kind, symbol, step, date, level, ret
    calendar: object
    chem: DataFrame  # cleaned chemical feed: ts, symbol, price
    fut: DataFrame  # futures feed as aligned: ts, symbol, price[, seq]
    fut_symbols: list[str]  # sorted futures contracts (a short, fixed-size list)
    n_chem: int = 0  # number of chemical symbols: bounds every per-product table

    def series(self, kind: str) -> DataFrame:
        return self.frame.where(F.col("kind") == kind)

    def symbols(self, kind: str) -> list[str]:
        """Sorted distinct symbols of one feed."""
        if kind == "fut":
            return list(self.fut_symbols)
        return [r[0] for r in self.chem.select("symbol").distinct().orderBy("symbol").collect()]


def prepare(history: DataFrame | None, settles: DataFrame | None, freq: str = "B", fill: str = "ffill",
            align: str = "exact", chem: DataFrame | None = None, materialize: bool = True,
            fut: DataFrame | None = None, only: DataFrame | None = None) -> Panel:
    """Chemical price history and futures settles on one calendar.

    ``chem`` and ``fut`` (``ts, symbol, price``) take the place of the tables where given.
    The chem feed is the price history (rows with date, symbol and price); the futures
    feed is the last settle per timestamp and contract for exact alignment, or every
    parsed settle for as-of alignment (the latest timestamp, then seq, wins per step).
    The calendar spans the union of both feeds, also where ``only`` (``symbol``) names the
    products to keep.

    With ``materialize`` the panel is written once to the session's shared folder as Parquet
    by kind, since every statistic reads it several times: a reader of the futures skips the
    products, and only the columns in use are read.
    """
    chem = chem if chem is not None else chem_feed(history)
    parsed = fut if fut is not None else parse_price_feed(settles)
    if fut is None:
        fut = daily_last_price(parsed).select("ts", "symbol", "price") if align == "exact" else parsed
    start, end, fut_symbols, n_chem = feed_bounds(chem, parsed)
    calendar = make_calendar(start, end, freq)
    if only is not None:
        chem = chem.join(broadcast_if(only, n_chem), "symbol", "left_semi")
    prices = tag_feed(chem, "chem").unionByName(tag_feed(fut, "fut"))
    frame = densify(land(prices, calendar, align), calendar, fill)
    if materialize:
        path = fresh_dir(frame.sparkSession, "panel")
        frame.write.partitionBy("kind").parquet(path)
        frame = frame.sparkSession.read.schema(frame.schema).parquet(path).select(*PANEL_COLUMNS)
    return Panel(frame, calendar, chem, fut, fut_symbols, n_chem)


def panel_metadata(panel: Panel) -> DataFrame:
    """One row: sorted symbols of each feed, frequency, step count, first and last date."""
    cal = panel.calendar
    syms = (panel.chem.select(F.lit("chem").alias("kind"), "symbol")
            .unionByName(panel.fut.select(F.lit("fut").alias("kind"), "symbol"))
            .distinct()
            .groupBy().agg(
                F.sort_array(F.collect_list(F.when(F.col("kind") == "chem", F.col("symbol")))).alias("chem_symbols"),
                F.sort_array(F.collect_list(F.when(F.col("kind") == "fut", F.col("symbol")))).alias("fut_symbols")))
    return syms.select(
        "chem_symbols", "fut_symbols", F.lit(cal.freq).alias("freq"),
        F.lit(cal.n_steps).cast("bigint").alias("rows"),
        F.date_format(cal.date_of(F.lit(0)), "yyyy-MM-dd").alias("start"),
        F.date_format(cal.date_of(F.lit(cal.n_steps - 1)), "yyyy-MM-dd").alias("end"))


def write_panel(panel: Panel, out_dir: str) -> DataFrame:
    """Replace ``<out_dir>/panel`` (Parquet, partitioned by kind) and
    ``<out_dir>/panel_meta`` (JSON); return the panel read back from disk."""
    spark = panel.frame.sparkSession
    panel.frame.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/panel")
    panel_metadata(panel).coalesce(1).write.mode("overwrite").json(f"{out_dir}/panel_meta")
    return spark.read.parquet(f"{out_dir}/panel").select("kind", "symbol", "step", "date", "level", "ret")


def prepare_files(spark: SparkSession, chem_path: str, fut_path: str, out_dir: str) -> DataFrame:
    """The business-day panel from two folders of price files (CSV), in which later lines correct
    earlier ones; written with its metadata below ``out_dir``."""
    chem, fut = read_price_files(spark, chem_path), read_price_files(spark, fut_path)
    return write_panel(prepare(None, None, chem=chem, fut=fut, materialize=False), out_dir)


def write_slices(panel: Panel, out_dir: str, width: int = SERIES) -> DataFrame:
    """Export the whole panel in the wide layout: ``<out_dir>/slices`` with a row per date for each ``width`` series,
    and ``<out_dir>/series``, the list of what stands in which column.  Returns the slices as written."""
    spark = panel.frame.sparkSession
    number_series(panel.frame, width).write.mode("overwrite").parquet(f"{out_dir}/series")
    series = spark.read.parquet(f"{out_dir}/series")
    to_slices(panel.frame, series, width).write.mode("overwrite").parquet(f"{out_dir}/slices")
    return spark.read.parquet(f"{out_dir}/slices")


def read_panel(spark: SparkSession, path: str, layout: str = "long", freq: str = "B") -> DataFrame:
    """The panel written at ``path`` as ``kind, symbol, step, date, level, ret``.

    ``long`` reads the layout :func:`write_panel` writes.  ``slices`` reads the export of :func:`write_slices`, and
    ``wide`` a table with a row per date and columns named for each series.  Both are turned back into rows; steps are
    recovered from the dates on a calendar of frequency ``freq`` spanning the table's first
    and last date, found by one aggregate.
    """
    if layout == "long":
        return spark.read.parquet(path).select(*PANEL_COLUMNS)
    if layout not in ("wide", "slices"):
        raise ValueError(f"unknown panel layout {layout!r}; expected 'long', 'wide' or 'slices'")
    wide = spark.read.parquet(path if layout == "wide" else f"{path}/slices")
    bounds = wide.agg(F.min("date"), F.max("date")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "kind string, symbol string, step int, date timestamp_ntz, "
                                         "level double, ret double")
    calendar = make_calendar(bounds[0], bounds[1], freq)
    step = calendar.exact_step(F.col("date"))
    if layout == "slices":
        return from_slices(wide, spark.read.parquet(f"{path}/series"), step).select(*PANEL_COLUMNS)
    return from_wide(wide, step).select(*PANEL_COLUMNS)


# Reference SQL (DuckDB dialect) for the prepared panel over the tables registered as views
# under their names.  It states the result the DataFrame plan must produce, computed the
# straightforward way: a dense series x calendar grid, a left join of landed prices, and
# window fills.  Used by the tests as an independent oracle.
_PARSE_CTE_SQL = r"""
settles_parsed AS (
  SELECT seq, symbol, price,
    CASE WHEN regexp_matches(trim(date),
           '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:\d{2})?$')
      THEN TRY_CAST(regexp_extract(trim(date), '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
             coalesce(nullif(regexp_extract(trim(date), '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)', 1), ''),
                      '00:00:00') AS TIMESTAMP)
    END AS ts
  FROM futures_settles
),
parsed AS (
  SELECT seq, ts, symbol, price FROM settles_parsed
  WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
),
fut_daily AS (
  SELECT ts, symbol, arg_max(price, seq) AS price, count(*) AS rows FROM parsed GROUP BY ts, symbol
),
chem AS (
  SELECT CAST(date AS TIMESTAMP) AS ts, symbol, price FROM price_history
  WHERE date IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
),
bounds AS (
  SELECT min(ts) AS s, max(ts) AS e FROM (SELECT ts FROM chem UNION ALL SELECT ts FROM parsed)
)"""

_BUSINESS_DAYS_SQL = r""",
calendar AS (
  SELECT CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS step, d AS date
  FROM (
    SELECT CAST(g AS TIMESTAMP) + (b.s - date_trunc('day', b.s)) AS d, b.s, b.e
    FROM bounds b, generate_series(date_trunc('day', b.s), b.e, INTERVAL 1 DAY) AS t(g)
  )
  WHERE dayofweek(d) NOT IN (0, 6) AND d >= s AND d <= e
)"""

_MONTH_ENDS_SQL = r""",
calendar AS (
  SELECT CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS step, d AS date
  FROM (
    SELECT CAST(last_day(CAST(g AS DATE)) AS TIMESTAMP) + (b.s - date_trunc('day', b.s)) AS d, b.s, b.e
    FROM bounds b, generate_series(date_trunc('month', b.s), b.e, INTERVAL 1 MONTH) AS t(g)
  )
  WHERE d >= s AND d <= e
)"""

_LANDED_EXACT_SQL = r""",
landed AS (
  SELECT 'chem' AS kind, c.symbol, k.step, max(c.price) AS price
  FROM chem c JOIN calendar k ON c.ts = k.date GROUP BY ALL
  UNION ALL
  SELECT 'fut' AS kind, f.symbol, k.step, f.price FROM fut_daily f JOIN calendar k ON f.ts = k.date
)"""

_LANDED_ASOF_SQL = r""",
moved AS (
  SELECT p.kind, p.symbol, p.ts, p.seq, p.price,
    (SELECT min(k.step) FROM calendar k WHERE k.date >= p.ts) AS step
  FROM (SELECT 'chem' AS kind, symbol, ts, CAST(NULL AS BIGINT) AS seq, price FROM chem
        UNION ALL SELECT 'fut', symbol, ts, seq, price FROM parsed) p
),
landed AS (
  SELECT kind, symbol, step, price FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, symbol, step ORDER BY ts DESC, seq DESC NULLS LAST) AS rn
    FROM moved WHERE step IS NOT NULL)
  WHERE rn = 1
)"""

_FILL_SQL = {
    "ffill": "last_value(l.price IGNORE NULLS) OVER (PARTITION BY s.kind, s.symbol ORDER BY k.step "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
    "bfill": "first_value(l.price IGNORE NULLS) OVER (PARTITION BY s.kind, s.symbol ORDER BY k.step "
             "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)",
    "none": "l.price",
}


def panel_cte_sql(freq: str = "B", align: str = "exact", fill: str = "ffill") -> str:
    """CTEs ending in ``panel(kind, symbol, step, date, level, ret)`` for one variant."""
    return (_PARSE_CTE_SQL + (_BUSINESS_DAYS_SQL if freq == "B" else _MONTH_ENDS_SQL)
            + (_LANDED_EXACT_SQL if align == "exact" else _LANDED_ASOF_SQL) + r""",
series AS (
  SELECT DISTINCT 'chem' AS kind, symbol FROM chem UNION SELECT DISTINCT 'fut', symbol FROM fut_daily
),
filled AS (
  SELECT s.kind, s.symbol, k.step, k.date, """ + _FILL_SQL[fill] + r""" AS level
  FROM series s CROSS JOIN calendar k
  LEFT JOIN landed l ON l.kind = s.kind AND l.symbol = s.symbol AND l.step = k.step
),
panel AS (
  SELECT kind, symbol, step, date, level,
    CASE WHEN level > 0 AND lag(level) OVER w > 0 THEN ln(level) - ln(lag(level) OVER w) END AS ret
  FROM filled WINDOW w AS (PARTITION BY kind, symbol ORDER BY step)
)""")


PANEL_CTE_SQL = panel_cte_sql()
_SELECT_PANEL = "\nSELECT kind, symbol, step, date, level, ret FROM panel"

PREPARE_PANEL_SQL = "WITH " + PANEL_CTE_SQL + _SELECT_PANEL
ASOF_ALIGNED_PANEL_SQL = "WITH " + panel_cte_sql(align="asof") + _SELECT_PANEL
BACKWARD_FILLED_PANEL_SQL = "WITH " + panel_cte_sql(fill="bfill") + _SELECT_PANEL
UNFILLED_PANEL_SQL = "WITH " + panel_cte_sql(fill="none") + _SELECT_PANEL
MONTH_END_PANEL_SQL = "WITH " + panel_cte_sql(freq="ME", align="asof") + _SELECT_PANEL

BUSINESS_DAY_CALENDAR_SQL = "WITH " + _PARSE_CTE_SQL + _BUSINESS_DAYS_SQL + "\nSELECT step, date FROM calendar"
PARSE_PRICE_FEED_SQL = "WITH " + _PARSE_CTE_SQL + "\nSELECT seq, ts, symbol, price FROM parsed"
DAILY_LAST_PRICE_SQL = "WITH " + _PARSE_CTE_SQL + "\nSELECT ts, symbol, price, rows FROM fut_daily"

ALIGNMENT_LOSSES_SQL = "WITH " + _PARSE_CTE_SQL + _BUSINESS_DAYS_SQL + r""",
stamps AS (
  SELECT DISTINCT 'chem' AS kind, symbol, ts FROM chem UNION SELECT DISTINCT 'fut', symbol, ts FROM fut_daily
)
SELECT s.kind, s.symbol, count(*) AS prices, count(k.step) AS landed, count(*) - count(k.step) AS lost,
  min(k.step) AS first_step, max(k.step) AS last_step
FROM stamps s LEFT JOIN calendar k ON k.date = s.ts GROUP BY s.kind, s.symbol"""

INFER_BASE_FREQUENCY_SQL = "WITH " + _PARSE_CTE_SQL + _BUSINESS_DAYS_SQL + r""",
gaps AS (SELECT epoch(date - lag(date) OVER (ORDER BY date)) AS g FROM calendar)
SELECT (SELECT count(*) FROM calendar) AS n_dates, CAST(median(g) AS DOUBLE) AS base_seconds
FROM gaps WHERE g > 0"""

PANEL_METADATA_SQL = "WITH " + _PARSE_CTE_SQL + _BUSINESS_DAYS_SQL + r"""
SELECT (SELECT list(DISTINCT symbol ORDER BY symbol) FROM chem) AS chem_symbols,
  (SELECT list(DISTINCT symbol ORDER BY symbol) FROM fut_daily) AS fut_symbols,
  'B' AS freq, (SELECT count(*) FROM calendar) AS rows,
  (SELECT strftime(min(date), '%Y-%m-%d') FROM calendar) AS start,
  (SELECT strftime(max(date), '%Y-%m-%d') FROM calendar) AS "end"
"""
