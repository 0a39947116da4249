"""Export stage: invoice lines to monthly realized prices per gallon, and the
incremental maintenance of the exported price history.

The plan is one join of lines to headers on the document key followed by one grouped
aggregate per (month end, item).  Filters on document type, quantity and document date
reach the Parquet scans; the aggregate is partial before the shuffle, so an item that
holds a large share of all lines costs one partial row per input partition.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from pricelink.config import ensure_checkpoint_dir
from pricelink.functions.decimals import MONEY, mean_half_up, micros_to_money, ratio_micros, to_money
from pricelink.functions.units import DEFAULT_GALLON_RULES, gallons_per_unit
from pricelink.sources.feeds import CSV_OPTIONS, write_prices_csv
from pricelink.sources.files import exists

log = logging.getLogger(__name__)

INVOICE = 3
DEFAULT_MIN_DATE = "2015-01-01"

PRICE_SCHEMA = StructType([
    StructField("date", DateType()), StructField("symbol", StringType()), StructField("price", DoubleType())])


def _first_of_month_after(day: dt.date) -> dt.date:
    nxt = day + dt.timedelta(days=1)
    return nxt.replace(day=1)


def priced_invoice_lines(lines: DataFrame, headers: DataFrame, min_date=DEFAULT_MIN_DATE,
                         rules=DEFAULT_GALLON_RULES, since=None, header_columns=()) -> DataFrame:
    """Qualifying invoice lines with month end, gallons per unit and unit prices.

    Invoices only (returns, orders and quotes never count), shipped quantity above zero,
    dated on or after ``min_date`` (and on or after ``since`` when given, which lets an
    incremental export read only the months it needs).  Lines without a header drop out.
    Item codes lose trailing blanks; unit text is kept as typed.
    ``header_columns`` names further columns of the header to keep.
    """
    lo = F.to_date(F.lit(str(min_date)))
    hdr = headers.where((F.col("doc_type") == INVOICE) & (F.col("doc_date") >= lo))
    if since is not None:
        hdr = hdr.where(F.col("doc_date") >= F.to_date(F.lit(str(since))))
    hdr = hdr.select("doc_type", "doc_no", "doc_date", *header_columns)
    ln = lines.where((F.col("doc_type") == INVOICE) & (F.col("qty") > 0)).select(
        "doc_type", "doc_no", "line_seq", "item", "location", "uom", "qty", "revenue", "list_price")
    joined = ln.join(hdr, ["doc_type", "doc_no"], "inner")
    item = F.rtrim(F.col("item"))
    gallons = gallons_per_unit(F.col("uom"), item, rules)
    qty, revenue = to_money(F.col("qty")), to_money(F.col("revenue"))
    priced = joined.select(
        "doc_type", "doc_no", "line_seq", item.alias("item"), "location", "uom", "doc_date",
        F.last_day("doc_date").alias("month_end"),
        qty.alias("qty"), revenue.alias("revenue"), to_money(F.col("list_price")).alias("list_price"),
        gallons.alias("gallons_per_unit"),
        ratio_micros(revenue, qty).alias("uom_micros"),
        ratio_micros(revenue, qty, gallons).alias("gallon_micros"), *header_columns,
    )
    return priced.select(
        "*", micros_to_money(F.col("uom_micros")).alias("price_per_uom"),
        micros_to_money(F.col("gallon_micros")).alias("price_per_gallon"))


PRICED_LINE_COLUMNS = ["doc_type", "doc_no", "line_seq", "item", "location", "uom", "doc_date", "month_end",
                       "qty", "revenue", "list_price", "gallons_per_unit", "price_per_uom", "price_per_gallon"]


def realized_monthly_prices(lines: DataFrame, headers: DataFrame, min_date=DEFAULT_MIN_DATE,
                            rules=DEFAULT_GALLON_RULES, after=None, on_or_after=None) -> DataFrame:
    """``date, symbol, price``: the plain mean price per gallon per (month end, item).

    Every priced line counts once, repeated lines too, across all locations.  The mean is
    rounded half up to six places exactly (integer millionths).  ``after`` keeps only
    months strictly after a watermark, ``on_or_after`` months from a date on; both are
    also pushed to the header scan as a document-date bound.
    """
    since = None
    if after is not None:
        since = _first_of_month_after(after)
    if on_or_after is not None:
        since = on_or_after.replace(day=1)
    priced = priced_invoice_lines(lines, headers, min_date, rules, since=since)
    if after is not None:
        priced = priced.where(F.col("month_end") > F.lit(after))
    if on_or_after is not None:
        priced = priced.where(F.col("month_end") >= F.lit(on_or_after))
    # Unpriced lines (no gallon rule, zero quantity) are left out by counting only priced
    # ones and dropping groups with none, rather than by a row filter, which the optimizer
    # would push below the join and evaluate the whole price expression twice per line.
    monthly = priced.groupBy("month_end", "item").agg(
        F.sum("gallon_micros").alias("micros"), F.count("gallon_micros").alias("n")).where(F.col("n") > 0)
    return monthly.select(F.col("month_end").alias("date"), F.col("item").alias("symbol"),
                          mean_half_up(F.col("micros"), F.col("n")).alias("price"))


def unmapped_units(lines: DataFrame, headers: DataFrame, min_date=DEFAULT_MIN_DATE,
                   rules=DEFAULT_GALLON_RULES) -> DataFrame:
    """Unit and item combinations no gallon rule maps, with their line count, revenue
    and date range, so the rules can be extended."""
    priced = priced_invoice_lines(lines, headers, min_date, rules)
    return (priced.where(F.col("gallons_per_unit").isNull())
            .groupBy("uom", "item")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("revenue").cast("decimal(28,6)").alias("revenue"),
                 F.min("doc_date").alias("first_date"), F.max("doc_date").alias("last_date")))


def high_water_mark(history: DataFrame) -> DataFrame:
    """One row: the last exported date, the number of history rows and of symbols."""
    return history.agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("history_rows"),
                       F.count_distinct("symbol").alias("symbols"))


def last_exported_date(history: DataFrame | None) -> dt.date | None:
    """The watermark: latest date in the history, None when there is no history."""
    if history is None:
        return None
    return history.agg(F.max("date")).first()[0]


def merge_keep_existing(history: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row per (date, symbol); where both hold a key, the history row wins."""
    if history is None:
        return new.select("date", "symbol", "price")
    both = (history.select("date", "symbol", "price", F.lit(0).alias("origin"))
            .unionByName(new.select("date", "symbol", "price", F.lit(1).alias("origin"))))
    return both.groupBy("date", "symbol").agg(F.min_by("price", "origin").alias("price"))


def incremental_prices(history: DataFrame | None, lines: DataFrame, headers: DataFrame,
                       min_date=DEFAULT_MIN_DATE, rules=DEFAULT_GALLON_RULES, mode: str = "append",
                       materialize: bool = False):
    """The merged history and the rows it adds.

    ``append``: months after the watermark are added; exported months never change, so
    documents posted late for them are ignored.  ``restate``: the last exported month is
    recomputed as well and its recomputed prices replace the exported ones.
    With ``materialize`` the added rows (one per new month and item, small next to the
    invoice lines) are checkpointed to the shared folder first, so counting them and
    merging them scan the invoice tables once.
    Returns ``(merged, added)``.
    """
    if mode not in ("append", "restate"):
        raise ValueError(f"unknown export mode {mode!r}; use 'append' or 'restate'")
    watermark = last_exported_date(history)

    def done(new: DataFrame) -> DataFrame:
        if not materialize:
            return new
        ensure_checkpoint_dir(new.sparkSession)
        return new.checkpoint(eager=True)

    if watermark is None:
        new = done(realized_monthly_prices(lines, headers, min_date, rules))
        return new, new
    if mode == "append":
        new = done(realized_monthly_prices(lines, headers, min_date, rules, after=watermark))
        return merge_keep_existing(history, new), new
    if mode == "restate":
        new = done(realized_monthly_prices(lines, headers, min_date, rules, on_or_after=watermark))
        prio = F.when(F.col("date") == F.lit(watermark), 1).otherwise(0)
        both = (history.select("date", "symbol", "price", prio.alias("origin"))
                .unionByName(new.select("date", "symbol", "price", F.lit(0).alias("origin"))))
        merged = both.groupBy("date", "symbol").agg(F.min_by("price", "origin").alias("price"))
        return merged, new


def reconcile(history: DataFrame, lines: DataFrame, headers: DataFrame, min_date=DEFAULT_MIN_DATE,
              rules=DEFAULT_GALLON_RULES) -> DataFrame:
    """``date, symbol, exported, current, status, lines, late_lines``: every closed month's exported
    price beside the price that the invoices give today.

    ``late_lines`` counts the lines posted after their month ended, the usual reason for a change.
    Months after the last exported one are still open and left out.
    """
    last = last_exported_date(history)
    priced = priced_invoice_lines(lines, headers, min_date, rules, header_columns=("posted_at",))
    late = F.when(F.to_date("posted_at") > F.col("month_end"), F.col("gallon_micros"))
    now = (priced.where(F.col("month_end") <= F.lit(last).cast("date")).groupBy(F.col("month_end").alias("date"), F.col("item").alias("symbol"))
           .agg(F.sum("gallon_micros").alias("micros"), F.count("gallon_micros").alias("lines"), F.count(late).alias("late_lines"))
           .where("lines > 0").withColumn("current", mean_half_up(F.col("micros"), F.col("lines"))))
    both = history.select("date", "symbol", F.col("price").alias("exported"), F.lit(True).alias("known")).join(now, ["date", "symbol"], "full")
    status = (F.when(F.col("known").isNull(), "not exported").when(F.col("micros").isNull(), "no invoices")
              .when(F.abs(F.col("exported") - F.col("current")) < 0.0000005, "same").otherwise("changed"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return both.select("date", "symbol", "exported", F.col("current").cast("double").alias("current"), status.alias("status"),
                       count("lines"), count("late_lines"))


def price_revisions(lines: DataFrame, headers: DataFrame, min_date=DEFAULT_MIN_DATE, rules=DEFAULT_GALLON_RULES) -> DataFrame:
    """``date, symbol, known_on, price, lines``: every monthly price as it stood at each month end at which
    lines for it became known.

    A line is known from the end of the month in which its document was posted, never before its own
    month ends.  ``price`` and ``lines`` cover all lines known by then, so the last row of a month holds
    its realized price, and a backtest that reads the latest row up to its own date uses no later knowledge.
    """
    priced = priced_invoice_lines(lines, headers, min_date, rules, header_columns=("posted_at",))
    known_on = F.greatest(F.last_day(F.to_date("posted_at")), F.col("month_end"))
    news = (priced.groupBy(F.col("month_end").alias("date"), F.col("item").alias("symbol"), known_on.alias("known_on"))
            .agg(F.sum("gallon_micros").alias("micros"), F.count("gallon_micros").alias("n")).where(F.col("n") > 0))
    so_far = Window.partitionBy("date", "symbol").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return (news.select("date", "symbol", "known_on", F.sum("micros").over(so_far).alias("micros"), F.sum("n").over(so_far).alias("lines"))
            .select("date", "symbol", "known_on", mean_half_up(F.col("micros"), F.col("lines")).alias("price"), "lines"))


@dataclass
class ExportResult:
    history: DataFrame  # the rewritten history, read back from disk
    total_rows: int
    added_rows: int


def export_prices(spark: SparkSession, history_path: str | None, lines: DataFrame, headers: DataFrame,
                  out_path: str, min_date=DEFAULT_MIN_DATE, rules=DEFAULT_GALLON_RULES,
                  mode: str = "append", history: DataFrame | None = None) -> ExportResult:
    """Read the high-water mark from the existing history (CSV at ``history_path`` or the
    ``history`` DataFrame), merge new months, rewrite the history as CSV ordered by date
    then symbol at ``out_path`` and log total and added (or restated) rows.  Without a history
    everything is exported; one that can't be read is an error."""
    if history is None and history_path is not None and exists(spark, history_path):
        history = read_history_csv(spark, history_path)
    merged, added = incremental_prices(history, lines, headers, min_date, rules, mode, materialize=True)
    added_rows = added.count()
    write_prices_csv(merged, out_path)
    written = read_history_csv(spark, out_path)
    result = ExportResult(written, written.count(), added_rows)
    log.info("price history: %d rows in total, %d added", result.total_rows, result.added_rows)
    return result


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """A price history written by :func:`export_prices`."""
    return spark.read.options(**CSV_OPTIONS).schema(PRICE_SCHEMA).csv(path)


__all__ = ["MONEY", "priced_invoice_lines", "realized_monthly_prices", "unmapped_units", "high_water_mark",
           "incremental_prices", "export_prices", "read_history_csv"]


# Reference SQL (DuckDB dialect) over the tables registered under their names.  Prices are
# computed in integer millionths so that half-up rounding is exact.
_PRICED_CTE_SQL = r"""
priced AS (
  SELECT l.doc_type, l.doc_no, l.line_seq, rtrim(l.item) AS item, l.location, l.uom, h.doc_date,
    last_day(h.doc_date) AS month_end,
    CAST(l.qty AS DECIMAL(18,6)) AS qty, CAST(l.revenue AS DECIMAL(18,6)) AS revenue,
    CAST(l.list_price AS DECIMAL(18,6)) AS list_price,
    CASE WHEN l.uom LIKE '%250%' THEN 250 WHEN l.uom LIKE '%180%' THEN 180
         WHEN l.uom LIKE '%55%' THEN 55 WHEN l.uom LIKE '%5%' THEN 5
         WHEN rtrim(l.item) LIKE '%02' THEN 180 WHEN rtrim(l.item) LIKE '%250' THEN 250 END AS gallons
  FROM invoice_lines l JOIN invoice_headers h ON h.doc_type = l.doc_type AND h.doc_no = l.doc_no
  WHERE l.doc_type = 3 AND l.qty > 0 AND h.doc_date >= DATE '2015-01-01'
),
micro AS (
  SELECT *, CAST(round(revenue * 1000000) AS HUGEINT) AS r, CAST(round(qty * 1000000) AS HUGEINT) AS q
  FROM priced
)"""

PRICED_INVOICE_LINES_SQL = "WITH " + _PRICED_CTE_SQL + r"""
SELECT doc_type, doc_no, line_seq, item, location, uom, doc_date, month_end, qty, revenue, list_price,
  CAST(gallons AS DOUBLE) AS gallons_per_unit,
  CAST(sign(r) * ((2 * 1000000 * abs(r) + q) // (2 * q)) AS DECIMAL(38,0)) / 1000000 AS price_per_uom,
  CASE WHEN gallons IS NOT NULL THEN
    CAST(sign(r) * ((2 * 1000000 * abs(r) + q * gallons) // (2 * q * gallons)) AS DECIMAL(38,0)) / 1000000
  END AS price_per_gallon
FROM micro"""

REALIZED_MONTHLY_PRICES_SQL = "WITH " + _PRICED_CTE_SQL + r""",
line_price AS (
  SELECT month_end, item, sign(r) * ((2 * 1000000 * abs(r) + q * gallons) // (2 * q * gallons)) AS p
  FROM micro WHERE gallons IS NOT NULL
)
SELECT month_end AS date, item AS symbol,
  CAST(sign(sum(p)) * ((2 * abs(sum(p)) + count(*)) // (2 * count(*))) AS DOUBLE) / 1000000 AS price
FROM line_price GROUP BY month_end, item"""

PRICE_REVISIONS_SQL = "WITH " + _PRICED_CTE_SQL.replace("h.doc_date,", "h.doc_date, h.posted_at,", 1) + r""",
line_price AS (
  SELECT month_end, item, greatest(last_day(posted_at), month_end) AS known_on,
    sign(r) * ((2 * 1000000 * abs(r) + q * gallons) // (2 * q * gallons)) AS p
  FROM micro WHERE gallons IS NOT NULL
),
moments AS (SELECT DISTINCT month_end, item, known_on FROM line_price)
SELECT m.month_end AS date, m.item AS symbol, m.known_on,
  CAST(sign(sum(p)) * ((2 * abs(sum(p)) + count(*)) // (2 * count(*))) AS DOUBLE) / 1000000 AS price, count(*) AS lines
FROM moments m JOIN line_price l ON l.month_end = m.month_end AND l.item = m.item AND l.known_on <= m.known_on
GROUP BY m.month_end, m.item, m.known_on"""

UNMAPPED_UNITS_SQL = "WITH " + _PRICED_CTE_SQL + r"""
SELECT uom, item, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(28,6)) AS revenue,
  min(doc_date) AS first_date, max(doc_date) AS last_date
FROM priced WHERE gallons IS NULL GROUP BY uom, item"""

EXPORT_HIGH_WATER_MARK_SQL = r"""
SELECT max(date) AS last_date, count(*) AS history_rows, count(DISTINCT symbol) AS symbols FROM price_history"""

INCREMENTAL_PRICE_EXPORT_SQL = "WITH realized AS (" + REALIZED_MONTHLY_PRICES_SQL + r"""
)
SELECT date, symbol, price FROM price_history
UNION ALL
SELECT r.date, r.symbol, r.price FROM realized r
WHERE r.date > coalesce((SELECT max(date) FROM price_history), DATE '0001-01-01')"""

RESTATED_PRICE_EXPORT_SQL = "WITH realized AS (" + REALIZED_MONTHLY_PRICES_SQL + r"""
), w AS (SELECT max(date) AS w FROM price_history)
SELECT date, symbol, price FROM price_history WHERE date < (SELECT w FROM w)
UNION ALL
SELECT date, symbol, price FROM realized WHERE date >= (SELECT w FROM w)
UNION ALL
SELECT h.date, h.symbol, h.price FROM price_history h
WHERE h.date = (SELECT w FROM w)
  AND NOT EXISTS (SELECT 1 FROM realized r WHERE r.date = h.date AND r.symbol = h.symbol)"""
