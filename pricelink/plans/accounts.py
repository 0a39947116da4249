"""What became of every row that a refresh reads: used, or left out and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.functions.timestamps import parse_iso_timestamp
from pricelink.functions.units import DEFAULT_GALLON_RULES, gallons_per_unit
from pricelink.plans.sales import DEFAULT_MIN_DATE, INVOICE, last_exported_date
from pricelink.sources.feeds import is_finite

USED = "used"
# Outcomes of rows that someone has to repair; these rows are set aside.
LINES_TO_REPAIR = ("no header", "no gallons")
SETTLES_TO_REPAIR = ("unreadable date", "no price")


def _first_failed(tests: dict[str, Column]) -> Column:
    """The name of the first test that a row does not pass (null counts as not passed), or ``used``."""
    return F.coalesce(*[F.when(~F.coalesce(passed, F.lit(False)), F.lit(name)) for name, passed in tests.items()], F.lit(USED))


def line_outcomes(lines: DataFrame, headers: DataFrame, history: DataFrame, min_date=DEFAULT_MIN_DATE,
                  rules=DEFAULT_GALLON_RULES) -> tuple[DataFrame, list[str]]:
    """``doc_type, doc_no, revenue, outcome, line`` of each of ``lines`` in an incremental export, and the outcomes there are.

    ``headers`` holds a document once, so no line is repeated.  Months up to the last one in ``history`` are closed.
    Most lines meet their header without the columns that only a repair needs: ``line`` holds a whole line if no
    gallon rule matches it, and is null otherwise.
    """
    last = last_exported_date(history)
    documents = headers.select("doc_type", "doc_no", F.col("doc_date").alias("_dated"), F.lit(True).alias("_known"))
    shipped = F.coalesce(F.col("qty") > 0, F.lit(False))
    unmapped = (F.col("doc_type") == INVOICE) & shipped & gallons_per_unit(F.col("uom"), F.rtrim(F.col("item")), rules).isNull()
    narrow = lines.select("doc_type", "doc_no", "revenue", shipped.alias("_shipped"), F.when(unmapped, F.struct(*lines.columns)).alias("line"))
    tests = {
        "no header": F.col("_known"),
        "not an invoice": F.col("doc_type") == INVOICE,
        "no quantity": F.col("_shipped"),
        "before cut-off": F.col("_dated") >= F.lit(str(min_date)).cast("date"),
        "no gallons": F.col("line").isNull(),
        "closed month": F.lit(True) if last is None else F.last_day("_dated") > F.lit(last),
    }
    judged = narrow.join(documents, ["doc_type", "doc_no"], "left").select("doc_type", "doc_no", "revenue", _first_failed(tests).alias("outcome"), "line")
    return judged, [*tests, USED]


def lines_without_header(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """The whole ``lines`` whose documents are ``judged`` to have no header, each with its outcome."""
    documents = judged.where(F.col("outcome") == "no header").select(F.col("doc_type").alias("_type"), F.col("doc_no").alias("_no")).distinct()
    same = F.col("doc_type").eqNullSafe(F.col("_type")) & F.col("doc_no").eqNullSafe(F.col("_no"))
    return lines.join(broadcast_if(documents, documents.count()), same, "left_semi").withColumn("outcome", F.lit("no header"))


def settle_outcomes(settles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``settles`` that can't be read, each with its ``outcome``, and ``outcome, rows`` of all of them.

    Of the readable settles for one timestamp and symbol the last one sent is used and replaces the others.
    """
    price = F.col("price").cast("double")
    stamp = parse_iso_timestamp(F.col("date").cast("string"))
    judged = settles.select("*", _first_failed({"unreadable date": stamp.isNotNull(), "no price": is_finite(price)}).alias("outcome"))
    bad = judged.where(F.col("outcome") != USED)
    sent = judged.where(F.col("outcome") == USED).groupBy(stamp.alias("ts"), "symbol").agg(F.count(F.lit(1)).alias("n"))
    split = F.explode(F.array(F.struct(F.lit(USED).alias("outcome"), F.lit(1).cast("bigint").alias("n")),
                              F.struct(F.lit("replaced").alias("outcome"), (F.col("n") - 1).alias("n"))))
    good = sent.select(split.alias("s")).select("s.*").where("n > 0")
    counts = good.unionByName(bad.select("outcome", F.lit(1).cast("bigint").alias("n")))
    return bad, counts.groupBy("outcome").agg(F.sum("n").alias("rows"))


def account_for_rows(lines: DataFrame, headers: DataFrame, history: DataFrame, settles: DataFrame, out_dir: str,
                     min_date=DEFAULT_MIN_DATE, rules=DEFAULT_GALLON_RULES) -> DataFrame:
    """``source, outcome, rows, revenue``: what became of every invoice line and futures settle.

    Rows to repair go to ``<out_dir>/invoice_lines`` and ``<out_dir>/futures_settles``, each with its outcome.  The
    lines are counted while those to repair are noted in ``<out_dir>/noted_lines``, so they meet their headers once.
    """
    spark = lines.sparkSession
    judged, names = line_outcomes(lines, headers, history, min_date, rules)
    seen, totals = Observation(), []
    for i, name in enumerate(names):
        here = F.col("outcome") == name
        totals += [F.count_if(here).alias(f"rows_{i}"), F.sum(F.when(here, F.col("revenue"))).cast("decimal(29,5)").alias(f"revenue_{i}")]
    judged.observe(seen, *totals).where(F.col("outcome").isin(*LINES_TO_REPAIR)).write.parquet(f"{out_dir}/noted_lines")
    found = seen.get
    noted = spark.read.schema(judged.schema).parquet(f"{out_dir}/noted_lines")
    unmapped = noted.where(F.col("outcome") == "no gallons").select("line.*", "outcome")
    unmapped.unionByName(lines_without_header(lines, noted)).write.parquet(f"{out_dir}/invoice_lines")
    counted = spark.createDataFrame(
        [("invoice_lines", name, found[f"rows_{i}"], found[f"revenue_{i}"]) for i, name in enumerate(names) if found[f"rows_{i}"]],
        "source string, outcome string, rows bigint, revenue decimal(29,5)")
    bad, settled = settle_outcomes(settles)
    bad.write.parquet(f"{out_dir}/futures_settles")
    return counted.unionByName(settled.select(F.lit("futures_settles").alias("source"), "outcome", "rows",
                                              F.lit(None).cast("decimal(29,5)").alias("revenue")))


# Reference SQL (DuckDB dialect) over the tables registered under their names.
ACCOUNT_FOR_INPUT_ROWS_SQL = r"""
WITH judged AS (
  SELECT l.revenue, CASE
    WHEN h.doc_no IS NULL THEN 'no header'
    WHEN l.doc_type <> 3 THEN 'not an invoice'
    WHEN l.qty <= 0 THEN 'no quantity'
    WHEN h.doc_date < DATE '2015-01-01' THEN 'before cut-off'
    WHEN NOT (coalesce(l.uom LIKE '%250%' OR l.uom LIKE '%180%' OR l.uom LIKE '%5%', false)
              OR rtrim(l.item) LIKE '%02' OR rtrim(l.item) LIKE '%250') THEN 'no gallons'
    WHEN last_day(h.doc_date) <= (SELECT max(date) FROM price_history) THEN 'closed month'
    ELSE 'used' END AS outcome
  FROM invoice_lines l LEFT JOIN invoice_headers h ON h.doc_type = l.doc_type AND h.doc_no = l.doc_no
),
stamped AS (
  SELECT seq, symbol, price,
    CASE WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$')
      THEN TRY_CAST(regexp_replace(replace(trim(date), 'T', ' '), '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS ts
  FROM futures_settles
),
settled AS (
  SELECT CASE
    WHEN ts IS NULL THEN 'unreadable date'
    WHEN price IS NULL OR NOT isfinite(price) THEN 'no price'
    WHEN seq < max(seq) FILTER (WHERE price IS NOT NULL AND isfinite(price)) OVER (PARTITION BY ts, symbol) THEN 'replaced'
    ELSE 'used' END AS outcome
  FROM stamped
)
SELECT 'invoice_lines' AS source, outcome, count(*) AS rows, CAST(sum(revenue) AS DECIMAL(29,5)) AS revenue FROM judged GROUP BY outcome
UNION ALL
SELECT 'futures_settles', outcome, count(*), NULL FROM settled GROUP BY outcome"""
