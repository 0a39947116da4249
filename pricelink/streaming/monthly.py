"""Realized monthly prices and the incremental price export, maintained while invoice
lines arrive as a stream (headers are a static table).

Every micro-batch joins its lines with the headers.  Headers stored by
:func:`headers_by_document` stay where they are, so a batch moves its own lines alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.functions.decimals import mean_half_up
from pricelink.plans.sales import DEFAULT_MIN_DATE, _first_of_month_after, priced_invoice_lines
from pricelink.sources.files import exists
from pricelink.streaming.upsert import KeyedTable, read_stream, run_available

KEYS = ["date", "symbol"]
DOCUMENT = ["doc_type", "doc_no"]


def headers_by_document(headers: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """``headers`` stored at ``path`` as the catalog table ``table``, dealt into sorted buckets by document.

    A join on the document reads a bucket where it needs it, without a shuffle of the headers, if there are
    at least as many ``buckets`` as shuffle partitions (the default).
    """
    spark = headers.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (headers.repartition(n, *DOCUMENT).write.mode("overwrite").option("path", path)
     .bucketBy(n, *DOCUMENT).sortBy(*DOCUMENT).saveAsTable(table))
    return spark.table(table)


def monthly_sums_stream(lines: DataFrame, headers: DataFrame, min_date=DEFAULT_MIN_DATE,
                        after: dt.date | None = None) -> DataFrame:
    """Per (month end, item): the exact sum of line prices (integer millionths) and the
    line count so far.  Sums and counts merge across batches in any order, so the final
    mean equals the batch result; months never close, so late lines still count."""
    since = _first_of_month_after(after) if after is not None else None
    priced = priced_invoice_lines(lines, headers, min_date, since=since)
    if after is not None:
        priced = priced.where(F.col("month_end") > F.lit(after))
    # Only priced lines are counted; a group is emitted once it has one.  Counts never
    # decrease, so the filter after the aggregate is safe in update mode.
    return priced.groupBy(F.col("month_end").alias("date"), F.col("item").alias("symbol")).agg(
        F.sum("gallon_micros").alias("micros"), F.count("gallon_micros").alias("n")).where(F.col("n") > 0)


def _prices(table: DataFrame) -> DataFrame:
    return table.select("date", "symbol", mean_half_up(F.col("micros"), F.col("n")).alias("price"))


def run_monthly_prices(spark: SparkSession, lines_source: str, headers: DataFrame, table_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the invoice lines available at ``lines_source`` and return the current
    monthly prices upserted at ``table_path``."""
    sums = monthly_sums_stream(read_stream(spark, lines_source, max_files_per_trigger), headers)
    table = KeyedTable(spark, table_path, KEYS)
    run_available(sums.writeStream.outputMode("update"), checkpoint, table)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "date date, symbol string, price double")
    return _prices(current)


def _watermark(spark: SparkSession, checkpoint: str, history: DataFrame) -> dt.date | None:
    """The export watermark, fixed when the job first starts and kept with the checkpoint
    so that a restart never moves it."""
    path = f"{checkpoint}/export_watermark"
    if not exists(spark, path):  # first start: record the latest exported date
        last = history.agg(F.max("date").alias("d")).first()["d"]
        (spark.createDataFrame([(last.isoformat() if last else "",)], "last_date string")
         .coalesce(1).write.mode("ignore").json(path))
    row = spark.read.json(path).first()
    return dt.date.fromisoformat(row["last_date"]) if row["last_date"] else None


def run_price_export(spark: SparkSession, lines_source: str, headers: DataFrame, history: DataFrame,
                     table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The incremental export as a stream: months after the watermark are upserted while
    their lines arrive; exported rows never change.  Returns the current history."""
    w = _watermark(spark, checkpoint, history)
    sums = monthly_sums_stream(read_stream(spark, lines_source, max_files_per_trigger), headers, after=w)
    table = KeyedTable(spark, table_path, KEYS)
    run_available(sums.writeStream.outputMode("update"), checkpoint, table)
    new = table.read()
    base = history.select("date", "symbol", "price", F.lit(0).alias("origin"))
    if new is None:
        return base.drop("origin")
    both = base.unionByName(_prices(new).withColumn("origin", F.lit(1)))
    return both.groupBy(*KEYS).agg(F.min_by("price", "origin").alias("price"))
