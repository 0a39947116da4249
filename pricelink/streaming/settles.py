"""Latest settle per timestamp and contract, kept current while the settlement file
arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.sources.feeds import parse_price_feed
from pricelink.streaming.upsert import KeyedTable, read_stream, run_available

KEYS = ["ts", "symbol"]


def last_settle_stream(stream: DataFrame) -> DataFrame:
    """Stateful aggregate per (ts, symbol): the price of the greatest seq so far and the
    number of parsed rows.  A correction arriving later replaces the price however old
    its date, so no watermark closes a key."""
    parsed = parse_price_feed(stream)
    return parsed.groupBy(*KEYS).agg(
        F.max_by("price", "seq").alias("price"), F.count(F.lit(1)).alias("rows"))


def run_last_settle(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume what is available at ``source`` (restartable from ``checkpoint``) and return
    the upserted table at ``table_path``."""
    agg = last_settle_stream(read_stream(spark, source, max_files_per_trigger))
    table = KeyedTable(spark, table_path, KEYS)
    run_available(agg.writeStream.outputMode("update"), checkpoint, table)
    settles = table.read()
    if settles is None:
        return spark.createDataFrame([], "ts timestamp_ntz, symbol string, price double, rows bigint")
    return settles.select("ts", "symbol", "price", "rows")
