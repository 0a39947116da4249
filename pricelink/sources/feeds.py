"""Typed price feeds: the futures settlement file and the chemical price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.functions.timestamps import parse_iso_timestamp, to_midnight
from pricelink.sources.tables import require_columns

PRICE_COLUMNS = ["date", "symbol", "price"]
CSV_COLUMNS = 64  # columns of a price file, of which three are read
# Symbols keep their blanks, quotes and line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def is_finite(price) -> F.Column:
    return price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))


def parse_price_feed(settles: DataFrame) -> DataFrame:
    """Settlement rows with a readable date and a finite price.

    Returns ``seq, ts, symbol, price``; symbols are kept exactly as given and zero or
    negative prices are kept.  ``seq`` is the row's position in the file.
    """
    require_columns(settles, PRICE_COLUMNS, "futures feed")
    seq = F.col("seq") if "seq" in settles.columns else F.monotonically_increasing_id()
    parsed = settles.select(
        seq.cast("bigint").alias("seq"),
        parse_iso_timestamp(F.col("date").cast("string")).alias("ts"),
        F.col("symbol").cast("string").alias("symbol"),
        F.col("price").cast("double").alias("price"),
    )
    return parsed.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull() & is_finite(F.col("price")))


def chem_feed(history: DataFrame) -> DataFrame:
    """Price history rows with a date, symbol and finite price, as ``ts, symbol, price``."""
    require_columns(history, PRICE_COLUMNS, "chemical feed")
    rows = history.select(
        to_midnight(F.col("date").cast("date")).alias("ts"),
        F.col("symbol").cast("string").alias("symbol"),
        F.col("price").cast("double").alias("price"),
    )
    return rows.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull() & is_finite(F.col("price")))


def daily_last_price(parsed: DataFrame) -> DataFrame:
    """One settle per (ts, symbol): the one sent last, so later corrections win.

    ``rows`` counts the parsed rows folded into it.  Partial aggregation runs before the
    shuffle, so a hot contract costs one row per partition.
    """
    return parsed.groupBy("ts", "symbol").agg(
        F.max_by("price", "seq").alias("price"),
        F.count(F.lit(1)).alias("rows"),
    )


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """``ts, symbol, price`` from the CSV files (``date``, ``symbol``, ``price`` with a header) at ``path``.

    Of several prices for one timestamp and symbol the last one counts, in order of file name,
    then line.  The time of day is kept; symbols are text, exactly as written.  Rows without a
    readable date, a symbol or a price drop out.  Each file's own header says where its columns stand, among
    ``CSV_COLUMNS`` at most; a file without one of them is refused.
    """
    fields = [f"c{i}" for i in range(CSV_COLUMNS)]
    lines = (spark.read.options(**CSV_OPTIONS | {"header": False}).schema(", ".join(f"{c} string" for c in fields)).csv(path)
             .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("path"),
                     # A file is read by one task from top to bottom, so the row ids follow its lines.
                     F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("line")).alias("place")))
    header = F.min_by("fields", "place")
    at = lambda c: F.when(F.array_position(header, c) == 0, F.raise_error(F.concat(F.lit(f"no column {c} in the price file "), F.col("path")))
                          ).otherwise(F.array_position(header, c).cast("int"))
    headers = lines.groupBy("path").agg(*[at(c).alias(f"{c}_at") for c in PRICE_COLUMNS])
    # The header line itself drops out below, as its date is no date.
    raw = lines.join(headers, "path").select("place", *[F.element_at("fields", F.col(f"{c}_at")).alias(c) for c in PRICE_COLUMNS])
    rows = raw.select("place", parse_iso_timestamp(F.col("date")).alias("ts"), "symbol", F.col("price").try_cast("double").alias("price"))
    good = rows.where(F.col("ts").isNotNull() & (F.col("symbol") != "") & is_finite(F.col("price")))
    return good.groupBy("ts", "symbol").agg(F.max_by("price", "place").alias("price"))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files in their order, symbols exactly as they are."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_prices_csv(prices: DataFrame, path: str) -> None:
    """Write ``date,symbol,price`` with a header, ordered by date then symbol.

    The global sort range-partitions the rows, so the part files read in name order are in
    order; no single task receives the whole history.
    """
    write_csv(prices.select("date", "symbol", "price").orderBy("date", "symbol"), path)
