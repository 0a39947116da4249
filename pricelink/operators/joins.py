"""Joins whose plan follows the measured size of a side and how unevenly its keys are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest size of a side that is broadcast.  Every executor, and the driver once, holds a few
# times this amount while the side is built into a hash table.
BROADCAST_MAX_BYTES = 32 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes in memory: 8 for a field and what varies in length."""
    size = F.lit(8 + 8 * len(df.columns))
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, (T.NumericType, T.DatetimeType)):
            size += 16 + 8 * F.coalesce(F.greatest(F.size(column), F.lit(0)), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size += 2 * F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return size


def bytes_of(df: DataFrame) -> int:
    """Size of all rows of ``df`` in memory.  This runs ``df``, so it should be a stored table."""
    return df.agg(F.sum(row_bytes(df).cast("long"))).first()[0] or 0


def broadcast_within(df: DataFrame, limit: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The stored table ``df`` with a broadcast hint if its measured size is within ``limit``."""
    return F.broadcast(df) if bytes_of(df) <= limit else df


def join_uneven(rows: DataFrame, table: DataFrame, on: list[str], times: str, limit: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``rows`` joined with the stored ``table``, which has one row per key ``on``; any share of ``rows``
    may have the same key.

    ``times`` names the column of ``table`` that says how many of ``rows`` have the key at most.  A
    table beyond ``limit`` bytes is split: of the keys that more than an n-th of all rows have there
    are fewer than n, so these are broadcast and their rows stay where they are.  The other keys have few rows
    each, and are joined with a shuffle.
    """
    size = bytes_of(table)
    if size <= limit:
        return rows.join(F.broadcast(table), on)
    keys, total = table.agg(F.count(F.lit(1)), F.sum(times)).first()
    most = max(limit * keys // size, 1)
    often = F.col(times) * F.lit(most) > F.lit(total)
    frequent = table.where(often)
    rest = rows.join(F.broadcast(frequent.select(*on)), on, "left_anti").join(table.where(~often), on)
    return rows.join(F.broadcast(frequent), on).unionByName(rest)


def join_spread(rows: DataFrame, table: DataFrame, on: list[str], by: str, most: int = 100_000) -> DataFrame:
    """``rows`` joined with ``table`` by a shuffle in which no task gets all rows of a frequent key.

    Rows of a key that more than ``most`` of ``rows`` have are dealt out by their value of ``by``, and the rows of
    ``table`` with that key are repeated for each share.  Both sides may have many rows per key.
    """
    shares = rows.groupBy(*on).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("shares")).where("shares > 1")
    # Fewer keys than a ``most``-th of the rows; Spark broadcasts them if they are few enough.
    dealt = rows.join(shares, on, "left").withColumn("share", F.pmod(F.xxhash64(by), F.coalesce("shares", F.lit(1)))).drop("shares")
    repeated = table.join(shares, on, "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)).cast("long") - 1))).drop("shares")
    return dealt.join(repeated, [*on, "share"]).drop("share")
