"""Readers for the sales, price and model tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, needed: list[str], what: str) -> None:
    """Reject a feed that lacks any of ``needed``."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} must have columns {', '.join(needed)}; missing {', '.join(missing)}")
