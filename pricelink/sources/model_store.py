"""The model store: every trained model version, one row per (symbol, version), in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.sources.files import exists

MODEL_COLUMNS = ["symbol", "version", "feature_names", "mean", "scale", "coef", "intercept", "t",
                 "trained_through", "lags", "horizon_steps", "freq"]


def latest_models(models: DataFrame) -> DataFrame:
    """The newest version per symbol, every column unchanged."""
    cols = [c for c in MODEL_COLUMNS if c in models.columns]
    best = models.groupBy("symbol").agg(F.max_by(F.struct(*cols), "version").alias("m"))
    return best.select(*[F.col(f"m.{c}").alias(c) for c in cols])


class ModelStore:
    """Append-only store of model versions at ``path`` (Parquet).

    A model is never overwritten: training appends a new version, and readers take the
    newest version per symbol.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark, self.path = spark, path
        if seed is not None and not self.exists():
            seed.select(*MODEL_COLUMNS).write.mode("append").parquet(path)

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if self.exists() else None

    def latest(self) -> DataFrame | None:
        df = self.read()
        return None if df is None else latest_models(df)

    def append(self, models: DataFrame) -> None:
        models.select(*MODEL_COLUMNS).write.mode("append").parquet(self.path)
