"""Looking after forecasting models: what a forecast rests on, carrying models over when the set of futures
changes, and choosing their settings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.config import PER_PRODUCT_MAX_ROWS, broadcast_if, ship_package
from pricelink.functions import sgd
from pricelink.operators import features as feats
from pricelink.plans.panel import Panel
from pricelink.plans.training import FIRST_CHUNK, accuracy, build_features, compatibility, first_rows_scaling, latest_feature_rows, names_for
from pricelink.sources.model_store import MODEL_COLUMNS, ModelStore


def explain_next(panel: Panel, models: DataFrame) -> DataFrame:
    """``symbol, kind, source, step, contribution``: what the next-return forecast of each of ``models`` is made of.

    The model's intercept (``base``), the product's own past (``chem``) and every future (``fut``), whose lags,
    rolling mean and rolling deviation count together.  The contributions of a product add up to its forecast.
    """
    latest = latest_feature_rows(panel, models.select("symbol", "lags", "horizon_steps"))
    m = models.select("symbol", "lags", "mean", "scale", "coef", "intercept")
    rows = (latest.join(broadcast_if(m, panel.n_chem, PER_PRODUCT_MAX_ROWS), "symbol")
            .select("symbol", "step", "lags", "intercept", feats.contributions().alias("terms")))

    def part(kind: str, source: Column, contribution: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), source.alias("source"), contribution.alias("contribution"))

    def total(start: Column, length: Column) -> Column:
        return F.aggregate(F.slice("terms", start, length), F.lit(0.0), lambda acc, v: acc + v)

    lags = F.col("lags")
    parts = F.array(part("base", F.lit(""), F.col("intercept")), part("chem", F.col("symbol"), total(F.lit(1), lags)))
    if panel.fut_symbols:
        per_future = lags + 3  # returns at t to t-L, their mean and deviation
        futures = F.array(*[F.lit(f) for f in panel.symbols("fut")])
        parts = F.concat(parts, F.transform(futures, lambda f, i: part("fut", f, total(lags + 1 + i * per_future, per_future))))
    return rows.select("symbol", "step", F.explode(parts).alias("part")).select(
        "symbol", "part.kind", "part.source", "step", "part.contribution")


def carried_models(panel: Panel, latest: DataFrame) -> DataFrame:
    """The models of ``latest`` that don't fit today's futures, as next versions that do.

    What a model has learned about a feature that still exists stays.  A new feature starts without weight, scaled
    by the product's first feature rows, so the forecasts only change where a feature is gone.  Models of
    products that the panel doesn't hold are left out.
    """
    misfits = compatibility(panel, latest).where("NOT compatible AND current_features > 0")
    old = latest.join(misfits.select("symbol"), "symbol", "left_semi")
    names = names_for(panel, old).select("symbol", F.col("feature_names").alias("names"))
    scaling = first_rows_scaling(build_features(panel, old), old.withColumn("step", F.lit(FIRST_CHUNK)), panel.n_chem).select(
        "symbol", F.col("mean").alias("first_mean"), F.col("scale").alias("first_scale"))
    # Inside a lambda function, a name means a column of the same select before one of the input, so the old names get their own.
    both = (old.withColumnRenamed("feature_names", "old_names").join(broadcast_if(names, panel.n_chem, PER_PRODUCT_MAX_ROWS), "symbol")
            .join(broadcast_if(scaling, panel.n_chem, PER_PRODUCT_MAX_ROWS), "symbol", "left"))

    def carry(column: str, fresh) -> Column:
        def value(name: Column, i: Column) -> Column:
            at = F.array_position(F.col("old_names"), name).cast("int")
            return F.when(at > 0, F.get(F.col(column), at - 1)).otherwise(fresh(i))
        return F.transform("names", value).alias(column)

    return both.select(
        "symbol", (F.col("version") + 1).cast("bigint").alias("version"), F.col("names").alias("feature_names"),
        carry("mean", lambda i: F.coalesce(F.get(F.col("first_mean"), i), F.lit(0.0))),
        carry("scale", lambda i: F.coalesce(F.get(F.col("first_scale"), i), F.lit(1.0))),
        carry("coef", lambda i: F.lit(0.0)), *MODEL_COLUMNS[6:])


def carry_and_save(panel: Panel, store: ModelStore, staging: str) -> DataFrame:
    """Append the :func:`carried_models` of the newest models to the store; return them as written to ``staging``.
    Carried models fit, so a second run adds nothing."""
    models = carried_models(panel, store.latest())
    models.write.parquet(staging)
    done = models.sparkSession.read.schema(models.schema).parquet(staging)
    store.append(done)
    return done


TRIED_LAGS = (2, 3, 4, 5)
TRIAL_SCHEMA = "symbol string, lags int, with_futures boolean, y double, prediction double"


def _fewer_lags(x: np.ndarray, longest: int, lags: int, with_futures: bool) -> np.ndarray:
    """The features for ``lags`` lags out of those for ``longest``, which hold all returns needed."""
    columns = [x[:, :lags]]
    if with_futures:
        for start in range(longest, x.shape[1], longest + 3):
            recent = x[:, start:start + lags]
            columns += [x[:, start:start + lags + 1], recent.mean(axis=1, keepdims=True), recent.std(axis=1, ddof=1, keepdims=True)]
    return np.hstack(columns)


def _try_settings(rows: pd.DataFrame, tried: tuple[int, ...]) -> pd.DataFrame:
    """Train one product with each setting on its first four fifths of ``rows`` and forecast the rest."""
    rows = rows.sort_values("step")
    x, y = np.vstack(rows["features"].to_numpy()).astype(float), rows["y"].to_numpy(float)
    cut = len(y) * 4 // 5
    known = max(cut - (int(rows["horizon_steps"].iloc[0]) - 1), 0)  # rows whose return is known when the test starts
    trials = []
    for lags in tried if cut else ():
        for with_futures in (False, True):
            z = _fewer_lags(x, max(tried), lags, with_futures)
            mean, scale = sgd.standardize_fit(z[:min(cut, FIRST_CHUNK)])
            z = (z - mean) / scale
            model = sgd.LinearModel(np.zeros(z.shape[1]), 0.0, 0)
            sgd.learn_rows(model, z[:known], y[:known])
            trials.append(pd.DataFrame({"symbol": rows["symbol"].iloc[0], "lags": lags, "with_futures": with_futures,
                                        "y": y[cut:], "prediction": model.predict(z[cut:])}))
    return pd.concat(trials) if trials else pd.DataFrame(columns=["symbol", "lags", "with_futures", "y", "prediction"])


def compare_settings(panel: Panel, targets: DataFrame, tried: tuple[int, ...] = TRIED_LAGS) -> DataFrame:
    """``symbol, lags, with_futures, r2, mae, test_rows, best``: how well each target is forecast with each number
    of lags in ``tried``, with and without futures.

    All settings of a target train and are tested on the same steps, those with features for the most lags.  The
    smallest error is best; of equal ones, the one with fewer lags, then without futures.
    """
    longest = targets.select("symbol", F.lit(max(tried)).alias("lags"), "horizon_steps")
    rows = build_features(panel, longest).join(broadcast_if(longest.drop("lags"), panel.n_chem), "symbol")
    ship_package(rows.sparkSession)
    trials = (rows.select("symbol", "step", "features", "y", "horizon_steps").groupBy("symbol")
              .applyInPandas(lambda group: _try_settings(group, tried), TRIAL_SCHEMA))
    r2, mae = accuracy()
    judged = trials.groupBy("symbol", "lags", "with_futures").agg(r2.alias("r2"), mae.alias("mae"), F.count(F.lit(1)).alias("test_rows"))
    order = Window.partitionBy("symbol").orderBy("mae", "lags", "with_futures")
    return judged.withColumn("best", F.row_number().over(order) == 1)
