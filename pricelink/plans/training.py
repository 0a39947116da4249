"""Train stage: validate targets, build features, fit, update, score and evaluate one
online forecasting model per chemical.

All targets train in one Spark job: features are built with windows per series, then one
grouped pandas function per symbol runs the sequential updates (a group holds one symbol's
feature rows, bounded by the calendar length).  Scoring and metrics run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelink.config import PER_PRODUCT_MAX_ROWS, broadcast_if, ship_package
from pricelink.functions import sgd
from pricelink.operators import features as feats
from pricelink.operators.frequency import horizon_steps
from pricelink.plans.panel import Panel
from pricelink.sources.model_store import MODEL_COLUMNS, ModelStore, latest_models

FIRST_CHUNK = 200
TEST_FRACTION = 0.2


def check_targets(targets: DataFrame, panel: Panel) -> DataFrame:
    """``symbol, known, horizon_steps, lags_ok, valid`` per training target.

    known: a chemical symbol of the panel (exact match).  horizon_steps: the horizon in
    whole calendar steps of one day.  lags_ok: at least two lags (the rolling deviation
    needs two).  valid: all of these and a positive update step.
    """
    chem = panel.chem.select("symbol").distinct().withColumn("known", F.lit(True))
    t = targets.join(broadcast_if(chem, panel.n_chem), "symbol", "left")
    hs = horizon_steps(F.col("horizon"))
    known = F.coalesce(F.col("known"), F.lit(False))
    lags_ok = F.coalesce(F.col("lags") >= 2, F.lit(False))
    valid = known & hs.isNotNull() & lags_ok & F.coalesce(F.col("step") >= 1, F.lit(False))
    return t.select("symbol", known.alias("known"), hs.alias("horizon_steps"), lags_ok.alias("lags_ok"),
                    valid.alias("valid"))


def valid_targets(targets: DataFrame, panel: Panel, symbols: list[str] | None = None) -> DataFrame:
    """``symbol, lags, horizon_steps, step`` of the valid targets.

    With ``symbols``, every named symbol must be a valid target; otherwise a ValueError
    names the invalid ones before any feature or model work starts.
    """
    checked = check_targets(targets, panel)
    if symbols is not None:
        rows = {r["symbol"]: r["valid"] for r in checked.where(F.col("symbol").isin(symbols)).collect()}
        bad = sorted(s for s in symbols if not rows.get(s, False))
        if bad:
            raise ValueError(f"invalid training targets: {', '.join(bad)}")
    ok = checked.where("valid").select("symbol", "horizon_steps")
    if symbols is not None:
        ok = ok.where(F.col("symbol").isin(symbols))
    return targets.join(ok, "symbol").select("symbol", "lags", "horizon_steps", "step")


def targets_overview(targets: DataFrame, panel: Panel) -> DataFrame:
    """``symbol, valid, reason, feature_rows, first_step, last_step, first_date, last_date``
    per training target, before any model work: whether it can train, the first reason it
    cannot, and how many labelled feature rows it has and where they start and end.

    Feature rows are built once for all valid targets and reduced per symbol by one
    grouped aggregate; invalid targets have no rows.  A valid target with no complete
    feature row (a history shorter than its lags and horizon) counts as unable to
    train as well.
    """
    checked = check_targets(targets, panel)
    rows = build_features(panel, valid_targets(targets, panel))
    spans = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("feature_rows"), F.min("step").alias("first_step"),
        F.max("step").alias("last_step"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    t = checked.join(broadcast_if(spans, panel.n_chem), "symbol", "left")
    n = F.coalesce(F.col("feature_rows"), F.lit(0))
    reason = (F.when(~F.col("known"), F.lit("unknown symbol"))
              .when(F.col("horizon_steps").isNull(), F.lit("horizon is not a whole number of calendar steps"))
              .when(~F.col("lags_ok"), F.lit("fewer than two lags"))
              .when(~F.col("valid"), F.lit("update step below one"))
              .when(n == 0, F.lit("no complete feature row")))
    return t.select("symbol", (F.col("valid") & (n > 0)).alias("valid"), reason.alias("reason"),
                    n.alias("feature_rows"), "first_step", "last_step", "first_date", "last_date")


def _sizes(panel: Panel) -> tuple[int, int]:
    return len(panel.fut_symbols), panel.calendar.n_steps


def build_features(panel: Panel, targets: DataFrame, require_label: bool = True) -> DataFrame:
    """``symbol, step, date, features, y`` for targets given as ``symbol, lags, horizon_steps``."""
    n_fut, n_steps = _sizes(panel)
    return feats.assemble(panel.frame, targets.select("symbol", "lags", "horizon_steps"),
                          n_fut, n_steps, require_label, products=panel.n_chem)


def latest_feature_rows(panel: Panel, targets: DataFrame) -> DataFrame:
    """Per target, the latest step whose features are complete; the label may not exist."""
    rows = build_features(panel, targets, require_label=False)
    best = rows.groupBy("symbol").agg(F.max_by(F.struct("step", "date", "features"), "step").alias("r"))
    return best.select("symbol", "r.step", "r.date", "r.features")


def names_for(panel: Panel, targets: DataFrame) -> DataFrame:
    """``symbol, feature_names, n_features`` for targets given as ``symbol, lags``."""
    futs = panel.symbols("fut")
    names = feats.feature_names(F.col("symbol"), F.col("lags"), futs)
    return targets.select("symbol", names.alias("feature_names")).withColumn(
        "n_features", F.size("feature_names"))


def _chunk(targets: DataFrame) -> DataFrame:
    return targets.select("symbol", F.greatest(F.col("step"), F.lit(FIRST_CHUNK)).alias("chunk"))


def standardization(panel: Panel, targets: DataFrame) -> DataFrame:
    """Per target and feature: mean and scale over the first max(step, 200) rows."""
    rows = build_features(panel, targets)
    stats = feats.standardization(rows, _chunk(targets), panel.n_chem)
    names = names_for(panel, targets)
    return (stats.join(broadcast_if(names, panel.n_chem, PER_PRODUCT_MAX_ROWS), "symbol")
            .select("symbol", "position", F.element_at("feature_names", F.col("position")).alias("feature_name"),
                    "mean", "scale", "rows_used"))


# ---- models from the store -------------------------------------------------------------

def compatibility(panel: Panel, latest: DataFrame) -> DataFrame:
    """``symbol, version, compatible, model_features, current_features`` per newest model:
    compatible when the symbol is a chemical of the panel and the stored feature names
    equal today's names (same futures, same order, same lags)."""
    futs = panel.symbols("fut")
    chem = panel.chem.select("symbol").distinct().withColumn("known", F.lit(True))
    m = latest.join(broadcast_if(chem, panel.n_chem), "symbol", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    current = feats.feature_names(F.col("symbol"), F.col("lags"), futs)
    return m.select(
        "symbol", "version",
        (known & (F.col("feature_names") == current)).alias("compatible"),
        F.size("feature_names").cast("int").alias("model_features"),
        F.when(known, F.size(current)).otherwise(0).cast("int").alias("current_features"))


def compatible_models(panel: Panel, latest: DataFrame) -> DataFrame:
    ok = compatibility(panel, latest).where("compatible").select("symbol")
    return latest.join(ok, "symbol", "left_semi")


def scored_rows(panel: Panel, models: DataFrame) -> DataFrame:
    """``symbol, step, date, y, prediction`` for every labelled feature row of each model's
    symbol, features built with the model's own lags and horizon."""
    rows = build_features(panel, models.select("symbol", "lags", "horizon_steps"))
    m = models.select("symbol", "mean", "scale", "coef", "intercept")
    return rows.join(broadcast_if(m, panel.n_chem, PER_PRODUCT_MAX_ROWS), "symbol").select(
        "symbol", "step", "date", "y", feats.score().alias("prediction"))


def accuracy() -> tuple[Column, Column]:
    """R2 and mean absolute error of ``prediction`` for ``y``, as aggregates."""
    error = F.col("y") - F.col("prediction")
    r2 = (F.when(F.count("y") < 2, F.lit(None).cast("double"))
          .when(F.min("y") == F.max("y"), F.when(F.max(F.abs(error)) == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.try_divide(F.sum(error * error), F.var_pop("y") * F.count("y"))))
    return r2, F.avg(F.abs(error))


def holdout_metrics(scored: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """``symbol, r2, mae, train_rows, test_rows`` on the last ``fraction`` of each symbol's
    rows in step order.  R2 with a constant test label is 1 for a perfect prediction and
    0 otherwise; NULL with fewer than two test rows."""
    p = feats.positions(scored)
    train_rows = F.floor(F.col("n") * (1 - fraction)).cast("bigint")
    test = p.withColumn("train_rows", train_rows).where(F.col("position") > F.col("train_rows"))
    r2, mae = accuracy()
    agg = test.groupBy("symbol").agg(
        F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), r2.alias("r2"), mae.alias("mae"))
    every = p.groupBy("symbol").agg(F.first("n").alias("n"))
    out = every.join(agg, "symbol", "left")
    return out.select("symbol", "r2", "mae",
                      F.coalesce("train_rows", F.floor(F.col("n") * (1 - fraction)).cast("bigint")).alias("train_rows"),
                      F.coalesce("test_rows", F.lit(0).cast("bigint")).alias("test_rows"))


def predict_next(panel: Panel, models: DataFrame) -> DataFrame:
    """``symbol, step, date, predicted_next_return`` from each model's latest complete
    feature row, built with the model's own lags and horizon."""
    latest = latest_feature_rows(panel, models.select("symbol", "lags", "horizon_steps"))
    m = models.select("symbol", "mean", "scale", "coef", "intercept")
    return latest.join(broadcast_if(m, panel.n_chem, PER_PRODUCT_MAX_ROWS), "symbol").select(
        "symbol", "step", "date", feats.score().alias("predicted_next_return"))


# ---- learning: grouped pandas functions, one symbol per group ---------------------------

LEARN_SCHEMA = ("symbol string, coef array<double>, intercept double, t bigint, "
                "trained_through timestamp_ntz, rows_used bigint")
TRAIN_SCHEMA = ("symbol string, r2 double, mae double, train_rows bigint, test_rows bigint, "
                "mean array<double>, scale array<double>, coef array<double>, intercept double, t bigint, "
                "trained_through timestamp_ntz")


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.vstack(pdf["features"].to_numpy()).astype(float)


def _learn(rows: pd.DataFrame, params: pd.DataFrame) -> pd.DataFrame:
    """Learn one symbol's rows in step order.

    ``params`` holds one row: ``mean``, ``scale`` and either a starting model (``coef``,
    ``intercept``, ``t``) to continue, or ``chunk`` (rows of the first fit) with no model,
    in which case a fresh model is fitted on the first chunk and the rest is learned.
    """
    if rows.empty or params.empty:
        return pd.DataFrame(columns=["symbol", "coef", "intercept", "t", "trained_through", "rows_used"])
    rows = rows.sort_values("step")
    p = params.iloc[0]
    mean, scale = np.asarray(p["mean"], float), np.asarray(p["scale"], float)
    z = (_matrix(rows) - mean) / scale
    y = rows["y"].to_numpy(float)
    if p.get("coef") is not None and not (isinstance(p["coef"], float) and np.isnan(p["coef"])):
        model = sgd.LinearModel(np.asarray(p["coef"], float), float(p["intercept"]), int(p["t"]))
        sgd.learn_rows(model, z, y)
        used = len(y)
    else:
        chunk = int(p["chunk"])
        model = sgd.fit(z[:chunk], y[:chunk])
        used = min(chunk, len(y))
        if bool(p["learn_rest"]) and len(y) > chunk:
            sgd.learn_rows(model, z[chunk:], y[chunk:])
            used = len(y)
    last = rows["date"].iloc[used - 1]
    return pd.DataFrame([(rows["symbol"].iloc[0], model.coef.tolist(), float(model.intercept), int(model.t),
                          last, used)],
                        columns=["symbol", "coef", "intercept", "t", "trained_through", "rows_used"])


def _run_learner(rows: DataFrame, params: DataFrame) -> DataFrame:
    ship_package(rows.sparkSession)
    # Both sides descend from the same target table; fresh aliases keep the cogroup keys apart.
    left = rows.select(F.col("symbol").alias("symbol"), "step", "date", "features", "y")
    right = params.select(F.col("symbol").alias("symbol"), *[c for c in params.columns if c != "symbol"])
    return left.groupBy("symbol").cogroup(right.groupBy("symbol")).applyInPandas(_learn, LEARN_SCHEMA)


def first_rows_scaling(rows: DataFrame, targets: DataFrame, products: int | None = None) -> DataFrame:
    """``symbol, mean, scale`` arrays in feature order over each target's first chunk."""
    stats = feats.standardization(rows, _chunk(targets), products)
    return stats.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("position", "mean", "scale"))).alias("s")
                                       ).select("symbol", F.col("s.mean").alias("mean"), F.col("s.scale").alias("scale"))


def _next_versions(saved: DataFrame | None, targets: DataFrame) -> DataFrame:
    if saved is None:
        return targets.select("symbol", F.lit(1).cast("bigint").alias("version"))
    top = saved.groupBy("symbol").agg(F.max("version").alias("v"))
    return targets.join(top, "symbol", "left").select(
        "symbol", (F.coalesce(F.col("v"), F.lit(0)) + 1).cast("bigint").alias("version"))


def fit_rows(rows: DataFrame, targets: DataFrame, names: DataFrame, freq: str,
             saved: DataFrame | None = None, learn_rest: bool = False, products: int | None = None) -> DataFrame:
    """A fresh model per target fitted on its first max(step, 200) rows of ``rows``
    (``symbol, step, date, features, y``); with ``learn_rest`` the later rows are then
    learned in order.  Rows of the model store layout with the next free version, plus
    ``rows_used``.  ``products`` bounds the number of targets (for broadcast decisions)."""
    std = first_rows_scaling(rows, targets, products)
    params = std.join(_chunk(targets), "symbol").select(
        "symbol", "mean", "scale", "chunk", F.lit(learn_rest).alias("learn_rest"),
        F.lit(None).cast("array<double>").alias("coef"), F.lit(None).cast("double").alias("intercept"),
        F.lit(None).cast("bigint").alias("t"))
    learned = _run_learner(rows, params)
    info = (targets.select("symbol", "lags", "horizon_steps").join(names.select("symbol", "feature_names"), "symbol")
            .join(_next_versions(saved, targets), "symbol"))
    return (learned.join(std, "symbol").join(broadcast_if(info, products, PER_PRODUCT_MAX_ROWS), "symbol")
            .select("symbol", "version", "feature_names", "mean", "scale", "coef", "intercept", "t",
                    "trained_through", "lags", "horizon_steps", F.lit(freq).alias("freq"), "rows_used"))


def fit_initial(panel: Panel, targets: DataFrame, saved: DataFrame | None = None,
                learn_rest: bool = False) -> DataFrame:
    """:func:`fit_rows` over the panel's feature rows for targets
    ``symbol, lags, horizon_steps, step``."""
    return fit_rows(build_features(panel, targets), targets, names_for(panel, targets), panel.calendar.freq,
                    saved, learn_rest, panel.n_chem)


def update_rows(rows: DataFrame, models: DataFrame, products: int | None = None) -> DataFrame:
    """Continue each model on its ``rows`` dated after its ``trained_through``, with its
    frozen standardization.  Models without new rows give no row; the others come back as
    the next version with ``rows_used``."""
    seen = models.select("symbol", F.col("trained_through").alias("tt"))
    fresh = rows.join(broadcast_if(seen, products), "symbol") \
        .where(F.col("date") > F.col("tt")).drop("tt")
    params = models.select("symbol", "mean", "scale", F.lit(0).alias("chunk"), F.lit(False).alias("learn_rest"),
                           "coef", "intercept", "t")
    learned = _run_learner(fresh, params)
    return learned.join(models.select("symbol", "version"), "symbol").select(
        "symbol", (F.col("version") + 1).cast("bigint").alias("version"), "coef", "intercept", "t",
        "trained_through", "rows_used")


def update_models(panel: Panel, models: DataFrame) -> DataFrame:
    """:func:`update_rows` over feature rows built with each model's lags and horizon."""
    return update_rows(build_features(panel, models.select("symbol", "lags", "horizon_steps")), models,
                       panel.n_chem)


def save_updates(store: ModelStore, updates: DataFrame, models: DataFrame, staging: str) -> DataFrame:
    """Append the continued ``models`` to the store and return ``updates``, learned once and read
    back from ``staging``."""
    updates.write.parquet(staging)
    done = updates.sparkSession.read.schema(updates.schema).parquet(staging)
    store.append(as_store_rows(done, models))
    return done


def continue_and_save(panel: Panel, targets: DataFrame, store: ModelStore, out_dir: str) -> DataFrame:
    """Bring every target's model up to date and append the new versions to the store.

    Saved models continue on rows they have not seen, so an unchanged panel adds no version.
    The hold-out metrics of the models as they were before go to ``<out_dir>/metrics`` as JSON.
    Returns the new versions with ``action`` (resumed or fitted) and ``rows_used``.
    """
    spark = panel.frame.sparkSession
    saved = store.read()
    if saved is not None:
        write_metrics(holdout_metrics(scored_rows(panel, compatible_models(panel, latest_models(saved)))), f"{out_dir}/metrics")
    models = resume_or_fit(panel, targets, saved)
    models.write.parquet(f"{out_dir}/new_models")
    new = spark.read.schema(models.schema).parquet(f"{out_dir}/new_models")
    store.append(new)
    return new


def write_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write the metrics of each symbol as a line of JSON; return them as written."""
    metrics.write.json(path)
    return metrics.sparkSession.read.schema(metrics.schema).json(path)


def continue_and_forecast(panel: Panel, targets: DataFrame, store: ModelStore, out_dir: str) -> DataFrame:
    """Continue every target's model as :func:`continue_and_save` does, then forecast its next return.

    ``symbol, resumed, version, rows_learned, trained_through, step, date, predicted_next_return``,
    one row per target with labelled rows; ``step`` and ``date`` are those of the latest complete
    features.  A model with nothing new to learn keeps its version.
    """
    new = continue_and_save(panel, targets, store, out_dir).select("symbol", "action", "rows_used")
    rows = build_features(panel, targets, require_label=False)
    last = (rows.groupBy("symbol").agg(F.max_by(F.struct("step", "date", "features"), "step").alias("r"), F.count("y").alias("labelled"))
            .where("labelled > 0").select("symbol", "r.*"))
    models = store.latest().select("symbol", "version", "trained_through", "mean", "scale", "coef", "intercept")
    return last.join(models, "symbol").join(new, "symbol", "left").select(
        "symbol", F.coalesce(F.col("action") == "resumed", F.lit(True)).alias("resumed"), "version",
        F.coalesce("rows_used", F.lit(0)).cast("bigint").alias("rows_learned"), "trained_through", "step", "date",
        feats.score().alias("predicted_next_return"))


FORECAST_SCHEMA = "symbol string, date timestamp_ntz, y double, prediction double"


def _forecast_then_learn(rows: pd.DataFrame, params: pd.DataFrame) -> pd.DataFrame:
    """Forecast one symbol's rows in step order, each by the model that has learned the rows whose
    return was known by then."""
    if rows.empty or params.empty:
        return pd.DataFrame(columns=["symbol", "date", "y", "prediction"])
    rows, p = rows.sort_values("step"), params.iloc[0]
    z = (_matrix(rows) - np.asarray(p["mean"], float)) / np.asarray(p["scale"], float)
    y, steps = rows["y"].to_numpy(float), rows["step"].to_numpy()
    model = sgd.LinearModel(np.asarray(p["coef"], float), float(p["intercept"]), int(p["t"]))
    learned, forecasts = 0, []
    for i, known in enumerate(np.searchsorted(steps, steps - int(p["horizon_steps"]), side="right")):
        sgd.learn_rows(model, z[learned:known], y[learned:known])
        learned = known
        forecasts.append(float(model.predict(z[i])))
    return rows[["symbol", "date", "y"]].assign(prediction=forecasts)


def walk_forward(rows: DataFrame, models: DataFrame, products: int | None = None) -> DataFrame:
    """``symbol, version, rows, first_date, last_date, mae, zero_mae, r2`` of each of ``models`` on the
    feature ``rows`` it has not seen, had it served them one by one and learned each once its return
    was known.  ``zero_mae`` is the error of always forecasting no change."""
    seen = broadcast_if(models.select("symbol", "trained_through"), products)
    unseen = (rows.join(seen, "symbol").where(F.col("date") > F.col("trained_through"))
              .select(F.col("symbol").alias("symbol"), "step", "date", "features", "y"))
    params = models.select(F.col("symbol").alias("symbol"), "mean", "scale", "coef", "intercept", "t", "horizon_steps")
    ship_package(rows.sparkSession)
    served = unseen.groupBy("symbol").cogroup(params.groupBy("symbol")).applyInPandas(_forecast_then_learn, FORECAST_SCHEMA)
    r2, mae = accuracy()
    judged = served.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        mae.alias("mae"), F.avg(F.abs("y")).alias("zero_mae"), r2.alias("r2"))
    return judged.join(models.select("symbol", "version"), "symbol").select(
        "symbol", "version", "rows", "first_date", "last_date", "mae", "zero_mae", "r2")


# Step lengths in seconds of the calendars that a horizon may be counted on, longest first.
FITTING_CALENDARS = {"W": 604800.0, "D": 86400.0, "h": 3600.0}


def fitting_calendars(targets: DataFrame) -> DataFrame:
    """``symbol, lags, freq, horizon_steps``: the calendar with the longest step that divides a target's
    horizon into whole steps.  Targets without one, with under two lags or without an update step
    have no row."""
    fits = []
    for freq, seconds in FITTING_CALENDARS.items():
        steps = horizon_steps(F.col("horizon"), seconds)
        fits.append(F.when(steps.isNotNull(), F.struct(F.lit(freq).alias("freq"), steps.alias("horizon_steps"))))
    return (targets.where("lags >= 2 AND step >= 1").select("symbol", "lags", F.coalesce(*fits).alias("fit"))
            .where("fit IS NOT NULL").select("symbol", "lags", "fit.*"))


def features_on_fitting_calendars(targets: DataFrame, panel_on: Callable[[str, DataFrame], Panel]) -> DataFrame:
    """``symbol, freq, horizon_steps, step, date, features, y``: :func:`build_features` with each target
    on its own calendar.  ``panel_on(freq, symbols)`` gives the panel of the products in ``symbols``."""
    chosen, out = fitting_calendars(targets), None
    columns = ["symbol", "freq", "horizon_steps", "step", "date", "features", "y"]
    for freq in FITTING_CALENDARS:
        here = chosen.where(F.col("freq") == freq)
        if here.isEmpty():
            continue
        panel = panel_on(freq, here.select("symbol"))
        rows = build_features(panel, here).join(broadcast_if(here.drop("lags"), panel.n_chem), "symbol").select(*columns)
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return targets.sparkSession.createDataFrame([], "symbol string, freq string, horizon_steps int, step int, "
                                                        "date timestamp_ntz, features array<double>, y double")
    return out


def as_store_rows(updates: DataFrame, models: DataFrame, *more: str) -> DataFrame:
    """Updated parameters completed with the unchanged model columns, in store layout, then the
    columns ``more`` of ``updates``."""
    keep = models.select("symbol", "feature_names", "mean", "scale", "lags", "horizon_steps", "freq")
    return updates.join(keep, "symbol").select(*MODEL_COLUMNS, *more)


def resume_or_fit_rows(rows: DataFrame, targets: DataFrame, names: DataFrame, freq: str,
                       saved: DataFrame | None, products: int | None = None, full_chunk: bool = False) -> DataFrame:
    """Bring every target's model up to date from feature ``rows``.

    A target whose newest saved model is compatible (same feature names, lags and horizon)
    continues it on the rows it has not seen; any other target gets a fresh model fitted on
    its first chunk that then learns the rest.  ``action`` says which happened and
    ``rows_used`` how many rows were learned; targets
    with nothing new to learn give no row.  With ``full_chunk`` a fresh model waits until its
    target has all rows of its first chunk, so it doesn't depend on how many have come yet.
    """
    fresh_targets = targets
    parts = []
    if saved is not None:
        latest = latest_models(saved)
        want = targets.select("symbol", F.col("lags").alias("tl"), F.col("horizon_steps").alias("th")).join(
            names.select("symbol", F.col("feature_names").alias("tn")), "symbol")
        ok = latest.join(broadcast_if(want, products, PER_PRODUCT_MAX_ROWS), "symbol").where(
            (F.col("lags") == F.col("tl")) & (F.col("horizon_steps") == F.col("th"))
            & (F.col("feature_names") == F.col("tn"))).drop("tl", "th", "tn")
        resumed = as_store_rows(update_rows(rows, ok, products), ok, "rows_used").withColumn("action", F.lit("resumed"))
        parts.append(resumed)
        fresh_targets = targets.join(ok.select("symbol"), "symbol", "left_anti")
    if full_chunk:
        counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
        ready = counts.join(_chunk(fresh_targets), "symbol").where("n >= chunk")
        fresh_targets = fresh_targets.join(ready.select("symbol"), "symbol", "left_semi")
    fitted = fit_rows(rows, fresh_targets, names, freq, saved, learn_rest=True, products=products) \
        .withColumn("action", F.lit("fitted"))
    parts.append(fitted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_or_fit(panel: Panel, targets: DataFrame, saved: DataFrame | None) -> DataFrame:
    """:func:`resume_or_fit_rows` over the panel's feature rows."""
    return resume_or_fit_rows(build_features(panel, targets), targets, names_for(panel, targets),
                              panel.calendar.freq, saved, panel.n_chem)


def _train_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit on the first chunk, learn the training rows except the last h-1, score the test
    rows, then learn everything that is left."""
    pdf = pdf.sort_values("step")
    sym = pdf["symbol"].iloc[0]
    h, chunk = int(pdf["horizon_steps"].iloc[0]), int(pdf["chunk"].iloc[0])
    x, y = _matrix(pdf), pdf["y"].to_numpy(float)
    n = len(y)
    train_rows = int(np.floor(n * (1 - TEST_FRACTION)))
    seen = max(train_rows - (h - 1), 0)
    first = min(chunk, seen) if seen > 0 else min(chunk, n)
    mean, scale = sgd.standardize_fit(x[:first])
    z = (x - mean) / scale
    model = sgd.fit(z[:first], y[:first])
    if seen > first:
        sgd.learn_rows(model, z[first:seen], y[first:seen])
    learned = max(seen, first)
    pred = model.predict(z[train_rows:])
    test = y[train_rows:]
    r2 = mae = None
    # With no training row left, the test rows have taught the model and can't judge it.
    if seen and len(test) >= 1:
        mae = float(np.mean(np.abs(test - pred)))
    if seen and len(test) >= 2:
        if np.all(test == test[0]):
            r2 = 1.0 if np.all(pred == test) else 0.0
        else:
            r2 = float(1.0 - np.sum((test - pred) ** 2) / np.sum((test - test.mean()) ** 2))
    if n > learned:
        sgd.learn_rows(model, z[learned:], y[learned:])
    return pd.DataFrame([(sym, r2, mae, train_rows, n - train_rows, mean.tolist(), scale.tolist(),
                          model.coef.tolist(), float(model.intercept), int(model.t), pdf["date"].iloc[-1])],
                        columns=["symbol", "r2", "mae", "train_rows", "test_rows", "mean", "scale", "coef",
                                 "intercept", "t", "trained_through"])


def train(panel: Panel, targets: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Train and evaluate one model per target; returns metrics and the model (store layout
    columns plus ``r2, mae, train_rows, test_rows``)."""
    rows = build_features(panel, targets)
    ship_package(rows.sparkSession)
    settings = targets.select("symbol", "horizon_steps", F.greatest(F.col("step"), F.lit(FIRST_CHUNK)).alias("chunk"))
    data = rows.join(broadcast_if(settings, panel.n_chem), "symbol")
    runs = (data.select("symbol", "step", "date", "features", "y", "horizon_steps", "chunk")
            .groupBy("symbol").applyInPandas(_train_group, TRAIN_SCHEMA))
    names = names_for(panel, targets)
    return (runs.join(names, "symbol").join(targets.select("symbol", "lags", "horizon_steps"), "symbol")
            .join(_next_versions(saved, targets), "symbol")
            .select(*MODEL_COLUMNS[:-1], F.lit(panel.calendar.freq).alias("freq"),
                    "r2", "mae", "train_rows", "test_rows"))


def train_and_save(panel: Panel, targets: DataFrame, saved: DataFrame | None, store_path: str,
                   metrics_path: str) -> DataFrame:
    """Train every target, append the models to the store at ``store_path`` (seeded with
    ``saved`` when new) and write per-symbol metrics as JSON; returns the metrics read
    back from disk."""
    spark = panel.frame.sparkSession
    store = ModelStore(spark, store_path, seed=saved)
    runs = train(panel, targets, store.read())
    staged = f"{metrics_path}_runs"
    runs.write.mode("overwrite").parquet(staged)  # one training pass feeds both outputs
    done = spark.read.parquet(staged)
    store.append(done.select(*MODEL_COLUMNS))
    metrics = done.select("symbol", "r2", "mae", "train_rows", "test_rows")
    metrics.write.mode("overwrite").partitionBy("symbol").json(metrics_path)
    return metrics
