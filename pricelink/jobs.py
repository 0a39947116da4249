"""Named jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables (``invoice_lines``,
``invoice_headers``, ``price_history``, ``futures_settles``, ``train_targets``,
``saved_models``) and returns a DataFrame.  They are thin bindings of the library's
DataFrame functions to those tables, so they are also the simplest way to run the
library end to end.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.config import fresh_dir
from pricelink.operators import causality
from pricelink.operators import features as features_ops
from pricelink.operators import correlation as corr
from pricelink.plans import accounts, linkage, refresh, sales, training, upkeep
from pricelink.operators import panel as panel_ops
from pricelink.operators.frequency import base_frequency
from pricelink.operators.panel import PANEL_COLUMNS, tag_feed
from pricelink.plans.panel import Panel, prepare, read_panel, write_panel, write_slices
from pricelink.plans.panel import panel_metadata as describe_panel
from pricelink.sources import feeds
from pricelink.sources.model_store import ModelStore, latest_models
from pricelink.streaming import forecasts as stream_forecasting
from pricelink.streaming import monthly as stream_monthly
from pricelink.streaming import settles as stream_settles
from pricelink.streaming import training as stream_training
from pricelink.sources.tables import read_table

log = logging.getLogger(__name__)


def _panel(spark: SparkSession, tables: str, freq: str = "B", fill: str = "ffill",
           align: str = "exact", materialize: bool = True) -> Panel:
    return prepare(read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles"),
                   freq=freq, fill=fill, align=align, materialize=materialize)


def _outline(spark: SparkSession, tables: str) -> Panel:
    """The panel for jobs that need only its calendar, symbols and feeds: no row of it is computed."""
    return _panel(spark, tables, materialize=False)


# ---- price feeds and panel -------------------------------------------------------------

def parse_price_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Typed futures settlement rows; unreadable dates and missing prices drop out."""
    return feeds.parse_price_feed(read_table(spark, tables, "futures_settles"))


def daily_last_price(spark: SparkSession, tables: str) -> DataFrame:
    """The last settle sent per timestamp and contract, with the number of rows folded."""
    return feeds.daily_last_price(parse_price_feed(spark, tables))


def business_day_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """The common business-day calendar of both feeds: ``step, date``."""
    return _outline(spark, tables).calendar.frame(spark)


def prepare_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Dense long panel: exact alignment, forward fill, log returns; written with its metadata."""
    return write_panel(_outline(spark, tables), fresh_dir(spark, "prepared"))


def panel_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """One row describing the prepared panel."""
    return describe_panel(_outline(spark, tables))


def asof_aligned_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Panel whose off-calendar prices move to the next step instead of vanishing."""
    return write_panel(_panel(spark, tables, align="asof", materialize=False), fresh_dir(spark, "asof"))


def backward_filled_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Panel filled with the next known price (opt-in: uses later prices)."""
    return _panel(spark, tables, fill="bfill").frame


def unfilled_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Panel without gap filling."""
    return _panel(spark, tables, fill="none").frame


def month_end_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Both feeds on a month-end calendar, as-of aligned."""
    return _panel(spark, tables, freq="ME", align="asof").frame


def wide_panel_export(spark: SparkSession, tables: str) -> DataFrame:
    """The panel in the wide layout, written with the list of its series: for each hundred series one row per
    date, with a level and a return column for each."""
    return write_slices(_panel(spark, tables), fresh_dir(spark, "wide_panel"))


def panel_from_wide_export(spark: SparkSession, tables: str) -> DataFrame:
    """The wide export written as Parquet and read back as the long panel: what a consumer
    of the export file gets, and proof that the export loses nothing."""
    out = fresh_dir(spark, "wide_panel")
    write_slices(_panel(spark, tables), out)
    return read_panel(spark, out, layout="slices", freq="B")


def panel_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """The as-of aligned panel on hourly, daily and weekly calendars."""
    frames = [_panel(spark, tables, freq=f, align="asof", materialize=False).frame.withColumn("freq", F.lit(f)) for f in ("h", "D", "W")]
    every = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return every.select("freq", *PANEL_COLUMNS)


def alignment_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Per series, how many prices exact alignment loses."""
    p = _outline(spark, tables)
    prices = tag_feed(p.chem, "chem").unionByName(tag_feed(p.fut, "fut"))
    return panel_ops.alignment_losses(prices, p.calendar)


def infer_base_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """The panel's step length in seconds (median positive gap between dates)."""
    p = _outline(spark, tables)
    return base_frequency(p.calendar.frame(spark).select("date"))


# ---- linkage ---------------------------------------------------------------------------

def pearson_by_pair(spark: SparkSession, tables: str) -> DataFrame:
    return linkage.pearson(_panel(spark, tables))


def pearson_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlations as a matrix: a row per chemical, a column per future."""
    p = _panel(spark, tables)
    return corr.pair_matrix(linkage.pearson(p), "pearson", p.fut_symbols)


def spearman_by_pair(spark: SparkSession, tables: str) -> DataFrame:
    return linkage.spearman(_panel(spark, tables))


def top_linked_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return corr.top_pairs(pearson_by_pair(spark, tables), 6)


def top_futures_per_target(spark: SparkSession, tables: str) -> DataFrame:
    return corr.top_futures_per_target(pearson_by_pair(spark, tables), 3)


def rolling_correlation_top_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing correlation of the most linked pairs, written for plotting."""
    series = linkage.rolling_top_pairs(_panel(spark, tables), 6, 60)
    path = fresh_dir(spark, "rolling_correlation")
    series.write.parquet(path)
    return spark.read.schema(series.schema).parquet(path)


def lead_lag_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return linkage.lead_lag(_panel(spark, tables), 10)


def linkage_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The six most linked pairs with Pearson, Spearman, Granger and cointegration side by side."""
    return linkage.linkage_summary(_panel(spark, tables), 6, 5)


def linkage_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair with all its statistics; the result tables are written as well."""
    return refresh.analyse(_panel(spark, tables), fresh_dir(spark, "linkage"))


def peak_lead_lag(spark: SparkSession, tables: str) -> DataFrame:
    return corr.peak_lead_lag(lead_lag_correlation(spark, tables))


# ---- sales export ----------------------------------------------------------------------

def _sales(spark: SparkSession, tables: str):
    return read_table(spark, tables, "invoice_lines"), read_table(spark, tables, "invoice_headers")


def realized_monthly_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Realized price per gallon per item and month end from invoice lines."""
    return sales.realized_monthly_prices(*_sales(spark, tables))


def priced_invoice_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every qualifying invoice line with its unit prices."""
    return sales.priced_invoice_lines(*_sales(spark, tables)).select(*sales.PRICED_LINE_COLUMNS)


def unmapped_units(spark: SparkSession, tables: str) -> DataFrame:
    """Units and items no gallon rule maps."""
    return sales.unmapped_units(*_sales(spark, tables))


def export_high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """The last exported month end, history size and symbol count."""
    return sales.high_water_mark(read_table(spark, tables, "price_history"))


def _export(spark: SparkSession, tables: str, mode: str) -> sales.ExportResult:
    lines, headers = _sales(spark, tables)
    out = fresh_dir(spark, f"price_history_{mode}")
    return sales.export_prices(spark, None, lines, headers, out, mode=mode,
                               history=read_table(spark, tables, "price_history"))


def incremental_price_export(spark: SparkSession, tables: str) -> DataFrame:
    """New months appended to the price history, rewritten as CSV and read back."""
    return _export(spark, tables, "append").history


def restated_price_export(spark: SparkSession, tables: str) -> DataFrame:
    """As the incremental export, with the last exported month recomputed."""
    return _export(spark, tables, "restate").history


def reconcile_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Exported monthly prices beside what the invoices give today."""
    return sales.reconcile(read_table(spark, tables, "price_history"), *_sales(spark, tables))


def price_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every monthly price as it was known at the time, and how late documents revised it."""
    return sales.price_revisions(*_sales(spark, tables))


def account_for_input_rows(spark: SparkSession, tables: str) -> DataFrame:
    """What became of every invoice line and futures settle; rows to repair are set aside."""
    return accounts.account_for_rows(*_sales(spark, tables), read_table(spark, tables, "price_history"),
                                     read_table(spark, tables, "futures_settles"), fresh_dir(spark, "to_repair"))


def monthly_pearson_by_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of monthly returns on the month-end panel."""
    return linkage.pearson(_panel(spark, tables, freq="ME", align="asof"))


# ---- causality -------------------------------------------------------------------------

def granger_by_order(spark: SparkSession, tables: str) -> DataFrame:
    """Granger F-tests for lag orders 1 to 5, every pair."""
    return linkage.granger(_panel(spark, tables), 5)


def granger_min_p(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest Granger p-value per pair and its order."""
    return causality.granger_min_p(granger_by_order(spark, tables))


def cointegration_p(spark: SparkSession, tables: str) -> DataFrame:
    """Engle-Granger p-value per pair on returns."""
    return linkage.cointegration(_panel(spark, tables), on="ret")


def cointegration_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Engle-Granger p-value per pair on filled price levels."""
    return linkage.cointegration(_panel(spark, tables), on="level")


def futures_that_lead_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Futures whose monthly returns come before a product's, corrected for testing every pair."""
    run = fresh_dir(spark, "leads")
    refreshed = refresh.refresh_panel(spark, *_sales(spark, tables), read_table(spark, tables, "price_history"),
                                      read_table(spark, tables, "futures_settles"), run, align="asof", freq="ME")
    return linkage.leading_futures(refreshed.panel, f"{run}/tests")


# ---- features and models ---------------------------------------------------------------

def _targets(spark: SparkSession, tables: str, panel: Panel) -> DataFrame:
    return training.valid_targets(read_table(spark, tables, "train_targets"), panel)


def check_train_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Validity of every training target: known symbol, whole-step horizon, enough lags.  The invalid
    ones are logged."""
    checked = training.check_targets(read_table(spark, tables, "train_targets"), _outline(spark, tables))
    for r in checked.where("NOT valid").select("symbol").collect():
        log.warning("invalid training target: %s", r["symbol"])
    return checked


def train_targets_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Per training target: can it train, why not, and the span of its feature rows."""
    return training.targets_overview(read_table(spark, tables, "train_targets"), _panel(spark, tables))


def build_features(spark: SparkSession, tables: str) -> DataFrame:
    """Lagged features and forward-return label per valid target and step."""
    p = _panel(spark, tables)
    return training.build_features(p, _targets(spark, tables, p))


def futures_lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """The futures block of the features (five lags), computed once for all targets."""
    return features_ops.futures_block_rows(_panel(spark, tables).frame, 5).select(
        "symbol", "step", "date", "lags", "roll_mean", "roll_std")


def chronological_split(spark: SparkSession, tables: str) -> DataFrame:
    """Train/test split of each target's feature rows in time order."""
    return features_ops.chronological_split(build_features(spark, tables))


def feature_standardization(spark: SparkSession, tables: str) -> DataFrame:
    """Per target and feature, mean and scale over the first training chunk."""
    p = _panel(spark, tables)
    return training.standardization(p, _targets(spark, tables, p))


def latest_feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per target, the latest step with complete features (the forecast input)."""
    p = _panel(spark, tables)
    return training.latest_feature_rows(p, _targets(spark, tables, p))


def feature_names_by_target(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered feature names per valid target."""
    p = _outline(spark, tables)
    return training.names_for(p, _targets(spark, tables, p)).select(
        "symbol", "feature_names", F.col("n_features").cast("int").alias("n_features"))


def features_on_fitting_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Features of each target on a weekly, daily or hourly calendar that its horizon fits."""
    history, settles = read_table(spark, tables, "price_history"), read_table(spark, tables, "futures_settles")
    return training.features_on_fitting_calendars(
        read_table(spark, tables, "train_targets"),
        lambda freq, symbols: prepare(history, settles, freq=freq, align="asof", only=symbols))


def latest_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """The newest saved model per symbol."""
    return latest_models(read_table(spark, tables, "saved_models"))


def model_feature_compatibility(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each newest saved model matches today's feature layout."""
    return training.compatibility(_outline(spark, tables), latest_saved_models(spark, tables))


def _compatible(spark: SparkSession, tables: str):
    p = _panel(spark, tables)
    return p, training.compatible_models(p, latest_saved_models(spark, tables))


def score_feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions of the newest compatible models on every labelled feature row."""
    return training.scored_rows(*_compatible(spark, tables))


def holdout_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """R2 and MAE of each newest saved model on its last 20% of feature rows."""
    return training.write_metrics(training.holdout_metrics(score_feature_rows(spark, tables)), fresh_dir(spark, "metrics"))


def predict_next_return(spark: SparkSession, tables: str) -> DataFrame:
    """Next-return forecast per compatible model from its latest complete features."""
    return training.predict_next(*_compatible(spark, tables))


def explain_next_return(spark: SparkSession, tables: str) -> DataFrame:
    """What each forecast rests on: the product's own past and every future."""
    return upkeep.explain_next(*_compatible(spark, tables))


def carry_models_to_new_futures(spark: SparkSession, tables: str) -> DataFrame:
    """Saved models that don't fit today's futures, carried over and appended to the model store."""
    p, run = _panel(spark, tables), fresh_dir(spark, "carry")
    store = ModelStore(spark, f"{run}/models", seed=read_table(spark, tables, "saved_models"))
    return upkeep.carry_and_save(p, store, f"{run}/carried")


def compare_model_settings(spark: SparkSession, tables: str) -> DataFrame:
    """How well each target is forecast with two to five lags, with and without futures."""
    p = refresh.refresh_panel(spark, *_sales(spark, tables), read_table(spark, tables, "price_history"),
                              read_table(spark, tables, "futures_settles"), fresh_dir(spark, "settings"), align="asof").panel
    return upkeep.compare_settings(p, _targets(spark, tables, p))


def update_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Newest compatible models continued on the feature rows they have not seen, and
    appended to the model store.  Incompatible models are refused and logged."""
    p, latest = _panel(spark, tables), latest_saved_models(spark, tables)
    for r in training.compatibility(p, latest).where("NOT compatible").select("symbol", "version").collect():
        log.warning("saved model %s version %d doesn't fit today's features", r["symbol"], r["version"])
    models, run = training.compatible_models(p, latest), fresh_dir(spark, "update")
    store = ModelStore(spark, f"{run}/models", seed=read_table(spark, tables, "saved_models"))
    return training.save_updates(store, training.update_models(p, models), models, f"{run}/updates")


def fit_initial_models(spark: SparkSession, tables: str) -> DataFrame:
    """A fresh model per valid target on its first chunk of feature rows, appended to the model store."""
    p, run = _panel(spark, tables), fresh_dir(spark, "fit")
    store = ModelStore(spark, f"{run}/models", seed=read_table(spark, tables, "saved_models"))
    fitted = training.fit_initial(p, _targets(spark, tables, p), store.read()).drop("rows_used")
    fitted.write.parquet(f"{run}/fitted")
    done = spark.read.schema(fitted.schema).parquet(f"{run}/fitted")
    store.append(done)
    return done


def resume_or_fit_models(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid target's model brought up to date, resumed or fitted afresh."""
    p = _panel(spark, tables)
    models = training.resume_or_fit(p, _targets(spark, tables, p), read_table(spark, tables, "saved_models"))
    return models.drop("rows_used")


def train_models(spark: SparkSession, tables: str) -> DataFrame:
    """Train, evaluate and save one model per valid target; returns the metrics."""
    p = _panel(spark, tables)
    saved = read_table(spark, tables, "saved_models")
    out = fresh_dir(spark, "train")
    result = training.train_and_save(p, _targets(spark, tables, p), saved, f"{out}/models", f"{out}/metrics")
    return result


# ---- streaming and the refresh ---------------------------------------------------------

def streaming_last_settle(spark: SparkSession, tables: str) -> DataFrame:
    """Latest settle per timestamp and contract, maintained from the settlement stream."""
    run = fresh_dir(spark, "last_settle")
    return stream_settles.run_last_settle(spark, f"{tables}/futures_settles.parquet", f"{run}/table",
                                          f"{run}/checkpoint")


def _stored_headers(spark: SparkSession, tables: str, run: str) -> DataFrame:
    return stream_monthly.headers_by_document(read_table(spark, tables, "invoice_headers"),
                                              f"headers_{run.rsplit('-', 1)[-1]}", f"{run}/headers")


def streaming_monthly_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Realized monthly prices maintained from the invoice-line stream."""
    run = fresh_dir(spark, "monthly_prices")
    return stream_monthly.run_monthly_prices(spark, f"{tables}/invoice_lines.parquet",
                                             _stored_headers(spark, tables, run), f"{run}/table", f"{run}/checkpoint")


def stream_price_export(spark: SparkSession, tables: str) -> DataFrame:
    """The incremental price export run as a stream over invoice lines."""
    run = fresh_dir(spark, "price_export")
    return stream_monthly.run_price_export(spark, f"{tables}/invoice_lines.parquet",
                                           _stored_headers(spark, tables, run), read_table(spark, tables, "price_history"),
                                           f"{run}/table", f"{run}/checkpoint")


def stream_train_models(spark: SparkSession, tables: str) -> DataFrame:
    """Models kept current by a stream of labelled feature rows; newest model per target."""
    p = _panel(spark, tables)
    targets = _targets(spark, tables, p)
    run = fresh_dir(spark, "train_stream")
    stream_training.append_feature_rows(training.build_features(p, targets), f"{run}/features")
    store = ModelStore(spark, f"{run}/models", seed=read_table(spark, tables, "saved_models"))
    latest = stream_training.run_training_stream(spark, f"{run}/features", targets,
                                                 training.names_for(p, targets), store, f"{run}/checkpoint")
    return latest.join(targets.select("symbol"), "symbol", "left_semi")


def stream_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Next-return forecasts kept current from the streams of invoice lines and settles."""
    run = fresh_dir(spark, "stream_forecasts")
    return stream_forecasting.run_forecasts(
        spark, f"{tables}/invoice_lines.parquet", f"{tables}/futures_settles.parquet", _stored_headers(spark, tables, run),
        read_table(spark, tables, "price_history"), read_table(spark, tables, "saved_models"), run)


def refreshed_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Panel rebuilt from the price history refreshed with newly exported months."""
    lines, headers = _sales(spark, tables)
    run = fresh_dir(spark, "refreshed_panel")
    return refresh.refresh_panel(spark, lines, headers, read_table(spark, tables, "price_history"),
                                 read_table(spark, tables, "futures_settles"), run).panel.frame


def refresh_all(spark: SparkSession, tables: str) -> DataFrame:
    """Export, prepare, linkage and training in one run; one row per output written."""
    lines, headers = _sales(spark, tables)
    return refresh.refresh_all(spark, lines, headers, read_table(spark, tables, "price_history"),
                               read_table(spark, tables, "futures_settles"),
                               read_table(spark, tables, "train_targets"),
                               read_table(spark, tables, "saved_models"), fresh_dir(spark, "refresh"))


def refresh_and_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The scheduled run from invoices to next-return forecasts, one row per target."""
    lines, headers = _sales(spark, tables)
    return refresh.refresh_and_forecast(spark, lines, headers, read_table(spark, tables, "price_history"),
                                        read_table(spark, tables, "futures_settles"),
                                        read_table(spark, tables, "train_targets"),
                                        read_table(spark, tables, "saved_models"), fresh_dir(spark, "forecast"))


def walk_forward_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Each newest saved model judged on the rows since its training, as it would have served them."""
    lines, headers = _sales(spark, tables)
    p = refresh.refresh_panel(spark, lines, headers, read_table(spark, tables, "price_history"),
                              read_table(spark, tables, "futures_settles"), fresh_dir(spark, "walk_forward"), align="asof").panel
    models = training.compatible_models(p, latest_saved_models(spark, tables))
    rows = training.build_features(p, models.select("symbol", "lags", "horizon_steps"))
    return training.walk_forward(rows, models, p.n_chem)
