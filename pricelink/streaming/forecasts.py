"""Next-return forecasts kept current while invoice lines and futures settles arrive as streams.

Each run takes in what both streams hold by now: lines go into the sums of their month, settles into the last
price per timestamp and contract, each from the stream's own checkpoint.  The forecasts then follow from these
tables alone, so neither the order of arrival nor where a run stopped can change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.plans.panel import prepare
from pricelink.plans.training import compatible_models, predict_next
from pricelink.sources.feeds import chem_feed
from pricelink.sources.model_store import latest_models
from pricelink.streaming.monthly import run_price_export
from pricelink.streaming.settles import run_last_settle
from pricelink.streaming.upsert import KeyedTable

FORECAST = ["version", "step", "date", "predicted_next_return"]


def run_forecasts(spark: SparkSession, lines_source: str, settles_source: str, headers: DataFrame, history: DataFrame,
                  models: DataFrame, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the lines and settles available now and return the forecasts upserted by symbol below ``path``.

    ``symbol, version, step, date, predicted_next_return``: one row per newest model that fits the current panel and
    has a step with complete features.  A model that no longer does is written without a forecast, which
    takes its earlier one out of the result.  Tables and checkpoints lie below ``path``; run again with the
    same ``path`` to go on.
    """
    prices = run_price_export(spark, lines_source, headers, history, f"{path}/months", f"{path}/months_checkpoint", max_files_per_trigger)
    settles = run_last_settle(spark, settles_source, f"{path}/settles", f"{path}/settles_checkpoint", max_files_per_trigger)
    panel = prepare(None, None, align="asof", chem=chem_feed(prices), fut=settles.select("ts", "symbol", "price"))
    newest = latest_models(models)
    forecasts = predict_next(panel, compatible_models(panel, newest))
    table = KeyedTable(spark, f"{path}/forecasts", ["symbol"])
    last = table.changes.last()
    table.write(newest.select("symbol", "version").join(forecasts, "symbol", "left").select("symbol", *FORECAST), 0 if last is None else last + 1)
    return table.read().where(F.col("predicted_next_return").isNotNull()).select("symbol", *FORECAST)
