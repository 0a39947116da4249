"""The scheduled refresh: export new months, rebuild the panel, rerun the linkage
analysis and train every target, in one Spark application.

Each stage writes its outputs under one folder and the next stage reads them back, so
every stage starts from a short lineage and a failed run can be inspected stage by stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.operators import correlation as corr
from pricelink.operators.causality import granger_min_p
from pricelink.plans import linkage, sales, training
from pricelink.plans.panel import Panel, panel_metadata, prepare, write_panel
from pricelink.sources.feeds import CSV_OPTIONS, chem_feed
from pricelink.sources.model_store import ModelStore


@dataclass
class RefreshedPanel:
    panel: Panel
    history: DataFrame
    added_rows: int


def refresh_panel(spark: SparkSession, lines: DataFrame, headers: DataFrame, history: DataFrame,
                  settles: DataFrame, out_dir: str, min_date=sales.DEFAULT_MIN_DATE,
                  align: str = "exact", freq: str = "B") -> RefreshedPanel:
    """Export new months into ``<out_dir>/price_history`` (CSV), then prepare the panel
    from the refreshed history and the settles and write it with its metadata."""
    export = sales.export_prices(spark, None, lines, headers, f"{out_dir}/price_history", min_date,
                                 history=history)
    panel = prepare(export.history, settles, freq=freq, align=align, chem=chem_feed(export.history))
    written = write_panel(panel, out_dir)
    return RefreshedPanel(Panel(written, panel.calendar, panel.chem, panel.fut, panel.fut_symbols, panel.n_chem),
                          export.history, export.added_rows)


def write_linkage(panel: Panel, out_dir: str, window: int = 60, max_lag: int = 10) -> dict[str, str]:
    """Write every pair statistic under ``out_dir``; returns output name -> path."""
    outputs = {}

    def save(name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        path = f"{out_dir}/{name}"
        writer = df.write.mode("overwrite")
        (writer.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else writer.parquet(path))
        outputs[name] = path
        reader = df.sparkSession.read.schema(df.schema)
        return reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)

    pearson = save("corr_pearson", linkage.pearson(panel))
    spearman = save("corr_spearman", linkage.spearman(panel))
    save("corr_pearson_matrix", corr.pair_matrix(pearson, "pearson", panel.fut_symbols), fmt="csv")
    save("corr_spearman_matrix", corr.pair_matrix(spearman, "spearman", panel.fut_symbols), fmt="csv")
    top = corr.top_pairs(pearson, 6)
    save("corr_top_pairs", top)
    top.coalesce(1).write.mode("overwrite").json(f"{out_dir}/corr_summary")
    save("rolling_corr_top_pairs", linkage.rolling(panel, top, 6, window))
    save("crosscorr", linkage.lead_lag(panel, max_lag).select("chem", "future", "lag", "corr"), fmt="csv")
    by_order = save("granger_by_order", linkage.granger(panel, 5))
    min_p = save("granger_minp", granger_min_p(by_order))
    coint = save("cointegration_p", linkage.cointegration(panel, on="ret"))
    linkage.summarize(top, spearman, min_p, coint, 6).coalesce(1).write.mode("overwrite").json(
        f"{out_dir}/linkage_summary")
    outputs["linkage_summary"] = f"{out_dir}/linkage_summary"
    save("granger_minp_matrix", corr.pair_matrix(min_p, "min_p", panel.fut_symbols), fmt="csv")
    save("cointegration_p_matrix", corr.pair_matrix(coint, "p_value", panel.fut_symbols), fmt="csv")
    return outputs


def analyse(panel: Panel, out_dir: str) -> DataFrame:
    """Write the result tables of the linkage analysis and return their values side by side:
    ``chem, future, n_obs, pearson, spearman, cross_corr, granger_p, coint_p``, one row per pair.

    ``cross_corr`` holds the correlations from ten steps of lead to ten of lag.  A statistic
    without a result is null and leaves the others in place.
    """
    paths = write_linkage(panel, out_dir)
    spark, pair = panel.frame.sparkSession, ["chem", "future"]
    table = lambda name: spark.read.parquet(paths[name])
    crossed = (spark.read.options(**CSV_OPTIONS).schema("chem string, future string, lag int, corr double").csv(paths["crosscorr"])
               .groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("lag", "corr"))).alias("c")))
    out = table("corr_pearson").select(*pair, F.col("n_obs").cast("bigint").alias("n_obs"), "pearson")
    for more in (table("corr_spearman").select(*pair, "spearman"), crossed.select(*pair, F.col("c.corr").alias("cross_corr")),
                 table("granger_minp").select(*pair, F.col("min_p").alias("granger_p")),
                 table("cointegration_p").select(*pair, F.col("p_value").alias("coint_p"))):
        out = out.join(more, pair, "left")
    return out


def refresh_all(spark: SparkSession, lines: DataFrame, headers: DataFrame, history: DataFrame,
                settles: DataFrame, targets: DataFrame, saved: DataFrame | None, out_dir: str,
                min_date=sales.DEFAULT_MIN_DATE, models_path: str | None = None) -> DataFrame:
    """Run every stage; returns ``stage, output, path, rows`` for what was written.

    Prices dated off the calendar, such as weekend month ends, move to the next step.  Models
    saved earlier (``saved``, or the store at ``models_path``) continue on rows they have not seen."""
    refreshed = refresh_panel(spark, lines, headers, history, settles, out_dir, min_date, align="asof")
    panel = refreshed.panel
    outputs = [("export", "price_history", f"{out_dir}/price_history", refreshed.history.count()),
               ("prepare", "panel", f"{out_dir}/panel", panel.frame.count()),
               ("prepare", "panel_meta", f"{out_dir}/panel_meta", 1)]
    for name, path in write_linkage(panel, f"{out_dir}/linkage").items():
        reader = (spark.read.options(**CSV_OPTIONS).csv if name.endswith("_matrix") or name == "crosscorr"
                  else spark.read.json if name == "linkage_summary" else spark.read.parquet)
        outputs.append(("linkage", name, path, reader(path).count()))
    valid = training.valid_targets(targets, panel)
    store = ModelStore(spark, models_path or f"{out_dir}/models", seed=saved)
    learned = training.continue_and_save(panel, valid, store, f"{out_dir}/training")
    outputs.append(("train", "models", store.path, store.read().count()))
    outputs.append(("train", "new_models", f"{out_dir}/training/new_models", learned.count()))
    return spark.createDataFrame(outputs, "stage string, output string, path string, rows bigint")


def refresh_and_forecast(spark: SparkSession, lines: DataFrame, headers: DataFrame, history: DataFrame,
                         settles: DataFrame, targets: DataFrame, saved: DataFrame | None, out_dir: str,
                         models_path: str | None = None) -> DataFrame:
    """From invoices to forecasts: export new months, rebuild the panel, continue every target's model
    (``saved``, or the store at ``models_path``) and forecast its next return."""
    panel = refresh_panel(spark, lines, headers, history, settles, out_dir, align="asof").panel
    store = ModelStore(spark, models_path or f"{out_dir}/models", seed=saved)
    return training.continue_and_forecast(panel, training.valid_targets(targets, panel), store, f"{out_dir}/training")


__all__ = ["refresh_panel", "write_linkage", "refresh_all", "refresh_and_forecast", "panel_metadata", "F"]
