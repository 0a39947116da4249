"""Continuous training: keep each target's model current as labelled feature rows arrive.

A batch job appends finished feature rows (a row is ready once its label exists) to a
Parquet folder; this stream consumes them and, per micro-batch, resumes or fits each
target's model and appends the new versions to the model store.  Rows at or before a
model's ``trained_through`` are ignored, so a replayed micro-batch adds nothing.  A new model
waits until its first chunk is complete, so it doesn't depend on how the rows were batched.
Every micro-batch leaves the rows that still wait in one folder, and the next one reads these
and its own rows, nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelink.plans.training import resume_or_fit_rows
from pricelink.sources.model_store import ModelStore
from pricelink.streaming.upsert import BatchFolders, read_stream


def run_training_stream(spark: SparkSession, features_path: str, targets: DataFrame, names: DataFrame,
                        store: ModelStore, checkpoint: str, freq: str = "B",
                        max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Consume the feature rows available at ``features_path`` and return the newest
    model per symbol from the store afterwards."""
    targets = targets.cache()
    names = names.cache()
    products = targets.count()  # bounds the per-target tables joined in every micro-batch
    waiting = BatchFolders(spark, f"{checkpoint}/waiting")

    def learn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("symbol", "step", "date", "features", "y").join(
            targets.select("symbol"), "symbol", "left_semi")
        if rows.isEmpty():
            return
        # A target without a model waits for its first chunk, so its earlier rows count too.
        before = waiting.last(before=batch_id)
        rows = (rows if before is None else rows.unionByName(waiting.read(before))).persist()
        models = resume_or_fit_rows(rows, targets, names, freq, store.read(), products, full_chunk=True)
        store.append(models.drop("action"))
        latest = store.latest()
        if latest is None:
            waiting.write(rows, batch_id)
        else:
            known = latest.join(names, ["symbol", "feature_names"]).join(targets, ["symbol", "lags", "horizon_steps"])
            waiting.write(rows.join(known.select("symbol"), "symbol", "left_anti"), batch_id)
        rows.unpersist()
        if before is not None:
            waiting.forget(before)  # the batch may be repeated, then it reads the one before it again

    stream = read_stream(spark, features_path, max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(learn)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.latest()


def append_feature_rows(rows: DataFrame, features_path: str) -> None:
    """Append finished (labelled) feature rows for the training stream to pick up."""
    rows.select("symbol", "step", "date", "features", "y").write.mode("append").parquet(features_path)
