"""Labelled documents: folds, training rows, and logistic fits over tables of any length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelink.llm.tables import ready_for_python


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in a fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def training_rows(rows: DataFrame, labels: DataFrame, label: str, held_out: Column) -> DataFrame:
    """``rows`` of all labelled documents outside the fold ``held_out``, each with its ``label``."""
    known = labels.where(F.col(label).isNotNull() & ~held_out).select("doc_id", F.col(label).cast("int").alias("label"))
    return rows.join(known, "doc_id")


def chance(strength: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(strength, -30, 30)))


def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    """The feature vectors ``x`` of a batch as rows."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return x.reshape(len(batch), -1)


def summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over ``rows`` (``x`` array, ``label``) of ``measure``, which gives ``size`` numbers for a block of
    feature vectors and whether each is labelled 1."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for b in batches:
            if len(b):
                total += measure(vectors_of(b), b.column("label").to_numpy(zero_copy_only=False) == 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    parts = ready_for_python(rows.select("x", "label")).mapInArrow(of_batches, "at long, n double")
    found, out = parts.groupBy("at").agg(F.sum("n").alias("n")).toPandas(), np.zeros(size)
    out[found["at"].to_numpy(np.int64)] = found["n"]
    return out


def newton(slope_and_curve: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, weight_decay: float,
           close: float = 1e-5, steps: int = 25) -> np.ndarray:
    """Weights that minimise a loss with ``weight_decay``, given its slope and curvature at any weights, to within
    about ``close``."""
    w = np.zeros(size)
    for _ in range(steps):
        slope, curve = slope_and_curve(w)
        move = np.linalg.solve(curve + weight_decay * np.eye(size), slope + weight_decay * w)
        # Rounded, so that the order in which sums were added doesn't show.
        w = np.round(w - move, 9)
        if np.abs(move).max() < close:
            break
    return w


def fit_logistic(rows: DataFrame, size: int, weight_decay: float) -> np.ndarray:
    """Weights that minimise the logistic loss of all ``rows`` (``x`` array of ``size`` numbers, ``label``)."""
    def slope_and_curve(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def measure(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
            p = chance(x @ w)
            return np.r_[len(x), x.T @ (p - positive), ((x * (p * (1 - p))[:, None]).T @ x).ravel()]

        n, *sums = summed(rows, measure, 1 + size + size * size)
        sums = np.array(sums) / max(n, 1)
        return sums[:size], sums[size:].reshape(size, size)

    return newton(slope_and_curve, size, weight_decay)
