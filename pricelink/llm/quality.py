"""Text quality by pairwise ranking.

A Bradley-Terry model learns from all pairs of documents, one labelled good and one labelled bad: the
chance that the good one is preferred is a logistic function of the difference of their features.
The weights give every document a strength; a quantile of the strengths, the share of bad
documents among the labelled ones, is where a document starts to count as good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm.labelled import chance, in_fold, newton, summed, training_rows, vectors_of
from pricelink.llm.tables import ready_for_python, saved, text_of, without
from pricelink.sources.tables import read_table

FOLDS, HELD_OUT = 4, 2
GOOD = 0.7       # score from which a document counts as good
REACH = 32       # strengths are told apart up to this far from zero
WIDTH = 1 / 4    # strengths this close meet their opponents together
FINE = 1 / 1024  # how exactly the strength is found at which documents become good


def features(text: bytes) -> np.ndarray:
    """Shares of the ASCII characters and of other bytes, of repeated neighbouring words and of
    distinct words, the mean word length and the length, on logarithmic scales."""
    counts = np.zeros(129)
    for i in range(0, len(text), 1 << 20):
        block = np.bincount(np.frombuffer(text, np.uint8, min(1 << 20, len(text) - i), i), minlength=256)
        counts[:128] += block[:128]
        counts[128] += block[128:].sum()
    words = text.split()
    n = max(len(words), 1)
    again = sum(map(eq, words, words[1:])) / n
    rest = [math.log1p(100 * again), math.log1p(len(set(words))) - math.log1p(n), math.log1p(len(text) / n), math.log1p(len(text)) / 10]
    return np.concatenate([np.log1p(1000 * counts / max(len(text), 1)), rest])


def _bins(strengths: np.ndarray, width: float) -> np.ndarray:
    """The bin of each strength; the outermost bins hold those beyond ``REACH`` as well."""
    return np.clip((strengths + REACH) // width, 0, 2 * REACH / width - 1).astype(np.int64)


def fit_preferences(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, pairs: float) -> np.ndarray:
    """Weights of the scaled features under which good documents are preferred to bad ones, over all ``pairs`` of the two.

    What a document adds to the fit depends on its own strength and on how many opponents have which
    strength.  So documents of nearly the same strength are summed up, and these sums meet in pairs.
    """
    size, n_bins = len(mean), round(2 * REACH / WIDTH)

    def slope_and_curve(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def by_strength(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x, total = (x - mean) / scale, np.zeros((2 * n_bins, size + 1))
            at = _bins(x @ w, WIDTH) + n_bins * good
            for i in np.unique(at):
                total[i] = np.r_[(at == i).sum(), x[at == i].sum(axis=0)]
            return total.ravel()

        sums = summed(rows, by_strength, 2 * n_bins * (size + 1)).reshape(2, n_bins, size + 1)
        (n_bad, n_good), (bad, good) = sums[:, :, 0], sums[:, :, 1:]
        worse, better = (x @ w / np.maximum(n, 1) for x, n in ((bad, n_bad), (good, n_good)))
        upset = chance(worse - better[:, None]) / pairs  # how likely the bad document is preferred
        doubt = upset * (1 - upset * pairs)
        weight = np.r_[n_good @ doubt, doubt @ n_bad]

        def spread(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = (x - mean) / scale
            return ((x * weight[_bins(x @ w, WIDTH) + n_bins * good][:, None]).T @ x).ravel()

        crossed = good.T @ doubt @ bad
        return (n_good @ upset) @ bad - (upset @ n_bad) @ good, summed(rows, spread, size * size).reshape(size, size) - crossed - crossed.T

    return newton(slope_and_curve, size, 1e-2, close=5e-3)  # strengths in steps of ``WIDTH`` tell no more


def fit_quality(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Mean, scale and weights of the features, and the strength at which documents become good.

    Learns from all ``rows`` (``x``, ``label``); only sums over them reach the driver.  Without
    documents of both labels every document scores alike.
    """
    size = len(features(b""))
    n, n_good, *moments = summed(rows, lambda x, good: np.r_[len(x), good.sum(), x.sum(axis=0), (x * x).sum(axis=0)], 2 + 2 * size)
    if n_good in (0, n):
        return np.zeros(size), np.ones(size), np.zeros(size), 0.0
    mean, square = np.reshape(moments, (2, size)) / n
    mean, scale = np.round(mean, 9), np.round(np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-2, 9)
    weights = fit_preferences(rows, mean, scale, n_good * (n - n_good))
    n_bins = round(2 * REACH / FINE)
    counts = summed(rows, lambda x, good: np.bincount(_bins((x - mean) / scale @ weights, FINE), minlength=n_bins), n_bins)
    # Half way between the strongest of as many documents as are bad and the next one.
    around = np.searchsorted(np.cumsum(counts), n - n_good + np.array([-0.5, 0.5]))
    return mean, scale, weights, float((around.mean() + 0.5) * FINE - REACH)


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from a score of 0.7).

    Learns from all labelled documents that are not held out; scores depend on the text only.  An
    empty or missing text gets the score of a text without any features.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [features(t.as_py()).astype(np.float32) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(x, pa.list_(pa.float32()))], ["doc_id", "x"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).cast("binary").alias("text"))
    vectors = saved(ready_for_python(texts).mapInArrow(measured, "doc_id long, x array<float>"))
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    mean, scale, weights, start = fit_quality(saved(training_rows(vectors, labels, "quality", held_out)))
    shift = math.log(GOOD / (1 - GOOD))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = chance((vectors_of(b) - mean) / scale @ weights - start + shift) if len(b) else []
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    scored = vectors.mapInArrow(of_batches, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model finds bad."""
    return without(docs, quality(docs, labels).where("predicted = 0"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text in the ``documents`` table, learnt from ``labels``."""
    return quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
