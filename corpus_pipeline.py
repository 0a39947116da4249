"""From raw documents to a training mix.

Five stages: leave out documents of low quality, keep one of every text, keep one of every group of
near copies, leave out documents that repeat benchmark questions, and mix the sources to their
target weights.  Every stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelink.config import fresh_dir
from pricelink.llm.benchmark_leaks import drop_leaks
from pricelink.llm.exact_copies import drop_exact_copies
from pricelink.llm.mixing import mixed_documents
from pricelink.llm.near_copies import drop_near_copies
from pricelink.llm.quality import drop_low_quality
from pricelink.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking, learnt from the ``labels`` table, does not reject."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every text."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def keep_off_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no item of the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The copies of documents that make up the mix."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", keep_off_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` table below ``folder``.

    Each stage is written as Parquet below the session's shared folder and read back, so a lost
    executor costs at most the stage at hand.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
