"""Exact copies: which documents hold the same text, and which one of them stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.llm.tables import saved, text_of
from pricelink.sources.tables import read_table

SALTS = 16


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are combined in three steps, each comparing whole texts and not only digests: inside
    every input partition, then among partitions that share a salt, then among the winners of
    the salts.  However many copies a text has, no task receives more than one row of it per
    partition or salt.  A missing text equals an empty one.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    keyed = texts.select(
        "doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.spark_partition_id() % salts).alias("salt"))
    of_salt = keyed.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = (of_salt.groupBy("digest", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
              .where("group_size > 1")
              .select("digest", F.xxhash64("text").alias("check"), "keep_id", "group_size"))
    # Each document finds its group by two independent digests of its text, so that the texts
    # do not travel again.
    rows = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                        F.xxhash64("text").alias("check"))
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, ["digest", "check"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every text, that of the largest ``doc_id``.

    Of repeated rows with that id one stays.  A document without an id stays only if no other has
    its text.  Rows that share an id but not the text are judged each on its own.
    """
    rows = exact_copies(docs).groupBy(F.col("doc_id").alias("of"), F.col("text_sha256").alias("digest")).agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    marked = saved(rows.where("NOT kept OR n > 1"))
    digest = F.sha2(text_of(docs), 256)
    same_row = marked["of"].eqNullSafe(docs["doc_id"]) & (marked["digest"] == digest)
    once = docs.join(broadcast_if(marked, marked.count()), same_row, "left_anti")
    again = marked.where("kept")
    n = again.count()
    if not n:
        return once
    repeated = docs.join(broadcast_if(again, n), same_row, "left_semi").withColumn("digest of text", digest)
    return once.unionByName(repeated.dropDuplicates(["digest of text"]).drop("digest of text"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_copies(read_table(spark, folder, "documents"))
