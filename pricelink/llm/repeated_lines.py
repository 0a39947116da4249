"""Lines that many documents hold, such as menus, notices and signatures.

Every line is reduced to a key and the key to a hash.  Hashes are counted over all documents, and
the lines of frequent ones are dropped everywhere but in one document, which is put together again
from its other lines by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm.tables import saved, text_of
from pricelink.operators.joins import broadcast_within, join_uneven
from pricelink.sources.tables import read_table

LENGTH = 20     # characters of a key from which its lines may be dropped
DOCUMENTS = 3   # documents that hold a repeated line
_BLANK = " \t\n\x0b\x0c\r"
_HASH = ["hash", "more"]  # two hashes with different seeds, 128 bits


def _lines(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``digest`` of its text, position ``at`` and the hash of every line whose key has
    ``length`` characters or more."""
    text = text_of(docs)
    lines = docs.select("doc_id", F.xxhash64(text).alias("digest"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    bare = F.btrim("line", F.lit(_BLANK))
    # Only A-Z become small letters; lower() does just that where there is nothing but ASCII.
    key = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return (lines.where(F.char_length(bare) >= length).select("doc_id", "digest", "at", key.alias("key"))
            .select("doc_id", "digest", "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("more")))


def repeated_lines(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """The lines to drop: ``doc_id``, ``digest`` (a hash of the text) and ``dropped``, positions from 0.

    A line's key is the line without white space at its ends and with A-Z in small letters.  Keys of
    ``length`` characters or more that ``documents`` documents hold are kept in the largest ``doc_id``
    alone, there every time.  Rows that share a ``doc_id`` count as one document, and so do all rows
    without one, which come before any other.
    """
    lines = _lines(docs, length)
    n = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    counted = saved(lines.groupBy(*_HASH).agg(n.alias("documents"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("times"))
                    .where(F.col("documents") >= documents).drop("documents"))
    found = join_uneven(lines, counted, _HASH, "times").where(~F.col("doc_id").eqNullSafe(F.col("last")))
    return found.groupBy("doc_id", "digest").agg(F.collect_set("at").alias("dropped"))


def without_repeated_lines(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text`` without the lines that :func:`repeated_lines` finds, ``n_lines`` before that
    and ``n_dropped``, one row for each of ``docs``.

    A missing text is one empty line, like an empty text, and comes out empty.
    """
    marks = saved(repeated_lines(docs, length, documents).withColumnRenamed("doc_id", "of").withColumnRenamed("digest", "digest of"))
    text = text_of(docs)
    # The lines travel in place of the text, so that each is at hand by its position.
    cut = docs.select("doc_id", F.xxhash64(text).alias("digest"), F.split(text, "\n").alias("lines"))
    both = cut.join(broadcast_within(marks), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("digest of")), "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda at: F.col("lines")[at])
    return both.select("doc_id", F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
                       F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without lines that three documents hold: how many lines each loses, and a
    digest of what is left."""
    kept = without_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
