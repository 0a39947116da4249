"""Helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelink.config import broadcast_if, ensure_checkpoint_dir, ship_package

# A word is a run of characters other than space, tab and the line-break controls.
WORD = r"[^ \t-\r]+"


def text_of(docs: DataFrame) -> Column:
    """The text, with a missing one taken as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so that later
    steps neither repeat the work nor depend on an executor that may be lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ready_for_python(df: DataFrame) -> DataFrame:
    """``df`` of a session whose Python workers can import this package."""
    ship_package(df.sparkSession)
    return df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``.

    A list of ids that is short enough to broadcast spares moving the texts; a longer one is
    joined with a shuffle.
    """
    dropped = saved(ids.select("doc_id"))
    return docs.join(broadcast_if(dropped, dropped.count()), "doc_id", "left_anti").select(docs.columns)
