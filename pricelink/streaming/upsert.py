"""Keyed tables maintained by streaming micro-batches, and Parquet stream sources.

A keyed table is a folder of micro-batch outputs, ``batch_id=<n>``, each holding the
current rows of the keys that batch changed.  A micro-batch overwrites only its own
folder, so a batch replayed after a failure replaces its earlier attempt instead of adding
to it; readers take, per key, the row of the highest batch.  Together with the stream's
checkpoint this gives exactly-once results after any stop and restart.  The rows are merged from time
to time, so neither reading nor merging grows with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelink.sources.files import exists, is_folder, names_in, remove_folder

MERGE_EVERY = 20  # micro-batches between two merges of a keyed table


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or a single file whose folder is
    watched for that name).  The schema is taken from the data present at start."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class BatchFolders:
    """Folders ``batch_id=<n>`` below one path, each written by one micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.made: set[int] = set()  # batches written by this object, the only ones it may remove

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def last(self, before: int | None = None) -> int | None:
        """The latest batch, ``before`` another if given, whose folder was written to the end."""
        found = [int(name.partition("=")[2]) for name in names_in(self.spark, self.path) if name.startswith("batch_id=")]
        for n in sorted(found, reverse=True):
            if (before is None or n < before) and exists(self.spark, f"{self.folder(n)}/_SUCCESS"):
                return n
        return None

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.folder(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch; a batch that is repeated replaces what it wrote before."""
        rows.write.mode("overwrite").parquet(self.folder(batch_id))
        self.made.add(batch_id)

    def forget(self, before: int) -> None:
        """Remove the folders that this object wrote for batches ``before`` another."""
        for n in [n for n in self.made if n < before]:
            remove_folder(self.spark, self.folder(n))
            self.made.remove(n)


class KeyedTable:
    """A table at ``path`` with one row per ``keys``, kept by micro-batches that write the rows they change.

    Every ``MERGE_EVERY`` batches the current rows are also written as one, to ``<path>_merged``, so readers open
    that and at most as many batches since.  A merge keeps what the merge before it needs, as the stream
    may repeat a batch after a failure; older folders are removed by the run that wrote them, and
    those of earlier runs are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.keys = spark, keys
        self.changes, self.merged = BatchFolders(spark, path), BatchFolders(spark, f"{path}_merged")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch, batch_id)
        if (batch_id + 1) % MERGE_EVERY == 0:
            before = self.merged.last(before=batch_id)
            self.merged.write(self._current(before), batch_id)
            if before is not None:
                self.changes.forget(before + 1)
                self.merged.forget(before)

    def read(self) -> DataFrame | None:
        """The current rows, or nothing before the first batch."""
        return self._current(self.merged.last()) if exists(self.spark, self.changes.path) else None

    def _current(self, merged: int | None) -> DataFrame:
        rows = self.spark.read.parquet(self.changes.path)
        if merged is not None:
            rows = rows.where(F.col("batch_id") > merged).unionByName(self.merged.read(merged).withColumn("batch_id", F.lit(merged)))
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def read_keyed(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame | None:
    """Current rows of the :class:`KeyedTable` at ``table_path``."""
    return KeyedTable(spark, table_path, keys).read()


def run_available(query_builder, checkpoint: str, table: KeyedTable) -> StreamingQuery:
    """Start a stream that writes everything available now to ``table`` and stops."""
    q = (query_builder.option("checkpointLocation", checkpoint)
         .foreachBatch(table.write).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
