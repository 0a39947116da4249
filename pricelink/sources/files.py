"""What lies at a path, asked of the file system that holds it (local disk, HDFS, object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.getFileStatus(located).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if there is no such folder."""
    files, located = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(located)] if files.exists(located) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all that it holds.  Callers pass only folders that they have written themselves."""
    files, located = _located(spark, path)
    files.delete(located, True)
