"""Session-level settings shared by the jobs: scratch space and size bounds."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest number of rows a side may have before it is broadcast.  The futures side of the
# pair statistics has (futures x calendar steps x lags) rows; anything above this bound is
# joined with a shuffle instead.
BROADCAST_MAX_ROWS = 4_000_000
# Per-product tables (targets, feature names, model parameters) are broadcast only while
# the number of products is under this bound; model rows carry arrays of a few hundred
# numbers, so the bound is lower than for narrow rows.
PER_PRODUCT_MAX_ROWS = 20_000


def broadcast_if(df, rows_bound: int | None, limit: int = BROADCAST_MAX_ROWS):
    """``df`` with a broadcast hint when its proven row bound is within ``limit``;
    otherwise, or without a known bound, unchanged, so the join falls back to a shuffle."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if rows_bound is not None and rows_bound <= limit else df


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Only when neither is set in a local-mode session, where driver and executors share one
    machine, a fresh temporary folder is created and registered as the checkpoint folder;
    on a cluster a machine-local folder would be invisible to the executors, so the setting
    is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach "
                               "(for example on HDFS or an object store) before running pricelink jobs")
        root = tempfile.mkdtemp(prefix="pricelink-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: the SparkContext checkpoint folder is the
    session's shared folder (:func:`work_root`)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/pricelink/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's executors.

    The grouped pandas functions reference library code, so the package is zipped once per
    application and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="pricelink-py-"), "pricelink.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app)
