"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricelink-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("pricelink-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    path = os.path.join(_data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


def duck(tables: str, sql: str):
    """Run reference SQL in DuckDB over the Parquet tables of one folder."""
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def assert_same_rows(spark_df, duck_pdf, key, tol=1e-9):
    """Compare a Spark result with an oracle frame on the same columns, keyed rows,
    floats within ``tol`` (absolute or relative)."""
    import pandas as pd

    cols = list(duck_pdf.columns)
    left = spark_df.select(*cols).toPandas()
    assert len(left) == len(duck_pdf), f"row count {len(left)} != {len(duck_pdf)}"
    left = left.sort_values(key).reset_index(drop=True)
    right = duck_pdf.sort_values(key).reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            a = None if (a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT) else a
            b = None if (b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT) else b
            if a is None or b is None:
                if a is not b:
                    bad.append((c, i, a, b))
                continue
            if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
                if abs(float(a) - float(b)) > tol * max(1.0, abs(float(a)), abs(float(b))):
                    bad.append((c, i, a, b))
            else:
                a2, b2 = _norm(a, 9), _norm(b, 9)
                if hasattr(a2, "isoformat") and hasattr(b2, "isoformat"):
                    a2, b2 = pd.Timestamp(a2), pd.Timestamp(b2)
                if a2 != b2 and float_like(a2, b2, tol) is False:
                    bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def float_like(a, b, tol):
    try:
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    except (TypeError, ValueError):
        return False
