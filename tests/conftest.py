"""Shared fixtures: one local Spark session, DuckDB over the same feeds, a comparator.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from storeline.sources.feeds import ALL_FEEDS

os.environ.setdefault("TZ", "UTC")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="storeline-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[8]").appName("storeline-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for spec in ALL_FEEDS:
        con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM '{folder}/{spec.name}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck():
    return {name: duck_for(data_dir(name)) for name in ("sf0.01", "odd")}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, drop: tuple[str, ...] = ()):
    """Order-insensitive multiset comparison of a Spark result and a DuckDB statement."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = normalized_rows(spark_df.select(*cols).collect())
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    assert duck_cols == cols, f"columns differ: spark {cols} duckdb {duck_cols}"
    want = normalized_rows(rel.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}")
