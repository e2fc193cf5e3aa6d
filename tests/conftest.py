"""Shared fixtures: one local Spark session, the test table folders, DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
CRASH_TABLES = ("crashes", "units", "primary_person", "charges", "damages", "endorsements", "restrictions")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duckdb_rows(folder, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in CRASH_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (datetime.date, datetime.datetime)):
        v = v.item()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        v = v.date()
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, normalised tuples."""
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def frame_rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for row in pdf[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in row))
    return sorted(out, key=repr)


def assert_same(df, pdf: pd.DataFrame) -> None:
    got, want = rows_of(df), frame_rows(pdf, df.columns)
    assert len(got) == len(want), (len(got), len(want), got[:3], want[:3])
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b][:5]
