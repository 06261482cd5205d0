"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from yojana.session import get_session, ship_package

TABLES = ["schemes", "scheme_vectors", "catalog_files", "profiles", "requests", "centres", "decisions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
            "spark.driver.memory": "8g"}
    session = get_session("yojana-tests", master="local[8]", conf=conf)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="yojana-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    table = duck(data_dir).sql(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names)


def to_frame(df) -> pd.DataFrame:
    """A Spark DataFrame as pandas with exact Python values (no int-to-float widening on nulls)."""
    table = df.toArrow()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "as_tuple"):
        return float(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, cols: list[str] | None = None):
    if not isinstance(actual, pd.DataFrame):
        actual = to_frame(actual)
    if not isinstance(expected, pd.DataFrame):
        expected = to_frame(expected)
    cols = cols or list(expected.columns)
    a, e = rows(actual, cols), rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {str(bad[0])[:1500]}"
