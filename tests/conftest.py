"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

LINE_TABLES = ["play_lines", "alias_lines", "artist_lines", "matrix_lines", "embeddings"]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``odd``) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("playlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playlens-test-ckpt-"))
    yield session


def duck_query(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')"
            )
    return con.sql(sql).df()


def _plain(value):
    """Python scalars and tuples, NaN and NA as None, dates and times as ISO text."""
    if value is None:
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)) and not hasattr(value, "isoformat"):
        return _plain(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).tz_localize(None).isoformat()
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(row):
    def short(v):
        if isinstance(v, float):
            return float(f"{v:.6g}")
        if isinstance(v, tuple):
            return tuple(short(x) for x in v)
        return v
    return repr(tuple(short(v) for v in row))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of plain values, in a canonical order."""
    rows = [tuple(_plain(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def values_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame):
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e)
    bad = [(x, y) for x, y in zip(a, e) if not values_close(x, y)]
    assert not bad, bad[:5]
