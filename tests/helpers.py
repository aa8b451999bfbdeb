"""Shared test helpers: a local Spark session, DuckDB views of a data folder and
row-multiset comparison."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd

from tidings.session import build_session

TABLES = ["posts", "post_wire", "customer_log", "keyword_log", "upload_lines", "feed_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def make_session():
    s = build_session("local[4]", "tidings-tests", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return s


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(df: pd.DataFrame, cols=None) -> pd.DataFrame:
    """Comparable form: chosen columns, UTC-naive times, rows sorted as strings."""
    out = df[cols].copy() if cols else df.copy()
    for c in out.columns:
        s = out[c]
        first = s.dropna().iloc[0] if s.notna().any() else None
        if isinstance(first, datetime.date) and not pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    out = out.astype(object).where(out.notna(), None).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, expected):
    """``expected`` is a pandas frame or a DuckDB result."""
    if not isinstance(expected, pd.DataFrame):
        names = [d[0] for d in expected.description]
        expected = pd.DataFrame(expected.fetchall(), columns=names, dtype=object)
    cols = spark_df.columns
    # Rows as objects: a frame of numbers would turn a column with nulls into floats.
    got = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=cols, dtype=object)
    a, b = normalise(got, cols), normalise(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    pd.testing.assert_frame_equal(a, b)
