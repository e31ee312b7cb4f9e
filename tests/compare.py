"""Compare a Spark result with the rows of a reference SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ["avail_records", "station_records", "landed_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def register(con: duckdb.DuckDBPyConnection, name: str, df: DataFrame) -> None:
    """Register a Spark result as a view, its instants as plain UTC timestamps like those of the tables."""
    rows = df.toArrow()
    plain = [pa.field(f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type) for f in rows.schema]
    con.register(name, rows.cast(pa.schema(plain)))


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date)).any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns in the same order, and the same multiset of rows (floats within ``rtol``)."""
    a, b = _normalise(actual), _normalise(expected)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            same = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            xo, yo = x.astype(object).where(x.notna(), None), y.astype(object).where(y.notna(), None)
            same = np.asarray((xo == yo) | (x.isna() & y.isna()))
        bad = np.where(~np.asarray(same))[0]
        assert len(bad) == 0, f"column {c} differs at {len(bad)} rows, first: {a.iloc[bad[0]].to_dict()} vs {b.iloc[bad[0]].to_dict()}"
