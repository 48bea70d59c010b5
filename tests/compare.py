"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["areas", "weather_stations", "load_series", "load_readings", "weather_obs", "forecasts"]


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[ns]")
        elif s.dtype == object and len(s) and any(isinstance(v, (list, np.ndarray)) for v in s):
            s = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
        elif s.dtype == object and len(s) and any(hasattr(v, "isoformat") for v in s if v is not None):
            s = pd.to_datetime(s)
        elif pd.api.types.is_extension_array_dtype(s) and pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")  # whole numbers with nulls, which Spark gives as floats
        out[c] = s
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.round(6)
        else:
            keys[c] = s.astype(str)
    order = keys.sort_values(list(keys.columns), na_position="first").index
    return df.loc[order].reset_index(drop=True)


def _same(u, v, rtol) -> bool:
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and bool(np.isclose(u, v, rtol=rtol, atol=1e-9, equal_nan=True).all())
    if u is None or v is None or (not isinstance(u, tuple) and pd.isna(u)):
        return (u is None or pd.isna(u)) and (v is None or (not isinstance(v, tuple) and pd.isna(v)))
    return u == v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _sort(_normalise(actual)), _sort(_normalise(expected))
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=1e-9, equal_nan=True)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            bad = [(i, u, v) for i, (u, v) in enumerate(zip(x.tolist(), y.tolist()))
                   if not _same(u, v, rtol)]
            assert not bad, f"column {c}: {bad[:5]}"
