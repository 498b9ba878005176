"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _cell_equal(a, b, rel, abs_):
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        return list(a) == list(b)
    if isinstance(a, dict) or isinstance(b, dict):
        return dict(a) == dict(b)
    return a == b or (pd.isna(a) and pd.isna(b))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_: float = 1e-6) -> None:
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns),
                                                              list(expected.columns))
    expected = expected[list(got.columns)]
    g = _normalise(got).sort_values(key).reset_index(drop=True)
    e = _normalise(expected).sort_values(key).reset_index(drop=True)
    assert len(g) == len(e), f"row counts differ: got {len(g)}, expected {len(e)}"
    dup = g.duplicated(subset=key).sum()
    assert dup == 0, f"{dup} repeated keys in result"
    for c in g.columns:
        gs, es = g[c], e[c]
        if pd.api.types.is_float_dtype(gs) and pd.api.types.is_float_dtype(es):
            gv, ev = gs.to_numpy(), es.to_numpy()
            ok = np.isclose(gv, ev, rtol=rel, atol=abs_, equal_nan=True)
            if not ok.all():
                bad = np.where(~ok)[0][:5]
                raise AssertionError(f"column {c} differs at rows {bad.tolist()}:\n"
                                     f"{g.iloc[bad]}\n---\n{e.iloc[bad]}")
        else:
            diffs = [i for i, (a, b) in enumerate(zip(gs, es)) if not _cell_equal(a, b, rel, abs_)]
            if diffs:
                bad = diffs[:5]
                raise AssertionError(f"column {c} differs at rows {bad}:\n"
                                     f"{g.iloc[bad]}\n---\n{e.iloc[bad]}")


def check_against_sql(spark_df, con, sql: str, key: list[str], **tol) -> pd.DataFrame:
    got = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(got, expected, key, **tol)
    return got
