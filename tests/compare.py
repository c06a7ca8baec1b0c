"""Comparing a Spark result with an expected pandas table, for tests of the jobs."""

from __future__ import annotations

import math

import pandas as pd


def normalize_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Naive UTC timestamps, plain dates and floats, rows sorted on every column."""
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s.dtype):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    key = [c for c in out.columns]
    sortable = out.copy()
    for c in key:
        sortable[c] = sortable[c].map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)), str(v)))
    order = sortable.sort_values(key).index
    return out.loc[order].reset_index(drop=True)


def _plain(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    return v


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when equal (floats within tolerance, NaN/None as missing); otherwise a description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} != {len(expected)}"
    a, e = normalize_frame(actual), normalize_frame(expected)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _same(x, y, rel, abs_tol):
                return f"column {c} row {i}: {x!r} != {y!r}"
    return None


def _missing(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _same(x, y, rel, abs_tol) -> bool:
    if _missing(x) or _missing(y):
        return _missing(x) and _missing(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
        return pd.Timestamp(x) == pd.Timestamp(y)
    try:
        import datetime as dt

        if isinstance(x, dt.date) and isinstance(y, (dt.date, pd.Timestamp)):
            return pd.Timestamp(x) == pd.Timestamp(y)
    except Exception:
        return False
    return x == y
