"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm_value(x) for x in v]
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9, max_bad: int = 0) -> None:
    """Same columns and rows (as a multiset, ordered by ``keys``) within tolerance."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = _rows(actual, cols), _rows(expected, cols)
    sort_key = (lambda r: tuple((x is None, str(x)) for x in r))
    if keys:
        idx = [cols.index(k) for k in keys]
        sort_key = (lambda r: tuple((r[i] is None, r[i] if not isinstance(r[i], list) else str(r[i]))
                                    for i in idx) + tuple((x is None, str(x)) for x in r))
    a_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert len(bad) <= max_bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
