"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "statement_lines", "quotes", "companies", "scenarios", "income_statement", "balance_sheet",
    "cash_flow", "market_data", "credit_events", "statement_matrices",
)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        out[c] = out[c].astype(object).where(out[c].notna(), None)
        out[c] = [x.item() if hasattr(x, "item") else x for x in out[c]]
        out[c] = [pd.Timestamp(x) if type(x).__name__ in ("date", "datetime") else x for x in out[c]]
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list,
                        rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        sort_key = lambda df: df.assign(_k=df[key].astype(str).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k")
        a, e = sort_key(a), sort_key(e)
    a, e = a.reset_index(drop=True), e.reset_index(drop=True)
    bad = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if not _same(x, y, rel, abs_tol):
                bad.append((c, i, x, y, a.loc[i, key].tolist()))
                break
    assert not bad, bad[:10]
