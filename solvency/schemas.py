"""Declared schemas of every input and stored table.

Tables are always read with these schemas, never inferred, so a drifting
file fails loudly instead of changing column types under a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STATEMENT_LINES = _struct(
    ("line_id", _L), ("batch_id", _L), ("ticker", _S), ("statement", _S),
    ("line_item", _S), ("period_end", _S), ("value", _S), ("fetched_at", _TS),
)

QUOTES = _struct(
    ("quote_id", _L), ("ticker", _S), ("quoted_at", _TS), ("received_at", _TS),
    ("market_cap", _D), ("price", _D), ("shares_outstanding", _L),
)

STATEMENT_MATRICES = _struct(
    ("row_id", _L), ("matrix_id", _L), ("ticker", _S), ("statement", _S), ("line_item", _S),
    ("period_ends", T.ArrayType(_S)), ("cells", T.ArrayType(_D)), ("fetched_at", _TS),
)

COMPANIES = _struct(
    ("ticker", _S), ("name", _S), ("position", _L), ("sector", _S),
    ("country", _S), ("fiscal_year_end_month", _I),
)

SCENARIOS = _struct(
    ("scenario", _S), ("description", _S),
    ("revenue_mean", _D), ("revenue_std", _D),
    ("cost_mean", _D), ("cost_std", _D),
    ("asset_mean", _D), ("asset_std", _D),
)

CREDIT_EVENTS = _struct(
    ("event_id", _L), ("ticker", _S), ("event_date", _DATE), ("event_type", _S),
    ("source", _S), ("reported_at", _TS),
)

KEY = (("ticker", _S), ("year", _I))

INCOME_COLUMNS = ("revenue", "gross_profit", "ebit", "net_income")
BALANCE_COLUMNS = (
    "total_assets", "current_assets", "current_liabilities", "total_liabilities",
    "retained_earnings", "shareholders_equity", "working_capital",
)
CASH_FLOW_COLUMNS = ("operating_cash_flow", "capital_expenditure", "free_cash_flow")
MARKET_COLUMNS = ("market_cap",)

BASE_TABLE_COLUMNS = {
    "income_statement": INCOME_COLUMNS,
    "balance_sheet": BALANCE_COLUMNS,
    "cash_flow": CASH_FLOW_COLUMNS,
    "market_data": MARKET_COLUMNS,
}

# Column order of the combined company-year panel.
PANEL_COLUMNS = INCOME_COLUMNS + BALANCE_COLUMNS + CASH_FLOW_COLUMNS + MARKET_COLUMNS


def base_table_schema(name: str) -> T.StructType:
    return _struct(*KEY, *[(c, _D) for c in BASE_TABLE_COLUMNS[name]])


PANEL = _struct(*KEY, *[(c, _D) for c in PANEL_COLUMNS])

Z_SCORES = _struct(
    *KEY, ("X1", _D), ("X2", _D), ("X3", _D), ("X4", _D), ("X5", _D),
    ("z_score", _D), ("zone", _S),
)

COMPOSITE_SCORES = _struct(
    *KEY, ("altman_score", _D), ("profitability_score", _D), ("liquidity_score", _D),
    ("efficiency_score", _D), ("composite_score", _D), ("distress_probability", _D),
)

STRESS_RESULTS = _struct(
    ("ticker", _S), ("scenario", _S), ("year", _I), ("baseline_z", _D),
    ("baseline_prob", _D), ("median_z", _D), ("p5_z", _D), ("p1_z", _D),
    ("zone", _S), ("z_change", _D),
)

SCORED_QUOTES = _struct(
    ("quote_id", _L), ("ticker", _S), ("quoted_at", _TS), ("market_cap", _D), ("z_score", _D), ("zone", _S),
)

INGEST_REJECTS = _struct(
    ("line_id", _L), ("batch_id", _L), ("ticker", _S), ("statement", _S),
    ("line_item", _S), ("period_end", _S), ("value", _S), ("fetched_at", _TS),
    ("reason", _S),
)

TABLES = {
    "statement_lines": STATEMENT_LINES,
    "statement_matrices": STATEMENT_MATRICES,
    "quotes": QUOTES,
    "scored_quotes": SCORED_QUOTES,
    "companies": COMPANIES,
    "scenarios": SCENARIOS,
    "credit_events": CREDIT_EVENTS,
    "income_statement": base_table_schema("income_statement"),
    "balance_sheet": base_table_schema("balance_sheet"),
    "cash_flow": base_table_schema("cash_flow"),
    "market_data": base_table_schema("market_data"),
    "z_scores": Z_SCORES,
    "composite_scores": COMPOSITE_SCORES,
    "stress_results": STRESS_RESULTS,
    "ingest_rejects": INGEST_REJECTS,
}

__all__ = ["TABLES", "PANEL", "PANEL_COLUMNS", "BASE_TABLE_COLUMNS", "base_table_schema"]
