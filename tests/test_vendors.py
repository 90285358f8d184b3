"""Misspelt labels and two vendors' statements, on lines made up for the tests."""

from __future__ import annotations

import datetime

from solvency.operators import ingest, labels, vendors
from solvency.schemas import STATEMENT_LINES


def landed(spark, rows: list):
    """Lines from ``(ticker, statement, line_item, period_end, value, day fetched)``."""
    return spark.createDataFrame(
        [(i, 1, *row[:5], datetime.datetime(2024, 1, row[5])) for i, row in enumerate(rows)], STATEMENT_LINES)


def test_misspelt_labels_and_their_gaps(spark):
    end = "2023-12-31"
    lines = landed(spark, [
        ("A", "income", "Total revenue", end, "1", 1), ("A", "income", "Total Revenue", "2022-12-31", "1", 1),
        ("B", "income", "Total revenue", end, "1", 1), ("B", "income", "Total Revenue", end, "1", 1),
        ("A", "income", "EBIT ", end, "1", 1), ("A", "income", "EBITDA", end, "1", 1), ("A", "income", "Ebot", end, "1", 1),
        ("A", "balance", "Total Revenue", end, "1", 1), ("A", "balance", "Stockholders' Equity", end, "1", 1),
        ("A", "balance", "Total Liabilitys Net Minority Intrest", end, "1", 1), ("A", "cash_flow", "Operating  Cash-Flows", end, "1", 1)])
    found = sorted(tuple(r) for r in labels.label_matches(ingest.statement_facts(lines)).select(
        "statement", "line_item", "core_label", "distance", "companies", "facts", "gaps").collect())
    assert found == [
        ("balance", "Stockholders' Equity", "Stockholders Equity", 0, 1, 1, 1),
        ("balance", "Total Liabilitys Net Minority Intrest", "Total Liabilities Net Minority Interest", 3, 1, 1, 1),
        ("cash_flow", "Operating  Cash-Flows", "Operating Cash Flow", 1, 1, 1, 1),
        ("income", "EBIT ", "EBIT", 0, 1, 1, 1), ("income", "Total revenue", "Total Revenue", 0, 2, 2, 1)]


def test_vendors_compared_by_month(spark):
    ours = landed(spark, [
        ("A", "balance", "Total Assets", "2023-12-31", "10", 1), ("A", "balance", "Total Assets", "2023-12-30", "9", 2),
        ("A", "income", "EBIT", "2023-12-31", "5", 1), ("A", "income", "EBIT", "2023-12-31", "n/a", 2),
        ("A", "income", "Net Income", "2023-12-31", "inf", 1), ("A", "income", "EBITDA", "2023-12-31", "7", 1),
        ("only ours", "income", "EBIT", "2023-12-31", "1", 1)])
    theirs = landed(spark, [
        ("A", "balance", "Total Assets", "2023-12-30", "12", 1), ("A", "income", "EBIT", "2023-12-31", "6", 1),
        ("A", "income", "Net Income", "2023-12-31", "inf", 1), ("A", "income", "Net Income", "2022-12-31", "-1", 1),
        ("only theirs", "income", "EBIT", "2023-12-31", "1", 1), ("only ours", "income", "EBIT", "2023-12-31", "NaN", 1)])
    found = vendors.vendor_reconciliation(ours, theirs).select("line_item", "period_month", "line_value", "matrix_value", "difference", "status")
    inf = float("inf")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("EBIT", "2023-12", None, 6.0, None, "matrix_only"), ("Net Income", "2022-12", None, -1.0, None, "matrix_only"),
        ("Net Income", "2023-12", inf, inf, 0.0, "equal"), ("Total Assets", "2023-12", 10.0, 12.0, 2.0, "different")]


def test_one_vendor_fills_the_gaps_of_the_other(spark):
    end = "2023-12-31"
    ours = landed(spark, [
        ("A", "income", "EBIT", end, "5", 3), ("A", "income", "Net Income", end, "n/a", 9), ("A", "income", "Gross Profit", end, "1", 2),
        ("A", "income", "Total Revenue", end, "100", 4)])
    theirs = landed(spark, [
        ("A", "income", "EBIT", end, "6", 3), ("A", "income", "Net Income", end, "7", 1), ("A", "income", "Gross Profit", end, "2", 3),
        ("A", "income", "Total Revenue", end, "NaN", 5), ("B", "balance", "Total Assets", end, "1", 1)])
    quotes = spark.createDataFrame([], "ticker string, market_cap double")
    for order, ebit in (((ours, theirs), 5.0), ((theirs, ours), 6.0)):
        rows = ingest.statement_panel(vendors.pooled_matrix(*order), quotes).collect()
        assert [(r.ticker, r.year, r.ebit, r.net_income, r.gross_profit, r.revenue, r.total_assets) for r in rows] == [
            ("A", 2023, ebit, 7.0, 2.0, 100.0, 0.0)]
    # One vendor alone comes out as its own load.
    alone = ingest.statement_panel(vendors.pooled_matrix(ours), quotes).collect()
    assert alone == ingest.statement_panel(ingest.period_matrix(ingest.accepted_lines(ours)), quotes).collect()
