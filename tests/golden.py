"""A small hand-made panel with known scores, and helpers to build inputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from solvency.schemas import TABLES

# ticker, year, revenue, ebit, net_income, total_assets, current_assets, current_liabilities,
# total_liabilities, retained_earnings, shareholders_equity, operating_cash_flow,
# capital_expenditure, market_cap
PANEL = [
    ("A", 2023, 1000, 100, 50, 1000, 400, 200, 500, 300, 500, 120, -20, 1000),
    ("A", 2024, 800, 50, 20, 1000, 300, 200, 600, 300, 400, 60, -20, 1000),
    ("B", 2022, 500, -50, -100, 1000, 200, 400, 1200, -300, -200, -30, 20, 600),
    ("B", 2024, 600, 0, -30, 1000, 300, 300, 1000, -200, 0, 30, -30, 600),
    ("C", 2023, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 300),
    ("C", 2024, 0, 10, 10, 100, 50, 0, 0, 20, 100, 5, 0, 300),
]

# ticker, year -> z_score, zone, altman, profitability, liquidity, efficiency, composite,
# distress %, composite (documented), distress % (documented)
EXPECTED = {
    ("A", 2023): (3.19, "Safe", 100.0, 87.5, 100.0, 66.6667, 100.625, 0.6290, 91.275, 1.5867),
    ("A", 2024): (2.505, "Grey", 78.6936, 75.0, 75.0, 48.0, 79.9274, 4.7755, 72.4274, 9.5977),
    ("B", 2022): (-0.025, "Distress", 0.0, 0.0, 12.5, 130.0, 22.0, 94.2676, 13.0, 97.5873),
    ("B", 2024): (0.68, "Distress", 21.9285, 47.5, 50.0, 56.0, 43.7964, 65.0301, 37.2464, 78.1659),
    ("C", 2024): (1.21, "Distress", 38.4137, 90.0, 25.0, 20.0, 54.8655, 38.0707, 44.0655, 64.4157),
}


def base_tables(spark: SparkSession, panel=PANEL) -> dict:
    income, balance, cash, market = [], [], [], []
    for (t, y, rev, ebit, ni, ta, ca, cl, tl, re, eq, ocf, capex, mc) in panel:
        f = [float(v) for v in (rev, ebit, ni, ta, ca, cl, tl, re, eq, ocf, capex, mc)]
        rev, ebit, ni, ta, ca, cl, tl, re, eq, ocf, capex, mc = f
        income.append((t, y, rev, 0.0, ebit, ni))
        balance.append((t, y, ta, ca, cl, tl, re, eq, ca - cl))
        cash.append((t, y, ocf, capex, ocf - abs(capex)))
        market.append((t, y, mc))
    rows = {"income_statement": income, "balance_sheet": balance, "cash_flow": cash, "market_data": market}
    return {name: spark.createDataFrame(r, TABLES[name]) for name, r in rows.items()}


def scenarios(spark: SparkSession, rows) -> object:
    return spark.createDataFrame(rows, TABLES["scenarios"])
