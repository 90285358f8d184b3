"""Statement-line parsing, rejects, fact selection and the panel build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from solvency.functions.numeric import parse_amount
from solvency.operators import ingest, upsert
from solvency.schemas import TABLES

T0 = dt.datetime(2025, 1, 1)


def lines(spark, rows):
    """rows: (line_id, batch_id, ticker, statement, line_item, period_end, value, minutes)."""
    data = [(lid, b, t, s, li, p, v, T0 + dt.timedelta(minutes=m)) for (lid, b, t, s, li, p, v, m) in rows]
    return spark.createDataFrame(data, TABLES["statement_lines"])


def quotes(spark, rows):
    """rows: (quote_id, ticker, day, market_cap)."""
    data = [(q, t, T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=d + 1), mc, 1.0, None) for (q, t, d, mc) in rows]
    return spark.createDataFrame(data, TABLES["quotes"])


def test_parse_amount(spark):
    texts = [None, "NaN", "x", "", " 12 ", "1.5e3", "-inf", "Infinity", "1,250,000", "n/a", "-", ".5", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_amount(F.col("v"))).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 12.0, 1500.0, float("-inf"), float("inf"), 0.0, 0.0, 0.0, 0.5, 7.0]


def test_rejects_keep_the_rest(spark):
    df = lines(spark, [
        (1, 1, None, "income", "EBIT", "2024-12-31", "1", 0),
        (2, 1, "  ", "income", "EBIT", "2024-12-31", "1", 0),
        (3, 1, "A", "income", "EBIT", "2023-02-30", "1", 0),
        (4, 1, "A", "income", "EBIT", "31.12.2024", "1", 0),
        (5, 1, "A", "income", "EBIT", None, "1", 0),
        (6, 1, "A", "income", "EBIT", "2024-12-31", "n/a", 0),
        (6, 1, "A", "income", "EBIT", "2024-12-31", "n/a", 0),
        (3, 1, "A", "income", "EBIT", "2023-02-30", "1", 0),
    ])
    rejects = {r.line_id: r.reason for r in ingest.ingest_rejects(df).collect()}
    assert rejects == {1: "no_ticker", 2: "no_ticker", 3: "bad_period", 4: "bad_period", 5: "bad_period"}
    facts = ingest.statement_facts(df).collect()
    assert [(f.ticker, f.value, f.deliveries) for f in facts] == [("A", 0.0, 1)]


def test_current_delivery_wins_regardless_of_order(spark):
    df = lines(spark, [
        (10, 2, "A", "income", "Total Revenue", "2024-12-31", "200", 50),
        (11, 1, "A", "income", "Total Revenue", "2024-12-31", "100", 10),
        (12, 3, "A", "income", "Total Revenue", "2024-12-31", "300", 50),
    ])
    fact = ingest.statement_facts(df).collect()[0]
    # Equal fetched_at: the greater line_id is current.
    assert (fact.value, fact.line_id, fact.deliveries) == (300.0, 12, 3)
    restated = ingest.restated_facts(df).collect()[0]
    assert (restated.first_value, restated.current_value, restated.distinct_values) == (100.0, 300.0, 3)


def test_panel_rules(spark):
    df = lines(spark, [
        # Two income periods in 2024: the later gives the whole row.
        (1, 1, "A", "income", "Total Revenue", "2024-03-31", "100", 0),
        (2, 1, "A", "income", "Total Revenue", "2024-12-31", "400", 0),
        (3, 1, "A", "balance", "Total Assets", "2024-12-31", "1000", 0),
        (4, 1, "A", "cash_flow", "Operating Cash Flow", "2024-12-31", "100", 0),
        (5, 1, "A", "cash_flow", "Capital Expenditure", "2024-12-31", "20", 0),
        # A balance period one day off the income period is not matched.
        (6, 1, "B", "income", "Total Revenue", "2024-12-31", "50", 0),
        (7, 1, "B", "balance", "Total Assets", "2024-12-30", "500", 0),
        (8, 1, "B", "cash_flow", "Capital Expenditure", "2024-12-31", "-20", 0),
        (9, 1, "B", "cash_flow", "Operating Cash Flow", "2024-12-31", "100", 0),
        # A near spelling is not the core label.
        (10, 1, "B", "income", "Total revenue", "2024-12-31", "999", 0),
    ])
    q = quotes(spark, [(1, "A", 0, 5.0), (2, "A", 3, None), (3, "C", 1, 9.0)])
    panel = {r.ticker: r for r in ingest.build_panel(df, q).collect()}
    a, b = panel["A"], panel["B"]
    assert (a.year, a.revenue, a.total_assets, a.free_cash_flow) == (2024, 400.0, 1000.0, 80.0)
    # The latest quote has a null cap, which loads as 0.0; no quote is 0.0 too.
    assert a.market_cap == 0.0 and b.market_cap == 0.0
    assert (b.revenue, b.total_assets, b.free_cash_flow) == (50.0, 0.0, 80.0)
    missing = ingest.missing_items_report(ingest.period_matrix(ingest.accepted_lines(df)))
    assert missing.where("ticker = 'B' AND line_item = 'Total Revenue'").count() == 0
    assert missing.where("ticker = 'B' AND line_item = 'Total Assets'").first().status == "absent"
    changes = ingest.fiscal_year_changes(ingest.statement_facts(df)).collect()
    assert [(c.ticker, c.periods, str(c.kept_period)) for c in changes] == [("A", 2, "2024-12-31")]


def test_upsert_replaces_whole_rows(spark):
    stored = spark.createDataFrame([("A", 2023, 1.0), ("A", 2024, 2.0), ("B", 2024, None)],
                                   "ticker string, year int, market_cap double")
    incoming = spark.createDataFrame([("A", 2024, 5.0), ("C", 2024, 7.0)], "ticker string, year int, market_cap double")
    got = sorted(tuple(r) for r in upsert.keyed_upsert(stored, incoming).collect())
    assert got == [("A", 2023, 1.0), ("A", 2024, 5.0), ("B", 2024, None), ("C", 2024, 7.0)]
    again = sorted(tuple(r) for r in upsert.keyed_upsert(upsert.keyed_upsert(stored, incoming), incoming).collect())
    assert again == got


def test_merging_matrices_equals_one_pass(spark):
    rows = [
        (1, 1, "A", "income", "EBIT", "2024-12-31", "1", 5),
        (2, 2, "A", "income", "EBIT", "2024-12-31", "2", 1),
        (3, 2, "A", "balance", "Total Assets", "2024-12-31", "9", 3),
    ]
    whole = ingest.period_matrix(ingest.accepted_lines(lines(spark, rows)))
    parts = [ingest.period_matrix(ingest.accepted_lines(lines(spark, [r]))) for r in rows]
    merged = ingest.merge_period_matrices(*parts)
    assert sorted(map(str, whole.collect())) == sorted(map(str, merged.collect()))
