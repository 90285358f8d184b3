"""Physical plans: scans are pruned and pushed down, core jobs stay in the JVM."""

from __future__ import annotations

import os

from conftest import data_root
from solvency.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plans_have_no_python_and_pushed_filters(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for job in (jobs.z_scores, jobs.composite_scores, jobs.statement_facts, jobs.statement_panel,
                jobs.event_backtest):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan, job.__name__
    z_plan = _plan(jobs.z_scores(spark, tables))
    assert "PushedFilters: [IsNotNull(total_assets), GreaterThan(total_assets,0.0)" in z_plan


def test_each_base_table_is_scanned_once(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for job in (jobs.composite_scores, jobs.event_backtest, jobs.event_warnings, jobs.portfolio_year_summary):
        plan = _plan(job(spark, tables))
        for name in ("income_statement", "balance_sheet", "cash_flow", "market_data"):
            assert sum(f"{name}.parquet" in row and "ReadSchema" in row for row in plan.split("\n")) == 1, (job.__name__, name)


def test_panel_scan_reads_only_needed_columns(spark):
    tables = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.statement_panel(spark, tables))
    lines_scan = next(row for row in plan.split("\n") if "statement_lines.parquet" in row)
    assert "ReadSchema: struct<line_id:bigint,ticker:string,statement:string,line_item:string," in lines_scan
    assert "batch_id" not in lines_scan
    assert "PushedFilters: [Or(EqualTo(statement,income),In(line_item, [" in lines_scan
