"""Runnable jobs: each reads the project's tables from a folder and returns a result.

Every function here takes ``(spark, tables_dir)``; ``tables_dir`` holds the
tables as ``<name>.parquet``. Jobs that the model defines as writes (the
z_scores, composite_scores and stress_results tables, the refreshed base
tables and the rejects) write into a fresh run folder under the session's
output root and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.config import AS_CODED, DOCUMENTED
from solvency.operators import (
    altman,
    composite,
    events,
    history,
    ingest,
    labels,
    outlook,
    peers,
    portfolio,
    severity,
    spells,
    stress,
    vendors,
)
from solvency.operators.composite import MATRIX_YEARS
from solvency.sources.tables import new_run_dir, read_table, write_and_reload


def _base(spark: SparkSession, tables_dir: str, *names: str) -> list:
    return [read_table(spark, tables_dir, n) for n in names]


def z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z_scores table over the stored base tables (not written)."""
    income, balance, market = _base(spark, tables_dir, "income_statement", "balance_sheet", "market_data")
    return altman.zscore_table(income, balance, market)


def zscore_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write the z_scores table; return the written rows."""
    out = new_run_dir(spark, "zscore_refresh")
    return write_and_reload(z_scores(spark, tables_dir), out, "z_scores")


def extended_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.company_metrics(
        *_base(spark, tables_dir, "income_statement", "balance_sheet", "cash_flow", "market_data"))


def peer_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.closest_peers(peers.profiles(extended_metrics(spark, tables_dir)))


def normalization_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.normalization_bounds(extended_metrics(spark, tables_dir))


def composite_scores(spark: SparkSession, tables_dir: str, profile=AS_CODED) -> DataFrame:
    """The composite_scores table over the stored base tables (not written)."""
    return composite.composite_scores(extended_metrics(spark, tables_dir), profile)


def scored_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite scores that carry the Z-score and zone they were made from."""
    return composite.composite_scores(extended_metrics(spark, tables_dir), keep=("z_score", "zone"))


def composite_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write the composite_scores table under the coded weights."""
    out = new_run_dir(spark, "composite_refresh")
    return write_and_reload(composite_scores(spark, tables_dir, AS_CODED), out, "composite_scores")


def composite_refresh_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite scores under the documented weight profile."""
    return composite_scores(spark, tables_dir, DOCUMENTED)


def zscore_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.zscore_trend(z_scores(spark, tables_dir))


def score_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.score_drivers(z_scores(spark, tables_dir))


def zone_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.zone_outlook(z_scores(spark, tables_dir))


def zscore_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.zscore_timeline(z_scores(spark, tables_dir))


def zscore_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.zscore_report(z_scores(spark, tables_dir))


def latest_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    income, balance, market = _base(spark, tables_dir, "income_statement", "balance_sheet", "market_data")
    return altman.latest_financials(income, balance, market)


def zone_upgrade_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.zone_upgrade_targets(*_base(spark, tables_dir, "income_statement", "balance_sheet", "market_data"))


def sector_adjusted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.sector_adjusted_scores(
        *_base(spark, tables_dir, "income_statement", "balance_sheet", "market_data", "companies"))


def zone_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.zone_migration(z_scores(spark, tables_dir))


def zscore_year_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return altman.zscore_year_percentile(z_scores(spark, tables_dir))


def distress_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.distress_ranking(scored_companies(spark, tables_dir))


def composite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.composite_report(composite_scores(spark, tables_dir))


def pillar_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.pillar_profile(composite_scores(spark, tables_dir))


def distress_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.distress_matrix(composite_scores(spark, tables_dir), MATRIX_YEARS)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_lines")


def statement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.statement_facts(_lines(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with reasons, written beside the loaded tables."""
    out = new_run_dir(spark, "ingest_rejects")
    return write_and_reload(ingest.ingest_rejects(_lines(spark, tables_dir)), out, "ingest_rejects")


def restated_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.restated_facts(_lines(spark, tables_dir))


def label_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.label_catalog(statement_facts(spark, tables_dir))


def unlisted_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.unlisted_tickers(statement_facts(spark, tables_dir), read_table(spark, tables_dir, "companies"))


def fiscal_year_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.fiscal_year_changes(statement_facts(spark, tables_dir))


def missing_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = ingest.period_matrix(ingest.accepted_lines(_lines(spark, tables_dir)))
    return ingest.missing_items_report(matrix)


def label_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_matches(ingest.statement_facts(_lines(spark, tables_dir)))


def vendor_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrices = read_table(spark, tables_dir, "statement_matrices")
    return vendors.vendor_reconciliation(_lines(spark, tables_dir), ingest.matrix_lines(matrices))


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.latest_quotes(read_table(spark, tables_dir, "quotes"))


def statement_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.build_panel(_lines(spark, tables_dir), read_table(spark, tables_dir, "quotes"))


def point_in_time_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.point_in_time_scores(_lines(spark, tables_dir), read_table(spark, tables_dir, "quotes"))


def zscore_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.level_breaks(point_in_time_scores(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.coverage(read_table(spark, tables_dir, "income_statement"))


def company_history(spark: SparkSession, tables_dir: str, ticker: str) -> DataFrame:
    """One company's revenue and net income."""
    return portfolio.company_history(read_table(spark, tables_dir, "income_statement"), ticker)


def universe_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.universe_status(read_table(spark, tables_dir, "companies"), z_scores(spark, tables_dir))


def portfolio_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.portfolio_year_summary(scored_companies(spark, tables_dir))


def sector_year_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.sector_year_scores(z_scores(spark, tables_dir), read_table(spark, tables_dir, "companies"))


def zscore_sector_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.zscore_sector_quantiles(z_scores(spark, tables_dir), read_table(spark, tables_dir, "companies"))


def sector_quantiles_over_years(spark: SparkSession, tables_dir: str, years: int = 5) -> DataFrame:
    """Z-score quantiles per sector over the latest years, from one stored sketch per sector and year."""
    sketches = portfolio.score_sketches(z_scores(spark, tables_dir), read_table(spark, tables_dir, "companies"))
    sketches = write_and_reload(sketches, new_run_dir(spark, "score_sketches"), "score_sketches")
    last = sketches.agg(F.max("year")).first()[0] or 0
    return portfolio.sketched_quantiles(sketches, last - years + 1, last)


def top_distressed_by_sector(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return portfolio.top_distressed_by_sector(
        composite_scores(spark, tables_dir), read_table(spark, tables_dir, "companies"), k
    )


def _stress_inputs(spark: SparkSession, tables_dir: str):
    income, balance, market = _base(spark, tables_dir, "income_statement", "balance_sheet", "market_data")
    base = stress.stress_base(income, balance, market, composite_scores(spark, tables_dir))
    rows = stress.scenario_rows(read_table(spark, tables_dir, "scenarios"))
    return base, rows


def stress_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, rows = _stress_inputs(spark, tables_dir)
    return stress.stress_summary(base, rows)


def stress_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stress_results table over the stored base tables (not written)."""
    return stress_summary(spark, tables_dir).select(*stress.STRESS_RESULT_COLUMNS)


def stress_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Monte Carlo stress and write the stress_results table."""
    out = new_run_dir(spark, "stress_refresh")
    return write_and_reload(stress_results(spark, tables_dir), out, "stress_results")


def stress_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, rows = _stress_inputs(spark, tables_dir)
    return stress.shock_draws(base, rows)


def stress_histogram(spark: SparkSession, tables_dir: str, scenario: str = "Deep Contraction") -> DataFrame:
    base, rows = _stress_inputs(spark, tables_dir)
    return stress.stress_histogram(base, stress.scenarios_named(rows, scenario))


def stress_range(spark: SparkSession, tables_dir: str, scenario: str = "Deep Contraction") -> DataFrame:
    base, rows = _stress_inputs(spark, tables_dir)
    return stress.stress_range(base, stress.scenarios_named(rows, scenario))


def stress_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stress.scenario_rows(read_table(spark, tables_dir, "scenarios"))
    return stress.stress_comparison(stress_results(spark, tables_dir), [r["scenario"] for r in rows.collect()])


def scenario_vulnerability(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Ranking reads its input twice, so the simulation is written first.
    return stress.scenario_vulnerability(stress_refresh(spark, tables_dir))


def mean_stress_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.mean_stress_change(stress_results(spark, tables_dir))


def most_vulnerable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.most_vulnerable(stress_results(spark, tables_dir))


def stress_zone_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.stress_zone_shift(stress_summary(spark, tables_dir))


def worst_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.worst_scenario(stress_results(spark, tables_dir))


def sector_stress_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.sector_stress_summary(stress_summary(spark, tables_dir), read_table(spark, tables_dir, "companies"))


def stress_tail_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.stress_tail_by_sector(stress_results(spark, tables_dir), read_table(spark, tables_dir, "companies"))


def correlated_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stress under shocks as correlated as the companies' own yearly changes."""
    correlations = stress.change_correlations(*_base(spark, tables_dir, "income_statement", "balance_sheet"))
    return stress.correlated_stress(*_stress_inputs(spark, tables_dir), correlations).drop("baseline_prob", "baseline_zone")


def reverse_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity.reverse_stress(*_stress_inputs(spark, tables_dir))


def joint_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress.joint_stress(*_stress_inputs(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_events")


def event_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_backtest(scored_companies(spark, tables_dir), _events(spark, tables_dir))


def event_survival(spark: SparkSession, tables_dir: str, last_year: int = 2026) -> DataFrame:
    return spells.event_survival(z_scores(spark, tables_dir), _events(spark, tables_dir), last_year)


def distress_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spells.distress_spells(z_scores(spark, tables_dir), _events(spark, tables_dir))


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.calibration_table(composite_scores(spark, tables_dir), _events(spark, tables_dir))


def distress_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.distress_calibration(composite_scores(spark, tables_dir), _events(spark, tables_dir))


def event_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_warnings(scored_companies(spark, tables_dir), _events(spark, tables_dir))


def calibrated_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The fit and the ranking both read the scores, so they are written first.
    scored = write_and_reload(scored_companies(spark, tables_dir), new_run_dir(spark, "calibrated_ranking"), "composite_scores")
    return events.calibrated_ranking(scored, _events(spark, tables_dir))


def walk_forward_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.walk_forward_validation(composite_scores(spark, tables_dir), _events(spark, tables_dir))


def pillar_weight_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.pillar_weight_calibration(composite_scores(spark, tables_dir), _events(spark, tables_dir))
