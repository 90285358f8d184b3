"""Every deterministic job against its DuckDB statement over the same tables."""

from __future__ import annotations

import os
from functools import partial

import pytest

from conftest import data_root
from oracle import assert_frames_match, duck
from solvency.operators import altman, composite, events, history, ingest, labels, outlook, peers, portfolio, spells, vendors
from solvency.plans import jobs, pipeline, refresh
from solvency.streaming import crossings

# (name, job, statement, key, ordered)
CASES = [
    ("zscore_refresh", jobs.zscore_refresh, altman.ZSCORE_TABLE_SQL, ["ticker", "year"], False),
    ("zscore_trend", jobs.zscore_trend, altman.ZSCORE_TREND_SQL, ["ticker"], False),
    ("zscore_timeline", jobs.zscore_timeline, altman.ZSCORE_TIMELINE_SQL, ["ticker", "year"], True),
    ("zscore_report", jobs.zscore_report, altman.ZSCORE_REPORT_SQL, ["ticker", "year"], True),
    ("latest_financials", jobs.latest_financials, altman.LATEST_FINANCIALS_SQL, ["ticker"], True),
    ("zone_migration", jobs.zone_migration, altman.ZONE_MIGRATION_SQL, ["year", "from_zone", "to_zone"], False),
    ("zscore_year_percentile", jobs.zscore_year_percentile, altman.ZSCORE_YEAR_PERCENTILE_SQL,
     ["ticker", "year"], False),
    ("extended_metrics", jobs.extended_metrics, composite.EXTENDED_METRICS_SQL, ["ticker", "year"], False),
    ("normalization_bounds", jobs.normalization_bounds, composite.NORMALIZATION_BOUNDS_SQL, ["metric"], False),
    ("composite_refresh", jobs.composite_refresh, composite.COMPOSITE_SQL, ["ticker", "year"], False),
    ("composite_refresh_documented", jobs.composite_refresh_documented, composite.COMPOSITE_DOCUMENTED_SQL,
     ["ticker", "year"], False),
    ("distress_ranking", jobs.distress_ranking, composite.DISTRESS_RANKING_SQL, ["ticker"], True),
    ("composite_report", jobs.composite_report, composite.COMPOSITE_REPORT_SQL, ["ticker", "year"], True),
    ("pillar_profile", jobs.pillar_profile, composite.PILLAR_PROFILE_SQL, ["ticker", "pillar"], False),
    ("distress_matrix", jobs.distress_matrix, composite.DISTRESS_MATRIX_SQL, ["ticker"], True),
    ("statement_facts", jobs.statement_facts, ingest.STATEMENT_FACTS_SQL,
     ["ticker", "statement", "line_item", "period_end"], False),
    ("ingest_rejects", jobs.ingest_rejects, ingest.INGEST_REJECTS_SQL, ["line_id"], False),
    ("restated_facts", jobs.restated_facts, ingest.RESTATED_FACTS_SQL,
     ["ticker", "statement", "line_item", "period_end"], False),
    ("label_catalog", jobs.label_catalog, ingest.LABEL_CATALOG_SQL, ["statement", "line_item"], False),
    ("unlisted_tickers", jobs.unlisted_tickers, ingest.UNLISTED_TICKERS_SQL, ["ticker"], False),
    ("fiscal_year_changes", jobs.fiscal_year_changes, ingest.FISCAL_YEAR_CHANGES_SQL, ["ticker", "year"], False),
    ("missing_items_report", jobs.missing_items_report, ingest.MISSING_ITEMS_REPORT_SQL,
     ["ticker", "period_end", "line_item"], False),
    ("quote_stream_latest", jobs.latest_quotes, ingest.LATEST_QUOTES_SQL, ["ticker"], False),
    ("statement_panel", jobs.statement_panel, ingest.STATEMENT_PANEL_SQL, ["ticker", "year"], False),
    ("coverage", jobs.coverage, portfolio.COVERAGE_SQL, ["ticker"], True),
    ("company_history", partial(jobs.company_history, ticker="ZQV9"), portfolio.COMPANY_HISTORY_SQL, ["ticker", "year"], True),
    ("universe_status", jobs.universe_status, portfolio.UNIVERSE_STATUS_SQL, ["ticker"], True),
    ("portfolio_year_summary", jobs.portfolio_year_summary, portfolio.PORTFOLIO_YEAR_SUMMARY_SQL, ["year"], False),
    ("sector_year_scores", jobs.sector_year_scores, portfolio.SECTOR_YEAR_SCORES_SQL, ["sector", "year"], False),
    ("top_distressed_by_sector", jobs.top_distressed_by_sector, portfolio.TOP_DISTRESSED_BY_SECTOR_SQL,
     ["sector", "sector_rank"], False),
    ("statement_refresh", refresh.statement_refresh, refresh.STATEMENT_REFRESH_SQL, ["ticker", "year"], False),
    ("matrix_refresh", refresh.matrix_refresh, refresh.MATRIX_REFRESH_SQL, ["ticker", "year"], False),
    ("zone_revisions", refresh.zone_revisions, refresh.ZONE_REVISIONS_SQL, ["ticker", "year"], False),
    ("scoring_run", pipeline.scoring_run, refresh.SCORING_RUN_SQL, ["ticker", "year"], False),
    ("event_backtest", jobs.event_backtest, events.EVENT_BACKTEST_SQL, ["grouping", "label"], False),
    ("calibration_table", jobs.calibration_table, events.CALIBRATION_TABLE_SQL, ["decile"], False),
    ("event_warnings", jobs.event_warnings, events.EVENT_WARNINGS_SQL,
     ["ticker", "event_date", "event_type"], False),
    ("distress_spells", jobs.distress_spells, spells.DISTRESS_SPELLS_SQL, ["ticker", "start_year"], False),
    ("event_survival", jobs.event_survival, spells.EVENT_SURVIVAL_SQL, ["zone", "years_since_entry"], False),
    ("label_matches", jobs.label_matches, labels.LABEL_MATCHES_SQL, ["statement", "line_item", "core_label"], False),
    ("vendor_reconciliation", jobs.vendor_reconciliation, vendors.VENDOR_RECONCILIATION_SQL,
     ["ticker", "statement", "line_item", "period_month"], False),
    ("two_vendor_refresh", refresh.two_vendor_refresh, refresh.TWO_VENDOR_REFRESH_SQL, ["ticker", "year"], False),
    ("restatement_impact", refresh.restatement_impact, refresh.RESTATEMENT_IMPACT_SQL, ["ticker", "year"], False),
    ("score_drivers", jobs.score_drivers, outlook.SCORE_DRIVERS_SQL, ["ticker", "ratio"], False),
    ("zone_outlook", jobs.zone_outlook, outlook.ZONE_OUTLOOK_SQL, ["zone", "years_ahead", "to_zone"], False),
    ("peer_companies", jobs.peer_companies, peers.CLOSEST_PEERS_SQL, ["ticker", "rank"], False),
    ("zone_upgrade_targets", jobs.zone_upgrade_targets, altman.ZONE_UPGRADE_TARGETS_SQL, ["ticker", "metric"], False),
    ("sector_adjusted_scores", jobs.sector_adjusted_scores, altman.SECTOR_ADJUSTED_SCORES_SQL, ["ticker", "year"], False),
    ("point_in_time_scores", jobs.point_in_time_scores, history.POINT_IN_TIME_SCORES_SQL, ["as_of", "ticker"], False),
    ("market_zone_crossings", crossings.market_zone_crossings, crossings.MARKET_ZONE_CROSSINGS_SQL, ["quote_id"], False),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,key,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, folder, name, job, sql, key, ordered):
    tables = os.path.join(data_root(), folder)
    got = job(spark, tables).toPandas()
    expected = duck(tables, sql)
    assert_frames_match(got, expected, key, ordered=ordered)
