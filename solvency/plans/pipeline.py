"""The whole scoring run, stage by stage, each stage written for the next.

Stages: refresh the base tables from landed lines and quotes, then write
z_scores, composite_scores and stress_results over the refreshed tables. Each
scoring stage reads only tables, so it can also start from tables an earlier
run wrote. Scores are relative to all scored rows, so the whole composite
table is recomputed after every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.config import AS_CODED, DEFAULT_STRESS, CompositeProfile, StressConfig
from solvency.functions import scores
from solvency.operators import altman, composite, stress
from solvency.plans.refresh import run_statement_refresh
from solvency.sources.tables import new_run_dir, read_table, write_and_reload


def score_tables(spark: SparkSession, tables_dir: str, scenarios: DataFrame, out_dir: str,
                 profile: CompositeProfile = AS_CODED, config: StressConfig = DEFAULT_STRESS) -> dict:
    """Write z_scores, composite_scores and stress_results for the base tables in ``tables_dir``."""
    income, balance, cash, market = (
        read_table(spark, tables_dir, n) for n in ("income_statement", "balance_sheet", "cash_flow", "market_data")
    )
    z = write_and_reload(altman.zscore_table(income, balance, market), out_dir, "z_scores")
    metrics = composite.extended_metrics(income, balance, cash, z)
    composite_rows = write_and_reload(composite.composite_scores(metrics, profile), out_dir, "composite_scores")
    base = stress.stress_base(income, balance, market, composite_rows)
    results = stress.stress_summary(base, stress.scenario_rows(scenarios), config).select(
        *stress.STRESS_RESULT_COLUMNS
    )
    stressed = write_and_reload(results, out_dir, "stress_results")
    return {"z_scores": z, "composite_scores": composite_rows, "stress_results": stressed}


def run_scoring(spark: SparkSession, lines_dir: str, stored_dir: str, out_dir: str) -> dict:
    """Refresh the stored tables from the landed lines, then score the refreshed tables."""
    refreshed = run_statement_refresh(spark, lines_dir, stored_dir, out_dir)
    # The run folder then holds all that a later stage reads when started alone.
    scenarios = write_and_reload(read_table(spark, lines_dir, "scenarios"), out_dir, "scenarios")
    scored = score_tables(spark, out_dir, scenarios, out_dir)
    return {**refreshed, **scored}


def first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run into an empty store: load, score and stress every landed company."""
    out = new_run_dir(spark, "first_run")
    run = run_scoring(spark, tables_dir, f"{out}/no-earlier-tables", out)
    return (
        run["z_scores"].select("ticker", "year", "z_score", "zone")
        .join(run["composite_scores"].select("ticker", "year", "composite_score", "distress_probability"), ["ticker", "year"])
        .withColumn("risk_band", scores.risk_band(F.col("distress_probability")))
    )


def scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run over one folder of tables; returns the written composite scores."""
    out = new_run_dir(spark, "scoring_run")
    return run_scoring(spark, tables_dir, tables_dir, out)["composite_scores"]
