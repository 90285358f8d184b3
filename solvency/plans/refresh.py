"""The base-table refresh: landed lines and quotes merged into the stored tables.

One run reads the lines and quotes with declared schemas, writes the rejected
lines, builds the company-year panel once (written, so the four upserts scan
it instead of re-aggregating the lines), upserts each base table on
``(ticker, year)`` and writes the four refreshed tables into its run folder.
Running again on its own output with the same lines changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.operators import altman, composite, ingest, upsert, vendors
from solvency.sources.tables import new_run_dir, read_or_empty, read_table, write_and_reload, write_table

BASE_TABLES = upsert.BASE_TABLES


def refresh_tables(spark: SparkSession, lines: DataFrame, quotes: DataFrame, stored: dict,
                   out_dir: str) -> dict:
    """Write rejects and the four refreshed tables to ``out_dir``; return scans of them.

    ``lines`` are landed lines, or matrices in that form.
    """
    write_table(ingest.ingest_rejects(lines), out_dir, "ingest_rejects")
    return merge_panel(spark, ingest.build_panel(lines, quotes), stored, out_dir)


def merge_panel(spark: SparkSession, panel: DataFrame, stored: dict, out_dir: str) -> dict:
    """Write the stored tables with the rows of ``panel`` merged in; return scans of them."""
    panel = write_and_reload(panel, f"{out_dir}/_staging", "statement_panel")
    refreshed = upsert.refresh_base_tables(stored, panel)
    for name in BASE_TABLES:
        write_table(refreshed[name], out_dir, name)
    return {name: read_table(spark, out_dir, name) for name in BASE_TABLES}


def stored_tables(spark: SparkSession, tables_dir: str) -> dict:
    """The stored base tables; those a first load has yet to create are empty."""
    return {name: read_or_empty(spark, tables_dir, name) for name in BASE_TABLES}


def run_statement_refresh(spark: SparkSession, lines_dir: str, stored_dir: str, out_dir: str) -> dict:
    """Refresh the tables stored in ``stored_dir`` from the lines and quotes in ``lines_dir``."""
    lines = read_table(spark, lines_dir, "statement_lines")
    quotes = read_table(spark, lines_dir, "quotes")
    return refresh_tables(spark, lines, quotes, stored_tables(spark, stored_dir), out_dir)


def statement_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the four base tables; return the combined refreshed panel."""
    out = new_run_dir(spark, "statement_refresh")
    return upsert.combine_base_tables(run_statement_refresh(spark, tables_dir, tables_dir, out))


def matrix_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the four base tables from statement matrices; return the combined refreshed panel."""
    lines = ingest.matrix_lines(read_table(spark, tables_dir, "statement_matrices"))
    tables = refresh_tables(spark, lines, read_table(spark, tables_dir, "quotes"), stored_tables(spark, tables_dir),
                            new_run_dir(spark, "matrix_refresh"))
    return upsert.combine_base_tables(tables)


def two_vendor_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the four base tables from both vendors' statements, each filling the other's gaps."""
    lines = read_table(spark, tables_dir, "statement_lines")
    cells = ingest.matrix_lines(read_table(spark, tables_dir, "statement_matrices"))
    out = new_run_dir(spark, "two_vendor_refresh")
    write_table(ingest.ingest_rejects(lines), out, "ingest_rejects")
    write_table(ingest.ingest_rejects(cells), out, "matrix_rejects")
    quotes = ingest.latest_quotes(read_table(spark, tables_dir, "quotes"))
    panel = ingest.statement_panel(vendors.pooled_matrix(lines, cells), quotes)
    return upsert.combine_base_tables(merge_panel(spark, panel, stored_tables(spark, tables_dir), out))


def zone_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-years whose zone changes when the landed lines are merged in."""
    from solvency.operators.altman import zscore_table

    stored = stored_tables(spark, tables_dir)
    refreshed = run_statement_refresh(spark, tables_dir, tables_dir, new_run_dir(spark, "zone_revisions"))
    old = zscore_table(stored["income_statement"], stored["balance_sheet"], stored["market_data"])
    new = zscore_table(refreshed["income_statement"], refreshed["balance_sheet"], refreshed["market_data"])
    return (
        old.select("ticker", "year", old["z_score"].alias("old_z"), old["zone"].alias("old_zone"))
        .join(new.select("ticker", "year", new["z_score"].alias("new_z"), new["zone"].alias("new_zone")),
              ["ticker", "year"])
        .where("old_zone <> new_zone")
        .select("ticker", "year", "old_z", "new_z", "old_zone", "new_zone")
    )


def restated_keys(before: dict, after: dict, names: tuple = ("income_statement", "balance_sheet", "cash_flow")) -> DataFrame:
    """``(ticker, year)`` of rows whose figures differ between two sets of base tables."""
    rows = None
    for name in names:
        for tables in (before, after):
            figures = F.array(*[c for c in tables[name].columns if c not in ("ticker", "year")])
            side = tables[name].select("ticker", "year", F.lit(name).alias("table"), figures.alias("figures"))
            rows = side if rows is None else rows.union(side)
    return (
        rows.groupBy("ticker", "year", "table")
        .agg(F.count("figures").alias("sides"), F.min("figures").alias("low"), F.max("figures").alias("high"))
        .where("sides = 1 OR low <> high").select("ticker", "year").distinct()
    )


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the landed statement lines move each company-year's scores."""
    before = stored_tables(spark, tables_dir)
    matrix = ingest.period_matrix(ingest.accepted_lines(read_table(spark, tables_dir, "statement_lines")))
    no_quotes = spark.createDataFrame([], "ticker string, market_cap double")
    panel = write_and_reload(
        ingest.statement_panel(matrix, no_quotes), new_run_dir(spark, "restatement_impact"), "statement_panel")
    # Market values stay as stored, so that quotes move nothing.
    after = upsert.refresh_base_tables(before, panel) | {"market_data": before["market_data"]}
    sides = []
    for tables, side in ((before, "old"), (after, "new")):
        z = altman.zscore_table(tables["income_statement"], tables["balance_sheet"], tables["market_data"])
        metrics = composite.company_metrics(*(tables[n] for n in ("income_statement", "balance_sheet", "cash_flow", "market_data")))
        scored = composite.composite_scores(metrics).select("ticker", "year", F.col("composite_score").alias(f"{side}_composite"))
        sides.append(z.select("ticker", "year", F.col("z_score").alias(f"{side}_z")).join(scored, ["ticker", "year"], "left"))
    restated = restated_keys(before, after).withColumn("restated", F.lit(True))
    return (
        sides[0].join(sides[1], ["ticker", "year"], "full").join(restated, ["ticker", "year"], "left")
        .select("ticker", "year", F.coalesce("restated", F.lit(False)).alias("restated"), "old_z", "new_z",
                (F.col("new_z") - F.col("old_z")).alias("z_change"), "old_composite", "new_composite",
                (F.col("new_composite") - F.col("old_composite")).alias("composite_change"))
    )


def _refreshed_sql() -> str:
    """CTEs r_income_statement .. r_market_data: the stored tables after the refresh."""
    from solvency.operators.ingest import STATEMENT_PANEL_SQL
    from solvency.schemas import BASE_TABLE_COLUMNS

    parts = [f"p AS ({STATEMENT_PANEL_SQL})"]
    for name, cols in BASE_TABLE_COLUMNS.items():
        c = ", ".join(cols)
        parts.append(
            f"r_{name} AS (SELECT ticker, year, {c} FROM {name} s WHERE NOT EXISTS "
            f"(SELECT 1 FROM p WHERE p.ticker = s.ticker AND p.year = s.year) "
            f"UNION ALL SELECT ticker, year, {c} FROM p)"
        )
    return "WITH " + ",\n".join(parts)


def _statement_refresh_sql() -> str:
    from solvency.schemas import BASE_TABLE_COLUMNS, PANEL_COLUMNS

    keys = " UNION ".join(f"SELECT ticker, year FROM r_{n}" for n in BASE_TABLE_COLUMNS)
    alias = {"income_statement": "i", "balance_sheet": "b", "cash_flow": "c", "market_data": "m"}
    owner = {c: alias[n] for n, cols in BASE_TABLE_COLUMNS.items() for c in cols}
    select = ", ".join(f"{owner[c]}.{c}" for c in PANEL_COLUMNS)
    joins = " ".join(
        f"LEFT JOIN r_{n} {a} ON {a}.ticker = k.ticker AND {a}.year = k.year" for n, a in alias.items()
    )
    return f"""{_refreshed_sql()},
k AS ({keys})
SELECT k.ticker, k.year, {select} FROM k {joins}
"""


def _zone_revisions_sql() -> str:
    from solvency.operators.altman import zscore_table_sql

    return f"""{_refreshed_sql()},
o AS ({zscore_table_sql()}),
n AS ({zscore_table_sql("r_income_statement", "r_balance_sheet", "r_market_data")})
SELECT o.ticker, o.year, o.z_score AS old_z, n.z_score AS new_z, o.zone AS old_zone, n.zone AS new_zone
FROM o JOIN n ON o.ticker = n.ticker AND o.year = n.year
WHERE o.zone <> n.zone
"""


def _scoring_run_sql() -> str:
    from solvency.config import AS_CODED
    from solvency.operators.composite import composite_sql

    body = composite_sql(AS_CODED, "r_income_statement", "r_balance_sheet", "r_cash_flow", "r_market_data")
    return f"""{_refreshed_sql()},
out AS ({body})
SELECT * FROM out
"""


def _decline_alerts_sql() -> str:
    from solvency.operators.altman import zscore_table_sql, zscore_trend_sql

    trend = zscore_trend_sql(zscore_table_sql("r_income_statement", "r_balance_sheet", "r_market_data"))
    return f"""{_refreshed_sql()},
t AS ({trend})
SELECT ticker, year, z_score, zone, previous_year, change FROM t WHERE trend = 'Declining'
"""


def _restatement_impact_sql() -> str:
    from solvency.config import AS_CODED
    from solvency.operators.composite import composite_sql
    from solvency.schemas import BASE_TABLE_COLUMNS

    after = ("r_income_statement", "r_balance_sheet", "market_data")
    changed = " UNION ".join(
        f"SELECT ticker, year FROM (((FROM {n}) EXCEPT (FROM r_{n})) UNION ALL ((FROM r_{n}) EXCEPT (FROM {n})))"
        for n in BASE_TABLE_COLUMNS if n != "market_data")
    return f"""{_refreshed_sql()},
o AS ({altman.zscore_table_sql()}), n AS ({altman.zscore_table_sql(*after)}),
oc AS ({composite_sql(AS_CODED)}),
nc AS ({composite_sql(AS_CODED, "r_income_statement", "r_balance_sheet", "r_cash_flow", "market_data")}),
changed AS ({changed})
SELECT ticker, year, (ticker, year) IN (SELECT (ticker, year) FROM changed) AS restated,
  o.z_score AS old_z, n.z_score AS new_z, n.z_score - o.z_score AS z_change,
  oc.composite_score AS old_composite, nc.composite_score AS new_composite,
  nc.composite_score - oc.composite_score AS composite_change
FROM o FULL JOIN n USING (ticker, year) LEFT JOIN oc USING (ticker, year) LEFT JOIN nc USING (ticker, year)
"""


# DuckDB statements of the refresh queries, used as value oracles in tests.
STATEMENT_REFRESH_SQL = _statement_refresh_sql()
# The same statement over other statements in the form of landed lines.
MATRIX_REFRESH_SQL = f"WITH statement_lines AS ({ingest.MATRIX_LINES_SQL}) SELECT * FROM ({STATEMENT_REFRESH_SQL})"
TWO_VENDOR_REFRESH_SQL = f"""
WITH pooled AS MATERIALIZED ({vendors.POOLED_LINES_SQL}), statement_lines AS (FROM pooled)
SELECT * FROM ({STATEMENT_REFRESH_SQL})
"""
ZONE_REVISIONS_SQL = _zone_revisions_sql()
SCORING_RUN_SQL = _scoring_run_sql()
DECLINE_ALERTS_SQL = _decline_alerts_sql()
RESTATEMENT_IMPACT_SQL = _restatement_impact_sql()
