"""Scores as of earlier dates, and zone crossings of streamed quotes."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from golden import base_tables
from solvency.operators import altman, history, ingest
from solvency.plans import jobs
from solvency.schemas import TABLES
from solvency.sources.tables import read_tables, write_table
from solvency.streaming.crossings import market_zone_crossings


@pytest.mark.parametrize("month_end", [date(2025, 2, 28), date(2025, 12, 31), date(2026, 12, 31)])
def test_point_in_time_scores_equal_a_load_of_what_had_landed(spark, month_end):
    tables = os.path.join(data_root(), "sf0.001")
    lines, quotes = read_tables(spark, tables, "statement_lines", "quotes")
    panel = ingest.build_panel(lines.where(F.to_date("fetched_at") <= F.lit(month_end)),
                               quotes.where(F.to_date("received_at") <= F.lit(month_end)))
    expected = altman.latest_per_ticker(altman.with_zscore(panel.where("total_assets > 0")))
    found = jobs.point_in_time_scores(spark, tables).where(F.col("as_of") == F.lit(month_end))
    columns = ("ticker", "year", "market_cap", "z_score", "zone")
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, expected.select(*columns).collect()))


def test_no_lines_give_no_scores(spark):
    empty = (spark.createDataFrame([], TABLES[n]) for n in ("statement_lines", "quotes"))
    assert history.point_in_time_scores(*empty).count() == 0


def quote(number: int, day: int, cap: float | None) -> tuple:
    return number, "A", datetime(2025, 1, day), datetime(2025, 2, number), cap, 1.0, None


def test_a_late_quote_corrects_crossings_after_a_restart(spark, tmp_path):
    store = str(tmp_path / "store")
    for name, table in base_tables(spark).items():
        write_table(table, store, name)
    landing = os.path.join(store, "quotes.parquet")

    def land(*rows: tuple) -> set:
        spark.createDataFrame(rows, TABLES["quotes"]).coalesce(1).write.mode("append").parquet(landing)
        return {(r.quote_id, r.from_zone, r.to_zone) for r in market_zone_crossings(spark, store, str(tmp_path / "work")).collect()}

    # A's other figures give 1.505; each 1000 of market value adds 1.0.
    assert land(quote(1, 1, 100.0), quote(2, 5, 1000.0), quote(3, 6, None), quote(4, 7, float("nan"))) == {
        (2, "Distress", "Grey")}
    assert land(quote(5, 3, 2000.0)) == {(5, "Distress", "Safe"), (2, "Safe", "Grey")}
    assert land(quote(6, 2, 1500.0), quote(7, 4, 1100.0)) == {(6, "Distress", "Safe"), (7, "Safe", "Grey")}
