"""Resumed and streamed refreshes end where one uninterrupted refresh ends."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import assert_frames_match, duck
from solvency.operators import upsert
from solvency.plans import jobs, pipeline, refresh, resume
from solvency.sources.commits import CommitLog
from solvency.sources.tables import read_table, table_path
from solvency.streaming import refresh as streams

KEY = ["ticker", "year"]


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def expected(tables):
    return duck(tables, refresh.STATEMENT_REFRESH_SQL)


def runs_applied(spark, work) -> list:
    folders = CommitLog(spark, f"{work}/loads").committed().values()
    return [r.batch_id for f in folders for r in spark.read.parquet(table_path(f, "runs")).collect()]


def test_resume_after_stops_and_a_broken_attempt(spark, tables, expected):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert resume.run_resumable_refresh(spark, tables, work, max_runs=40) is None
    assert len(runs_applied(spark, work)) == 40
    # An attempt that stopped before its marker is ignored and redone.
    broken = CommitLog(spark, f"{work}/loads").new_attempt("load-000000001")
    spark.range(1).write.parquet(broken)
    assert resume.run_resumable_refresh(spark, tables, work, max_runs=100) is None
    assert len(runs_applied(spark, work)) == len(set(runs_applied(spark, work))) == 140
    for _ in range(2):
        assert_frames_match(resume.statement_refresh_resume(spark, tables, work).toPandas(), expected, KEY)


def test_runs_landed_after_a_finished_refresh_are_applied(spark, tables, expected):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, quotes = (read_table(spark, tables, n) for n in ("statement_lines", "quotes"))
    stored = refresh.stored_tables(spark, tables)
    assert resume.apply_runs(spark, lines.where("batch_id % 3 = 0"), work)
    early = upsert.combine_base_tables(resume.finish(spark, quotes, stored, work)).toPandas()
    assert resume.apply_runs(spark, lines, work)
    late = upsert.combine_base_tables(resume.finish(spark, quotes, stored, work)).toPandas()
    assert_frames_match(late, expected, KEY)
    assert len(early) < len(late)


def test_runs_that_land_in_pieces_lose_no_line(spark, tables, expected):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, quotes = (read_table(spark, tables, n) for n in ("statement_lines", "quotes"))
    stored = refresh.stored_tables(spark, tables)
    # Most runs have lines in both halves of the file.
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    halves = [lines.where(F.col("line_id") % 2 == 0).where(F.col("line_id") <= middle), lines]
    assert halves[0].join(halves[1].where(F.col("line_id") % 2 == 1), "batch_id", "left_semi").count() > 0
    for landed in halves:
        assert resume.apply_runs(spark, landed, work)
        refreshed = resume.finish(spark, quotes, stored, work)
    assert_frames_match(upsert.combine_base_tables(refreshed).toPandas(), expected, KEY)


def _files(folder: str) -> set:
    return {os.path.join(path, f) for path, _, files in os.walk(folder) for f in files}


def test_new_quotes_alone_count_and_nothing_new_writes_nothing(spark, tables, expected):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, quotes = (read_table(spark, tables, n) for n in ("statement_lines", "quotes"))
    stored = refresh.stored_tables(spark, tables)
    newest = quotes.agg(F.max("quoted_at")).first()[0]
    ticker = expected.ticker[expected.market_cap > 0].iloc[0]
    # A made-up quote, newer than all others.
    news = quotes.limit(1).withColumns({
        "quote_id": F.lit(10 ** 12), "ticker": F.lit(ticker), "quoted_at": F.lit(newest) + F.expr("INTERVAL 1 DAY"), "market_cap": F.lit(5.0)})
    assert resume.apply_runs(spark, lines, work)
    resume.finish(spark, quotes, stored, work)
    before = _files(work)
    assert resume.apply_runs(spark, lines, work)
    resume.finish(spark, quotes, stored, work)
    assert _files(work) == before
    found = upsert.combine_base_tables(resume.finish(spark, quotes.unionByName(news), stored, work)).toPandas()
    landed = {r.year for r in jobs.statement_panel(spark, tables).where(F.col("ticker") == ticker).collect()}
    changed = expected.copy()
    changed.loc[(changed.ticker == ticker) & changed.year.isin(landed), "market_cap"] = 5.0
    assert_frames_match(found, changed, KEY)
    # One company's quote rewrites one bucket of each table.
    written = {os.path.dirname(f) for f in _files(work) - before if "_bucket=" in f}
    assert len({os.path.basename(f) for f in written}) == 1
    # Other stored tables start over from them, with all loads.
    emptied = {name: table.limit(0) for name, table in stored.items()}
    assert upsert.combine_base_tables(resume.finish(spark, quotes, emptied, work)).count() == jobs.statement_panel(spark, tables).count()


def _landing(spark, tables, pieces: int) -> tuple:
    """Split lines and quotes into several landed files, in arrival order."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, tables, "statement_lines")
    quotes = read_table(spark, tables, "quotes")
    bounds = lines.approxQuantile("batch_id", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(pieces):
        part = lines.where((F.col("batch_id") > edges[i]) & (F.col("batch_id") <= edges[i + 1]))
        part.coalesce(1).write.parquet(f"{root}/lines/part-{i:03d}")
        quotes.where(F.col("quote_id") % pieces == i).coalesce(1).write.parquet(f"{root}/quotes/part-{i:03d}")
    return root, [f"{root}/lines/part-{i:03d}" for i in range(pieces)], [f"{root}/quotes/part-{i:03d}" for i in range(pieces)]


def test_stream_over_many_arrivals_and_a_restart(spark, tables, expected):
    root, line_parts, quote_parts = _landing(spark, tables, 4)
    stored = {n: read_table(spark, tables, n) for n in upsert.BASE_TABLES}
    lines_dir, quotes_dir = f"{root}/lines_in", f"{root}/quotes_in"
    os.makedirs(lines_dir)
    os.makedirs(quotes_dir)

    def land(i):
        for src, dst in ((line_parts[i], lines_dir), (quote_parts[i], quotes_dir)):
            name = next(f for f in os.listdir(src) if f.endswith(".parquet"))
            os.link(os.path.join(src, name), os.path.join(dst, f"arrival-{i:03d}.parquet"))

    work = f"{root}/work"
    land(0)
    land(1)
    streams.run_streaming_refresh(spark, lines_dir, quotes_dir, stored, work, files_per_trigger=1)
    land(2)
    land(3)
    # A second run restarts from the checkpoint and reads only the new files.
    state = streams.run_streaming_refresh(spark, lines_dir, quotes_dir, stored, work, files_per_trigger=1)
    assert len([u for u in CommitLog(spark, f"{work}/epochs").committed() if u.startswith("epoch-")]) >= 4
    out = upsert.combine_base_tables(state.tables())
    assert_frames_match(out.toPandas(), expected, KEY)
    rejects = spark.read.parquet(f"{work}/ingest_rejects").toPandas()
    exp_rejects = duck(tables, "SELECT count(DISTINCT line_id) AS n FROM statement_lines WHERE ticker IS NULL "
                               "OR regexp_matches(ticker, '^\\s*$') OR period_end IS NULL "
                               "OR NOT regexp_matches(period_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                               "OR try_strptime(period_end, '%Y-%m-%d') IS NULL")
    assert len(rejects) == int(exp_rejects.n[0])


def test_quote_stream_and_alerts(spark, tables):
    latest = streams.quote_stream_latest(spark, tables).toPandas()
    from solvency.operators import ingest

    assert_frames_match(latest, duck(tables, ingest.LATEST_QUOTES_SQL), ["ticker"])
    alerts = streams.decline_alerts(spark, tables).toPandas()
    assert_frames_match(alerts, duck(tables, refresh.DECLINE_ALERTS_SQL), ["ticker"])


def test_written_tables_are_snapshots(spark, tables):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = refresh.run_statement_refresh(spark, tables, tables, work)
    rerun = refresh.run_statement_refresh(spark, tables, work, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in upsert.BASE_TABLES:
        a = out[name].toPandas()
        b = rerun[name].toPandas()
        assert_frames_match(b, a, KEY)
    assert os.path.exists(table_path(work, "ingest_rejects"))


def test_first_run_and_stages_started_alone(spark, tables):
    landed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("statement_lines", "quotes", "scenarios"):
        read_table(spark, tables, name).write.parquet(table_path(landed, name))
    out = f"{landed}/run"
    run = pipeline.run_scoring(spark, landed, landed, out)
    panel = jobs.statement_panel(spark, tables)
    assert run["income_statement"].count() == panel.count() > 0
    # The stress stage started from the run folder gives the run's own result.
    alone = jobs.stress_refresh(spark, out).toPandas()
    assert_frames_match(alone, run["stress_results"].toPandas(), ["ticker", "scenario"])
    assert pipeline.first_run(spark, landed).count() == run["z_scores"].count()
