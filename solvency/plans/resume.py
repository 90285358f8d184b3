"""The base-table refresh in loads that can stop at any point and go on later.

Each call applies, in one Spark job, every fetch run that no earlier call in the
same work folder applied, and every run that has grown since: a run can land in
pieces. Their lines reduce to a partial period matrix (the current delivery of each
core fact in those runs), which is written with the runs it covers and their sizes
and committed by one marker. A stop before the marker leaves an attempt nobody
reads, and the next call applies the same runs again.

Partial matrices merge by max over ``(fetched_at, line_id)``, so neither the order of
the runs nor applying one twice changes the result. Once no run is left, the new
loads and the quotes that changed are merged into the maintained base tables, which
write only the buckets of the companies concerned; the result equals one uninterrupted
``statement_refresh`` over all lines. A call that finds nothing new writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.operators import ingest, upsert
from solvency.plans.maintained import MaintainedTables, newest_quotes
from solvency.plans.refresh import stored_tables
from solvency.sources.commits import CommitLog
from solvency.sources.tables import new_run_dir, read_table, table_path, write_and_reload, write_table


def _loads(spark: SparkSession, work_dir: str) -> tuple[CommitLog, list]:
    """The log of loads and the folders of those committed, oldest first."""
    log = CommitLog(spark, f"{work_dir}/loads")
    return log, [folder for _, folder in sorted(log.committed().items())]


def _read_loads(spark: SparkSession, loads: list, name: str) -> DataFrame:
    return spark.read.parquet(*[table_path(folder, name) for folder in loads])


def apply_runs(spark: SparkSession, lines: DataFrame, work_dir: str, max_runs: int | None = None) -> bool:
    """Apply the fetch runs that hold lines not applied yet; True when none is left.

    ``max_runs`` applies only that many, least ``batch_id`` first.
    """
    log, loads = _loads(spark, work_dir)
    runs = lines.groupBy("batch_id").agg(F.count("line_id").alias("lines"))
    if loads:
        applied = _read_loads(spark, loads, "runs").groupBy("batch_id").agg(F.max("lines").alias("applied"))
        runs = runs.join(applied, "batch_id", "left").where("applied IS NULL OR lines > applied").select("batch_id", "lines")
    pending = runs.count()
    if not pending:
        return True
    if max_runs is not None:
        runs = runs.orderBy("batch_id").limit(max_runs)
    unit = f"load-{len(loads):09d}"
    attempt = log.new_attempt(unit)
    runs = write_and_reload(runs, attempt, "runs")
    chosen = lines.join(runs.select("batch_id"), "batch_id", "left_semi").select(*lines.columns)
    write_table(ingest.period_matrix(ingest.accepted_lines(chosen)), attempt, "period_matrix")
    write_table(ingest.ingest_rejects(chosen), attempt, "ingest_rejects")
    log.commit(unit, attempt)
    return max_runs is None or pending <= max_runs


def _content_mark(tables: dict) -> str:
    """A short name for what the tables hold, whatever the order of their rows."""
    marks = [t.select(F.xxhash64(F.lit(name), *t.columns).cast("decimal(38,0)").alias("mark")) for name, t in tables.items()]
    total = reduce(DataFrame.union, marks).agg(F.coalesce(F.sum("mark"), F.lit(0)), F.count("mark")).first()
    return f"{int(total[0]) % (1 << 64):016x}-{total[1]}"


def finish(spark: SparkSession, quotes: DataFrame, stored: dict, work_dir: str) -> dict:
    """The refreshed tables, after merging the loads and quotes they do not hold yet.

    Other stored tables than before start over from them, with all loads.
    """
    _, loads = _loads(spark, work_dir)
    kept = MaintainedTables(spark, f"{work_dir}/tables-{_content_mark(stored)}", stored)
    # Units are named loaded-<loads>-<change>.
    last = kept.store.last_unit()
    merged, changes = (0, 0) if last == "base" else (int(x) for x in last.split("-")[1:])
    if loads[merged:]:
        matrix = _read_loads(spark, loads[merged:], "period_matrix")
    else:
        matrix = kept.read("period_matrix").limit(0)
    known = kept.read("newest_quotes").withColumnRenamed("quote", "known")
    newer = newest_quotes(quotes).join(known, "ticker", "left").where("NOT quote <=> known").select("ticker", "quote")
    kept.apply(f"loaded-{len(loads):09d}-{changes + 1:09d}", matrix, newer)
    return kept.tables()


def run_resumable_refresh(spark: SparkSession, tables_dir: str, work_dir: str,
                          max_runs: int | None = None) -> dict | None:
    """Apply pending runs and, when none is left, return the refreshed tables; else None."""
    lines = read_table(spark, tables_dir, "statement_lines")
    if not apply_runs(spark, lines, work_dir, max_runs):
        return None
    return finish(spark, read_table(spark, tables_dir, "quotes"), stored_tables(spark, tables_dir), work_dir)


def statement_refresh_resume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The combined refreshed panel; goes on where an earlier call in ``work_dir`` stopped."""
    work = work_dir or new_run_dir(spark, "statement_refresh_resume")
    return upsert.combine_base_tables(run_resumable_refresh(spark, tables_dir, work))
