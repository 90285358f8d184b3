"""A log of every alert: when a company's score trend turned Declining, and when that ended.

Lines and quotes are read as streams. What arrives is kept per company and day of
fetching, so a row that lands late still counts on its own day: the alerts of its
company are worked out anew, which can add, move or remove some. Only the buckets of
companies with arrivals are written, and each arrival counts once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.config import CORE_LABELS
from solvency.operators import history, ingest
from solvency.schemas import QUOTES, STATEMENT_LINES
from solvency.sources.buckets import BucketedTables
from solvency.sources.tables import new_run_dir, table_path
from solvency.streaming.refresh import line_arrivals, merged_arrivals, quote_arrivals, read_stream

ALERTS = "ticker string, raised_on date, withdrawn_on date, year int, z_score double, change double"


def alert_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """All alerts so far. A call with the ``work_dir`` of an earlier one reads only what landed since."""
    work = work_dir or new_run_dir(spark, "alert_history")
    lines, quotes = (
        read_stream(spark, schema, table_path(tables_dir, name))
        for name, schema in (("statement_lines", STATEMENT_LINES), ("quotes", QUOTES)))
    arrivals = line_arrivals(lines, F.to_date("fetched_at").alias("day")).unionByName(
        quote_arrivals(quotes, F.to_date("received_at").alias("day")))
    columns = ["has_income", *[lab.column for lab in CORE_LABELS]]

    def kinds(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (merged.where("kind = 'line'").select(*ingest.PERIOD_KEY, "day", *columns),
                merged.where("kind = 'quote'").select("ticker", "day", "quote"))

    empty = merged_arrivals(
        line_arrivals(spark.createDataFrame([], STATEMENT_LINES), F.to_date("fetched_at").alias("day")).unionByName(
            quote_arrivals(spark.createDataFrame([], QUOTES), F.to_date("received_at").alias("day"))), "day")
    matrix, newest = kinds(empty)
    store = BucketedTables(spark, f"{work}/epochs", {
        "matrix": matrix.schema, "quotes": newest.schema, "alerts": spark.createDataFrame([], ALERTS).schema})

    def apply(batch: DataFrame, epoch_id: int) -> None:
        unit = f"epoch-{epoch_id:012d}"
        if unit in store.log.committed():
            return
        merged = merged_arrivals(batch, "day").persist()
        matrix, newest = kinds(merged)
        change = store.change(unit, merged)
        if change.touched:
            matrix = change.write("matrix", change.old("matrix").unionByName(matrix).groupBy(*ingest.PERIOD_KEY, "day").agg(
                *[F.max(c).alias(c) for c in columns]))
            newest = change.write("quotes", change.old("quotes").unionByName(newest).groupBy("ticker", "day").agg(
                F.max("quote").alias("quote")))
            change.write("alerts", history.declining_alerts(matrix, newest))
            change.commit()
        merged.unpersist()

    (
        arrivals.writeStream.option("checkpointLocation", f"{work}/checkpoints").foreachBatch(apply)
        .trigger(availableNow=True).start().awaitTermination()
    )
    return store.read("alerts")
