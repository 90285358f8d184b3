"""Keep the base tables current while statement lines and quotes arrive as streams.

Both streams are read with declared schemas and unioned into one stream of
arrivals. Each micro-batch is reduced to the current delivery of every core figure
and the newest quote of every company in it, and merged into the maintained tables
(``plans.maintained``), which write only the buckets of the companies it concerns.
All merging is by maximum over what those tables hold, so the streams need no state
of their own, however late a line can be restated.

Each epoch is committed with a marker; a re-run of an epoch after a restart finds
the marker and does nothing, so the tables see every arrival exactly once. Rejected
lines stream into a quarantine table through an append-only file sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.config import CORE_LABELS
from solvency.operators import ingest, upsert
from solvency.plans.maintained import MaintainedTables, as_latest_quotes, merged_quotes, newest_quotes
from solvency.plans.refresh import stored_tables
from solvency.schemas import QUOTES, STATEMENT_LINES
from solvency.sources.buckets import BucketedTables
from solvency.sources.tables import new_run_dir, table_path

_QUOTE = "struct<quoted_at:timestamp_ntz,quote_id:bigint,market_cap:double>"
_CURRENT = "struct<fetched_at:timestamp_ntz,line_id:bigint,value:string>"


def line_arrivals(lines: DataFrame, *also: Column) -> DataFrame:
    """Core figures of landed lines, in the form that ``merged_arrivals`` reduces."""
    # Detail lines are not scored by any job.
    accepted = ingest.accepted_lines(lines).where(
        (F.col("statement") == "income") | F.col("line_item").isin([lab.line_item for lab in CORE_LABELS]))
    cols = [F.lit("line").alias("kind"), "ticker", "period_end",
            (F.col("statement") == "income").alias("has_income")]
    for lab in CORE_LABELS:
        hit = (F.col("statement") == lab.statement) & (F.col("line_item") == lab.line_item)
        cols.append(F.when(hit, F.struct("fetched_at", "line_id", "value")).alias(lab.column))
    return accepted.select(*cols, *also, F.lit(None).cast(_QUOTE).alias("quote"))


def quote_arrivals(quotes: DataFrame, *also: Column) -> DataFrame:
    return quotes.select(
        F.lit("quote").alias("kind"), "ticker", F.lit(None).cast("date").alias("period_end"),
        F.lit(None).cast("boolean").alias("has_income"),
        *[F.lit(None).cast(_CURRENT).alias(lab.column) for lab in CORE_LABELS],
        F.struct("quoted_at", "quote_id", "market_cap").alias("quote"), *also,
    )


def merged_arrivals(arrivals: DataFrame, *also: str) -> DataFrame:
    """One row per period or company that arrived, with its current figures or newest quote.

    Columns named in ``also`` extend the key.
    """
    return arrivals.groupBy("kind", "ticker", "period_end", *also).agg(
        F.max("has_income").alias("has_income"),
        *[F.max(lab.column).alias(lab.column) for lab in CORE_LABELS],
        F.max("quote").alias("quote"),
    )


def read_stream(spark: SparkSession, schema, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """A file stream over ``path``: a landing folder, or one file inside its folder."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_streaming_refresh(spark: SparkSession, lines_path: str, quotes_path: str, stored: dict,
                          work_dir: str, files_per_trigger: int = 1000, with_alerts: bool = False) -> MaintainedTables:
    """Run both streams until every landed file is read; restartable from ``work_dir``."""
    state = MaintainedTables(spark, f"{work_dir}/epochs", stored, with_trends=with_alerts)

    def apply(arrivals: DataFrame, epoch_id: int) -> None:
        merged = merged_arrivals(arrivals).persist()
        state.apply(f"epoch-{epoch_id:012d}", merged.where("kind = 'line'").drop("kind", "quote"),
                    merged.where("kind = 'quote'").select("ticker", "quote"))
        merged.unpersist()

    lines = read_stream(spark, STATEMENT_LINES, lines_path, files_per_trigger)
    quotes = read_stream(spark, QUOTES, quotes_path, files_per_trigger)
    upserts = (
        line_arrivals(lines).unionByName(quote_arrivals(quotes)).writeStream
        .option("checkpointLocation", f"{work_dir}/checkpoints/upserts")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    rejects = (
        ingest.classify_lines(lines).where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"]).select(*ingest.LINE_COLUMNS, "reason")
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoints/rejects")
        .option("path", f"{work_dir}/ingest_rejects")
        .trigger(availableNow=True)
        .start()
    )
    upserts.awaitTermination()
    rejects.awaitTermination()
    return state


def statement_stream_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed lines and quotes into the stored tables; the combined final panel.

    A call with the ``work_dir`` of an earlier one reads only what landed since.
    """
    work = work_dir or new_run_dir(spark, "statement_stream_upsert")
    state = run_streaming_refresh(
        spark, table_path(tables_dir, "statement_lines"), table_path(tables_dir, "quotes"),
        stored_tables(spark, tables_dir), work,
    )
    return upsert.combine_base_tables(state.tables())


def decline_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Companies whose Z-score trend is Declining after every arrival has been applied.

    A call with the ``work_dir`` of an earlier one reads only what landed since.
    """
    work = work_dir or new_run_dir(spark, "decline_alerts")
    state = run_streaming_refresh(
        spark, table_path(tables_dir, "statement_lines"), table_path(tables_dir, "quotes"),
        stored_tables(spark, tables_dir), work, with_alerts=True,
    )
    return state.read("trends").where(F.col("trend") == "Declining").select(
        "ticker", "year", "z_score", "zone", "previous_year", "change"
    )


def quote_stream_latest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Latest market cap per ticker from the quote stream.

    A call with the ``work_dir`` of an earlier one reads only what landed since.
    """
    work = work_dir or new_run_dir(spark, "quote_stream_latest")
    latest = BucketedTables(spark, f"{work}/epochs", {"newest_quotes": newest_quotes(spark.createDataFrame([], QUOTES)).schema})

    def apply(quotes: DataFrame, epoch_id: int) -> None:
        unit = f"epoch-{epoch_id:012d}"
        if unit in latest.log.committed():
            return
        newest = newest_quotes(quotes).persist()
        change = latest.change(unit, newest)
        if change.touched:
            change.write("newest_quotes", merged_quotes(change.old("newest_quotes"), newest))
            change.commit()
        newest.unpersist()

    (
        read_stream(spark, QUOTES, table_path(tables_dir, "quotes")).writeStream
        .option("checkpointLocation", f"{work}/checkpoints")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return as_latest_quotes(latest.read("newest_quotes"))
