"""Reading and writing the project's Parquet tables.

Tables live as ``<dir>/<name>.parquet``. Reads always apply the declared
schema. Writes never touch a path that a job may be reading: every run
writes into a fresh folder under the session's shared output root.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from solvency.schemas import TABLES

# Session setting naming the shared folder results are written under. When it
# is unset, results go below the cluster's checkpoint folder.
OUTPUT_ROOT_CONF = "solvency.output.root"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table, or an empty one if it was never written.

    A table that exists but cannot be read is still an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return read_table(spark, tables_dir, name)
    return spark.createDataFrame([], TABLES[name])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list:
    return [read_table(spark, tables_dir, n) for n in names]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). On a
    cluster an unset folder is an error: jobs must not fall back to a
    machine-local folder. A single-machine session, whose local disk is all
    the storage it has, gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("No shared checkpoint folder: set spark.checkpoint.dir for the cluster")
        root = tempfile.mkdtemp(prefix="solvency-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/solvency-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, tables_dir: str, name: str) -> None:
    """Write ``df`` as table ``name``; the target must not exist yet."""
    df.write.mode("errorifexists").parquet(table_path(tables_dir, name))


def write_and_reload(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Write a result table, then hand back a scan of it.

    Later stages read the written table rather than re-running the plan that
    produced it, which also cuts the lineage.
    """
    write_table(df, tables_dir, name)
    return df.sparkSession.read.schema(df.schema).parquet(table_path(tables_dir, name))
