"""Small helpers the training-data operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.sources.tables import new_run_dir, table_path


# Where staged tables lie, as long as they are in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one corpus table; only the columns used later are read."""
    return spark.read.parquet(table_path(tables_dir, name))


def staged(df: DataFrame, job: str, *parted_by: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and hand back a scan of it.

    Columns in ``parted_by`` become folders, so that a later filter on them reads its part only.

    This cuts the lineage, so a lost executor costs the running step only, and
    a result that several later steps use is computed once. Spark deletes the
    step's shuffle files once they are garbage to the driver, which is asked to
    look for it here, as a step can shuffle as much as the corpus holds.
    """
    path = new_run_dir(df.sparkSession, job)
    (df.write.partitionBy(*parted_by) if parted_by else df.write).parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Deletes what ``staged`` wrote for ``table``, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def without_equal_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """One of all rows with equal ``doc_id`` and ``text``, and apart from them the others.

    There are no others where ids are unique, which costs a look at the ids only.
    """
    ids = staged(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "equal-rows")
    if ids.isEmpty():
        return docs, None
    # Written down, as row numbers can differ when they are computed again.
    rows = staged(docs.join(ids, "doc_id", "left_semi").withColumn("_row", F.monotonically_increasing_id()), "equal-rows")
    firsts = rows.groupBy("doc_id", "text").agg(F.min("_row").alias("_row")).select("_row")
    first, others = (rows.join(firsts, "_row", how).select(docs.columns) for how in ("left_semi", "left_anti"))
    return docs.join(ids, "doc_id", "left_anti").unionByName(first), others


def learning_rows(doc_id: Column) -> Column:
    """True for the three quarters of documents that models may learn from."""
    return ~held_out(doc_id)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for measuring a model."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column in one array, and the row offsets.

    A null counts as an empty text. Nothing is decoded.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]
