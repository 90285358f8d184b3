"""Tables that a load changes only where its companies lie.

Rows are split into buckets by a hash of their ticker. A change reads and writes
the buckets of the companies it concerns; the others stay where an earlier change
wrote them. Each change goes to a fresh folder with a list of where every bucket
now lies, and counts once its marker exists (``CommitLog``). Overwriting a bucket in
place would lose its old rows if the job stopped between deleting and writing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solvency.sources.commits import CommitLog

# Buckets of a new set of tables. A bucket should hold some 100 MB.
BUCKETS = 16


class BucketedTables:
    """Tables with a ``ticker`` column under ``root``; ``schemas`` names them."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], buckets: int = BUCKETS):
        self.spark, self.schemas = spark, schemas
        self.log = CommitLog(spark, root)
        self.places: dict[tuple[str, int], str] = {}
        self.buckets = buckets
        if committed := self.log.committed():
            # Tables keep the number of buckets they began with.
            for row in spark.read.parquet(f"{committed[max(committed)]}/layout").collect():
                self.places[row.table, row.bucket], self.buckets = row.folder, row.buckets

    def last_unit(self) -> str | None:
        return max(self.log.committed(), default=None)

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table, or only the given buckets of it."""
        wanted = range(self.buckets) if buckets is None else buckets
        folders = [self.places[name, b] for b in wanted if (name, b) in self.places]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("ticker"), F.lit(self.buckets)).cast("int")

    def change(self, unit: str, tickers: DataFrame | None = None) -> Change:
        """Begins a change of the buckets that hold ``tickers``, or of all.

        Units sort by name in the order in which they are applied.
        """
        if tickers is None:
            return Change(self, unit, list(range(self.buckets)))
        return Change(self, unit, sorted(r[0] for r in tickers.select(self.bucket()).distinct().collect()))


class Change:
    def __init__(self, tables: BucketedTables, unit: str, touched: list[int]):
        self.tables, self.unit, self.touched = tables, unit, touched
        self.folder = tables.log.new_attempt(unit)
        self.places = dict(tables.places)

    def old(self, name: str) -> DataFrame:
        """The touched buckets as they were before this change."""
        return self.tables.read(name, self.touched)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Gives the touched buckets new rows and returns a scan of them."""
        path = f"{self.folder}/{name}"
        schema = self.tables.schemas[name]
        rows.select(*schema.names, self.tables.bucket().alias("_bucket")).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        written = {b: f"{path}/_bucket={b}" for b in self.touched}
        for b, folder in written.items():
            self.places.pop((name, b), None)
            if self.tables.log.exists(folder):
                self.places[name, b] = folder
        folders = [self.places[name, b] for b in self.touched if (name, b) in self.places]
        spark = self.tables.spark
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def commit(self) -> None:
        rows = [(name, b, folder, self.tables.buckets) for (name, b), folder in self.places.items()]
        layout = self.tables.spark.createDataFrame(rows, "table string, bucket int, folder string, buckets int")
        layout.coalesce(1).write.parquet(f"{self.folder}/layout")
        self.tables.log.commit(self.unit, self.folder)
        self.tables.places = self.places
