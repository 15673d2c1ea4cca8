"""Tables whose contents are replaced while readers never see a mix of old and new.

A table is a catalog entry pointing at a folder. New contents are written to
a fresh folder and the entry is then re-pointed with ``ALTER TABLE ... SET
LOCATION``, a single catalog operation: a reader resolves the table either
before or after the switch. Old folders are left in place for readers still
scanning them; removing them is the retention policy's job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptally.operators.changelog import merge_current
from shoptally.schema import CHANGELOG_SCHEMA, COUNT_KEY
from shoptally.sources.pointer import Pointer
from shoptally.sources.workspace import new_folder


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A named Parquet table whose location can be swapped atomically."""

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType):
        self.spark, self.name, self.schema = spark, name, schema

    @classmethod
    def over(
        cls, spark: SparkSession, path: str, name: str, schema: T.StructType = CHANGELOG_SCHEMA
    ) -> "CatalogTable":
        """Register the data at ``path`` as a new table named after ``name``."""
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
        return cls(spark, table, schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def replace_with(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, then point the table at it. Returns the folder."""
        target = new_folder(self.spark, self.name)
        rows.select(*self.schema.fieldNames()).hint("rebalance").write.parquet(target)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {_quoted(target)}")
        self.spark.catalog.refreshTable(self.name)
        return target


CURRENT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType(), True),
        T.StructField("eventType", T.StringType(), True),
        T.StructField("eventCount", T.LongType(), True),
        T.StructField("last_batch_id", T.LongType(), True),
    ]
)


def _summed(current: DataFrame, added: DataFrame) -> DataFrame:
    both = current.unionByName(added.select(*current.columns))
    return both.groupBy(*COUNT_KEY).agg(F.sum("eventCount").alias("eventCount"), F.max("last_batch_id").alias("last_batch_id"))


class CurrentCounts:
    """A current-counts table, one row per (product, eventType), kept by upserts.

    Keys are hashed into buckets, each in a folder of its own. A merge reads and writes
    only the buckets that its changes fall into, and a pointer then moves to the new
    folders in one step, so readers never see half a merge. Merging a batch twice, or out
    of order, leaves the table as it is. ``CurrentCounts(spark, folder)`` goes on with a table that
    an earlier session kept there, with the same number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.pointer = Pointer(spark, f"{folder}/pointer")

    @classmethod
    def create(cls, spark: SparkSession, name: str = "current_counts", buckets: int = 16) -> "CurrentCounts":
        return cls(spark, new_folder(spark, name), buckets)

    def read(self) -> DataFrame:
        return self._rows(list(self.pointer.read().values()))

    def _rows(self, places: list[str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], CURRENT_COUNTS_SCHEMA)
        return self.spark.read.schema(CURRENT_COUNTS_SCHEMA).parquet(*places)

    def merge(self, changes: DataFrame) -> list[int]:
        """Upsert changelog rows (product, eventType, eventCount, batch_id). Returns the buckets that were written."""
        return self._rewrite(changes, merge_current)

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Add a micro-batch's own counts to the stored ones, once, and return the totals of the keys it has.

        Batches are added in order. One that was added before is left alone, so a writer that failed
        afterwards can simply hand it in again. ``counts`` has one row per product and event type.
        """
        own = F.col("last_batch_id") == batch_id
        if self.read().where(own).isEmpty():
            self._rewrite(counts.withColumn("last_batch_id", F.lit(batch_id).cast("long")), _summed)
        return self.read().where(own)

    def _rewrite(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Combine the buckets that the changes fall into with them, and point to the result in one step."""
        bucket = F.pmod(F.xxhash64(*COUNT_KEY), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        if not touched:
            return []
        newest = self.pointer.newest()
        places = newest[1]
        combined = combine(self._rows([places[str(b)] for b in touched if str(b) in places]), changes)
        written = f"{self.folder}/merge-{uuid.uuid4().hex[:12]}"
        # Streams run without adaptive execution, which a rebalance hint needs; buckets are about equal anyway.
        combined.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(written)
        self.pointer.move({str(b): f"{written}/bucket={b}" for b in touched}, newest)
        return touched

    def merge_in_order(self, changelog: DataFrame, batches_per_merge: int) -> None:
        """Merge the changelog in ascending order, so many of the batch ids that it holds at a time."""
        some: list[int] = []
        for row in changelog.select("batch_id").distinct().orderBy("batch_id").toLocalIterator():
            some.append(row["batch_id"])
            if len(some) == batches_per_merge:
                self.merge(changelog.where(F.col("batch_id").between(some[0], some[-1])))
                some = []
        if some:
            self.merge(changelog.where(F.col("batch_id").between(some[0], some[-1])))
