"""The changelog store: running counts in Parquet, one partition per micro-batch.

Rows are written partitioned by ``batch_id`` with dynamic partition
overwrite, so writing a micro-batch again (a retry after a failure, or a
re-run of a backfilled day) replaces that batch's rows instead of adding a
second copy. Readers see the ``batch_id`` partition column as a long.

Before writing, rows are rebalanced on the partition column: adaptive
execution then sizes the files (coalescing small tasks, splitting a batch too
large for one), instead of every task writing a small file into every batch
it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptally.schema import CHANGELOG_SCHEMA


def write_batches(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("batch_id",),
    sort_by: Sequence[str] = ("product",),
) -> None:
    """Write rows that carry their batch id, replacing only the batches they hold.

    Within each file rows are sorted by ``sort_by`` (when present), so Parquet
    row-group statistics let a filter on one product skip most of a batch.
    """
    order = [c for c in sort_by if c in rows.columns]
    (
        rows.hint("rebalance", *partition_by)
        .sortWithinPartitions(*partition_by, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_micro_batch(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("batch_id",),
    sort_by: Sequence[str] = ("product",),
) -> None:
    """Write a streaming micro-batch's rows, replacing only the partitions they hold.

    The stream's own tasks write, so their number follows the shuffle partitions
    and the volume, and no further shuffle is made.
    """
    order = [c for c in sort_by if c in rows.columns]
    (
        rows.sortWithinPartitions(*partition_by, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under its id; a retried batch replaces its first attempt."""
    write_micro_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType = CHANGELOG_SCHEMA) -> DataFrame:
    """Read a changelog folder with its declared schema; a missing folder is an error."""
    return spark.read.schema(schema).parquet(path)


def changelog_writer(path: str):
    """A ``foreachBatch`` function that stores each micro-batch under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    return write
